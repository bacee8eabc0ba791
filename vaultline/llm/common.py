"""What the corpus operators share: stored intermediate tables, word splitting, tokenizers."""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vaultline.sinks.warehouse import fresh_location

# A word is a run of anything but blank, tab, line feed, vertical tab, form feed and carriage
# return; ``bytes.split()`` cuts at exactly these.
WORD = r"[^\x20\x09-\x0D]+"

END_OF_TEXT = "<|endoftext|>"  # the vocabulary's one special token, which follows its ranks

# How byte-level BPE vocabularies of this family cut a text before merging. Possessive quantifiers
# give the same pieces as plain ones here and never go back, which saves a third of the time.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# The same cut for texts in which blanks stand alone or at the end: it looks at nothing beyond a
# piece, so a much faster matcher can do it.
SPLIT_SINGLE_BLANKS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
TWO_BLANKS = r"[\s\v\x{85}\p{Z}]{2}"  # for Arrow
# Blanks before something else than the end. Python counts four separators as blanks, the vocabulary does not.
INNER_BLANKS = re.compile(r"[^\S\x1c-\x1f]{2,}+(?!\Z|" + re.escape(END_OF_TEXT) + ")")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the cluster's shared storage and read it back.

    Later steps then read files that survive a lost executor instead of repeating the work.
    """
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_ranks(path: str | None = None) -> str:
    """The rank file of a byte-level BPE vocabulary (about 1 MB), read where the job is started
    and sent along with its tasks. Defaults to byte_bpe_50k.tiktoken in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def encoding(ranks: str, split: str = SPLIT):
    """The tokenizer for a rank file's text, built once per worker process.

    ``encode_ordinary`` reads a special token's name as plain text.
    """
    import tiktoken
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("byte_bpe", pat_str=split, mergeable_ranks=merges,
                             special_tokens={END_OF_TEXT: max(merges.values()) + 1})


def encode_document(bpe, text: str) -> np.ndarray:
    """The tokens of a text in which the special token's name stands for that token."""
    return bpe.encode_to_numpy(text, allowed_special={END_OF_TEXT}, disallowed_special=())


def encode_documents(ranks: str, column: pa.Array) -> Iterator[np.ndarray]:
    """The tokens of each text of an Arrow column, as ``encode_document`` gives them.

    The last of several blanks goes with the word after it. So texts are cut before it, and each
    part has only single blanks, save at its end.
    """
    bpe = encoding(ranks, SPLIT_SINGLE_BLANKS)
    for text, blanks in zip(texts(column), pc.match_substring_regex(column, TWO_BLANKS).to_pylist(), strict=True):
        cuts = [run.end() - 1 for run in INNER_BLANKS.finditer(text)] if blanks else []
        if cuts:
            yield np.concatenate([encode_document(bpe, text[i:j]) for i, j in zip([0, *cuts], [*cuts, None], strict=True)])
        else:
            yield encode_document(bpe, text)


def texts(column: pa.Array):
    """The strings of an Arrow column one at a time; null gives an empty string."""
    for value in column:
        yield value.as_py() or ""
