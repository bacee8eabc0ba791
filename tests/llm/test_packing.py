import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from vaultline.llm import packing
from vaultline.llm.common import encode_document, encode_documents, encoding, read_ranks


def test_pieces_tile_documents_and_fill_sequences(odd_docs, odd_texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(odd_docs, read_ranks(), length=256, shard_tokens=3000).collect()
    for doc_id, text in odd_texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist() == ids
        assert all(r.doc_tokens == len(ids) and r.length * 4 == len(r.ids) for r in pieces)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in sequences.values())


def test_special_token_in_a_text_is_one_token(spark):
    """Made-up texts as web crawls hold them; conversations keep reading the name as plain text."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["one page <|endoftext|> the next", "<|endoftext|><|endoftext|>\n x", "<|endoftext |> <|pad|>"]
    pieces = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING"), read_ranks())
    ids = {i: [] for i in range(len(texts))}
    for piece in sorted(pieces.collect(), key=lambda p: p.start):
        ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    assert 50256 in ids[0] and 50256 not in encoding(read_ranks()).encode_ordinary(texts[0])


def test_texts_are_cut_as_the_vocabulary_says():
    """Made-up texts that mix blanks, contractions, digits and symbols in every order."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    bpe, random = encoding(read_ranks()), np.random.default_rng(5)
    parts = [" ", "  ", "\n", "\t", "\r\n", "\u00a0", "\u3000", "a", "é", "'s", "'", "'ll", "'S", "1", "٣", "日", "😀", ".", "#"]
    for text in ("".join(random.choice(parts, random.integers(1, 12))) for _ in range(5000)):
        assert encode_document(bpe, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_seed_gets_its_nearest_unused_neighbour():
    texts = ["red apple pie", "blue sea wave", "green hill top", "apple pie crust", "grey sky rain"]
    docs = [(i, np.array([i]), *packing.terms_of(t)) for i, t in enumerate(texts)]
    shard = packing.Shard(docs, np.ones(packing.TERMS, np.float32), 3.0)
    seed = shard.take(None)
    assert seed[0] == 0
    assert shard.take(shard.scores(seed[2]))[0] == 3
    rest = [shard.take(None)[0] for _ in range(3)]
    assert rest == [1, 2, 4] and shard.take(None) is None


def test_similar_documents_meet_however_many_shards_there_are(spark):
    """Made-up texts on 40 subjects, dealt in turn, in shards that hold a fraction of all."""
    random = np.random.default_rng(3)
    rows = [(i, " ".join([*(f"subject{i % 40}x{k}" for k in random.permutation(10)[:8]), f"only{i}",
                          *(f"common{k}" for k in random.integers(0, 60, 8))])) for i in range(1200)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), read_ranks(), length=512,
                          shard_tokens=5000).select("sequence_id", "doc_id").collect()
    subjects = {}
    for piece in pieces:
        subjects.setdefault(piece.sequence_id, []).append(piece.doc_id % 40)
    alike = sum(max(map(found.count, found)) for found in subjects.values())
    assert alike > 0.7 * len(pieces)


def test_copies_of_a_document_lie_in_different_sequences(spark):
    """Made-up documents, each twice or, for one, twelve times."""
    rows = [(i, f"subject{i % 5} " * 20 + f"only{i}") for i in [*range(60), *range(60), *[7] * 10]]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), read_ranks(), length=1024,
                          shard_tokens=3000).collect()
    assert sum(p.start == 0 for p in pieces) == len(rows)
    starts = [(p.sequence_id, p.doc_id) for p in pieces if p.start == 0]
    assert len(set(starts)) == len(starts)


def test_empty_table(no_docs):
    assert packing.pack(no_docs, read_ranks()).count() == 0


def test_texts_of_a_batch_get_the_vocabularys_tokens():
    """Made-up texts with blanks of every kind, alone and in runs, before words, special tokens and ends."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    random = np.random.default_rng(6)
    parts = [" ", " ", "  ", "\n", "\t", "\v", "\x1c", "\x1f", "\x85", "\u00a0", "\u2003", "\u3000", "a", "é", "'s", "1", "日", ".",
             "<|endoftext|>"]
    texts = ["".join(random.choice(parts, random.integers(0, 12))) for _ in range(5000)]
    found = list(encode_documents(read_ranks(), pa.array([*texts, None])))
    assert found.pop().tolist() == []
    for text, ids in zip(texts, found, strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
