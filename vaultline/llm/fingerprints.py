"""Document fingerprints that can be subtracted to list the paragraphs in which two texts differ.

A fingerprint is an invertible Bloom lookup table. Every distinct paragraph's digest is added to
one cell in each of three parts of the table; a cell keeps a count and the exclusive or of its
digests. Subtracting two tables cancels the common paragraphs. What is left is peeled: a cell
with one digest reveals it, and removing it from its other cells may leave further cells with
one digest. When peeling gets stuck, the tables were too small for the difference; both are
made anew with twice the cells until it succeeds. From the digests recovered on either side
follows the Jaccard likeness of the two sets of paragraphs.

Paragraphs are lines, cut further after sentences, so that short texts also have several. A piece
that is still long is cut at places picked by a hash of the eight bytes before them, so an edit
changes only the digests near it, whatever the text is made of.
Null and empty texts have none; two texts without paragraphs are alike (1.0). Equal texts have
equal fingerprints. Repeated rows and empty tables give as many rows.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.common import texts

PARTS = 3
CELL = np.dtype([("count", "<i2"), ("digest", "<u8")])
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)  # odd constants
SENTENCE_ENDS = [end.encode() for end in (". ", "! ", "? ", "。", "！", "？")]
LONG = 128  # bytes above which a piece is cut by its content


def cut_by_content(piece: bytes) -> list[bytes]:
    """``piece`` cut behind every eight bytes with a certain hash, which one place in 32 has."""
    window = np.ndarray(len(piece) - 7, "<u8", piece, strides=(1,))
    cuts = (np.flatnonzero((window * MULTIPLIERS[1]) >> np.uint64(59) == 0) + 8).tolist()
    return [piece[a:b] for a, b in zip([0, *cuts], [*cuts, len(piece)], strict=True)]


def digests(text: str) -> np.ndarray:
    """The distinct 64-bit digests of a text's paragraphs.

    The low 16 bits check the others, so that a cell's content can be told to be one digest.
    """
    whole = text.encode()
    for end in SENTENCE_ENDS:
        whole = whole.replace(end, end + b"\n")
    pieces = (cut_by_content(line) if len(line) > LONG else [line] for line in whole.split(b"\n"))
    parts = {part.strip() for cut in pieces for part in cut} - {b""}
    high = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts)) & ~np.uint64(0xFFFF)
    return np.unique(high | _check(high))


def _check(high: np.ndarray) -> np.ndarray:
    return (high * MULTIPLIERS[0]) >> np.uint64(48)


def cells_of(found: np.ndarray, cells: int) -> np.ndarray:
    """The cell of each digest in each part of a table of ``cells`` cells."""
    part = cells // PARTS
    place = ((found[:, None] * MULTIPLIERS) >> np.uint64(33)) % np.uint64(part)
    return place.astype(np.int64) + np.arange(PARTS) * part


def tables(sets: list[np.ndarray], cells: int) -> np.ndarray:
    """One table per set of digests, as rows of ``cells`` cells."""
    table = np.zeros((len(sets), cells), CELL)
    if sets:
        change(table, np.repeat(np.arange(len(sets)), list(map(len, sets))), np.concatenate(sets), 1)
    return table


def change(table: np.ndarray, row: np.ndarray, found: np.ndarray, by) -> None:
    """Add digests to tables (``by`` 1) or take them out (-1)."""
    at = (row[:, None], cells_of(found, table.shape[1]))
    np.add.at(table["count"], at, np.broadcast_to(np.asarray(by, np.int16)[..., None], at[1].shape))
    np.bitwise_xor.at(table["digest"], at, np.broadcast_to(found[:, None], at[1].shape))


def peel(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per pair of tables, how many digests only the left and only the right one has, and
    whether all were recovered."""
    rest = left.copy()
    rest["count"] -= right["count"]
    rest["digest"] ^= right["digest"]
    only = np.zeros((2, len(rest)), np.int64)
    # Several digests can look like one by chance; the bound ends a loop that such a cell could start.
    for _ in range(rest.shape[1]):
        digest, one = rest["digest"], np.abs(rest["count"]) == 1
        row, cell = np.nonzero(one & ((digest & np.uint64(0xFFFF)) == _check(digest & ~np.uint64(0xFFFF))))
        own = (cells_of(digest[row, cell], rest.shape[1]) == cell[:, None]).any(1)
        row, cell = row[own], cell[own]
        if not len(row):
            break
        # A digest may be alone in several of its cells; it is taken out once.
        _, first = np.unique(np.stack([row.astype(np.uint64), digest[row, cell]]), axis=1, return_index=True)
        row, cell = row[first], cell[first]
        sign = rest["count"][row, cell].copy()
        np.add.at(only, ((sign < 0).astype(np.int64), row), 1)
        change(rest, row, digest[row, cell], -sign)
    return only[0], only[1], ~(rest["count"].any(1) | rest["digest"].any(1))


def likeness(left: list[np.ndarray], right: list[np.ndarray], cells: int) -> np.ndarray:
    """The Jaccard likeness of each pair of digest sets, from what their fingerprints recover."""
    alike, todo = np.ones(len(left)), np.arange(len(left))
    while len(todo):
        a, b = [left[i] for i in todo], [right[i] for i in todo]
        only_a, only_b, done = peel(tables(a, cells), tables(b, cells))
        size = np.array(list(map(len, a)))
        union = size + only_b
        alike[todo[done]] = np.where(union > 0, (size - only_a) / np.maximum(union, 1), 1.0)[done]
        todo, cells = todo[~done], cells * 2
    return alike


def compare_versions(rows: DataFrame, text: str, versions: dict[str, str], cells: int = 24) -> DataFrame:
    """``rows`` with the fingerprint of ``text`` and of each other version, and their likeness to it.

    ``versions`` maps a column with another version's text to a short name; the new columns are
    ``fingerprint``, and ``<name>_fingerprint`` and ``near_<name>`` per version. ``cells`` is the
    size of the stored fingerprints, a multiple of three.
    """
    sources = [text, *versions]
    names = ["fingerprint", *(f"{v}_fingerprint" for v in versions.values()), *(f"near_{v}" for v in versions.values())]
    kept = [c for c in rows.columns if c not in sources]
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in kept),
                        *(f"{n} {'DOUBLE' if n.startswith('near_') else 'STRING'}" for n in names)])

    def fingerprints(sets: list[np.ndarray]) -> pa.Array:
        return pa.array([base64.b64encode(t.tobytes()).decode() for t in tables(sets, cells)], pa.string())

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                first, *others = ([digests(t) for t in texts(batch.column(c))] for c in sources)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in kept), fingerprints(first), *map(fingerprints, others),
                     *(pa.array(likeness(first, other, cells)) for other in others)], [*kept, *names])

    return rows.select(*[F.col(f"`{c}`") for c in (*kept, *sources)]).mapInArrow(compare, schema)
