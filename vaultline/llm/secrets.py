"""Find secrets in every version of every text, scanning each distinct text once per rule.

Texts are content-addressed by their SHA-256. A ledger, a table in shared storage, lists which
(text, rule, rule version) triples were scanned and what was found. A run scans only triples
that the ledger lacks, appends them, and joins the findings back to every path that holds the
text. So copies cost nothing, a later delivery costs only its new texts, and a changed rule only
its own scan.

A null text is an empty text. Spans count in code points, the end exclusive, and keep the order
of ``RULES`` where two begin together. Repeated rows each get their findings. An empty table
gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import stored, texts
from vaultline.sinks.warehouse import fresh_location


@dataclass(frozen=True)
class Rule:
    """A secret's shape: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""
    kind: str
    version: int
    pattern: str
    group: int
    least: int


ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# A key goes on to its END line. Without one it ends with its last line of base64. Line breaks may be written as \\n.
GAP = r"""(?:[\s>"',]|\\[nr])*+"""
PRIVATE_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
               r"(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----|"
               rf"(?:{GAP}[A-Za-z0-9-]+:\x20[^\r\n\\]*+)*+(?:{GAP}[A-Za-z0-9+/]{{16,}}+={{0,2}})++"
               rf"(?:{GAP}(?:[A-Za-z0-9+/]{{4}})*[A-Za-z0-9+/]{{2}}[A-Za-z0-9+/=]{{2}}(?![^\s\\\"']))?)?")
RULES = (
    Rule("assign", 1, ASSIGN, 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", 1, r"[0-9a-f]+", 0, 32),
    Rule("private_key", 2, PRIVATE_KEY, 0, 1),
)

REDACTED = "[redacted]"
LEDGER = "blob STRING, kind STRING, version INT, spans ARRAY<STRUCT<start: INT, end: INT>>"


def find(text: str, rule: Rule, pattern: re.Pattern) -> list[dict]:
    """The rule's leftmost matches that do not overlap, without those that are too short."""
    return [{"start": m.start(), "end": m.end()} for m in pattern.finditer(text)
            if m.end(rule.group) - m.start(rule.group) >= rule.least]


def _compiled(rule: Rule) -> re.Pattern:
    # Runs shorter than a rule's least length can be passed over in one go, with the same result.
    if rule.group == 0 and rule.pattern.endswith("]+"):
        head = len(rule.pattern.split("[")[0])
        return re.compile(f"{rule.pattern[:-1]}{{{rule.least - head},}}", re.ASCII)
    return re.compile(rule.pattern, re.ASCII)


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for ``blobs`` (blob, text, kinds: the rules to apply)."""
    schema = pa.schema([("blob", pa.string()), ("kind", pa.string()), ("version", pa.int32()),
                        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = {rule.kind: (rule, _compiled(rule)) for rule in rules}
        for batch in batches:
            rows = []
            for blob, kinds, text in zip(batch.column("blob").to_pylist(), batch.column("kinds").to_pylist(),
                                         texts(batch.column("text")), strict=True):
                rows += [(blob, kind, patterns[kind][0].version, find(text, *patterns[kind])) for kind in kinds]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
                                             schema=schema)

    return blobs.select("blob", "kinds", "text").mapInArrow(scan, LEDGER)


def new_ledger(spark: SparkSession) -> str:
    """An empty ledger in the cluster's shared folder."""
    path = fresh_location(spark, "secret-ledger")
    spark.createDataFrame([], LEDGER).write.parquet(path)
    return path


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each row's doc_id and ``found``: its secrets as (start, rank of the rule, kind, end), sorted.

    ``docs`` has (doc_id, text), one row for each version of each document. ``ledger`` is the
    folder of a ledger made by ``new_ledger``; what it lacks is scanned and appended.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    addressed = stored(docs.select("doc_id", F.sha2("text", 256).alias("blob")), "blobs")
    known = spark.read.schema(LEDGER).parquet(ledger)
    wanted = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    seen = (known.groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("seen")))
    # One document stands for each text, so that texts are read in place and copies are not scanned.
    unseen = (addressed.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).join(seen, "blob", "left")
              .select("doc_id", "blob", F.array_except(wanted, F.coalesce("seen", F.array().cast(
                  "array<struct<kind:string,version:int>>"))).getField("kind").alias("kinds"))
              .where(F.size("kinds") > 0))
    blobs = docs.join(unseen, "doc_id").where(F.sha2("text", 256) == F.col("blob"))
    scan_blobs(blobs, rules).write.mode("append").parquet(ledger)

    rank = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    current = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.version)])
    found = (spark.read.schema(LEDGER).parquet(ledger)
             .where((F.size("spans") > 0) & (F.col("version") == current[F.col("kind")]))
             .select("blob", "kind", F.explode("spans").alias("span")).distinct()
             .groupBy("blob").agg(F.sort_array(F.collect_list(F.struct(
                 F.col("span.start").alias("start"), rank[F.col("kind")].alias("rank"), "kind",
                 F.col("span.end").alias("end")))).alias("found")))
    nothing = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    return (addressed.join(found, "blob", "left")
            .select("doc_id", "blob", F.coalesce("found", nothing).alias("found")))


def _without(text: Column, spans: Column) -> Column:
    """``text`` with what lies in sorted ``spans`` replaced; spans that overlap are replaced once."""
    def cut(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.when(span["start"] >= done["at"], F.concat(done["text"], before, F.lit(REDACTED))).otherwise(done["text"]).alias("text"),
            F.greatest(done["at"], span["end"]).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    return F.aggregate(spans, start, cut, lambda done: F.concat(
        done["text"], F.substring(text, done["at"] + 1, F.char_length(text))))


def redact(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``found`` (doc_id, blob, found) replaced; all other text stays."""
    some = found.where(F.size("found") > 0).select("doc_id", "blob", F.col("found").alias("spans")).dropDuplicates(["doc_id", "blob"])
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.sha2("text", 256).alias("blob"))
    text = F.col("row.text")
    clean = F.when(F.col("spans").isNull(), text).otherwise(_without(text, F.col("spans")))
    return rows.join(some, ["doc_id", "blob"], "left").select(
        *[clean.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
