"""Landing files: scan a delivery folder in place, preview it and take its inventory.

A landing file is a comma-delimited text file at ``landing/<YYYY-MM-DD>/<feed>/<entity>.csv``.
Scanning yields one row per line: ``(file, line_no, line)``. The line number is exact across
file splits: every split counts its lines, a small per-split table turns the counts into
offsets, and each line adds its position inside its split, so no file is ever read by a
single task or sent to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ENTITY_PATTERN = r"([^/]+)\.csv$"
DATE_PATTERN = r"(?:^|/)landing/(\d{4}-\d{2}-\d{2})/"
BLANK_PATTERN = r"^\s*$"


def scan_landing_folder(spark: SparkSession, uri: str | list[str], root_marker: str = "landing/") -> DataFrame:
    """(file, line_no, line) for every line of every ``*.csv`` file below ``uri``, or of the files it lists.

    ``file`` is the path from ``root_marker`` on (for example ``landing/2024-12-29/s000/users.csv``).
    """
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
           .text(uri)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("split_start"),
                   F.monotonically_increasing_id().alias("seq")))
    splits = raw.groupBy("path", "split_start").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq"))
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(
        Window.partitionBy("path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = raw.join(splits.select("path", "split_start", "offset", "first_seq"), ["path", "split_start"])
    marker_at = F.instr(F.col("path"), root_marker)
    file = F.when(marker_at > 0, F.expr("substring(path, instr(path, '%s'))" % root_marker)).otherwise(F.col("path"))
    return numbered.select(file.alias("file"),
                           (F.col("offset") + F.col("seq") - F.col("first_seq") + 1).alias("line_no"),
                           "line")


def entity_of(file: str = "file"):
    return F.regexp_extract(F.col(file), ENTITY_PATTERN, 1)


def is_blank(line: str = "line"):
    return F.col(line).rlike(BLANK_PATTERN)


def preview(lines: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` lines of every file, exactly as delivered."""
    return lines.where(F.col("line_no") <= n).select("file", "line_no", "line")


def inventory(lines: DataFrame) -> DataFrame:
    """Per file: entity, delivery date, lines, blank lines and size in bytes (line breaks included)."""
    return (lines.groupBy("file")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(is_blank().cast("int")).cast("bigint").alias("blank_lines"),
                 F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"))
            .select("file", entity_of().alias("entity"),
                    F.to_date(F.regexp_extract("file", DATE_PATTERN, 1)).alias("delivery_date"),
                    "lines", "blank_lines", "bytes"))
