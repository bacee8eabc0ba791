"""Streaming sources and the run helper shared by the streaming jobs.

A table stream watches a folder for what belongs to one table (``<name>*.parquet``, files or
folders of part files) and reads each new file once; the checkpoint records which files were taken, so a restarted
query resumes where it stopped. Jobs run with an available-now trigger: they process what
has arrived, in as many micro-batches as the source allows, and stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultline.functions.timing import epoch_micros, from_epoch_micros



def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                 with_position: bool = False) -> DataFrame:
    """Rows of every file arriving in ``folder`` as ``<name>*.parquet`` or in a folder of such a name.

    ``max_files_per_trigger`` bounds a micro-batch, so that a backlog is worked off in parts.

    With ``with_position`` the rows carry their arrival position: ``file_time``, ``file_path``
    and ``row_index`` (the row's place in its file).
    """
    pattern = f"{folder.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(pattern).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(pattern)
    if with_position:
        df = df.select("*", F.col("_metadata.file_modification_time").alias("file_time"),
                       F.col("_metadata.file_path").alias("file_path"),
                       F.col("_metadata.row_index").alias("row_index"))
    return df


def event_time(ntz_col: str) -> F.Column:
    """A wall-clock TIMESTAMP_NTZ as the UTC instant with the same digits, for watermarks and windows."""
    return F.timestamp_micros(epoch_micros(ntz_col))


def wall_clock(instant: F.Column) -> F.Column:
    """The inverse of :func:`event_time`: an instant back to TIMESTAMP_NTZ digits."""
    return from_epoch_micros(F.unix_micros(instant))


def batch_name(epoch_id: int) -> str:
    """Micro-batch names that sort in arrival order."""
    return f"{epoch_id:012d}"


def run_each_batch(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                   output_mode: str = "append") -> StreamingQuery:
    """Start ``df`` with ``handler`` applied to every micro-batch, until the available input is processed."""
    return (df.writeStream.outputMode(output_mode).foreachBatch(handler)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
