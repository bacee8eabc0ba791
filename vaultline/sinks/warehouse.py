"""Where vault, staging and reject tables live, and how they are written.

A warehouse is a folder of Parquet tables. Vault tables are partitioned by ``load_date``
(the date of ``load_dt``) and bucketed and sorted by their hash key (their first column),
and registered in the session catalog at their location. Joins on the hash key, such as
the anti join that finds new hub or link keys, then read the stored side bucket by bucket
and shuffle only the new rows. The bucket count is chosen when a warehouse is first written
(by default the session's number of shuffle partitions), stored with it, and read back
whenever it is opened again.

Staging, reject and other batch tables are plain partitioned Parquet folders. Appends go
through Spark's file commit protocol: a failed or lost task leaves no rows, and a failed
job commits nothing, so a load can simply be run again.

A table can be started over or replaced without deleting anything: its rows go to a new folder,
and a small table of versions then names that folder as the current one. All tables of one
change are named in one write, so readers see either all old or all new versions. Old versions
stay readable by their number.

Locations for new warehouses are made under the shared folder named by the session's
``spark.checkpoint.dir``. Only when that is unset, in a local session, is a folder of the
local machine used.
"""

from __future__ import annotations

import hashlib
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.concurrent import run_concurrently
from vaultline.specs import AUDIT_DDL, VAULT_DDL, vault_columns

PARTITION = "load_date"
VERSIONS = "table STRING, version INT, folder STRING"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; local sessions without one get a temporary folder."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="vaultline-")
    sc.setCheckpointDir(root)
    return root


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, empty location for one run of a job under the shared folder."""
    return f"{shared_root(spark)}/vaultline/{name}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """Parquet tables under one root folder.

    ``buckets`` counts only for a warehouse that has no table yet.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._buckets = buckets
        self._layout_known = False
        self._prefix = "vaultline_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        self._registered: set[str] = set()
        self._lock = threading.Lock()
        self._folders: dict[str, dict[int, str]] | None = None

    def versions(self, table: str) -> dict[int, str]:
        """The folders of a table by version; the first one is named like the table."""
        if self._folders is None:
            found: dict[str, dict[int, str]] = {}
            stored = None if self._missing("_versions") else self.spark.read.schema(VERSIONS).parquet(f"{self.root}/_versions")
            for row in stored.collect() if stored else []:  # a row per table and change
                found.setdefault(row["table"], {0: row["table"]})[row["version"]] = row["folder"]
            self._folders = found
        return self._folders.get(table, {0: table})

    def version(self, table: str) -> int:
        return max(self.versions(table))

    def path(self, table: str, version: int | None = None) -> str:
        if table.startswith("_"):
            return f"{self.root}/{table}"
        folders = self.versions(table)
        return f"{self.root}/{folders[max(folders) if version is None else version]}"

    def _missing(self, folder: str) -> bool:
        try:
            self.spark.read.schema("x INT").parquet(f"{self.root}/{folder}")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return True
            raise
        return False

    def replace(self, writers: dict[str, Callable[[str], None]]) -> None:
        """Give each table a new version: its writer fills a new folder, then all of them become current."""
        change = uuid.uuid4().hex[:8]
        rows = [(table, self.version(table) + 1, f"{table}-v{self.version(table) + 1}-{change}") for table in writers]
        run_concurrently({table: (lambda t=table, f=folder: writers[t](f)) for table, _, folder in rows})
        self.spark.createDataFrame(rows, VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.root}/_versions")
        self._folders = None

    def replace_vault(self, tables: dict[str, DataFrame]) -> None:
        """New versions of vault tables with these rows."""
        self.replace({t: (lambda folder, t=t, rows=rows: self._insert(t, folder, rows)) for t, rows in tables.items()})

    def start_over(self, staging: dict[str, str], vault: Iterable[str]) -> None:
        """New, empty versions of batch tables (name to columns) and vault tables."""
        def empty_batches(ddl: str) -> Callable[[str], None]:
            rows = self.spark.createDataFrame([], f"{ddl}, batch STRING")
            return lambda folder: rows.write.partitionBy("batch").parquet(f"{self.root}/{folder}")

        def empty_vault(table: str) -> Callable[[str], None]:
            rows = self.spark.createDataFrame([], f"{VAULT_DDL[table]}, {AUDIT_DDL}")
            return lambda folder: self._insert(table, folder, rows)

        self.replace({t: empty_batches(ddl) for t, ddl in staging.items()} | {t: empty_vault(t) for t in vault})

    def replace_batches(self, tables: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]) -> None:
        """New versions of batch tables: name to columns and to a change of the rows, which have their ``batch``."""
        def changed(table: str) -> Callable[[str], None]:
            ddl, change = tables[table]
            held = self._read(table, f"{ddl}, batch STRING")
            rows = change(self.spark.createDataFrame([], f"{ddl}, batch STRING") if held is None else held)
            return lambda folder: rows.write.partitionBy("batch").parquet(f"{self.root}/{folder}")

        self.replace({table: changed(table) for table in tables})

    @property
    def buckets(self) -> int:
        """The bucket count stored with the warehouse; chosen and stored on first use."""
        if not self._layout_known:
            layout = self._read("_layout", "buckets INT")
            if layout is None:
                wanted = self._buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
                self.spark.createDataFrame([(wanted,)], "buckets INT").write.mode("ignore").parquet(self.path("_layout"))
                layout = self._read("_layout", "buckets INT")
            self._buckets, self._layout_known = layout.first()[0], True
        return self._buckets

    def _read(self, table: str, ddl: str, version: int | None = None) -> DataFrame | None:
        try:
            return self.spark.read.schema(ddl).parquet(self.path(table, version))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def exists(self, table: str) -> bool:
        return self._read(table, "x INT") is not None

    # ------------------------------------------------------------ vault tables

    def catalog_name(self, folder: str) -> str:
        return f"{self._prefix}_{folder.replace('-', '_')}"

    def _register(self, table: str, folder: str) -> str:
        """Declare a version of the vault table in the session catalog at its location (once per session)."""
        name = self.catalog_name(folder)
        with self._lock:
            if name not in self._registered:
                on_disk = not self._missing(folder)
                key = vault_columns(table)[0]
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {name} ({VAULT_DDL[table]}, {AUDIT_DDL}, {PARTITION} DATE) "
                    f"USING parquet OPTIONS (compression 'zstd') PARTITIONED BY ({PARTITION}) CLUSTERED BY ({key}) SORTED BY ({key}) "
                    f"INTO {self.buckets} BUCKETS LOCATION '{self.root}/{folder}'")
                if on_disk:
                    self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
                self._registered.add(name)
        return name

    def vault(self, table: str, version: int | None = None) -> DataFrame:
        """A vault table's rows (empty if never written), audit columns included."""
        return self._table(table, version).select(*vault_columns(table))

    def _table(self, table: str, version: int | None = None) -> DataFrame:
        folders = self.versions(table)
        return self.spark.table(self._register(table, folders[max(folders) if version is None else version]))

    def vault_load(self, table: str, load_dt: str) -> DataFrame:
        """The rows that the load at ``load_dt`` stored; only its partition is read."""
        at = F.lit(load_dt).cast("timestamp_ntz")
        return (self._table(table).where((F.col(PARTITION) == F.to_date(at)) & (F.col("load_dt") == at))
                .select(*vault_columns(table)))

    def vault_files(self, table: str) -> DataFrame:
        """The same rows without their buckets, for joins in which one key may have very many rows.

        Spark then knows the table's size: it can broadcast a small one, and split a skewed join.
        """
        found = self._read(table, f"{VAULT_DDL[table]}, {AUDIT_DDL}")
        return self.vault(table) if found is None else found.select(*vault_columns(table))

    def append_vault(self, table: str, rows: DataFrame, dealt: bool = False) -> None:
        """Append rows to a vault table, in the partition of their load date and the bucket of their key.

        ``dealt`` rows are written by the tasks that have them: they lie by key, save what was spread on purpose.
        """
        self._insert(table, self.versions(table)[self.version(table)], rows, dealt)

    def _insert(self, table: str, folder: str, rows: DataFrame, dealt: bool = False) -> None:
        """Every bucket of a load is written by one task, so it is one file, not one for every task.

        Rows that lie by the table's key already are not shuffled again.
        """
        name, columns = self._register(table, folder), vault_columns(table)
        usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Without a number, adaptive execution may give one task several small buckets.
        number = [] if self.buckets == usual else [self.buckets]
        placed = rows if dealt else rows.select(*columns).repartition(*number, columns[0])
        placed.select(*columns, F.to_date("load_dt").alias(PARTITION)).write.insertInto(name)

    def create_vault_tables(self, tables=None) -> list[str]:
        """Create each missing vault table as an empty table of its declared schema.

        Existing tables are left as they are (nothing is dropped); returns the tables created.
        """
        created = []
        for table in tables or VAULT_DDL:
            if not self.exists(table):
                empty = self.spark.createDataFrame([], f"{VAULT_DDL[table]}, {AUDIT_DDL}")
                self.append_vault(table, empty)
                created.append(table)
        return created

    # ------------------------------------------------------------ batch tables

    def batch_table(self, table: str, ddl: str, version: int | None = None) -> DataFrame:
        """Rows of a table written in batches (staging, rejects), without the batch column."""
        df = self._read(table, f"{ddl}, batch STRING", version)
        return self.spark.createDataFrame([], ddl) if df is None else df.drop("batch")

    def write_batch(self, table: str, rows: DataFrame, batch: str) -> None:
        """Write one batch into its own partition, replacing that partition if it exists.

        Re-running a batch therefore replaces its rows instead of adding them twice, also where
        no rows are left.
        """
        rows.write.mode("overwrite").option("compression", "zstd").parquet(f"{self.path(table)}/batch={batch}")

    def batch_rows(self, table: str, ddl: str, batch: str) -> DataFrame:
        """Rows of one batch of a batch table (empty if none)."""
        df = self._read(table, f"{ddl}, batch STRING")
        if df is None:
            return self.spark.createDataFrame([], ddl)
        return df.where(F.col("batch") == batch).drop("batch")

    def batch_rows_before(self, table: str, ddl: str, batch: str) -> DataFrame:
        """Rows of all batches ordered before ``batch`` (batch names sort in arrival order)."""
        df = self._read(table, f"{ddl}, batch STRING")
        if df is None:
            return self.spark.createDataFrame([], ddl)
        return df.where(F.col("batch") < batch).drop("batch")

    # ------------------------------------------------------------ keyed batch tables

    def _register_keyed(self, table: str, ddl: str, key: str) -> str:
        name = self.catalog_name(table)
        with self._lock:
            if name not in self._registered:
                on_disk = self.exists(table)
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {name} ({ddl}, batch STRING) USING parquet PARTITIONED BY (batch) "
                    f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS "
                    f"LOCATION '{self.path(table)}'")
                if on_disk:
                    self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
                self._registered.add(name)
        return name

    def keyed_batches_before(self, table: str, ddl: str, key: str, batch: str) -> DataFrame:
        """Rows of all batches before ``batch`` of a table bucketed by ``key`` (empty if none)."""
        name = self._register_keyed(table, ddl, key)
        return self.spark.table(name).where(F.col("batch") < batch).drop("batch")

    def keyed_table(self, table: str, ddl: str, key: str) -> DataFrame:
        return self.spark.table(self._register_keyed(table, ddl, key)).drop("batch")

    def write_keyed_batch(self, table: str, ddl: str, key: str, rows: DataFrame, batch: str) -> None:
        """Replace one batch partition of a table bucketed by ``key``; rerunning a batch replaces it."""
        name = self._register_keyed(table, ddl, key)
        view = f"batch_{uuid.uuid4().hex}"
        columns = ", ".join(c.strip().split(" ")[0] for c in ddl.split(","))
        # The view lives in the rows' own session (a micro-batch runs in a session of its own);
        # the table is in the catalog every session shares.
        session = rows.sparkSession
        rows.createOrReplaceTempView(view)
        try:
            session.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (batch = '{batch}') SELECT {columns} FROM {view}")
        finally:
            session.catalog.dropTempView(view)

    # ------------------------------------------------------------ progress of a run

    def mark_done(self, run_tag: str, step: str) -> None:
        """Record that ``step`` of run ``run_tag`` has completed."""
        marker = self.spark.createDataFrame([(step,)], "step STRING")
        marker.write.mode("ignore").parquet(f"{self.root}/_progress/run={run_tag}/step={step}")

    def done_steps(self, run_tag: str) -> set[str]:
        """Steps of run ``run_tag`` recorded as completed (a handful of names)."""
        df = self._read(f"_progress/run={run_tag}", "step STRING")
        if df is None:
            return set()
        return {r.step for r in df.select("step").distinct().collect()}
