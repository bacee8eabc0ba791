import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows, normalized
from vaultline.plans import storage
from vaultline.sinks import layout
from vaultline.sinks.warehouse import fresh_location
from vaultline.sources.extracts import read_extract

CASES = [
    (storage.write_date_partitioned, storage.WRITE_DATE_PARTITIONED_SQL),
    (storage.write_bucketed_links, storage.WRITE_BUCKETED_LINKS_SQL),
    (storage.compact_calendar_tiers, storage.COMPACT_CALENDAR_TIERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_storage_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_bucketed_join_moves_no_rows(spark, sf001):
    plan = storage.write_bucketed_links(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "SortMergeJoin" in plan


def test_date_partitions_round_trip_sorted(spark, odd):
    dialogs = read_extract(spark, odd, "dialogs")
    path = fresh_location(spark, "round_trip")
    layout.write_date_partitioned(dialogs, "message_ts", "message_id", path, "message_date")
    back = spark.read.parquet(path)
    assert normalized(tuple(r) for r in back.select(*dialogs.columns).collect()) == \
        normalized(tuple(r) for r in dialogs.collect())
    import glob
    import pyarrow.parquet as pq
    local = path.replace("file:", "")
    for f in glob.glob(os.path.join(local, "*", "*.parquet")):
        ids = pq.ParquetFile(f).read(columns=["message_id"]).column(0).to_pylist()
        assert ids == sorted(ids)
