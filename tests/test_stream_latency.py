import shutil

from vaultline.sinks.warehouse import Warehouse, fresh_location
from vaultline.streaming import jobs


def test_every_micro_batch_has_a_row_also_after_a_restart(spark, odd, tmp_path):
    for table in ("chat_users", "chat_groups", "dialogs", "group_log"):
        shutil.copy(f"{odd}/{table}.parquet", tmp_path)
    root = fresh_location(spark, "latency")
    first = jobs.conversion_latency(spark, str(tmp_path), Warehouse(spark, root)).collect()
    delivered = sum(spark.read.parquet(f"{odd}/{t}.parquet").count() for t in ("dialogs", "group_log"))
    assert sum(r.input_rows for r in first) == delivered
    report = jobs.latest_version(Warehouse(spark, root), "group_conversion", jobs.CONVERSION)
    assert sum(r.changed_groups for r in first) == report.count() > 0
    # The same messages come again: they are read, and change no group.
    shutil.copy(f"{odd}/dialogs.parquet", tmp_path / "dialogs_again.parquet")
    both = jobs.conversion_latency(spark, str(tmp_path), Warehouse(spark, root)).collect()
    later = [r for r in both if r not in first]
    assert len(both) == len(first) + len(later) and all(r.processing_ms > 0 for r in both)
    assert sum(r.input_rows for r in later) == spark.read.parquet(f"{odd}/dialogs.parquet").count()
    assert sum(r.changed_groups for r in later) == 0
