"""Scanning a landing folder in place gives exact (file, line_no, line), across file splits."""

import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tests.oracle import normalized
from vaultline.plans import refresh
from vaultline.sinks.warehouse import fresh_location
from vaultline.sources.landing import scan_landing_folder


def _materialize(folder, rows):
    by_file = {}
    for f, n, line in rows:
        by_file.setdefault(f, {})[n] = line
    for f, lines in by_file.items():
        path = os.path.join(folder, f)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("".join(lines[i] + "\n" for i in sorted(lines)))


@pytest.mark.parametrize("split_bytes", [None, 4096])
def test_scan_round_trip(spark, tmp_path, split_bytes):
    data_dir = os.path.join(data_root(), "odd")
    rows = [tuple(r.values()) for r in pq.ParquetFile(os.path.join(data_dir, "landing_lines.parquet"))
            .read(columns=["file", "line_no", "line"]).to_pylist()]
    _materialize(str(tmp_path), rows)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        if split_bytes:
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
        scanned = scan_landing_folder(spark, str(tmp_path / "landing"))
        got = normalized(tuple(r) for r in scanned.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == normalized(rows)


def test_refresh_from_folder_equals_refresh_from_table(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.01")
    rows = [tuple(r.values()) for r in pq.ParquetFile(os.path.join(data_dir, "landing_lines.parquet"))
            .read(columns=["file", "line_no", "line"]).to_pylist()]
    _materialize(str(tmp_path), rows)
    root = fresh_location(spark, "from_folder")
    from_folder = refresh.run_refresh(spark, data_dir, str(tmp_path / "landing"), root, refresh.REFRESH_RUN.load_dt)
    from_table = refresh.refresh_warehouse(spark, data_dir)
    assert sorted(tuple(r) for r in from_folder.collect()) == sorted(tuple(r) for r in from_table.collect())
