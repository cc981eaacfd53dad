"""Streaming jobs: results equal the batch answer, across restarts and late files."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="module")
def split_root(odd_dir):
    """A tables folder whose reports arrive as two files, the second added later."""
    root = tempfile.mkdtemp(prefix="supplycast-stream-")
    for fname in os.listdir(odd_dir):
        if fname.endswith(".parquet") and fname != "stock_reports.parquet":
            os.symlink(os.path.join(odd_dir, fname), os.path.join(root, fname))
    table = pq.read_table(os.path.join(odd_dir, "stock_reports.parquet"))
    table = table.sort_by([("stored_at", "ascending")])
    half = table.num_rows // 2
    os.makedirs(os.path.join(root, "stock_reports.parquet"))
    pq.write_table(table.slice(0, half), os.path.join(root, "stock_reports.parquet", "part-0.parquet"))
    return root, table.slice(half)


def test_epoch_table_reads_from_the_newest_snapshot(spark):
    from pyspark.sql import functions as F

    from supplycast.streaming.upsert import EpochTable

    table = EpochTable(spark, tempfile.mkdtemp(prefix="supplycast-epochs-"), ["k"], cluster_by="k")
    rows = lambda data: spark.createDataFrame(data, "k int, v double, gone boolean")
    table.merge(rows([(1, 1.0, False), (2, 2.0, False), (3, 3.0, False)]).drop("gone"), 0)
    assert table.compact().count() == 3 and table.latest_snapshot() == 0
    later = rows([(2, 20.0, False), (3, 0.0, True), (4, 4.0, False)])
    table.merge(later.drop("gone"), 1, deleted=F.col("k") == 3)
    current = {r.k: r.v for r in table.read().collect()}
    assert current == {1: 1.0, 2: 20.0, 4: 4.0}
    assert {r.k for r in table.read(F.col("k") >= 2).collect()} == {2, 4}
    assert {r.k: r.v for r in table.compact().collect()} == current and table.latest_snapshot() == 1
