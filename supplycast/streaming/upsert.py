"""A keyed table maintained from streaming micro-batches.

Each micro-batch of an update-mode aggregation carries the full current aggregate of
every key it touched. ``EpochTable.merge`` writes that batch under its epoch number
(overwriting the same epoch if Spark replays it after a failure, so a restart neither
loses nor repeats rows); reading the table takes, per key, the version from the latest
epoch and drops keys whose latest version is a deletion. ``compact`` folds everything
into one snapshot, and later reads start from the newest snapshot, so a long-running
stream that compacts now and then reads a bounded number of epochs. A table may be clustered by one key column (sorted within each file),
so a micro-batch that needs only some of its rows skips the row groups of the others. The streaming state (the per-key aggregates) lives in Spark's
checkpointed state store, so late rows, however late, update their key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplycast.sources.stages import stage_exists

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


class EpochTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], cluster_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.cluster_by = cluster_by

    @property
    def epochs_path(self) -> str:
        return f"{self.path}/epochs"

    def merge(self, batch: DataFrame, epoch_id: int, deleted=None) -> None:
        """Upsert one micro-batch; ``deleted`` (a boolean column) marks keys to remove."""
        flag = deleted if deleted is not None else F.lit(False)
        rows = batch.withColumn("_deleted", flag)
        target = f"{self.epochs_path}/_epoch={int(epoch_id)}"
        if self.cluster_by:
            # rows sorted by the column within each file, so Parquet row-group statistics
            # let a filter on it skip the groups it does not need
            rows = rows.sortWithinPartitions(self.cluster_by)
        rows.write.mode("overwrite").parquet(target)

    def epoch(self, epoch_id: int) -> DataFrame:
        """The rows one merge wrote, read back (so the micro-batch is not recomputed)."""
        return self.spark.read.parquet(f"{self.epochs_path}/_epoch={int(epoch_id)}")

    def has_data(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.epochs_path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(p))

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def latest_snapshot(self) -> int | None:
        """Epoch of the newest complete snapshot, or None."""
        p, fs = self._fs(self.path)
        if not fs.exists(p):
            return None
        done = [int(st.getPath().getName()[len("snapshot_"):]) for st in fs.listStatus(p)
                if st.getPath().getName().startswith("snapshot_")
                and stage_exists(self.spark, st.getPath().toString())]
        return max(done) if done else None

    def read(self, where=None) -> DataFrame:
        """The current table: the latest version of each key, deletions dropped.

        Reads the newest snapshot plus the epochs written after it, so the work does not
        grow with the number of micro-batches once the table is compacted. ``where`` (a
        condition on the clustering column) is pushed to the Parquet scans, so row groups
        outside it are skipped.
        """
        df = self.spark.read.parquet(self.epochs_path)
        base_epoch = self.latest_snapshot()
        if base_epoch is not None:
            base = (self.spark.read.parquet(f"{self.path}/snapshot_{base_epoch}")
                        .withColumns({"_deleted": F.lit(False), "_epoch": F.lit(base_epoch)}))
            df = df.filter(F.col("_epoch") > base_epoch).unionByName(base)
        if where is not None:
            df = df.filter(where)
        w = Window.partitionBy(*self.keys).orderBy(F.col("_epoch").desc())
        latest = df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
        return latest.filter(~F.col("_deleted")).drop("_r", "_deleted", "_epoch")

    def compact(self) -> DataFrame:
        """Write (once per final epoch) and return a snapshot of the current table."""
        last = self.spark.read.parquet(self.epochs_path).agg(F.max("_epoch")).first()[0]
        snap = f"{self.path}/snapshot_{last}"
        if not stage_exists(self.spark, snap):
            current = self.read()
            if self.cluster_by:
                current = current.sortWithinPartitions(self.cluster_by)
            current.write.mode("overwrite").parquet(snap)
        return self.spark.read.parquet(snap)


def run_to_end(stream: DataFrame, on_batch, checkpoint: str, output_mode: str = "update") -> None:
    """Process every available input file, in micro-batches, then stop.

    The state of all keys lies in RocksDB, on the executors' disks and in the checkpoint, so it may
    outgrow their memory.
    """
    conf, before = stream.sparkSession.conf, stream.sparkSession.conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = (stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
                       .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        if before is None:
            conf.unset(STATE_STORE)
        else:
            conf.set(STATE_STORE, before)
