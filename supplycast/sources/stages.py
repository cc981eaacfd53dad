"""Named, versioned stages on shared storage, reused on restart.

A stage is a Parquet folder under the session's shared folder. Spark writes
``_SUCCESS`` only after every task has committed, so a folder without it is an
interrupted write and is rebuilt. Reading a finished stage back also cuts the lineage,
so a lost executor later on recomputes from the stage and not from the raw reports.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from supplycast.session import shared_dir

STAGE_VERSION = 3


def _code_fingerprint() -> str:
    """Digest of the library's source, so a changed job never reuses an old stage."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.md5()
    for folder, _, files in sorted(os.walk(root)):
        for fname in sorted(files):
            if fname.endswith((".py", ".sql")):
                with open(os.path.join(folder, fname), "rb") as fh:
                    digest.update(fh.read())
    return digest.hexdigest()


CODE_FINGERPRINT = _code_fingerprint()


def stage_path(spark: SparkSession, name: str, source: str = "") -> str:
    """Folder of stage ``name`` for the inputs identified by ``source``."""
    tag = hashlib.md5(f"{source}|{STAGE_VERSION}|{CODE_FINGERPRINT}".encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/supplycast-stages/{name}-{tag}"


def stage_exists(spark: SparkSession, path: str) -> bool:
    """True when a finished (committed) table exists at ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a stage, split or result as Parquet (default) or CSV with a header."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)


def materialize(spark: SparkSession, name: str, build: Callable[[], DataFrame],
                source: str = "", redo: bool = False,
                partition_by: list[str] | None = None) -> DataFrame:
    """Return stage ``name``: read it if a finished copy exists, else build and save it.

    ``redo=True`` forces a rebuild. ``source`` identifies the inputs (for example the
    folder the tables came from) so that different inputs never share a stage.
    """
    path = stage_path(spark, name, source)
    if redo or not stage_exists(spark, path):
        write_table(build(), path, partition_by=partition_by)
    return spark.read.parquet(path)


def local_stage_root(path: str) -> str:
    """Strip a ``file:`` scheme so a local stage folder can be listed by Python."""
    return path[5:] if path.startswith("file:") else os.path.abspath(path)
