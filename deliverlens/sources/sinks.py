"""Writers for report tables and the shared scratch folder.

Reports are written as Parquet tables.  ``write_table`` replaces any
earlier output of the same report; ``replace_partitions`` rewrites only
the partitions present in the new rows (a merge by partition key), which
is how incremental jobs update a table without touching other dates.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` to ``path`` as Parquet, replacing an earlier run's output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Overwrite only the partitions of ``path`` that occur in ``df``.

    Uses Spark's dynamic partition overwrite, so partitions absent from
    ``df`` keep their rows and a rerun with the same rows gives the same
    table.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved to the checkpoint folder, with its lineage cut.

    Iterative jobs (model fitting, then scoring and evaluation) read the
    same features several times; a reliable checkpoint keeps them from
    re-running the joins and shuffles behind them and survives the loss
    of the executors that computed them.  Rows are always dealt evenly to
    ``spark.sql.shuffle.partitions`` partitions, so the fitting passes run
    on every core and see the same layout at every size.
    """
    spark = df.sparkSession
    checkpoint_base(spark)
    return df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).checkpoint(eager=True)


def checkpoint_base(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, the shared durable place for intermediate data.

    The folder named by ``spark.checkpoint.dir`` holds written
    intermediate tables, streaming checkpoints and outputs.  When a local
    session has none, a private folder is made and registered as the
    checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="deliverlens-"))
        base = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the cluster's checkpoint folder."""
    return os.path.join(checkpoint_base(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def work_dir(spark: SparkSession, name: str, inputs: list[str], growing: bool = False) -> str:
    """The folder of job ``name`` over the Parquet tables at ``inputs``, the same on every call.

    A job that keeps its progress there continues where an earlier call
    stopped.  Once an input file is changed, added or removed, the job gets
    a new folder and starts afresh.  With ``growing``, files may be added
    to a table that is a folder; only a table of one file counts as changed.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_base(spark)
    files = []
    for path in inputs:
        found = spark.read.format("binaryFile").load(path).select("path", "modificationTime", "length")
        files.append(found.filter(F.col("path").endswith("/" + os.path.basename(path))) if growing else found)
    version = reduce(DataFrame.unionByName, files).agg(
        F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))
    ).first()[0]
    key = hashlib.sha256(repr((inputs, version)).encode()).hexdigest()[:16]
    return os.path.join(base, f"{name}-{key}")
