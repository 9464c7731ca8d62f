"""Readers for the delivery tables.

Each table is one Parquet file ``<name>.parquet`` or a folder of Parquet
files named ``<name>`` or ``<name>.parquet`` inside a base folder.  All
reads use the declared schemas, so Catalyst can push filters and column
pruning down to the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from deliverlens.sources.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    plain = os.path.join(base, name)
    if "://" not in base and not os.path.exists(plain + ".parquet") and os.path.isdir(plain):
        return plain
    return plain + ".parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


@dataclass(frozen=True)
class Tables:
    """The input tables of one run, as lazy DataFrames."""

    delivery_orders: DataFrame
    user_actions: DataFrame
    courier_actions: DataFrame
    products: DataFrame
    vat_reduced: DataFrame
    cost_rates: DataFrame
    campaign_users: DataFrame
    campaign_budgets: DataFrame
    order_details: DataFrame | None = None


#: Bytes of a file, and of shuffled rows, that one task reads.  Event rows pack to a few
#: bytes each and baskets unfold to several rows, so Spark's own sizes (128 and 64 MB)
#: fill gigabytes of memory per task.
TASK_BYTES = {"spark.sql.files.maxPartitionBytes": "16m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}

#: Partitions that a shuffle starts with, at least.  Spark merges small ones up to the size above
#: but never splits large ones, so this number bounds a task up to 8 GB of shuffled rows.
SHUFFLE_PARTITIONS = 2000


def bound_tasks(spark: SparkSession) -> None:
    """Let larger tables make more tasks, not larger ones, unless the session sets these sizes itself."""
    first = max(SHUFFLE_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    for name, size in {**TASK_BYTES, "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(first)}.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, size)


def load_tables(spark: SparkSession, base: str) -> Tables:
    """Read all input tables under ``base``; nothing is scanned until an action.

    The session keeps the task sizes of ``bound_tasks``.
    """
    bound_tasks(spark)
    return Tables(**{name: read_table(spark, base, name) for name in SCHEMAS})
