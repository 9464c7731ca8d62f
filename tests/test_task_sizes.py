"""Larger tables make more tasks, and a session's own task sizes stay."""

from pyspark.sql import functions as F

from deliverlens.sources.tables import TASK_BYTES, load_tables


def test_tasks_read_bounded_shares(spark, sf0001):
    session = spark.newSession()
    load_tables(session, sf0001)
    assert {name: session.conf.get(name) for name in TASK_BYTES} == TASK_BYTES


def test_own_sizes_stay(spark, sf0001):
    session = spark.newSession()
    own = {name: "32m" for name in TASK_BYTES}
    for name, size in own.items():
        session.conf.set(name, size)
    load_tables(session, sf0001)
    assert {name: session.conf.get(name) for name in own} == own


def test_few_shuffle_partitions_do_not_make_large_tasks(spark, sf0001):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    load_tables(session, sf0001)
    # 16 MB of ids that don't compress, which two partitions would deal to two tasks.
    rows = session.range(0, 1_000_000, 1, 4).select(F.xxhash64("id").alias("key"), F.xxhash64("id", "id").alias("value"))
    tasks = rows.groupBy("key").agg(F.sum("value").alias("value")).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 2 and max(r["count"] for r in tasks) < 400_000
