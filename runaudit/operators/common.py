"""Small plan shapes shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runaudit.sources.store import write_part


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows by key to as many tasks as ``spark.sql.shuffle.partitions`` says.

    Adaptive execution merges the partitions of its own shuffles by their
    compressed size, and the rows of a merged one can take many times that in
    memory once they are sorted or hashed. A number that is asked for stays.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def global_position(df: DataFrame, order: list[Column], partitions: int | None = None,
                    name: str = "position") -> DataFrame:
    """Number rows 1..n in a total order without moving them into one task.

    Rows are range-partitioned on the order, numbered inside each range, and
    shifted by the row count of all earlier ranges (one small row per range).
    The order must be total (end it with a key) for the numbers to be stable.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    # range ids come from the partitioning at run time; counts and numbers
    # must see the same assignment, so it is written once
    local = write_part(local, "positions")
    ranged = local
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_range", "_local", "_offset"))


def key_ranges(df: DataFrame, key: str, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Spread each key's rows over ranges of ``(key, order)`` and tag each row
    with its range as ``_range``.

    A key holding a large share of all rows then fills many tasks instead of
    one. Running aggregates are computed per ``(_range, key)``, and the ranges
    before it (one small row per key and range) carry in the rest. Write the
    result once (``write_part``) before using ``_range`` twice.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(n, F.col(key), *order).withColumn("_range", F.spark_partition_id())


def running_sum(df: DataFrame, keys: list[str], order: list[str], column: str, partitions: int | None = None) -> DataFrame:
    """Replace ``column`` by its sum up to and with each row, in each key's order.

    Rows are spread over ranges of key and order, so a key with most of all
    rows fills many tasks; each range adds the sums of the key's earlier ranges.
    The result is computed once.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = write_part(df.repartitionByRange(n, *keys, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(*keys, "_range").agg(F.sum(column).alias("_sum")) \
        .select(*keys, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return write_part(ranged.withColumn(column, F.sum(column).over(within)).join(before, [*keys, "_range"])
                      .withColumn(column, F.col(column) + F.col("_before")).drop("_range", "_before"), "running-sums")
