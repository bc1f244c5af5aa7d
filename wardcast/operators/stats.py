"""Grouped statistics that must stay exact and distributed: medians and size-checked broadcasts.

Exact medians
-------------
Spark's `median` buffers every distinct value of a group inside one task, which fails when
one ward holds a third of a large table. `grouped_median` never gathers a group: one pass counts
the rows in narrow buckets of values, which tells the bucket that holds the median and how many
rows lie below it, and one more pass counts each distinct value in that bucket. The median is
then read off by rank, so it is exact. All value columns share both passes. For an even count
it is the mean of the two middle values.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.session import written

DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 << 20
BUCKETS_PER_DOUBLING = 512


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size bound for a plan (file sizes propagated through filters and
    aggregates, which never add rows); None when it cannot be read."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(size if isinstance(size, int) else size.toString())
    except (Py4JError, ValueError):
        return None


def broadcast_checked(
    dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast only for a side whose size is bounded and small; else a shuffle join.

    A side read from small tables is bounded by the optimizer's size estimate, with no
    job. A side derived from a large table (an aggregate of the fact table, say) is
    persisted and counted: the join then reads the cached rows, so the count costs one
    short job and no recomputation.
    """
    size = estimated_bytes(dim)
    if size is not None and size <= max_bytes:
        return F.broadcast(dim)
    dim = dim.persist()
    if dim.count() <= max_rows:
        return F.broadcast(dim)
    return dim


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a gap-free 1-based position of every row in the total order `order`.

    A window without partitions would pull every row into one task. Instead the rows are
    range-partitioned and sorted by `order`, each partition's row count gives its offset
    (a table with one row per partition), and a row's position is its partition's offset
    plus its place inside the partition. The sorted rows are cached so that the counts
    and the positions see the same partitioning.
    """
    spark = df.sparkSession
    parts = max(1, spark.sparkContext.defaultParallelism)
    ranked = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .persist()
    )
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        ranked.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
        .drop("_pid", "_mono", "_offset")
    )


def _bucket(value: Column) -> Column:
    """A whole number that never falls when the value rises; values in one bucket differ by less than 1 in 700."""
    # 1100 keeps the smallest doubles above 0, and the bound gives infinity and NaN the last bucket.
    size = F.floor((F.least(F.log2(F.abs(value)), F.lit(1025.0)) + 1100) * BUCKETS_PER_DOUBLING)
    return F.when(value == 0, 0).when(value > 0, size).otherwise(-size)


def grouped_median(
    df: DataFrame, keys: Sequence[str], values: dict[str, Column | str], count_alias: str | None = None, stored: bool = False
) -> DataFrame:
    """Exact median of each value expression per group of `keys`, NULLs skipped.

    `values` maps output names to columns. `count_alias` adds the group's row count. NULL keys
    form groups like any other value; a group without values has a NULL median. With `stored`, `df`
    is little more than a written table, which both passes read as it is.
    """
    exprs = [(F.col(c) if isinstance(c, str) else c).cast("double").alias(name) for name, c in values.items()]
    # Structs compare their NULL fields as equal, so that NULL keys join.
    base = df.select(F.struct(*keys).alias("_group"), *exprs)
    if not stored:
        # Medians of medians would otherwise repeat the whole plan.
        base = written(base, "median-values")
    pairs = F.array(*(F.struct(F.lit(name).alias("_name"), F.col(name).alias("_v")) for name in values))
    long = base.select("_group", F.inline(pairs)).withColumn("_bucket", _bucket(F.col("_v")))
    by = ["_group", "_name"]
    counts = long.groupBy(*by, F.when(F.col("_v").isNotNull(), F.col("_bucket")).alias("_bucket")).agg(F.count("*").alias("_rows"), F.count("_v").alias("_c"))
    group = Window.partitionBy(*by)
    upto = F.sum("_c").over(group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counts = counts.select("*", upto.alias("_upto"), F.sum("_c").over(group).alias("_n"))
    low, high = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    before = F.col("_upto") - F.col("_c")

    def at_rank(rank: Column, value: Column | str) -> Column:
        return F.max(F.when((before < rank) & (rank <= F.col("_upto")), value))

    bounds = counts.groupBy(*by, "_n").agg(
        F.sum("_rows").alias("_rows"), at_rank(low, F.col("_bucket")).alias("_lo"), at_rank(high, F.col("_bucket")).alias("_hi"), at_rank(low, before).alias("_below")
    )
    bounds = written(bounds, "median-bounds")
    inside = long.join(broadcast_checked(bounds.drop("_rows")), by).where(F.col("_v").isNotNull() & F.col("_bucket").between(F.col("_lo"), F.col("_hi")))
    counted = inside.groupBy(*by, "_n", "_below", "_v").agg(F.count("*").alias("_c"))
    running = group.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = counted.withColumn("_upto", F.col("_below") + F.sum("_c").over(running))
    medians = counted.groupBy(*by).agg(((at_rank(low, F.col("_v")) + at_rank(high, F.col("_v"))) / 2).alias("_median"))
    medians = medians.groupBy("_group").agg(*(F.max(F.when(F.col("_name") == name, F.col("_median"))).alias(name) for name in values))
    groups = bounds.where(F.col("_name") == next(iter(values))).select("_group", F.col("_rows").alias(count_alias or "_rows"))
    out = groups.join(medians, "_group", "left")
    return out.select("_group.*", *values, *([count_alias] if count_alias else []))
