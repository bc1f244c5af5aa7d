"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from wardcast.session import run_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The same mapping for UTF-8 bytes; other letters keep their case.
LOWER_BYTES = bytes.maketrans(UPPER.encode(), LOWER.encode())


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the session's shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_up_to(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a side for broadcasting if it is counted to hold at most `max_rows` rows.

    A larger side is returned as it is, and the join shuffles.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def hashed_sample(rows: DataFrame, group: str, most: int, *key: str) -> DataFrame:
    """At most `most` rows of each value of the column `group`, which must have few: those whose hashed `key` is smallest.

    A filter on the hash comes first and leaves about three times as many rows, so little is
    sorted however large the table is. Rows that repeat a key can leave fewer than `most`.
    """
    sizes = {r[group]: r["n"] for r in rows.groupBy(group).agg(F.count("*").alias("n")).collect() if r[group] is not None}
    if not sizes:
        return rows.limit(0)
    shares = {value: (3 * most + 100) / n for value, n in sizes.items()}
    at, place = F.pmod(F.xxhash64(*key), F.lit(1 << 40)) / (1 << 40), Window.partitionBy(group).orderBy("_at", *key)
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col(group)]
    few = rows.where(at < max(shares.values())).where(at < share).withColumn("_at", at)
    return few.withColumn("_place", F.row_number().over(place)).where(F.col("_place") <= most).select(*rows.columns)


def text_key(text: str = "text") -> Column:
    """Tells apart rows that repeat an id with another text (null and empty are alike)."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def same(left: DataFrame, right: DataFrame, *names: str) -> Column:
    """Null-safe equality of the named columns of two sides."""
    condition = F.lit(True)
    for name in names:
        condition = condition & left[name].eqNullSafe(right[name])
    return condition


#: Arrow types of the columns that Python code adds.
ARROW = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string(), "binary": pa.binary()}


def add_columns(df: DataFrame, used: list[str], new: dict[str, str], make: Callable[[], Callable], rows: int = 256) -> DataFrame:
    """Add columns that Python computes from the `used` ones; those are dropped.

    Each task calls `make` once for a function, which gets lists with the used columns' values of
    up to `rows` rows and returns a list for each new column. The other columns pass through as
    they are. `new` gives names and types.
    """
    kept = [c for c in df.columns if c not in used]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                made = compute(*(part.column(c).to_pylist() for c in used))
                made = [pa.array(values, ARROW[kind]) for values, kind in zip(made, new.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *made], names=[*kept, *new])

    types = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept] + [f"`{c}` {kind}" for c, kind in new.items()]
    return df.select(*(F.col(f"`{c}`") for c in [*kept, *used])).mapInArrow(of, ", ".join(types))
