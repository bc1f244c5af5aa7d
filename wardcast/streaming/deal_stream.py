"""Transaction files cleaned as they arrive, with restartable exactly-once results.

`stream_silver` runs the silver cleaning on a file stream and writes it with Spark's file
sink, whose commit log together with the checkpoint makes every cleaned row land exactly
once however often the query is stopped and restarted.

`stream_quarterly_medians` keeps exact ward and city quarterly medians current. An exact
median needs every value of its group, and late rows change quarters that were already
reported, so the state is not kept in memory: each micro-batch appends its priced rows to
a row store partitioned by quarter (written per batch id, so a replayed batch overwrites
itself), then recomputes only the quarters the batch touched from the store and writes a
new snapshot of the median table for that batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wardcast import presets
from wardcast.operators.cleaning import clean_transactions, with_unit_price
from wardcast.operators.stats import broadcast_checked, grouped_median
from wardcast.session import table_path

QUARTER_KEYS = ["municipality", "transaction_year", "transaction_quarter"]
ROW_STORE_SCHEMA = (
    "municipality string, price_per_sqm double, batch long, transaction_year long, transaction_quarter long"
)
SNAPSHOT_SCHEMA = (
    "municipality string, transaction_year long, transaction_quarter long, median_price_per_sqm double, n_rows long"
)


def raw_deal_schema(extra: tuple[str, ...] = ("source_file",)) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in presets.RAW_DEAL_COLUMNS + tuple(extra)])


def read_deal_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Raw deal files of `folder` as a stream, oldest file first, `files_per_batch` files per micro-batch."""
    return (
        spark.readStream.schema(raw_deal_schema())
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(folder)
    )


def stream_silver(
    spark: SparkSession,
    source: str,
    silver_path: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Start cleaning arriving files into the silver table; stops when none is left."""
    cleaned = clean_transactions(read_deal_stream(spark, source, files_per_batch))
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start(silver_path)


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """The committed rows of a streamed silver table."""
    return spark.read.parquet(silver_path).select(*presets.SILVER_COLUMNS)


def _median_snapshot_path(store: str, batch_id: int) -> str:
    return table_path(store, f"medians/batch={batch_id}")


def _update_medians(store: str, city_label: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        priced = with_unit_price(clean_transactions(batch)).where(
            F.col("transaction_year").isNotNull() & F.col("price_per_sqm").isNotNull()
        ).select(*QUARTER_KEYS, "price_per_sqm")
        rows_path = table_path(store, f"rows/batch={batch_id}")
        priced.write.mode("overwrite").partitionBy("transaction_year", "transaction_quarter").parquet(rows_path)
        touched = priced.select(*QUARTER_KEYS).distinct().persist()
        quarters = broadcast_checked(touched.select("transaction_year", "transaction_quarter").distinct())
        history = (
            spark.read.schema(ROW_STORE_SCHEMA).parquet(table_path(store, "rows"))
            .where(F.col("batch") <= batch_id)
            .drop("batch")
        )
        affected_rows = history.join(quarters, ["transaction_year", "transaction_quarter"])
        ward_rows = affected_rows.join(broadcast_checked(touched), QUARTER_KEYS)
        city_rows = affected_rows.withColumn("municipality", F.lit(city_label))
        fresh = grouped_median(
            ward_rows.unionByName(city_rows), QUARTER_KEYS, {"median_price_per_sqm": "price_per_sqm"}, count_alias="n_rows"
        )
        keys = touched.unionByName(
            touched.select(F.lit(city_label).alias("municipality"), "transaction_year", "transaction_quarter")
        ).distinct()
        if batch_id > 0:
            previous = spark.read.schema(SNAPSHOT_SCHEMA).parquet(_median_snapshot_path(store, batch_id - 1))
            kept = previous.join(broadcast_checked(keys), QUARTER_KEYS, "left_anti")
            fresh = kept.unionByName(fresh.select(*previous.columns))
        fresh.select(*QUARTER_KEYS, "median_price_per_sqm", F.col("n_rows").cast("long")).write.mode("overwrite").parquet(
            _median_snapshot_path(store, batch_id)
        )
        touched.unpersist()

    return run


def stream_quarterly_medians(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    files_per_batch: int = 1,
    city_label: str = presets.CITY_LABEL,
) -> StreamingQuery:
    """Start keeping exact quarterly medians current as files arrive."""
    stream = read_deal_stream(spark, source, files_per_batch)
    writer = stream.writeStream.foreachBatch(_update_medians(store, city_label)).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def latest_medians(spark: SparkSession, store: str) -> DataFrame:
    """The median table of the last batch."""
    snapshots = spark.read.schema(SNAPSHOT_SCHEMA + ", batch long").parquet(table_path(store, "medians"))
    last = snapshots.select("batch").distinct().agg(F.max("batch")).first()[0]
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(_median_snapshot_path(store, last))
