"""The daily marketplace summary maintained while orders, items and reviews arrive as streams.

An item or review can arrive before its order or long after it, and a late review changes its
order's purchase day.  Joining three unbounded streams would keep every row in state forever, so
the job instead lands each micro-batch and re-derives only the purchase days it touches:

1. The three file streams are combined into one query (an envelope row holding one of the three
   records), so all arrivals are ordered by one sequence of micro-batches.
2. ``foreachBatch`` lands the batch's rows per table under ``landing/<table>/_batch=<id>``
   (overwrite, so a replayed batch replaces itself).
3. The touched days are the purchase days of the batch's orders and of the landed orders named by
   the batch's items and reviews; the summary of exactly those days is recomputed from everything
   landed with the same staging and mart code as the batch job, and written as version ``<id>``.

The current mart is the newest version of every day; the stream checkpoint makes a restart resume
from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaklens.operators import marts, shop
from leaklens.sources import loaders, schemas
from leaklens.streaming import versioned

TABLES = {"orders": "shop_orders", "items": "shop_order_items", "reviews": "shop_reviews"}


def _stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None) -> DataFrame:
    schema = schemas.schema(table)
    path = f"{folder.rstrip('/')}/{table}.parquet"  # a file, or a folder that holds the table's part files
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return loaders.conform(reader.parquet(loaders.stream_pattern(path)), schema)


def envelope(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of (kind, orders, items, reviews) rows, exactly one record set per row."""
    types = {k: F.struct(*df.columns) for k, df in streams.items()}
    parts = []
    for kind, df in streams.items():
        cols = [F.lit(kind).alias("kind")]
        for other, other_df in streams.items():
            if other == kind:
                cols.append(F.struct(*df.columns).alias(other))
            else:
                struct_type = other_df.select(types[other].alias("s")).schema["s"].dataType
                cols.append(F.lit(None).cast(struct_type).alias(other))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _landed(spark: SparkSession, landing: str, kind: str) -> DataFrame:
    schema = schemas.schema(TABLES[kind])
    try:
        return spark.read.schema(schema).parquet(f"{landing}/{kind}")
    except Exception as exc:  # nothing landed yet for this table
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def batch_handler(landing: str, table: str, first_day: str, last_day: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        for kind in TABLES:
            rows = batch.where(F.col("kind") == kind).select(f"{kind}.*")
            rows.write.mode("overwrite").parquet(f"{landing}/{kind}/{versioned.BATCH_COL}={batch_id}")
        raw = {kind: _landed(spark, landing, kind).drop(versioned.BATCH_COL) for kind in TABLES}
        orders = shop.clean_orders(raw["orders"])
        named = batch.select(F.coalesce(*[F.col(f"{kind}.order_id") for kind in TABLES]).alias("order_id"))
        days = orders.join(named, "order_id", "left_semi").select("purchase_date").distinct()
        touched = orders.join(days, "purchase_date", "left_semi")
        rows = marts.mart_daily_summary(touched, shop.clean_order_items(raw["items"], orders),
                                        shop.latest_reviews(raw["reviews"], orders), first_day, last_day)
        rows.write.mode("overwrite").parquet(f"{table}/{versioned.BATCH_COL}={batch_id}")
        batch.unpersist()
    return handle


def sources(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    return envelope({kind: _stream(spark, folder, table, files_per_trigger) for kind, table in TABLES.items()})


def run(spark: SparkSession, stream: DataFrame, base: str, first_day: str, last_day: str) -> None:
    query = (stream.writeStream.option("checkpointLocation", f"{base}/checkpoint")
             .foreachBatch(batch_handler(f"{base}/landing", f"{base}/mart", first_day, last_day))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_mart(spark: SparkSession, base: str) -> DataFrame:
    return versioned.current(spark, f"{base}/mart", ["partition_date"])
