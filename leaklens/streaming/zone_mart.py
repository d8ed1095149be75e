"""The daily per-pickup-zone trip mart maintained from trips read as a stream.

Trips are conformed and cleaned by the same rules as staging, then aggregated per (pickup day,
pickup zone) into additive sums kept in Spark's state store; the state is bounded by days x zones,
not by trips.  Update mode emits the changed groups of each micro-batch, so a trip uploaded days
after its pickup adds to its own day's row.  The checkpoint makes a restart resume without losing or
double-counting a trip, and the versioned sink makes a replayed batch idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaklens.operators import marts, trips
from leaklens.sources import loaders, schemas
from leaklens.streaming import versioned


def trip_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                files_per_trigger: int | None = None) -> DataFrame:
    """Raw trips from the Parquet files of ``folder`` (matching ``pattern``), in file order."""
    path = f"{folder.rstrip('/')}/{pattern}"  # of files, or of folders that hold a table's part files
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return loaders.conform(reader.parquet(loaders.stream_pattern(path)), schemas.schema("taxi_trips"))


def start(spark: SparkSession, raw: DataFrame, table: str, checkpoint: str, first_day: str, last_day: str,
          end_exclusive: str):
    """Start the mart stream; ``availableNow`` processes what is there and stops."""
    staged = trips.clean_trips(raw, first_day, end_exclusive)
    sums = marts.zone_day_sums(staged, first_day, last_day)
    return (sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(versioned.batch_writer(table)).trigger(availableNow=True).start())


def run(spark: SparkSession, raw: DataFrame, table: str, checkpoint: str, first_day: str, last_day: str,
        end_exclusive: str) -> None:
    query = start(spark, raw, table, checkpoint, first_day, last_day, end_exclusive)
    query.awaitTermination()


def read_mart(spark: SparkSession, table: str) -> DataFrame:
    """The mart as it stands: the newest sums of every (day, zone), projected to the mart columns."""
    return marts.zone_day_mart(versioned.current(spark, table, marts.ZONE_KEYS))
