"""Readers that conform files to a declared schema, and table writers.

``load_parquet_conformed`` lands a glob of files whose column names or types drift between
releases: names are matched case-insensitively, missing columns become NULL, extra columns are
dropped, and column order and types follow the declaration.  Spark reads and merges the file schemas in
parallel on the executors.  Only where types conflict are the files halved until each half agrees, so
a few changes of type among many files take few steps; files with equal schemas share one scan.
"""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leaklens.sources import schemas

#: What Spark reports when file schemas can't be merged.
CONFLICT = "CANNOT_MERGE_SCHEMAS"


def conform(df: DataFrame, target: StructType) -> DataFrame:
    """Select the target columns by case-insensitive name, casting; absent ones become NULL."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in target.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _agreeing(spark: SparkSession, files: list[str]) -> list[tuple[StructType, list[str]]]:
    """The files in groups whose schemas can be merged, each with its merged schema."""
    try:
        return [(spark.read.option("mergeSchema", True).parquet(*files).schema, files)]
    except (PySparkException, Py4JJavaError) as error:
        if len(files) == 1 or CONFLICT not in str(error):
            raise
    half = len(files) // 2
    return _agreeing(spark, files[:half]) + _agreeing(spark, files[half:])


def load_parquet_conformed(spark: SparkSession, paths: list[str] | str, target: StructType) -> DataFrame:
    """Read one or more Parquet paths and conform each to ``target`` before combining."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        return spark.createDataFrame([], target)
    try:
        return conform(spark.read.option("mergeSchema", True).parquet(*paths), target)
    except (PySparkException, Py4JJavaError) as error:
        if CONFLICT not in str(error):
            raise
    groups: dict[str, tuple[StructType, list[str]]] = {}
    files = sorted(spark.read.schema(target).parquet(*paths).inputFiles())
    for schema, some in _agreeing(spark, files):
        groups.setdefault(schema.simpleString(), (schema, []))[1].extend(some)
    parts = [conform(spark.read.schema(schema).parquet(*some), target) for schema, some in groups.values()]
    return reduce(DataFrame.unionByName, parts)


def load_csv(spark: SparkSession, path: str, target: StructType | None = None,
             null_tokens: tuple[str, ...] = ("NA",), multiline: bool = False) -> DataFrame:
    """Read a headed CSV, lower-casing names; with ``target`` the columns are conformed to it."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
    if null_tokens:
        reader = reader.option("nullValue", null_tokens[0])
    df = reader.csv(path)
    for token in null_tokens[1:]:
        df = df.replace(token, None)
    df = df.toDF(*[c.lower() for c in df.columns])
    return conform(df, target) if target is not None else df


def read_table(spark: SparkSession, root: str, name: str, conformed: bool = True) -> DataFrame:
    """Read a named landing table stored as ``<root>/<name>.parquet``, conformed to its declaration."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if conformed and name in schemas.RAW_DDL:
        df = conform(df, schemas.schema(name))
    return df


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                partition_by: list[str] | None = None, stamp: str | None = None, **options) -> None:
    """Append to or truncate-and-reload a table; optionally stamp the load time in a column."""
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    if stamp:
        df = df.withColumn(stamp, F.localtimestamp())
    writer = df.write.mode(mode).format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def stream_pattern(path: str) -> str:
    """A pattern that matches just ``path``: streams take a single file only where a pattern finds it."""
    return path.replace(".parquet", "[.]parquet")
