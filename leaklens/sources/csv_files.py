"""Landing of whole CSV files, held as rows of a table, into raw tables with declared schemas.

Marketplace exports arrive as complete files whose quoted texts may span lines, so a file can't be split
at line breaks.  Each file is therefore parsed by one task, and many files in parallel; all of them are
read once, whatever number of tables they belong to.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaklens import session
from leaklens.sources import loaders, schemas

#: Fields that stand for a missing value, quoted or not.
MISSING = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}

#: Raw tables that arrive as CSV.
TABLES = [*schemas.SHOP_TABLES, "shop_geolocation", "taxi_zones"]

#: Records in a batch that a task hands back to Spark.
BATCH_RECORDS = 10_000

RECORD_DDL = "tbl string, fields array<string>"


def records(columns: list[str], content: str) -> Iterator[list[str | None]]:
    """The records of one headed file, with their fields in the order of ``columns``.

    Header names match in any case and order; columns that the file lacks are None.
    """
    csv.field_size_limit(sys.maxsize)
    rows = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
    header = [column.strip().lower() for column in next(rows, [])]
    places = [header.index(column) if column in header else -1 for column in columns]
    for row in rows:
        if row:
            fields = (row[i] if 0 <= i < len(row) else "" for i in places)
            yield [None if field in MISSING else field for field in fields]


def parse(batches: Iterator[pa.RecordBatch], columns: dict[str, list[str]]) -> Iterator[pa.RecordBatch]:
    """Records of the files in each batch of (tbl, content), given the columns of each table."""
    kinds = [pa.string(), pa.list_(pa.string())]

    def batch(name: str, found: list[list[str | None]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([name] * len(found), kinds[0]), pa.array(found, kinds[1])], ["tbl", "fields"])

    for files in batches:
        for name, content in zip(files["tbl"], files["content"], strict=True):
            found = []
            for record in records(columns[name.as_py()], content.as_py()):
                found.append(record)
                if len(found) == BATCH_RECORDS:
                    yield batch(name.as_py(), found)
                    found = []
            yield batch(name.as_py(), found)


def land(spark: SparkSession, files: DataFrame, target: str, mode: str = "overwrite") -> DataFrame:
    """Load files (file_name, content) into the tables below ``target``; returns rows and NULLs per table.

    ``mode`` is ``overwrite`` to reload a table or ``append`` to add to it.  Tables without a file are left
    alone and not reported, and files of unknown name are skipped.  A value that its declared type can't
    hold becomes NULL, and so counts among the NULLs.
    """
    known = files.select(F.regexp_replace("file_name", r"\.csv$", "").alias("tbl"), "content").where(
        F.col("tbl").isin(TABLES) & F.col("file_name").endswith(".csv"))
    names = sorted(row.tbl for row in known.select("tbl").distinct().collect())
    columns = {name: schemas.schema(name).names for name in names}
    parsed = session.work_path(spark, "csv_records")
    known.mapInArrow(partial(parse, columns=columns), RECORD_DDL).write.partitionBy("tbl").parquet(parsed)
    text = spark.read.schema(RECORD_DDL).parquet(parsed)
    counts = []
    for name in names:
        fields = schemas.schema(name).fields
        typed = text.where(F.col("tbl") == name).select(
            *[F.col("fields")[i].try_cast(field.dataType).alias(field.name) for i, field in enumerate(fields)])
        path = f"{target}/{name}.parquet"
        loaders.write_table(typed, path, mode=mode)
        nulls = sum(F.count_if(F.col(field.name).isNull()) for field in fields)
        counts.append(spark.read.schema(schemas.schema(name)).parquet(path).agg(
            F.lit(name).alias("tbl"), F.count(F.lit(1)).alias("rows_n"), nulls.alias("null_cells")))
    if not counts:
        return spark.createDataFrame([], "tbl string, rows_n bigint, null_cells bigint")
    return reduce(DataFrame.unionByName, counts)
