"""Readers: CSV landing with NA as NULL and quoted multi-line text, and schema conforming."""

import os
import tempfile

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from leaklens.sources import loaders


def test_load_csv_reads_na_and_multiline_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "reviews.csv")
    # Made-up review rows: one NA score, one comment spanning two lines with an embedded quote.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('Review_ID,Score,Comment\n')
        fh.write('r1,5,"great, fast"\n')
        fh.write('r2,NA,"line one\nline ""two"""\n')
        fh.write('r3,3,NA\n')
    target = StructType([StructField("review_id", StringType()), StructField("score", IntegerType()),
                         StructField("comment", StringType()), StructField("missing_col", StringType())])
    rows = {r.review_id: r for r in loaders.load_csv(spark, path, target, multiline=True).collect()}
    assert set(rows) == {"r1", "r2", "r3"}
    assert rows["r1"].score == 5 and rows["r1"].comment == "great, fast"
    assert rows["r2"].score is None and rows["r2"].comment == 'line one\nline "two"'
    assert rows["r3"].comment is None and rows["r3"].missing_col is None


def test_conform_matches_names_case_insensitively(spark):
    df = spark.createDataFrame([("7", "x")], "ID string, Extra string")
    target = StructType([StructField("id", IntegerType()), StructField("name", StringType())])
    row = loaders.conform(df, target).first()
    assert row.asDict() == {"id": 7, "name": None}


def test_files_of_conflicting_types_are_conformed_together(spark, tmp_path):
    # Made-up releases of one table: the id changes its type twice, a column its case, and one goes missing.
    releases = ["1 ID, 'a' Name", "2L id, 'b' name", "'3' id, 'c' name", "'4' id, 'd' NAME, 0 extra", "5 id"]
    for i, release in enumerate(releases):
        spark.sql(f"select {release}").write.parquet(str(tmp_path / f"part={i}"))
    paths = [str(tmp_path / f"part={i}") for i in range(len(releases))]
    target = StructType([StructField("id", IntegerType()), StructField("name", StringType())])
    found = loaders.load_parquet_conformed(spark, paths, target)
    assert found.schema == target
    assert sorted(map(tuple, found.collect())) == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, None)]
    assert loaders.load_parquet_conformed(spark, paths[2:4], target).count() == 2
    assert loaders.load_parquet_conformed(spark, [], target).count() == 0
