"""The month-end job as a chain over stored tables, and the files it exports."""

import os

import pytest
from pyspark.sql import functions as F

from quadro.operators import loads, profiling
from quadro.plans import  publication
from quadro.plans.common import bronze
from quadro.sources import exports


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_masked_cpfs(spark):
    # Made-up numbers.
    cases = {"123.456.789-09": "***.456.789-**", " 12345678909\n": "***.456.789-**", " ***.456.789-** ": "***.456.789-**", "1234567890": None, "12345678909\n1": None, "": None, "١٢٣٤٥٦٧٨٩٠٩": None}
    df = spark.createDataFrame([(c,) for c in [*cases, None]], "c STRING")
    assert {r[0]: r[1] for r in df.select("c", publication.masked_cpf(F.col("c"))).collect()} == cases | {None: None}


def test_report_file_reads_back_as_the_report(spark, tiny):
    lines = [r["texto"] for r in publication.export_profile_report_csv(spark, tiny).orderBy("linha").collect()]
    assert lines[0] == "Coluna;Nulos;Unicos;Exemplos"
    want = [tuple(r)[1:] for r in profiling.profile_table(bronze(spark, tiny)).orderBy("position").collect()]
    import csv

    assert [(a, int(b), int(c), d) for a, b, c, d in csv.reader(lines[1:], delimiter=";")] == want


def test_large_exports_are_split_into_files_of_bounded_size(spark, scratch_dir):
    path = os.path.join(scratch_dir, "export")
    df = spark.range(100).selectExpr("id", "'a\nb' AS text").coalesce(1)
    folder = exports.export_csv(df, path, 30)
    assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) == 4
    assert rows_of(exports.read_csv_export(spark, path, df.schema)) == sorted([(i, "a\nb") for i in range(100)], key=repr)
