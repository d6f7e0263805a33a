"""Admission files with reordered, missing and extra columns. All records are
made up for the tests."""

import datetime as dt
import os

from quadro.plans import hospital
from quadro.sources import csv_files

FILES = {
    "a.csv": ["HOSPITAL,DATA_INTERNACAO,DATA_ALTA,OBITO,VALOR_TOTAL", "H1,2025-01-30,2025-02-02,False,10.5", "H1,2025-01-31,2025-01-30,TRUE,x", "H1,2025-02-30,,true,1"],
    "b.csv": ["valor_total,Hospital,DATA_INTERNACAO,Obs", '1e1,H1,2025-01-01,"a, b"', "NA,,2025-01-01", "", "5,H1,2025-01-01,x,too long"],
    "c.csv": ["HOSPITAL"],
}


def test_files_load_by_name_and_are_reported(spark):
    rows = [(f"entrada/hospital/{f}", i, t.encode(), dt.datetime(2025, 3, 1)) for f, lines in FILES.items() for i, t in enumerate(lines)]
    land = spark.createDataFrame(rows, "arquivo STRING, linha BIGINT, conteudo BINARY, recebido_em TIMESTAMP_NTZ")
    report = {r["arquivo"][-5:]: tuple(r)[1:] for r in hospital.run_load_files(spark, land, "t_hospital").collect()}
    assert report == {"a.csv": ("ok", 3, 0), "b.csv": ("partly loaded", 2, 1), "c.csv": ("ok", 0, 0)}
    table = spark.table("t_hospital.internacoes_recebidas")
    assert {"hospital", "obs", "obito"} < set(table.columns)
    months = {tuple(r) for r in hospital.admissions_by_month(table).collect()}
    assert months == {("H1", "202501", 3, 1, 3.0, 20.5), ("H1", None, 1, 1, None, 1.0), (None, "202501", 1, 0, None, None)}
    one = hospital.run_load_files(spark, land, "t_hospital", "one", ["entrada/hospital/a.csv"])
    assert [r["n_rows"] for r in one.collect()] == [3]


def test_files_on_storage_with_differing_headers(spark, scratch_dir):
    for name, lines in FILES.items():
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    rows, long = csv_files.scan_csv_by_name(spark, [os.path.join(scratch_dir, f) for f in FILES])
    got = sorted((os.path.basename(r["arquivo"]), r["hospital"], r["valor_total"], r["obs"]) for r in rows.fillna("-").collect())
    assert got == [("a.csv", "H1", "1", "-"), ("a.csv", "H1", "10.5", "-"), ("a.csv", "H1", "x", "-"), ("b.csv", "-", "-", "-"), ("b.csv", "H1", "1e1", "a, b")]
    assert [os.path.basename(r["arquivo"]) for r in long.collect()] == ["b.csv"]
    assert len(hospital.admissions_by_month(rows).collect()) == 3
