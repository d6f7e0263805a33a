"""Reading delimited files from storage. The register rows are the made-up
golden cases of the cleaning rules, written as a Latin-1 ';' file."""

import os

import pytest
from pyspark.sql import functions as F
from quadro.sources import csv_files

GOLDEN = """ID_SERVIDOR_PORTAL;NOME;CPF;PADRAO_CARGO;SITUACAO_VINCULO
1;JOÃO;123.456.789-09;III;ATIVO PERMANENTE
2;CONCEIÇÃO;12345678909;018;CONTRATO TEMPORARIO
3;"ANA ""N""; SÁ";12345678900;CAT;NOMEADO CARGO COMIS.
4;JOSÉ;11111111111;-1;CEDIDO/REQUISITADO
5;INÊS;***.456.789-**;VII;RESIDENCIA E PMM
6;LUÍS;;V;ATIVO PERMANENTE
7;RUI;NA;IV;ATIVO PERMANENTE
8;EVA;12345678901;002;APOSENTADO
9;IVO;12345678902;-3;
10;LIA; ;iv;ATIVO PERMANENTE
11;BIA;12345678903;;ATIVO PERMANENTE
12;GIL;12345678904;1D;ATIVO PERMANENTE
13;GIL;12345678904;III;ativo permanente
"""


def _write(folder, name, text, encoding="latin-1"):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)
    return path


def test_long_records_fail_or_are_set_aside(spark, scratch_dir):
    text = "A;B;C\n1;2;3\n4;5\n6;7;8;9\n"
    path = _write(scratch_dir, "long.csv", text)
    with pytest.raises(ValueError):
        csv_files.scan_csv_dialect(spark, path)
    rows, aside = csv_files.scan_csv_dialect(spark, path, long_records="set_aside")
    got = sorted((r["A"], r["B"], r["C"]) for r in rows.collect())
    assert got == [("1", "2", "3"), ("4", "5", None)]
    assert [r["conteudo"] for r in aside.collect()] == ["6;7;8;9"]


def test_long_records_with_empty_extra_fields(spark, scratch_dir):
    text = 'A;B;C\n1;2;3\n6;7;8;\n6;7;8;;9\n6;7;8;;\n"a;b;c;d";";";x\n;;\n'
    path = _write(scratch_dir, "long_empty.csv", text)
    with pytest.raises(ValueError):
        csv_files.scan_csv_dialect(spark, path)
    rows, aside = csv_files.scan_csv_dialect(spark, path, long_records="set_aside")
    assert {tuple(r) for r in rows.collect()} == {("1", "2", "3"), ("a;b;c;d", ";", "x"), (None, None, None)}
    assert sorted(r["conteudo"] for r in aside.collect()) == ["6;7;8;", "6;7;8;;", "6;7;8;;9"]


def test_quoted_line_break_and_crlf(spark, scratch_dir):
    text = 'A;B\r\n1;"x\r\ny"\r\n2;z\r\n'
    path = _write(scratch_dir, "crlf.csv", text)
    rows, _ = csv_files.scan_csv_dialect(spark, path, multiline=True)
    got = sorted((r["A"], r["B"]) for r in rows.collect())
    # The CSV source normalises a line break inside quotes to LF.
    assert got == [("1", "x\ny"), ("2", "z")]


def test_default_dialect_types(spark, scratch_dir):
    text = "ID,IDADE,VALOR,OBITO,DATA,OBS\n1,30,10.5,True,2025-01-01,\"a, b\"\n2,,7,false,2025-01-02,NA\n"
    path = _write(scratch_dir, "h.csv", text, "utf-8")
    df = csv_files.scan_csv_default(spark, path)
    assert dict(df.dtypes) == {"ID": "bigint", "IDADE": "bigint", "VALOR": "double", "OBITO": "boolean",
                               "DATA": "string", "OBS": "string"}
    rows = sorted(df.collect(), key=lambda r: r["ID"])
    assert rows[1]["IDADE"] is None and rows[1]["OBS"] is None and rows[0]["OBS"] == "a, b"


def test_sample_is_first_records(spark, scratch_dir):
    body = "A;B\n" + "".join(f"{i};x\n" for i in range(1, 301))
    path = _write(scratch_dir, "s.csv", body)
    got = [int(r["A"]) for r in csv_files.scan_csv_sample(spark, path, 100).collect()]
    assert got == list(range(1, 101))


def test_ingest_register_file_appends_twice(spark, scratch_dir):
    path = _write(scratch_dir, "cad.csv", GOLDEN)
    assert csv_files.ingest_register_file(spark, path, "t_files", "cadastro_bronze") == 13
    assert csv_files.ingest_register_file(spark, path, "t_files", "cadastro_bronze") == 13
    t = spark.table("t_files.cadastro_bronze")
    assert t.count() == 26 and dict(t.dtypes)["id_servidor_portal"] == "bigint"
    assert "padrao_cargo" in t.columns and t.filter(F.col("_arquivo_origem").isNull()).count() == 0
    assert csv_files.ingest_register_file(spark, path, "t_files", "cadastro_bronze", mode="replace") == 13
    assert spark.table("t_files.cadastro_bronze").count() == 13
