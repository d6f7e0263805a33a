"""Hand-built register rows with the edge cases of the cleaning and
profiling rules. All names and ids below are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F
from quadro.functions.dates import date_class, parse_br_date
from quadro.operators import profiling

# (id, nome, cpf, padrao_cargo, situacao_vinculo) -- invented people.
F4 = [
    (1, "JOÃO", "123.456.789-09", "III", "ATIVO PERMANENTE"),
    (2, "CONCEIÇÃO", "12345678909", "018", "CONTRATO TEMPORARIO"),
    (3, 'ANA "N"; SÁ', "12345678900", "CAT", "NOMEADO CARGO COMIS."),
    (4, "JOSÉ", "11111111111", "-1", "CEDIDO/REQUISITADO"),
    (5, "INÊS", "***.456.789-**", "VII", "RESIDENCIA E PMM"),
    (6, "LUÍS", None, "V", "ATIVO PERMANENTE"),
    (7, "RUI", None, "IV", "ATIVO PERMANENTE"),
    (8, "EVA", "12345678901", "002", "APOSENTADO"),
    (9, "IVO", "12345678902", "-3", None),
    (10, "LIA", " ", "iv", "ATIVO PERMANENTE"),
    (11, "BIA", "12345678903", None, "ATIVO PERMANENTE"),
    (12, "GIL", "12345678904", "1D", "ATIVO PERMANENTE"),
    (13, "GIL", "12345678904", "III", "ativo permanente"),
]
SCHEMA = "id_servidor_portal BIGINT, nome STRING, cpf STRING, padrao_cargo STRING, situacao_vinculo STRING"


@pytest.fixture(scope="module")
def f4(spark):
    return spark.createDataFrame(F4, SCHEMA)


def test_profile(f4):
    rows = {r["Coluna"]: r for r in profiling.profile_table(f4).collect()}
    assert (rows["nome"]["Nulos"], rows["nome"]["Unicos"]) == (0, 12)
    assert json.loads(rows["nome"]["Exemplos"])["GIL"] == 2
    assert (rows["cpf"]["Nulos"], rows["cpf"]["Unicos"]) == (2, 10)
    assert (rows["padrao_cargo"]["Nulos"], rows["padrao_cargo"]["Unicos"]) == (1, 11)
    assert list(json.loads(rows["padrao_cargo"]["Exemplos"]).items())[0] == ("III", 2)
    assert (rows["situacao_vinculo"]["Nulos"], rows["situacao_vinculo"]["Unicos"]) == (1, 7)
    first = list(json.loads(rows["situacao_vinculo"]["Exemplos"]).items())[0]
    assert first == ("ATIVO PERMANENTE", 6)
    assert list(json.loads(rows["id_servidor_portal"]["Exemplos"]).items())[0] == ("1", 1)


def test_profile_of_empty_and_all_null(spark):
    df = spark.createDataFrame([], "a STRING, b BIGINT")
    rows = profiling.profile_table(df).collect()
    assert sorted((r["Coluna"], r["Nulos"], r["Unicos"], r["Exemplos"]) for r in rows) == [
        ("a", 0, 0, "{}"), ("b", 0, 0, "{}")]
    df = spark.createDataFrame([(None,), (None,)], "a STRING")
    r = profiling.profile_table(df).first()
    assert (r["Nulos"], r["Unicos"], r["Exemplos"]) == (2, 0, "{}")


def test_nulls_plus_frequencies_equal_rows(spark, tiny):
    from quadro.plans.common import bronze

    b = bronze(spark, tiny)
    n = b.count()
    nulls = {r["column_name"]: r["nulls"] for r in profiling.null_counts(b).collect()}
    freq = profiling.value_counts(b).groupBy("column_name").agg(F.sum("n").alias("s")).collect()
    for r in freq:
        assert r["s"] + nulls[r["column_name"]] == n


def test_exemplos_escape_quotes(spark):
    df = spark.createDataFrame([('a"b\\c',), ('a"b\\c',), ("x",)], "v STRING")
    r = profiling.profile_table(df).first()
    assert json.loads(r["Exemplos"]) == {'a"b\\c': 2, "x": 1}
    assert r["Exemplos"] == '{"a\\"b\\\\c":2,"x":1}'


@pytest.mark.parametrize(
    "raw,mes,cls",
    [
        (None, "202511", "missing"), (" ", "202511", "missing"), ("Sem informação", "202511", "malformed"),
        ("2020-01-01", "202511", "malformed"), ("31/02/2010", "202511", "impossible"),
        ("00/00/0000", "202511", "impossible"), ("30/11/2025", "202511", "valid"),
        ("01/12/2025", "202511", "future"), ("29/02/2024", "202402", "valid"),
    ],
)
def test_date_classes(spark, raw, mes, cls):
    r = spark.createDataFrame([(raw, mes)], "d STRING, mes STRING").select(
        date_class("d", "mes").alias("c"), parse_br_date("d").alias("p")
    ).first()
    assert r["c"] == cls
