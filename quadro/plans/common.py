"""Shared settings and readers of the register jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadro.sources.tables import read_table

# The reference month of the monthly reports: the latest loaded month.
REFERENCE_MONTH = "202511"

BRONZE = "cadastro_bronze"
RETIREES = "aposentados_bronze"
UNITS = "unidades"
LOAD_LOG = "registro_cargas"
LANDING = "arquivos_entrada"


def bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, BRONZE)


def retirees(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RETIREES)


def units(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, UNITS)


def load_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LOAD_LOG)


def landing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LANDING)


# DuckDB snippets reused by the reference SQL of several jobs.
SQL_MES = "nullif(regexp_extract(_arquivo_origem, 'siape/([0-9]{6})', 1), '')"
SQL_FIRST_LOADS = """
SELECT b.* FROM cadastro_bronze b
JOIN (SELECT _arquivo_origem, min(_carregado_em) AS _carregado_em
      FROM cadastro_bronze GROUP BY 1) f USING (_arquivo_origem, _carregado_em)
"""

# Pay grade as one integer (Roman I..XXXIX or digits 1..999) in DuckDB.
SQL_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
SQL_GRADE_NUM = """(CASE
  WHEN upper(trim({c}, {ws})) <> '' AND regexp_full_match(upper(trim({c}, {ws})), '(X{{0,3}})(IX|IV|V?I{{0,3}})')
  THEN CAST(length(regexp_extract(upper(trim({c}, {ws})), '^(X{{0,3}})', 1)) * 10
       + CASE regexp_extract(upper(trim({c}, {ws})), '^X{{0,3}}(.*)$', 1)
           WHEN '' THEN 0 WHEN 'I' THEN 1 WHEN 'II' THEN 2 WHEN 'III' THEN 3 WHEN 'IV' THEN 4
           WHEN 'V' THEN 5 WHEN 'VI' THEN 6 WHEN 'VII' THEN 7 WHEN 'VIII' THEN 8 WHEN 'IX' THEN 9 END AS INTEGER)
  WHEN regexp_full_match(trim({c}, {ws}), '0*[1-9][0-9]{{0,2}}')
  THEN CAST(ltrim(trim({c}, {ws}), '0') AS INTEGER)
END)"""


def sql_grade_num(column: str) -> str:
    return SQL_GRADE_NUM.format(c=column, ws=SQL_WS)
