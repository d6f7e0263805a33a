"""Workforce panel (gold): fact table and dimension members of the latest
month's active silver staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.functions.cpf import cpf11
from quadro.plans.common import REFERENCE_MONTH, bronze, retirees
from quadro.plans.identity import SQL_CPF11, active_silver_rows
from quadro.sources import store

GROUP = ["uorg_lotacao", "descricao_cargo", "situacao_vinculo"]
DIMENSIONS = {"unidade": "uorg_lotacao", "cargo": "descricao_cargo", "situacao": "situacao_vinculo"}


def workforce_panel(active: DataFrame, retired: DataFrame) -> DataFrame:
    """Appointments, people and people also retired per (unit, job, status) of
    the `active` rows; `retired` is the retiree register.

    Active rows are first reduced to distinct (group, cpf11) with their row
    counts, so the join with the retirees' CPF set carries one row per person
    and group rather than one per appointment."""
    per_person = active.select(*GROUP, cpf11("cpf").alias("c")).groupBy(*GROUP, "c").agg(F.count(F.lit(1)).alias("rows"))
    retired = retired.select(cpf11("cpf").alias("c")).filter(F.col("c").isNotNull()).distinct()
    flagged = per_person.join(retired.withColumn("retired", F.lit(True)), "c", "left")
    return flagged.groupBy(*GROUP).agg(
        F.sum("rows").cast("bigint").alias("appointments"),
        F.count("c").cast("bigint").alias("people"),
        F.count(F.when(F.col("retired"), F.col("c"))).cast("bigint").alias("people_also_retired"),
    )


def workforce_fact(spark: SparkSession, base_dir: str, month: str = REFERENCE_MONTH) -> DataFrame:
    """The workforce panel of one month's active silver staff."""
    return workforce_panel(active_silver_rows(bronze(spark, base_dir), month), retirees(spark, base_dir))


def write_workforce_fact(fact: DataFrame, database: str) -> None:
    """Replace the panel fact table dm_forca_trabalho."""
    store.replace_table(fact, database, "dm_forca_trabalho")


WORKFORCE_FACT_SQL = f"""
WITH f AS (SELECT _arquivo_origem, min(_carregado_em) AS m FROM cadastro_bronze GROUP BY 1),
a AS (SELECT b.uorg_lotacao, b.descricao_cargo, b.situacao_vinculo, {SQL_CPF11} AS c
      FROM cadastro_bronze b JOIN f ON b._arquivo_origem = f._arquivo_origem AND b._carregado_em = f.m
      WHERE regexp_extract(b._arquivo_origem, 'siape/([0-9]{{6}})', 1) = '202511' AND b.cpf IS NOT NULL
        AND b.situacao_vinculo IN ('ATIVO PERMANENTE', 'CONTRATO TEMPORARIO', 'NOMEADO CARGO COMIS.',
                                   'CEDIDO/REQUISITADO', 'RESIDENCIA E PMM')),
r AS (SELECT DISTINCT {SQL_CPF11} AS c FROM aposentados_bronze)
SELECT uorg_lotacao, descricao_cargo, situacao_vinculo, CAST(count(*) AS BIGINT) AS appointments,
       CAST(count(DISTINCT a.c) AS BIGINT) AS people,
       CAST(count(DISTINCT CASE WHEN a.c IN (SELECT c FROM r WHERE c IS NOT NULL) THEN a.c END) AS BIGINT)
         AS people_also_retired
FROM a GROUP BY ALL
"""


def workforce_dimensions(spark: SparkSession, base_dir: str, month: str = REFERENCE_MONTH) -> DataFrame:
    """Distinct units, jobs and statuses of the active staff, with rows."""
    active = active_silver_rows(bronze(spark, base_dir), month).select(
        *[F.col(c).alias(d) for d, c in DIMENSIONS.items()]
    )
    long = active.unpivot([], list(DIMENSIONS), "dimension", "value")
    return long.groupBy("dimension", "value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def write_workforce_dimensions(dims: DataFrame, database: str) -> None:
    """One dimension table per dimension: dm_unidade, dm_cargo, dm_situacao."""
    for name in DIMENSIONS:
        store.replace_table(
            dims.filter(F.col("dimension") == name).drop("dimension"), database, f"dm_{name}"
        )


WORKFORCE_DIMENSIONS_SQL = """
WITH f AS (SELECT _arquivo_origem, min(_carregado_em) AS m FROM cadastro_bronze GROUP BY 1),
a AS (SELECT b.* FROM cadastro_bronze b JOIN f ON b._arquivo_origem = f._arquivo_origem AND b._carregado_em = f.m
      WHERE regexp_extract(b._arquivo_origem, 'siape/([0-9]{6})', 1) = '202511' AND b.cpf IS NOT NULL
        AND b.situacao_vinculo IN ('ATIVO PERMANENTE', 'CONTRATO TEMPORARIO', 'NOMEADO CARGO COMIS.',
                                   'CEDIDO/REQUISITADO', 'RESIDENCIA E PMM'))
SELECT 'unidade' AS dimension, uorg_lotacao AS value, CAST(count(*) AS BIGINT) AS rows FROM a GROUP BY 2
UNION ALL SELECT 'cargo', descricao_cargo, count(*) FROM a GROUP BY 2
UNION ALL SELECT 'situacao', situacao_vinculo, count(*) FROM a GROUP BY 2
"""
