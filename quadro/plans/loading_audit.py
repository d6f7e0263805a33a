"""Audits of the loads themselves: reloads, duplicates, reconciliation and
what still needs loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.functions.register import LANDING_PREFIX
from quadro.operators import loads
from quadro.plans.common import bronze, landing, load_log, retirees
from quadro.sources import store


def dedupe_bronze_reloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """cadastro_bronze without the rows that re-appending an already loaded
    file added: each file keeps only its earliest load, repeats included."""
    return loads.earliest_load_rows(bronze(spark, base_dir))


def rewrite_without_reloads(bronze_rows: DataFrame, database: str, table: str = "cadastro_bronze") -> None:
    """Replace the bronze table with its deduplicated rows."""
    store.replace_table(loads.earliest_load_rows(bronze_rows), database, table)


DEDUPE_BRONZE_RELOADS_SQL = """
SELECT b.* FROM cadastro_bronze b
SEMI JOIN (SELECT _arquivo_origem, min(_carregado_em) AS m FROM cadastro_bronze GROUP BY 1) f
  ON b._arquivo_origem = f._arquivo_origem AND b._carregado_em = f.m
"""


def duplicate_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load: rows, distinct rows and exact duplicates inside the load."""
    return loads.duplicate_rows_per_load(bronze(spark, base_dir)).select(
        "_arquivo_origem",
        "_carregado_em",
        F.col("rows").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        F.col("duplicates").cast("bigint"),
    )


DUPLICATE_ROWS_REPORT_SQL = """
WITH d AS (SELECT _arquivo_origem, _carregado_em, count(*) AS c FROM cadastro_bronze GROUP BY ALL)
SELECT _arquivo_origem, _carregado_em, CAST(r.rows AS BIGINT) AS rows, CAST(d.n AS BIGINT) AS distinct_rows,
       CAST(r.rows - d.n AS BIGINT) AS duplicates
FROM (SELECT _arquivo_origem, _carregado_em, count(*) AS rows FROM cadastro_bronze GROUP BY ALL) r
JOIN (SELECT _arquivo_origem, _carregado_em, count(*) AS n
      FROM (SELECT DISTINCT * FROM cadastro_bronze) GROUP BY ALL) d USING (_arquivo_origem, _carregado_em)
"""


def reconcile_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each successful load: records the file held against rows the
    table received from it, and the share lost on ingestion.

    Each bronze table is first reduced to a count per load (one row per
    load), so the join with the load log never touches bronze rows."""

    def per_load(df: DataFrame, table: str) -> DataFrame:
        return df.groupBy("_arquivo_origem", "_carregado_em").agg(F.count(F.lit(1)).alias("loaded_rows")).select(
            F.lit(table).alias("tabela_destino"),
            F.col("_arquivo_origem").alias("arquivo"),
            F.col("_carregado_em").alias("iniciado_em"),
            "loaded_rows",
        )

    counts = per_load(bronze(spark, base_dir), "cadastro_bronze").unionByName(
        per_load(retirees(spark, base_dir), "aposentados_bronze")
    )
    log = load_log(spark, base_dir).filter(F.col("status") == "SUCESSO")
    j = log.join(counts, ["tabela_destino", "arquivo", "iniciado_em"], "left")
    loaded = F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint")
    lost = (F.col("linhas_lidas") - loaded).cast("bigint")
    pct = F.when(F.col("linhas_lidas") != 0, 100.0 * lost / F.col("linhas_lidas"))
    return j.select(
        "id_carga",
        "arquivo",
        "tabela_destino",
        F.col("linhas_lidas").cast("bigint").alias("source_rows"),
        loaded.alias("loaded_rows"),
        lost.alias("lost"),
        pct.alias("lost_pct"),
    )


RECONCILE_LOAD_SQL = """
WITH c AS (
  SELECT 'cadastro_bronze' AS tabela_destino, _arquivo_origem AS arquivo, _carregado_em AS iniciado_em, count(*) AS n
  FROM cadastro_bronze GROUP BY ALL
  UNION ALL
  SELECT 'aposentados_bronze', _arquivo_origem, _carregado_em, count(*) FROM aposentados_bronze GROUP BY ALL)
SELECT l.id_carga, l.arquivo, l.tabela_destino, CAST(l.linhas_lidas AS BIGINT) AS source_rows,
       CAST(coalesce(c.n, 0) AS BIGINT) AS loaded_rows,
       CAST(l.linhas_lidas - coalesce(c.n, 0) AS BIGINT) AS lost,
       CASE WHEN l.linhas_lidas <> 0 THEN 100.0 * (l.linhas_lidas - coalesce(c.n, 0)) / l.linhas_lidas END AS lost_pct
FROM registro_cargas l LEFT JOIN c USING (tabela_destino, arquivo, iniciado_em)
WHERE l.status = 'SUCESSO'
"""


def landing_files(landing_rows: DataFrame) -> DataFrame:
    """Distinct register files of the landing zone with their target table
    and their path without the landing prefix."""
    files = landing_rows.select("arquivo").distinct()
    target = (
        F.when(F.col("arquivo").startswith(LANDING_PREFIX + "siape/"), F.lit("cadastro_bronze"))
        .when(F.col("arquivo").startswith(LANDING_PREFIX + "aposentados/"), F.lit("aposentados_bronze"))
    )
    short = F.expr(f"substring(arquivo, {len(LANDING_PREFIX) + 1})")
    return files.select(short.alias("arquivo"), target.alias("tabela_destino")).filter(
        F.col("tabela_destino").isNotNull()
    )


def pending_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landing register file with its load attempts, the status of the
    latest attempt and whether it still needs loading ('skip' once any
    attempt succeeded)."""
    files = landing_files(landing(spark, base_dir).select("arquivo"))
    log = load_log(spark, base_dir).groupBy("arquivo").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", "iniciado_em").alias("last_status"),
        F.max(F.col("status") == "SUCESSO").alias("_done"),
    )
    j = files.join(log, "arquivo", "left")
    action = F.when(F.coalesce(F.col("_done"), F.lit(False)), F.lit("skip")).otherwise(F.lit("load"))
    return j.select(
        "arquivo",
        "tabela_destino",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        "last_status",
        action.alias("action"),
    )


PENDING_LOADS_SQL = """
WITH f AS (SELECT DISTINCT substr(arquivo, 9) AS arquivo,
                  CASE WHEN arquivo LIKE 'entrada/siape/%' THEN 'cadastro_bronze' ELSE 'aposentados_bronze' END AS tabela_destino
           FROM arquivos_entrada
           WHERE arquivo LIKE 'entrada/siape/%' OR arquivo LIKE 'entrada/aposentados/%'),
l AS (SELECT arquivo, count(*) AS attempts, arg_max_null(status, iniciado_em) AS last_status,
             bool_or(coalesce(status = 'SUCESSO', false)) AS done
      FROM registro_cargas GROUP BY 1)
SELECT f.arquivo, f.tabela_destino, CAST(coalesce(l.attempts, 0) AS BIGINT) AS attempts, l.last_status,
       CASE WHEN coalesce(l.done, false) THEN 'skip' ELSE 'load' END AS action
FROM f LEFT JOIN l USING (arquivo)
"""
