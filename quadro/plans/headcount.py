"""Monthly workforce counts over the active and retiree registers.

Counts of distinct bonds are taken by first reducing rows to distinct keys
(a shuffle on the full key, so no organisation or month becomes one hot task)
and then counting per group with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadro.functions.cpf import cpf_status, with_cpf_digits
from quadro.functions.dates import month_first_day, month_last_day, parse_br_date
from quadro.functions.grade import normalize_grade
from quadro.functions.register import ACCENTED_CAPITALS, PLAIN_CAPITALS
from quadro.functions.text import month_of_source, name_key, strip_ws
from quadro.operators import loads
from quadro.plans.common import (
    REFERENCE_MONTH,
    SQL_FIRST_LOADS,
    SQL_MES,
    SQL_WS,
    bronze,
    retirees,
    sql_grade_num,
    units,
)
from quadro.sources.tables import join_small

ORG = "cod_org_lotacao"
ID = "id_servidor_portal"
MAT = "matricula"

# DuckDB forms of the shared rules, for the reference SQL below.
SQL_BR_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END"
)


def _with_mes(df: DataFrame) -> DataFrame:
    return df.withColumn("mes", month_of_source("_arquivo_origem"))


def bonds_by_org_month(b: DataFrame) -> DataFrame:
    """(mes, cod_org_lotacao, bonds, people): distinct (id, matricula) and
    distinct ids per organisation and month; a null matricula is one value."""
    keys = _with_mes(b).select("mes", ORG, ID, MAT).distinct()
    return keys.groupBy("mes", ORG).agg(
        F.count(F.lit(1)).alias("bonds"), F.count_distinct(ID).alias("people")
    )


def headcount_by_org_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bonds and people per organisation and reference month."""
    return bonds_by_org_month(bronze(spark, base_dir)).select(
        "mes", ORG, F.col("bonds").cast("bigint"), F.col("people").cast("bigint")
    )


HEADCOUNT_BY_ORG_MONTH_SQL = f"""
WITH k AS (SELECT DISTINCT {SQL_MES} AS mes, cod_org_lotacao, id_servidor_portal, matricula FROM cadastro_bronze)
SELECT mes, cod_org_lotacao, CAST(count(*) AS BIGINT) AS bonds,
       CAST(count(DISTINCT id_servidor_portal) AS BIGINT) AS people
FROM k GROUP BY ALL
"""


def headcount_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month change in bonds per organisation; the previous month
    is the previous calendar month, null when the organisation had no row."""
    cur = bonds_by_org_month(bronze(spark, base_dir)).select("mes", ORG, "bonds")
    prev = cur.select(
        F.date_format(F.add_months(month_first_day("mes"), 1), "yyyyMM").alias("_next"),
        F.col(ORG).alias("_org"),
        F.col("bonds").alias("prev_bonds"),
    )
    j = cur.join(prev, (cur["mes"] == prev["_next"]) & cur[ORG].eqNullSafe(prev["_org"]), "left")
    change = F.col("bonds") - F.col("prev_bonds")
    return j.select(
        "mes",
        ORG,
        F.col("bonds").cast("bigint"),
        F.col("prev_bonds").cast("bigint"),
        change.cast("bigint").alias("change"),
        (100.0 * change / F.col("prev_bonds")).alias("pct_change"),
    )


HEADCOUNT_TREND_SQL = f"""
WITH k AS (SELECT DISTINCT {SQL_MES} AS mes, cod_org_lotacao, id_servidor_portal, matricula FROM cadastro_bronze),
h AS (SELECT mes, cod_org_lotacao, count(*) AS bonds FROM k GROUP BY ALL)
SELECT c.mes, c.cod_org_lotacao, CAST(c.bonds AS BIGINT) AS bonds, CAST(p.bonds AS BIGINT) AS prev_bonds,
       CAST(c.bonds - p.bonds AS BIGINT) AS change, 100.0 * (c.bonds - p.bonds) / p.bonds AS pct_change
FROM h c LEFT JOIN h p
  ON strftime(CAST(strptime(c.mes, '%Y%m') AS DATE) - INTERVAL 1 MONTH, '%Y%m') = p.mes
 AND c.cod_org_lotacao IS NOT DISTINCT FROM p.cod_org_lotacao
"""


def multiple_bonds_per_person(spark: SparkSession, base_dir: str) -> DataFrame:
    """People holding two or more bonds (distinct matriculas) in a month,
    with the number of organisations those rows span."""
    b = _with_mes(bronze(spark, base_dir))
    per = b.groupBy("mes", ID).agg(
        F.count_distinct(F.struct(MAT)).alias("n_bonds"),
        F.count_distinct(ORG).alias("n_orgs"),
    )
    return per.filter(F.col("n_bonds") >= 2).select(
        "mes", ID, F.col("n_bonds").cast("bigint"), F.col("n_orgs").cast("bigint")
    )


MULTIPLE_BONDS_PER_PERSON_SQL = f"""
WITH b AS (SELECT {SQL_MES} AS mes, * FROM cadastro_bronze)
SELECT mes, id_servidor_portal,
       CAST(count(DISTINCT coalesce('v' || matricula, 'null')) AS BIGINT) AS n_bonds,
       CAST(count(DISTINCT cod_org_lotacao) AS BIGINT) AS n_orgs
FROM b GROUP BY ALL HAVING count(DISTINCT coalesce('v' || matricula, 'null')) >= 2
"""


def leave_of_absence_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bonds on leave of absence per organisation and month: the leave began
    by the month's last day and had not ended before its first day."""
    b = _with_mes(bronze(spark, base_dir))
    start = parse_br_date("data_inicio_afastamento")
    end = parse_br_date("data_termino_afastamento")
    on_leave = (
        start.isNotNull()
        & (start <= month_last_day("mes"))
        & (end.isNull() | (end >= month_first_day("mes")))
    )
    keys = b.filter(on_leave).select("mes", ORG, ID, MAT).distinct()
    return keys.groupBy("mes", ORG).agg(F.count(F.lit(1)).cast("bigint").alias("bonds_on_leave"))


LEAVE_OF_ABSENCE_MONTHLY_SQL = f"""
WITH b AS (SELECT {SQL_MES} AS mes, *,
                  {SQL_BR_DATE.format(c='data_inicio_afastamento')} AS ini,
                  {SQL_BR_DATE.format(c='data_termino_afastamento')} AS fim
           FROM cadastro_bronze),
k AS (SELECT DISTINCT mes, cod_org_lotacao, id_servidor_portal, matricula FROM b
      WHERE ini IS NOT NULL AND ini <= last_day(CAST(strptime(mes, '%Y%m') AS DATE))
        AND (fim IS NULL OR fim >= CAST(strptime(mes, '%Y%m') AS DATE)))
SELECT mes, cod_org_lotacao, CAST(count(*) AS BIGINT) AS bonds_on_leave FROM k GROUP BY ALL
"""


def _reference_date(month: str):
    return month_last_day(F.lit(month))


def _tenure_rows(b: DataFrame, month: str) -> DataFrame:
    """Distinct (id, matricula, org, admission) of one month with the
    admission date parsed; dates after the month's last day left out."""
    rows = loads.latest_month_rows(b, month).select(ID, MAT, ORG, "data_ingresso_orgao").distinct()
    d = parse_br_date("data_ingresso_orgao")
    ref = _reference_date(month)
    return rows.select(ORG, d.alias("d"), ref.alias("ref")).filter(F.col("d").isNotNull() & (F.col("d") <= F.col("ref")))


def whole_years(d, ref):
    """Completed years from d to ref."""
    before_anniversary = (F.month(ref) < F.month(d)) | (
        (F.month(ref) == F.month(d)) & (F.dayofmonth(ref) < F.dayofmonth(d))
    )
    return F.year(ref) - F.year(d) - F.when(before_anniversary, 1).otherwise(0)


def tenure_by_org(spark: SparkSession, base_dir: str, month: str = REFERENCE_MONTH) -> DataFrame:
    """Whole years of service per organisation in one month: n, min, lower
    median, max and mean.

    Years take few distinct values, so the exact median comes from a
    per-organisation histogram of years (a small table) and cumulative counts
    over it; no organisation's rows are gathered in one task."""
    t = _tenure_rows(bronze(spark, base_dir), month).select(ORG, whole_years(F.col("d"), F.col("ref")).alias("y"))
    hist = t.groupBy(ORG, "y").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(ORG).orderBy("y").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wall = Window.partitionBy(ORG)
    h = hist.withColumn("cum", F.sum("c").over(w)).withColumn("n", F.sum("c").over(wall))
    target = F.floor((F.col("n") + 1) / 2)
    h = h.withColumn("is_median", (F.col("cum") >= target) & (F.col("cum") - F.col("c") < target))
    return h.groupBy(ORG).agg(
        F.sum("c").cast("bigint").alias("n"),
        F.min("y").cast("int").alias("min_years"),
        F.min(F.when(F.col("is_median"), F.col("y"))).cast("int").alias("median_years"),
        F.max("y").cast("int").alias("max_years"),
        (F.sum(F.col("y") * F.col("c")) / F.sum("c")).alias("mean_years"),
    )


TENURE_BY_ORG_SQL = f"""
WITH k AS (SELECT DISTINCT id_servidor_portal, matricula, cod_org_lotacao, data_ingresso_orgao
           FROM cadastro_bronze WHERE {SQL_MES} = '202511'),
d AS (SELECT cod_org_lotacao, {SQL_BR_DATE.format(c='data_ingresso_orgao')} AS d FROM k),
y AS (SELECT cod_org_lotacao,
             year(DATE '2025-11-30') - year(d)
             - CASE WHEN month(d) > 11 OR (month(d) = 11 AND day(d) > 30) THEN 1 ELSE 0 END AS y
      FROM d WHERE d IS NOT NULL AND d <= DATE '2025-11-30')
SELECT cod_org_lotacao, CAST(count(*) AS BIGINT) AS n, CAST(min(y) AS INTEGER) AS min_years,
       CAST(quantile_disc(y, 0.5) AS INTEGER) AS median_years, CAST(max(y) AS INTEGER) AS max_years,
       avg(y) AS mean_years
FROM y GROUP BY ALL
"""


def approx_tenure_quantiles(
    spark: SparkSession, base_dir: str, month: str = REFERENCE_MONTH, accuracy: int = 10000
) -> DataFrame:
    """Approximate quartiles of days of service per organisation, in one
    pass with bounded-memory quantile summaries (rank error 1/accuracy)."""
    t = _tenure_rows(bronze(spark, base_dir), month).select(ORG, F.datediff(F.col("ref"), F.col("d")).alias("days"))
    q = F.percentile_approx("days", [0.25, 0.5, 0.75], accuracy)
    agg = t.groupBy(ORG).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        ORG,
        F.col("n").cast("bigint"),
        F.col("q")[0].cast("bigint").alias("q25"),
        F.col("q")[1].cast("bigint").alias("q50"),
        F.col("q")[2].cast("bigint").alias("q75"),
    )


def grade_distribution_by_job(spark: SparkSession, base_dir: str, month: str = REFERENCE_MONTH) -> DataFrame:
    """Normalised job title against normalised pay grade, first load of the
    month's files, repeated rows counted."""
    rows = loads.latest_month_rows(bronze(spark, base_dir), month, first_load_only=True)
    t = rows.select(name_key("descricao_cargo").alias("cargo"), normalize_grade("padrao_cargo").alias("grade"))
    return t.groupBy("cargo", "grade").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


GRADE_DISTRIBUTION_BY_JOB_SQL = f"""
WITH r AS (SELECT * FROM ({SQL_FIRST_LOADS}) WHERE {SQL_MES} = '202511')
SELECT strip_accents(upper(regexp_replace(trim(descricao_cargo, {SQL_WS}), '\\s+', ' ', 'g'))) AS cargo,
       {sql_grade_num('padrao_cargo')} AS grade, CAST(count(*) AS BIGINT) AS n
FROM r GROUP BY ALL
"""


def cpf_quality_by_org(spark: SparkSession, base_dir: str, month: str = REFERENCE_MONTH) -> DataFrame:
    """CPF validation outcomes per organisation in one month."""
    rows = loads.latest_month_rows(bronze(spark, base_dir), month, first_load_only=True)
    t = with_cpf_digits(rows).select(ORG, cpf_status("cpf", "_cpf_digits").alias("cpf_status"))
    return t.groupBy(ORG, "cpf_status").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


CPF_QUALITY_BY_ORG_SQL = f"""
WITH r AS (SELECT * FROM ({SQL_FIRST_LOADS}) WHERE {SQL_MES} = '202511'),
c AS (SELECT cod_org_lotacao, regexp_replace(cpf, '^\\s+|\\s+$', '', 'g') AS t FROM r),
d AS (SELECT *, regexp_replace(t, '[.\\-]', '', 'g') AS dg FROM c),
s AS (SELECT cod_org_lotacao, CASE
        WHEN t IS NULL OR t = '' OR t IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A') THEN 'missing'
        WHEN NOT regexp_full_match(dg, '[0-9]{{11}}') THEN 'malformed'
        WHEN regexp_full_match(dg, '0{{11}}|1{{11}}|2{{11}}|3{{11}}|4{{11}}|5{{11}}|6{{11}}|7{{11}}|8{{11}}|9{{11}}') THEN 'invalid'
        WHEN ((10*dg[1]::INT + 9*dg[2]::INT + 8*dg[3]::INT + 7*dg[4]::INT + 6*dg[5]::INT + 5*dg[6]::INT
               + 4*dg[7]::INT + 3*dg[8]::INT + 2*dg[9]::INT) * 10) % 11 % 10 <> dg[10]::INT THEN 'invalid'
        WHEN ((11*dg[1]::INT + 10*dg[2]::INT + 9*dg[3]::INT + 8*dg[4]::INT + 7*dg[5]::INT + 6*dg[6]::INT
               + 5*dg[7]::INT + 4*dg[8]::INT + 3*dg[9]::INT + 2*dg[10]::INT) * 10) % 11 % 10 <> dg[11]::INT THEN 'invalid'
        ELSE 'valid' END AS cpf_status FROM d)
SELECT cod_org_lotacao, cpf_status, CAST(count(*) AS BIGINT) AS n FROM s GROUP BY ALL
"""


def orphan_unit_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit codes of the active register that are unknown to the unit table
    or point at a unit that is not active. Bronze is reduced to one row per
    code before the join with the unit dimension."""
    b = _with_mes(bronze(spark, base_dir)).filter(F.col("cod_uorg_lotacao").isNotNull())
    per_code = b.groupBy("cod_uorg_lotacao").agg(
        F.count(F.lit(1)).alias("rows"), F.min("mes").alias("first_mes"), F.max("mes").alias("last_mes")
    )
    u = units(spark, base_dir).select(F.col("cod_uorg").alias("cod_uorg_lotacao"), "situacao")
    j = join_small(per_code, u, "cod_uorg_lotacao", "left")
    issue = F.when(F.col("situacao").isNull(), F.lit("unknown")).otherwise(F.col("situacao"))
    return j.filter(F.col("situacao").isNull() | (F.col("situacao") != "ATIVA")).select(
        "cod_uorg_lotacao", issue.alias("issue"), F.col("rows").cast("bigint"), "first_mes", "last_mes"
    )


ORPHAN_UNIT_REFERENCES_SQL = f"""
WITH p AS (SELECT cod_uorg_lotacao, count(*) AS rows, min({SQL_MES}) AS first_mes, max({SQL_MES}) AS last_mes
           FROM cadastro_bronze WHERE cod_uorg_lotacao IS NOT NULL GROUP BY 1)
SELECT p.cod_uorg_lotacao, coalesce(u.situacao, 'unknown') AS issue, CAST(p.rows AS BIGINT) AS rows,
       p.first_mes, p.last_mes
FROM p LEFT JOIN unidades u ON u.cod_uorg = p.cod_uorg_lotacao
WHERE u.cod_uorg IS NULL OR u.situacao <> 'ATIVA'
"""


def retirees_by_type_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retired bonds and people by normalised retirement type and year."""
    r = retirees(spark, base_dir)
    tipo = F.translate(F.upper(strip_ws("tipo_aposentadoria")), ACCENTED_CAPITALS, PLAIN_CAPITALS)
    ano = F.year(parse_br_date("data_aposentadoria"))
    keys = r.select(tipo.alias("tipo"), ano.cast("int").alias("ano"), ID, MAT).distinct()
    return keys.groupBy("tipo", "ano").agg(
        F.count(F.lit(1)).cast("bigint").alias("bonds"), F.count_distinct(ID).cast("bigint").alias("people")
    )


RETIREES_BY_TYPE_YEAR_SQL = f"""
WITH k AS (SELECT DISTINCT strip_accents(upper(regexp_replace(tipo_aposentadoria, '^\\s+|\\s+$', '', 'g'))) AS tipo,
                  CAST(year({SQL_BR_DATE.format(c='data_aposentadoria')}) AS INTEGER) AS ano,
                  id_servidor_portal, matricula
           FROM aposentados_bronze)
SELECT tipo, ano, CAST(count(*) AS BIGINT) AS bonds, CAST(count(DISTINCT id_servidor_portal) AS BIGINT) AS people
FROM k GROUP BY ALL
"""


def stratified_audit_sample(
    spark: SparkSession, base_dir: str, month: str = REFERENCE_MONTH, k: int = 10, seed: int = 20251130
) -> DataFrame:
    """Up to k random bonds per org unit of one month, for manual audit.

    Each bond gets a seeded pseudo-random key (a 64-bit hash of the seed and
    the bond), and each unit keeps its k smallest keys: a uniform sample
    without replacement, reproducible for a seed. The per-unit limit runs
    before and after the shuffle, so even the largest unit sends at most k
    candidates per partition."""
    rows = loads.latest_month_rows(bronze(spark, base_dir), month)
    pop = rows.select("cod_uorg_lotacao", ID, MAT).distinct()
    key = F.xxhash64(F.lit(seed), F.col(ID), F.col(MAT), F.col("cod_uorg_lotacao"))
    w = Window.partitionBy("cod_uorg_lotacao").orderBy(key, ID, MAT)
    return pop.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")
