"""Column audits of the active register (cadastro_bronze).

Each job reads the whole table; the wide ones share the frequency-table shape
of quadro.operators.profiling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.functions.dates import DATE_CLASSES, date_class
from quadro.functions.grade import GRADE_PATTERNS, grade_pattern
from quadro.functions.register import ACTIVE_STATUSES, GRADE_PLACEHOLDERS
from quadro.functions.text import is_blank, month_of_source, normalize_status, strip_ws
from quadro.operators import loads, profiling
from quadro.plans.common import SQL_FIRST_LOADS, SQL_MES, bronze

DATE_COLUMNS = (
    "data_ingresso_cargofuncao",
    "data_ingresso_orgao",
    "data_inicio_afastamento",
    "data_termino_afastamento",
)

# Every column rendered as comparable text, unpivoted without nulls.
_SQL_LONG = """
WITH t AS (SELECT * REPLACE (strftime(_carregado_em, '%Y-%m-%d %H:%M:%S') AS _carregado_em)
           FROM cadastro_bronze),
u AS (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM t)
      ON COLUMNS(*) INTO NAME column_name VALUE value)
"""


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the active register."""
    return profiling.null_counts(bronze(spark, base_dir))


NULL_COUNTS_SQL = """
UNPIVOT (SELECT CAST(count(*) - count(COLUMNS(*)) AS BIGINT) FROM cadastro_bronze)
ON COLUMNS(*) INTO NAME column_name VALUE nulls
"""


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct non-null values per column, compared as text."""
    return profiling.distinct_counts(bronze(spark, base_dir))


DISTINCT_COUNTS_SQL = """
UNPIVOT (SELECT CAST(count(DISTINCT COLUMNS(*)) AS BIGINT)
         FROM (SELECT * REPLACE (strftime(_carregado_em, '%Y-%m-%d %H:%M:%S') AS _carregado_em)
               FROM cadastro_bronze))
ON COLUMNS(*) INTO NAME column_name VALUE n_distinct
"""


def column_value_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows holding each non-null value of each column."""
    return profiling.value_counts(bronze(spark, base_dir)).select(
        "column_name", "value", F.col("n").cast("bigint")
    )


COLUMN_VALUE_FREQUENCIES_SQL = (
    _SQL_LONG + "SELECT column_name, value, CAST(count(*) AS BIGINT) AS n FROM u GROUP BY ALL"
)


def top_k_values(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent non-null values of every column, ranked."""
    return profiling.top_k_values(bronze(spark, base_dir), k)


TOP_K_VALUES_SQL = (
    _SQL_LONG
    + """, f AS (SELECT column_name, value, count(*) AS n FROM u GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS rank FROM f)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, CAST(n AS BIGINT) AS n FROM r WHERE rank <= 5
"""
)


def audit_profile_report(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The audit data dictionary: per column its nulls, distinct values and
    top-k values with counts as a JSON object (rank order)."""
    return profiling.profile_table(bronze(spark, base_dir), k).drop("position")


def export_profile_report(report: DataFrame, path: str) -> None:
    """Write the audit report as one ';'-separated UTF-8 CSV with a header,
    quotes escaped by doubling, rows in table order, into a new folder
    `path` (an existing one is an error). The report has one row per column,
    so a single output file is cheap."""
    ordered = report.orderBy("position").drop("position") if "position" in report.columns else report
    (
        ordered.coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("sep", ";")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def column_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of null or blank values per column."""
    return profiling.completeness(bronze(spark, base_dir))


def placeholder_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose trimmed pay grade is exactly a system placeholder."""
    b = bronze(spark, base_dir)
    t = strip_ws("padrao_cargo")
    one = b.agg(*[F.count_if(t == tok).alias(tok) for tok in GRADE_PLACEHOLDERS])
    return one.unpivot([], list(GRADE_PLACEHOLDERS), "token", "n").select("token", F.col("n").cast("bigint"))


PLACEHOLDER_COUNTS_SQL = """
SELECT token, CAST(count(b.padrao_cargo) AS BIGINT) AS n
FROM (VALUES ('-1'), ('-3')) v(token)
LEFT JOIN cadastro_bronze b ON regexp_replace(b.padrao_cargo, '^\\s+|\\s+$', '', 'g') = v.token
GROUP BY token
"""


def grade_pattern_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pay grade values classified by notation, every class present."""
    b = bronze(spark, base_dir).select(grade_pattern("padrao_cargo").alias("pattern"))
    one = b.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col("pattern") == p).alias(p) for p in GRADE_PATTERNS],
    )
    out = one.unpivot(["_rows"], list(GRADE_PATTERNS), "pattern", "n")
    pct = F.when(F.col("_rows") > 0, 100.0 * F.col("n") / F.col("_rows"))
    return out.select("pattern", F.col("n").cast("bigint"), pct.alias("pct"))


GRADE_PATTERN_MIX_SQL = """
WITH g AS (SELECT regexp_replace(padrao_cargo, '^\\s+|\\s+$', '', 'g') AS s FROM cadastro_bronze),
c AS (SELECT CASE
    WHEN s IS NULL OR s = '' THEN 'missing'
    WHEN s IN ('-1', '-3') THEN 'placeholder'
    WHEN regexp_full_match(upper(s), '(X{0,3})(IX|IV|V?I{0,3})') THEN 'roman'
    WHEN regexp_full_match(s, '0[0-9]+') THEN 'zero_padded'
    WHEN regexp_full_match(s, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric'
    ELSE 'text' END AS pattern FROM g)
SELECT p.pattern, CAST(count(c.pattern) AS BIGINT) AS n,
       100.0 * count(c.pattern) / (SELECT count(*) FROM cadastro_bronze) AS pct
FROM (VALUES ('missing'), ('placeholder'), ('roman'), ('zero_padded'), ('numeric'), ('text')) p(pattern)
LEFT JOIN c USING (pattern) GROUP BY p.pattern
"""


def status_value_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw employment status spelling, its normalised form and rows."""
    b = bronze(spark, base_dir)
    counts = b.groupBy(F.col("situacao_vinculo").alias("raw")).agg(F.count(F.lit(1)).alias("n"))
    norm = normalize_status("raw")
    return counts.select(
        "raw",
        norm.alias("normalized"),
        F.col("n").cast("bigint"),
        F.coalesce(norm.isin(*ACTIVE_STATUSES), F.lit(False)).alias("in_active_list"),
    )


STATUS_VALUE_MAP_SQL = """
WITH c AS (SELECT situacao_vinculo AS raw, count(*) AS n FROM cadastro_bronze GROUP BY 1),
n AS (SELECT raw, upper(regexp_replace(regexp_replace(raw, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS normalized, n FROM c)
SELECT raw, normalized, CAST(n AS BIGINT) AS n,
       coalesce(normalized IN ('ATIVO PERMANENTE', 'CONTRATO TEMPORARIO', 'NOMEADO CARGO COMIS.',
                               'CEDIDO/REQUISITADO', 'RESIDENCIA E PMM'), false) AS in_active_list
FROM n
"""


def date_validity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each text date column's values by class: missing, malformed,
    impossible, future (after the row's month) or valid."""
    b = bronze(spark, base_dir)
    mes = month_of_source("_arquivo_origem")
    classes = b.select(*[date_class(c, mes).alias(c) for c in DATE_COLUMNS])
    aggs = [F.count_if(F.col(c) == k).alias(f"{c}|{k}") for c in DATE_COLUMNS for k in DATE_CLASSES]
    one = classes.agg(*aggs)
    long = one.unpivot([], [f"`{n}`" for n in one.columns], "key", "n")
    parts = F.split(F.col("key"), r"\|")
    return long.select(
        parts[0].alias("column_name"), parts[1].alias("status"), F.col("n").cast("bigint")
    )


def completeness_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null-or-blank share of every source column per reference month, over
    the first load of each file."""
    b = loads.snapshot_rows(bronze(spark, base_dir))
    names = [c for c in b.columns if not c.startswith("_") and c != "mes"]
    types = dict(b.dtypes)
    flags = [
        ((F.col(n).isNull() | is_blank(n)) if types[n] == "string" else F.col(n).isNull()).alias(n)
        for n in names
    ]
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count_if(F.col(n)).alias(n) for n in names]
    per_month = b.select("mes", *flags).groupBy("mes").agg(*aggs)
    long = per_month.unpivot(["mes", "rows"], names, "column_name", "missing")
    return long.select(
        "mes",
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("missing").cast("bigint"),
        (100.0 * F.col("missing") / F.col("rows")).alias("missing_pct"),
    )


COMPLETENESS_BY_MONTH_SQL = f"""
WITH s AS (SELECT {SQL_MES} AS mes, * EXCLUDE (_arquivo_origem, _carregado_em) FROM ({SQL_FIRST_LOADS})),
f AS (SELECT mes, CAST(coalesce(regexp_replace(CAST(COLUMNS(* EXCLUDE (mes)) AS VARCHAR),
                                               '^\\s+|\\s+$', '', 'g'), '') = '' AS INTEGER)
      FROM s),
u AS (UNPIVOT f ON COLUMNS(* EXCLUDE (mes)) INTO NAME column_name VALUE flag)
SELECT mes, column_name, CAST(count(*) AS BIGINT) AS rows, CAST(sum(flag) AS BIGINT) AS missing,
       100.0 * sum(flag) / count(*) AS missing_pct
FROM u GROUP BY ALL
"""


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-null values per column estimated in one pass with
    fixed-size sketches."""
    return profiling.approx_distinct_counts(bronze(spark, base_dir))


def approx_top_values(spark: SparkSession, base_dir: str, support: float = 0.01) -> DataFrame:
    """Values held by at least `support` of the rows, per column, found with
    bounded-memory summaries."""
    return profiling.frequent_values(bronze(spark, base_dir), support)


DATE_VALIDITY_AUDIT_SQL = f"""
WITH s AS (SELECT {SQL_MES} AS mes, data_ingresso_cargofuncao, data_ingresso_orgao,
                  data_inicio_afastamento, data_termino_afastamento FROM cadastro_bronze),
u AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (v FOR column_name IN (
        data_ingresso_cargofuncao, data_ingresso_orgao, data_inicio_afastamento, data_termino_afastamento))),
c AS (SELECT column_name, CASE
        WHEN v IS NULL OR trim(v, ' \t\n\r') = '' THEN 'missing'
        WHEN NOT regexp_full_match(v, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN 'malformed'
        WHEN try_strptime(v, '%d/%m/%Y') IS NULL THEN 'impossible'
        WHEN CAST(try_strptime(v, '%d/%m/%Y') AS DATE) > last_day(CAST(strptime(mes, '%Y%m') AS DATE)) THEN 'future'
        ELSE 'valid' END AS status FROM u),
k AS (SELECT * FROM (VALUES ('data_ingresso_cargofuncao'), ('data_ingresso_orgao'), ('data_inicio_afastamento'),
                            ('data_termino_afastamento')) a(column_name),
                    (VALUES ('missing'), ('malformed'), ('impossible'), ('future'), ('valid')) b(status))
SELECT k.column_name, k.status, CAST(count(c.status) AS BIGINT) AS n
FROM k LEFT JOIN c USING (column_name, status) GROUP BY ALL
"""

COLUMN_COMPLETENESS_SQL = """
WITH s AS (SELECT * REPLACE (CAST(_carregado_em AS VARCHAR) AS _carregado_em,
                             CAST(id_servidor_portal AS VARCHAR) AS id_servidor_portal,
                             CAST(cod_uorg_lotacao AS VARCHAR) AS cod_uorg_lotacao,
                             CAST(cod_org_lotacao AS VARCHAR) AS cod_org_lotacao)
           FROM cadastro_bronze),
u AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (v FOR column_name IN (
        id_servidor_portal, nome, cpf, matricula, descricao_cargo, classe_cargo, referencia_cargo,
        padrao_cargo, nivel_cargo, sigla_funcao, nivel_funcao, funcao, cod_uorg_lotacao, uorg_lotacao,
        cod_org_lotacao, org_lotacao, uf_exercicio, situacao_vinculo, regime_juridico, jornada_de_trabalho,
        data_ingresso_cargofuncao, data_ingresso_orgao, data_inicio_afastamento, data_termino_afastamento,
        _arquivo_origem, _carregado_em)))
SELECT column_name, CAST(count_if(v IS NULL) AS BIGINT) AS nulls,
       CAST(count_if(v IS NOT NULL AND column_name NOT IN ('_carregado_em', 'id_servidor_portal', 'cod_uorg_lotacao',
                                                            'cod_org_lotacao')
                     AND regexp_replace(v, '^\\s+|\\s+$', '', 'g') = '') AS BIGINT) AS blanks,
       100.0 * (count_if(v IS NULL) + count_if(v IS NOT NULL AND column_name NOT IN ('_carregado_em',
                 'id_servidor_portal', 'cod_uorg_lotacao', 'cod_org_lotacao')
                 AND regexp_replace(v, '^\\s+|\\s+$', '', 'g') = '')) / count(*) AS missing_pct
FROM u GROUP BY 1
"""
