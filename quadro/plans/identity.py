"""Person identity across the active and retiree registers: conflicting
taxpayer ids, name spellings, masked ids, active/retired matching and
connected persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.functions.cpf import cpf11, cpf_unusable, masked_cpf_digits, valid_cpf_keys, with_cpf_digits
from quadro.functions.text import month_of_source, name_key
from quadro.operators import graph, loads
from quadro.operators.cleaning import silver_rules
from quadro.plans.common import REFERENCE_MONTH, bronze, retirees

ID = "id_servidor_portal"
MAT = "matricula"


def both_registers(spark: SparkSession, base_dir: str, cols: list[str]) -> DataFrame:
    """The given columns of the active and the retiree register, stacked."""
    return bronze(spark, base_dir).select(*cols).unionByName(retirees(spark, base_dir).select(*cols))


# DuckDB forms of the CPF rules for the reference SQL below.
SQL_CPF11 = (
    "CASE WHEN regexp_full_match(regexp_replace(regexp_replace(cpf, '^\\s+|\\s+$', '', 'g'), '[.\\-]', '', 'g'), "
    "'[0-9]{11}') THEN regexp_replace(regexp_replace(cpf, '^\\s+|\\s+$', '', 'g'), '[.\\-]', '', 'g') END"
)
SQL_VALID = """(NOT regexp_full_match({d}, '0{{11}}|1{{11}}|2{{11}}|3{{11}}|4{{11}}|5{{11}}|6{{11}}|7{{11}}|8{{11}}|9{{11}}')
 AND ((10*{d}[1]::INT + 9*{d}[2]::INT + 8*{d}[3]::INT + 7*{d}[4]::INT + 6*{d}[5]::INT + 5*{d}[6]::INT
       + 4*{d}[7]::INT + 3*{d}[8]::INT + 2*{d}[9]::INT) * 10) % 11 % 10 = {d}[10]::INT
 AND ((11*{d}[1]::INT + 10*{d}[2]::INT + 9*{d}[3]::INT + 8*{d}[4]::INT + 7*{d}[5]::INT + 6*{d}[6]::INT
       + 5*{d}[7]::INT + 4*{d}[8]::INT + 3*{d}[9]::INT + 2*{d}[10]::INT) * 10) % 11 % 10 = {d}[11]::INT)"""
SQL_NAME_KEY = (
    "strip_accents(upper(regexp_replace(regexp_replace(nome, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')))"
)
SQL_BOTH = """(SELECT id_servidor_portal, nome, cpf, matricula FROM cadastro_bronze
  UNION ALL SELECT id_servidor_portal, nome, cpf, matricula FROM aposentados_bronze)"""


def id_cpf_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Portal ids carrying two or more distinct 11-digit CPFs."""
    pairs = both_registers(spark, base_dir, [ID, "cpf"]).select(ID, cpf11("cpf").alias("c")).filter(
        F.col("c").isNotNull()
    ).distinct()
    per = pairs.groupBy(ID).agg(F.count(F.lit(1)).alias("n_cpfs"), F.sort_array(F.collect_list("c")).alias("cpfs"))
    return per.filter(F.col("n_cpfs") >= 2).select(ID, F.col("n_cpfs").cast("bigint"), "cpfs")


ID_CPF_CONFLICTS_SQL = f"""
WITH p AS (SELECT DISTINCT id_servidor_portal, {SQL_CPF11} AS c FROM {SQL_BOTH} WHERE {SQL_CPF11} IS NOT NULL)
SELECT id_servidor_portal, CAST(count(*) AS BIGINT) AS n_cpfs, list_sort(list(c)) AS cpfs
FROM p GROUP BY 1 HAVING count(*) >= 2
"""


def cpf_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid CPFs shared by several portal ids or by differently named
    people (names compared by their normalised key)."""
    rows = with_cpf_digits(both_registers(spark, base_dir, [ID, "nome", "cpf"])).withColumn("k", name_key("nome"))
    pairs = valid_cpf_keys(rows, "_cpf_digits", [ID, "k"])
    per = pairs.groupBy("cpf").agg(F.count_distinct(ID).alias("n_ids"), F.count_distinct("k").alias("n_names"))
    return per.filter((F.col("n_ids") > 1) | (F.col("n_names") > 1)).select(
        "cpf", F.col("n_ids").cast("bigint"), F.col("n_names").cast("bigint")
    )


CPF_CONFLICTS_SQL = f"""
WITH r AS (SELECT {SQL_CPF11} AS cpf, id_servidor_portal, {SQL_NAME_KEY} AS k FROM {SQL_BOTH}),
v AS (SELECT * FROM r WHERE cpf IS NOT NULL AND {SQL_VALID.format(d='cpf')})
SELECT cpf, CAST(count(DISTINCT id_servidor_portal) AS BIGINT) AS n_ids, CAST(count(DISTINCT k) AS BIGINT) AS n_names
FROM v GROUP BY 1 HAVING count(DISTINCT id_servidor_portal) > 1 OR count(DISTINCT k) > 1
"""


def name_variants_per_person(spark: SparkSession, base_dir: str) -> DataFrame:
    """Portal ids whose name is written in several ways, and whether the
    spellings agree once normalised."""
    rows = both_registers(spark, base_dir, [ID, "nome"]).filter(F.col("nome").isNotNull())
    per = rows.groupBy(ID).agg(
        F.count_distinct("nome").alias("n_raw"), F.count_distinct(name_key("nome")).alias("n_keys")
    )
    return per.filter(F.col("n_raw") >= 2).select(
        ID, F.col("n_raw").cast("bigint"), F.col("n_keys").cast("bigint"), (F.col("n_keys") == 1).alias("agree")
    )


NAME_VARIANTS_PER_PERSON_SQL = f"""
SELECT id_servidor_portal, CAST(count(DISTINCT nome) AS BIGINT) AS n_raw,
       CAST(count(DISTINCT {SQL_NAME_KEY}) AS BIGINT) AS n_keys, count(DISTINCT {SQL_NAME_KEY}) = 1 AS agree
FROM {SQL_BOTH} WHERE nome IS NOT NULL GROUP BY 1 HAVING count(DISTINCT nome) >= 2
"""


def masked_cpf_name_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Masked CPFs (***.ddd.ddd-**) resolved to full valid CPFs that share
    the six visible digits and the person's name key; resolved only when
    exactly one candidate fits. The join is an equi-join on (name key, six
    digits), so no name is compared with every CPF."""
    rows = both_registers(spark, base_dir, ["nome", "cpf"])
    masked = rows.select(
        F.col("cpf").alias("cpf_mascarado"), name_key("nome").alias("nome_chave"), masked_cpf_digits("cpf").alias("six")
    ).filter(F.col("six").isNotNull()).distinct()
    named = with_cpf_digits(rows).withColumn("nome_chave", name_key("nome")).filter(F.col("nome_chave").isNotNull())
    cands = valid_cpf_keys(named, "_cpf_digits", ["nome_chave"], out="full").withColumn("six", F.substring("full", 4, 6))
    j = masked.join(cands, ["nome_chave", "six"], "left")
    per = j.groupBy("cpf_mascarado", "nome_chave").agg(
        F.count_distinct("full").alias("n_candidates"), F.max("full").alias("_one")
    )
    return per.select(
        "cpf_mascarado",
        "nome_chave",
        F.col("n_candidates").cast("bigint"),
        F.when(F.col("n_candidates") == 1, F.col("_one")).alias("cpf_resolvido"),
    )


MASKED_CPF_NAME_MATCH_SQL = f"""
WITH r AS {SQL_BOTH},
m AS (SELECT DISTINCT cpf AS cpf_mascarado, {SQL_NAME_KEY} AS nome_chave,
             regexp_extract(regexp_replace(cpf, '^\\s+|\\s+$', '', 'g'), '^\\*\\*\\*\\.([0-9]{{3}})\\.([0-9]{{3}})-\\*\\*$', 1)
             || regexp_extract(regexp_replace(cpf, '^\\s+|\\s+$', '', 'g'), '^\\*\\*\\*\\.([0-9]{{3}})\\.([0-9]{{3}})-\\*\\*$', 2) AS six
      FROM r WHERE regexp_full_match(regexp_replace(cpf, '^\\s+|\\s+$', '', 'g'), '\\*\\*\\*\\.[0-9]{{3}}\\.[0-9]{{3}}-\\*\\*')),
c0 AS (SELECT DISTINCT {SQL_CPF11} AS cand, {SQL_NAME_KEY} AS nome_chave FROM r),
c AS (SELECT *, substr(cand, 4, 6) AS six FROM c0 WHERE cand IS NOT NULL AND nome_chave IS NOT NULL AND {SQL_VALID.format(d='cand')})
SELECT m.cpf_mascarado, m.nome_chave, CAST(count(DISTINCT c.cand) AS BIGINT) AS n_candidates,
       CASE WHEN count(DISTINCT c.cand) = 1 THEN max(c.cand) END AS cpf_resolvido
FROM m LEFT JOIN c ON m.nome_chave = c.nome_chave AND m.six = c.six
GROUP BY 1, 2
"""


def recover_missing_cpf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active-register rows whose CPF is missing or unreadable, with
    n_candidatos, the valid CPFs that either register has under the same portal
    id, and cpf_recuperado, that CPF if there is exactly one. For a masked CPF
    only those with its visible digits are candidates. `cpf` stays as it is.

    Candidates are counted per id, and per id and visible digits, so each row
    meets one row of counts and ids with many rows multiply nothing."""
    b = bronze(spark, base_dir)
    known = valid_cpf_keys(with_cpf_digits(both_registers(spark, base_dir, [ID, "cpf"])), "_cpf_digits", [ID], out="full")
    visible = F.explode(F.array(F.lit(""), F.substring("full", 4, 6)))
    found = known.select(ID, "full", visible.alias("six")).groupBy(ID, "six").agg(F.count(F.lit(1)).alias("n"), F.max("full").alias("one"))
    rows = b.where(F.coalesce(cpf_unusable("cpf"), F.lit(True))).withColumn("six", F.coalesce(masked_cpf_digits("cpf"), F.lit("")))
    return rows.join(found, [ID, "six"], "left").select(
        *b.columns, F.coalesce("n", F.lit(0)).alias("n_candidatos"), F.when(F.col("n") == 1, F.col("one")).alias("cpf_recuperado")
    )


RECOVER_MISSING_CPF_SQL = f"""
WITH k AS (SELECT DISTINCT id_servidor_portal AS id, {SQL_CPF11} AS c FROM {SQL_BOTH}),
v AS (SELECT * FROM k WHERE c IS NOT NULL AND {SQL_VALID.format(d='c')}),
r AS (SELECT *, row_number() OVER () AS row_id, regexp_replace(cpf, '^\\s+|\\s+$', '', 'g') AS t FROM cadastro_bronze WHERE {SQL_CPF11} IS NULL),
n AS (SELECT r.row_id, count(*) AS n, min(c) AS c FROM r JOIN v ON v.id = r.id_servidor_portal
        AND (NOT coalesce(regexp_full_match(t, '\\*\\*\\*\\.[0-9]{{3}}\\.[0-9]{{3}}-\\*\\*'), false)
             OR substr(c, 4, 6) = substr(t, 5, 3) || substr(t, 9, 3)) GROUP BY 1)
SELECT r.* EXCLUDE (row_id, t), coalesce(n.n, 0) AS n_candidatos, CASE WHEN n.n = 1 THEN n.c END AS cpf_recuperado
FROM r LEFT JOIN n USING (row_id)
"""


def active_silver_rows(b: DataFrame, month: str = REFERENCE_MONTH) -> DataFrame:
    """Rows of one month, first load of each file, passing the silver rules."""
    rows = loads.latest_month_rows(b, month, first_load_only=True)
    for _, cond in silver_rules():
        rows = rows.filter(cond)
    return rows


def match_active_retired(spark: SparkSession, base_dir: str, month: str = REFERENCE_MONTH) -> DataFrame:
    """Each CPF labelled active only, retired only or both. Rows are counted
    per side before the full outer join, so a person's several rows are
    never multiplied."""
    active = (
        active_silver_rows(bronze(spark, base_dir), month)
        .select(cpf11("cpf").alias("cpf"))
        .filter(F.col("cpf").isNotNull())
        .groupBy("cpf")
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    retired = (
        retirees(spark, base_dir)
        .select(cpf11("cpf").alias("cpf"))
        .filter(F.col("cpf").isNotNull())
        .groupBy("cpf")
        .agg(F.count(F.lit(1)).alias("n_retired"))
    )
    j = active.join(retired, "cpf", "full")
    na = F.coalesce(F.col("n_active"), F.lit(0)).cast("bigint")
    nr = F.coalesce(F.col("n_retired"), F.lit(0)).cast("bigint")
    status = F.when((na > 0) & (nr > 0), "both").when(na > 0, "active_only").otherwise("retired_only")
    return j.select("cpf", na.alias("n_active"), nr.alias("n_retired"), status.alias("status"))


def write_matches(matches: DataFrame, database: str) -> None:
    """Replace stg_movimentacoes with the active/retired labels."""
    from quadro.sources import store

    store.replace_table(matches, database, "stg_movimentacoes")


MATCH_ACTIVE_RETIRED_SQL = f"""
WITH f AS (SELECT _arquivo_origem, min(_carregado_em) AS m FROM cadastro_bronze GROUP BY 1),
a AS (SELECT {SQL_CPF11} AS cpf, count(*) AS n FROM cadastro_bronze b JOIN f
        ON b._arquivo_origem = f._arquivo_origem AND b._carregado_em = f.m
      WHERE regexp_extract(b._arquivo_origem, 'siape/([0-9]{{6}})', 1) = '202511' AND b.cpf IS NOT NULL
        AND b.situacao_vinculo IN ('ATIVO PERMANENTE', 'CONTRATO TEMPORARIO', 'NOMEADO CARGO COMIS.',
                                   'CEDIDO/REQUISITADO', 'RESIDENCIA E PMM')
        AND {SQL_CPF11} IS NOT NULL GROUP BY 1),
r AS (SELECT {SQL_CPF11} AS cpf, count(*) AS n FROM aposentados_bronze WHERE {SQL_CPF11} IS NOT NULL GROUP BY 1)
SELECT coalesce(a.cpf, r.cpf) AS cpf, CAST(coalesce(a.n, 0) AS BIGINT) AS n_active,
       CAST(coalesce(r.n, 0) AS BIGINT) AS n_retired,
       CASE WHEN a.n > 0 AND r.n > 0 THEN 'both' WHEN a.n > 0 THEN 'active_only' ELSE 'retired_only' END AS status
FROM a FULL OUTER JOIN r ON a.cpf = r.cpf
"""


def retirement_transitions(spark: SparkSession, base_dir: str, month: str = REFERENCE_MONTH) -> DataFrame:
    """Bonds whose last active month is before `month` and that appear in
    the retiree register, with the retirement date text."""
    b = bronze(spark, base_dir).filter(F.col(MAT).isNotNull())
    last = b.groupBy(ID, MAT).agg(F.max(month_of_source("_arquivo_origem")).alias("last_active_month"))
    last = last.filter(F.col("last_active_month") < month)
    r = retirees(spark, base_dir).filter(F.col(MAT).isNotNull()).groupBy(ID, MAT).agg(
        F.min("data_aposentadoria").alias("data_aposentadoria")
    )
    return last.join(r, [ID, MAT], "inner").select(ID, MAT, "last_active_month", "data_aposentadoria")


RETIREMENT_TRANSITIONS_SQL = """
WITH l AS (SELECT id_servidor_portal, matricula,
                  max(nullif(regexp_extract(_arquivo_origem, 'siape/([0-9]{6})', 1), '')) AS last_active_month
           FROM cadastro_bronze WHERE matricula IS NOT NULL GROUP BY ALL),
r AS (SELECT id_servidor_portal, matricula, min(data_aposentadoria) AS data_aposentadoria
      FROM aposentados_bronze WHERE matricula IS NOT NULL GROUP BY ALL)
SELECT l.id_servidor_portal, l.matricula, l.last_active_month, r.data_aposentadoria
FROM l JOIN r USING (id_servidor_portal, matricula) WHERE l.last_active_month < '202511'
"""


def person_identity_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Portal ids grouped into persons: ids and valid CPFs that occur on the
    same row are linked, and persons are the connected components of those
    links. person_id is the smallest id of the component."""
    rows = both_registers(spark, base_dir, [ID, "cpf"])
    ids = rows.select(ID).distinct()
    links = valid_cpf_keys(with_cpf_digits(rows), "_cpf_digits", [ID])
    return graph.id_key_components(ids, links, ID, "cpf")


def fuzzy_person_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows without a usable CPF linked to known people by name, admission
    date and organisation; see quadro.operators.matching."""
    from quadro.operators.matching import link_rows_without_cpf

    return link_rows_without_cpf(bronze(spark, base_dir), retirees(spark, base_dir))

