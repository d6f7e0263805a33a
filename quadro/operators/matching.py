"""Record linkage of register rows that lack a usable CPF.

Rows whose CPF is missing or malformed (masked, truncated, text) are linked
to known people (rows with a valid CPF in either register) by name,
admission date and organisation. Candidate pairs come only from equi-joins
on blocking keys, never from comparing every row with every person:

* ``name``: the same normalised name key and the same organisation;
* ``admission``: the same admission date, organisation and first name;
* ``sound``: the same phonetic code of the first and last name and the same
  admission date (spelling variants of one admission).

Every key pairs a name with an organisation or a date, so a common name or
the largest organisation alone never forms a block.

Each candidate is scored by name similarity (1 - Levenshtein distance /
longer length) plus agreement of admission date and organisation, and each
row keeps its best-scoring person above a threshold. Text that is no date
(`Sem informação`) neither forms a block nor counts as agreement, and a row
whose best score several people share is reported as ambiguous. A candidate found by
several blocking keys counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadro.functions.cpf import cpf_status, valid_cpf_keys, with_cpf_digits
from quadro.functions.dates import parse_br_date
from quadro.functions.text import name_key

ID = "id_servidor_portal"


def _people_rows(active: DataFrame, retired: DataFrame) -> DataFrame:
    a = active.select(
        F.lit("cadastro_bronze").alias("registro"), ID, "matricula", "nome", "cpf",
        parse_br_date("data_ingresso_orgao").cast("string").alias("admissao"), F.col("cod_org_lotacao").alias("org"),
    )
    r = retired.select(
        F.lit("aposentados_bronze").alias("registro"), ID, "matricula", "nome", "cpf",
        F.lit(None).cast("string").alias("admissao"), F.col("cod_org_lotacao").alias("org"),
    )
    rows = with_cpf_digits(a.unionByName(r))
    return rows.withColumn("status", cpf_status("cpf", "_cpf_digits")).withColumn("k", name_key("nome"))


def _keys(df: DataFrame) -> DataFrame:
    tokens = F.split(F.col("k"), " ")
    return df.withColumn("first", tokens[0]).withColumn("last", F.element_at(tokens, -1)).withColumn(
        "sound", F.concat_ws("|", F.soundex("first"), F.soundex("last"))
    )


def link_rows_without_cpf(active: DataFrame, retired: DataFrame, threshold: float = 0.85) -> DataFrame:
    """(registro, id_servidor_portal, matricula, nome, cpf_status,
    cpf_vinculado, id_vinculado, score, regra): the best known person for
    each distinct register row without a usable CPF, when its score reaches
    `threshold` (name similarity 0..1, plus 0.1 each for equal admission
    date and organisation, capped at 1). If people with different CPFs share
    the best score, both links are null and `regra` is 'ambiguous'."""
    rows = _people_rows(active, retired)
    known = _keys(
        valid_cpf_keys(
            rows.filter(F.col("k").isNotNull()).withColumn("id_vinculado", F.col(ID)),
            "_cpf_digits",
            ["id_vinculado", "k", "admissao", "org"],
            out="cpf_vinculado",
        )
    )
    lost = _keys(
        rows.filter(F.col("status").isin("missing", "malformed") & F.col("k").isNotNull())
        .select("registro", ID, "matricula", "nome", F.col("status").alias("cpf_status"), "k", "admissao", "org")
        .distinct()
    )
    left_cols = ["registro", ID, "matricula", "nome", "cpf_status", "k", "admissao", "org"]
    right = known.select(
        "cpf_vinculado", "id_vinculado", F.col("k").alias("k2"), F.col("admissao").alias("adm2"),
        F.col("org").alias("org2"), F.col("sound").alias("sound2"), F.col("first").alias("first2"),
    )
    by_name = (
        lost.filter(F.col("org").isNotNull())
        .join(right, (lost["k"] == right["k2"]) & (lost["org"] == right["org2"]))
        .select(*left_cols, *right.columns)
        .withColumn("regra", F.lit("name"))
    )
    by_adm = (
        lost.filter(F.col("admissao").isNotNull() & F.col("org").isNotNull())
        .join(
            right,
            (lost["admissao"] == right["adm2"]) & (lost["org"] == right["org2"]) & (lost["first"] == right["first2"]),
        )
        .select(*left_cols, *right.columns)
        .withColumn("regra", F.lit("admission"))
    )
    by_sound = (
        lost.filter(F.col("admissao").isNotNull())
        .join(right, (lost["sound"] == right["sound2"]) & (lost["admissao"] == right["adm2"]))
        .select(*left_cols, *right.columns)
        .withColumn("regra", F.lit("sound"))
    )
    cands = by_name.unionByName(by_adm).unionByName(by_sound)
    longer = F.greatest(F.length("k"), F.length("k2"))
    name_sim = F.lit(1.0) - F.levenshtein("k", "k2") / longer
    bonus = F.when(F.col("admissao") == F.col("adm2"), 0.1).otherwise(0.0) + F.when(
        F.col("org") == F.col("org2"), 0.1
    ).otherwise(0.0)
    scored = cands.withColumn("score", F.least(F.lit(1.0), name_sim + bonus))
    per_pair = scored.groupBy(*left_cols, "cpf_vinculado", "id_vinculado").agg(
        F.max("score").alias("score"), F.min("regra").alias("regra")
    )
    best = per_pair.filter(F.col("score") >= threshold)
    row = ["registro", ID, "matricula", "nome", "cpf_status", "admissao", "org"]
    top = best.withColumn("_top", F.max("score").over(Window.partitionBy(*row))).filter(F.col("score") == F.col("_top"))
    people = top.groupBy(*row).agg(
        F.min(F.struct("cpf_vinculado", "id_vinculado", "regra")).alias("p"),
        F.max("cpf_vinculado").alias("other"),
        F.max("score").alias("score"),
    )
    one = F.col("p.cpf_vinculado") == F.col("other")
    return people.select(
        "registro", ID, "matricula", "nome", "cpf_status",
        F.when(one, F.col("p.cpf_vinculado")).alias("cpf_vinculado"),
        F.when(one, F.col("p.id_vinculado")).alias("id_vinculado"),
        F.round("score", 4).alias("score"),
        F.when(one, F.col("p.regra")).otherwise("ambiguous").alias("regra"),
    )
