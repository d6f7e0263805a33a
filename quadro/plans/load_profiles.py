"""Every bronze load on its own: its size, the rows silver took from it, whether
a repeated load is a true copy, and the column profile kept load by load."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadro.functions.text import as_text
from quadro.operators import cleaning, loads, profiling
from quadro.plans.common import BRONZE, bronze, load_log
from quadro.plans.silver import BUILD_SILVER_SERVIDORES_SQL
from quadro.sources import store
from quadro.sources.tables import bounded_side

LOAD = [loads.FILE, loads.LOADED_AT]
BOND = ["id_servidor_portal", "matricula"]


def finished_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """(_arquivo_origem, _carregado_em, id_carga) of the log's successful
    loads of the active register; the smallest id where several match."""
    done = load_log(spark, base_dir).where((F.col("status") == "SUCESSO") & (F.col("tabela_destino") == BRONZE))
    return done.groupBy(F.col("arquivo").alias(loads.FILE), F.col("iniciado_em").alias(loads.LOADED_AT)).agg(F.min("id_carga").alias("id_carga"))


def bronze_load_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct bonds and uncompressed bytes of every load found in the
    table or logged as successful; a logged load without rows has zeros.

    Rows are first added up per bond, so a load of any size spreads over all
    tasks and no distinct set is held."""
    b = bronze(spark, base_dir)
    size = lambda name, kind: F.octet_length(F.col(name)) if kind == "string" else F.when(F.col(name).isNotNull(), 8)
    row_bytes = sum((F.coalesce(size(n, t), F.lit(0)).cast("bigint") for n, t in b.dtypes), F.lit(0).cast("bigint"))
    bonds = b.groupBy(*LOAD, *BOND).agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes).alias("bytes"))
    found = bonds.select(*LOAD, "rows", F.lit(1).alias("bonds"), "bytes")
    logged = finished_loads(spark, base_dir).select(*LOAD, *[F.lit(0).alias(c) for c in ("rows", "bonds", "bytes")])
    return found.unionByName(logged).groupBy(*LOAD).agg(*[F.sum(c).alias(c) for c in ("rows", "bonds", "bytes")])


_SQL_TEXTS = (
    "nome cpf matricula descricao_cargo classe_cargo referencia_cargo padrao_cargo nivel_cargo sigla_funcao nivel_funcao funcao "
    "uorg_lotacao org_lotacao uf_exercicio situacao_vinculo regime_juridico jornada_de_trabalho data_ingresso_cargofuncao "
    "data_ingresso_orgao data_inicio_afastamento data_termino_afastamento _arquivo_origem"
).split()
_SQL_NUMBERS = ["id_servidor_portal", "cod_uorg_lotacao", "cod_org_lotacao", "_carregado_em"]
_SQL_BYTES = " + ".join([f"coalesce(strlen({c}), 0)" for c in _SQL_TEXTS] + [f"CASE WHEN {c} IS NULL THEN 0 ELSE 8 END" for c in _SQL_NUMBERS])

BRONZE_LOAD_SIZES_SQL = f"""
WITH t AS (SELECT _arquivo_origem, _carregado_em, count(*) AS rows, sum({_SQL_BYTES}) AS bytes FROM cadastro_bronze GROUP BY 1, 2),
v AS (SELECT _arquivo_origem, _carregado_em, count(*) AS bonds
      FROM (SELECT DISTINCT _arquivo_origem, _carregado_em, id_servidor_portal, matricula FROM cadastro_bronze) GROUP BY 1, 2),
l AS (SELECT DISTINCT arquivo AS _arquivo_origem, iniciado_em AS _carregado_em FROM registro_cargas
      WHERE status = 'SUCESSO' AND tabela_destino = 'cadastro_bronze')
SELECT _arquivo_origem, _carregado_em, CAST(coalesce(t.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(v.bonds, 0) AS BIGINT) AS bonds, CAST(coalesce(t.bytes, 0) AS BIGINT) AS bytes
FROM t JOIN v USING (_arquivo_origem, _carregado_em) FULL JOIN l USING (_arquivo_origem, _carregado_em)
"""


def silver_row_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every silver row with the log id of its load (null if the log has none)
    and ordem_carga: 1 for its file's first load, 2 for the second, and so on.
    Only the list of loads is joined to the rows."""
    b = bronze(spark, base_dir)
    order = F.row_number().over(Window.partitionBy(loads.FILE).orderBy(loads.LOADED_AT))
    found = b.select(*LOAD).distinct().withColumn("ordem_carga", order)
    known = found.join(finished_loads(spark, base_dir), LOAD, "left").select(*LOAD, "id_carga", "ordem_carga")
    silver = cleaning.build_silver(b)
    return silver.join(bounded_side(known), LOAD, "left").select(*silver.columns, "id_carga", "ordem_carga")


SILVER_ROW_LINEAGE_SQL = f"""
WITH silver AS ({BUILD_SILVER_SERVIDORES_SQL}),
o AS (SELECT _arquivo_origem, _carregado_em,
                  CAST(row_number() OVER (PARTITION BY _arquivo_origem ORDER BY _carregado_em) AS INTEGER) AS ordem_carga
           FROM (SELECT DISTINCT _arquivo_origem, _carregado_em FROM cadastro_bronze)),
l AS (SELECT arquivo AS _arquivo_origem, iniciado_em AS _carregado_em, min(id_carga) AS id_carga FROM registro_cargas
      WHERE status = 'SUCESSO' AND tabela_destino = 'cadastro_bronze' GROUP BY ALL)
SELECT s.*, l.id_carga, o.ordem_carga
FROM silver s JOIN o USING (_arquivo_origem, _carregado_em) LEFT JOIN l USING (_arquivo_origem, _carregado_em)
"""


def compare_reloads(rows: DataFrame) -> DataFrame:
    """Each later load of a file against its first one, over all columns but the
    load time: _arquivo_origem, _carregado_em, first_rows, rows, missing, added,
    identical. Repeated rows count as often as they occur.

    Only files loaded more than once are compared. Equal rows are counted
    before they are shuffled, and what a row's loads share is worked out where
    their few counts meet."""
    times = rows.groupBy(loads.FILE).agg(F.min(loads.LOADED_AT).alias("first"), F.max(loads.LOADED_AT).alias("last"))
    again = rows.join(bounded_side(times.where("first < last")), loads.FILE)
    data = [c for c in rows.columns if c != loads.LOADED_AT]
    per_load = again.groupBy(*data, loads.LOADED_AT, "first").agg(F.count(F.lit(1)).alias("n"))
    of_row = per_load.groupBy(*data, "first").agg(F.collect_list(F.struct(loads.LOADED_AT, "n")).alias("found"))
    n_first = F.aggregate("found", F.lit(0).cast("bigint"), lambda total, x: total + F.when(x[loads.LOADED_AT] == F.col("first"), x["n"]).otherwise(0))
    shared = of_row.withColumn("n_first", n_first).select(loads.FILE, "first", "n_first", F.explode("found").alias("x"))
    totals = shared.groupBy(loads.FILE, "first", f"x.{loads.LOADED_AT}").agg(
        F.sum("x.n").alias("rows"), F.sum(F.least("x.n", "n_first")).alias("shared")
    )
    first = totals.where(F.col(loads.LOADED_AT) == F.col("first")).select(loads.FILE, F.col("rows").alias("first_rows"))
    missing, added = F.col("first_rows") - F.col("shared"), F.col("rows") - F.col("shared")
    return totals.where(F.col(loads.LOADED_AT) > F.col("first")).join(first, loads.FILE).select(
        *LOAD, "first_rows", "rows", missing.alias("missing"), added.alias("added"), ((missing == 0) & (added == 0)).alias("identical")
    )


def verify_reloaded_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether repeated loads of active-register files are true copies."""
    return compare_reloads(bronze(spark, base_dir))


VERIFY_RELOADED_FILES_SQL = """
WITH f AS (SELECT _arquivo_origem, min(_carregado_em) AS t FROM cadastro_bronze GROUP BY 1),
a AS (SELECT b.* EXCLUDE (_carregado_em) FROM cadastro_bronze b JOIN f ON b._arquivo_origem = f._arquivo_origem AND b._carregado_em = f.t),
b AS (SELECT b.* FROM cadastro_bronze b JOIN f ON b._arquivo_origem = f._arquivo_origem AND b._carregado_em > f.t),
k AS (SELECT DISTINCT _arquivo_origem, _carregado_em FROM b),
one AS (SELECT a.*, k._carregado_em FROM a JOIN k USING (_arquivo_origem)),
two AS (SELECT * EXCLUDE (_carregado_em), _carregado_em FROM b),
m AS (SELECT _arquivo_origem, _carregado_em, count(*) AS n FROM (SELECT * FROM one EXCEPT ALL SELECT * FROM two) GROUP BY ALL),
p AS (SELECT _arquivo_origem, _carregado_em, count(*) AS n FROM (SELECT * FROM two EXCEPT ALL SELECT * FROM one) GROUP BY ALL)
SELECT k._arquivo_origem, k._carregado_em,
       (SELECT count(*) FROM a WHERE a._arquivo_origem = k._arquivo_origem) AS first_rows,
       (SELECT count(*) FROM b WHERE b._arquivo_origem = k._arquivo_origem AND b._carregado_em = k._carregado_em) AS rows,
       coalesce(m.n, 0) AS missing, coalesce(p.n, 0) AS added, m.n IS NULL AND p.n IS NULL AS identical
FROM k LEFT JOIN m USING (_arquivo_origem, _carregado_em) LEFT JOIN p USING (_arquivo_origem, _carregado_em)
"""

PROFILE = "perfil_cargas"
SEEN = "valores_vistos"
MOST_ROWS = 1 << 40  # above the rows of any load


def run_audit_new_loads(spark: SparkSession, bronze_rows: DataFrame, database: str, k: int = 5) -> DataFrame:
    """Audit the loads that the stored profile lacks and return the whole
    profile: per load and column its rows, nulls, values no earlier load had
    (with the `k` most frequent) and the totals up to that load.

    Only new loads are read. Values first seen in each load are stored beside
    the profile, so later loads are compared with those, not with old rows. If
    a load turns up that is older than one audited before, later figures would
    be wrong, and all loads are audited anew."""
    keys = bronze_rows.select(*LOAD).distinct()
    at = F.struct(F.col(loads.LOADED_AT), F.col(loads.FILE))
    audited = seen = None
    if store.table_exists(spark, database, PROFILE):
        audited = spark.table(f"`{database}`.`{PROFILE}`")
        done = audited.select(*LOAD).distinct()
        new = keys.join(done, LOAD, "left_anti")
        first_new, last_done = new.agg(F.min(at)).first()[0], done.agg(F.max(at)).first()[0]
        if not first_new:
            return audited
        if tuple(first_new) > tuple(last_done):
            keys = new
            # A run that stopped may have left values of loads it never profiled.
            seen = spark.table(f"`{database}`.`{SEEN}`").join(bounded_side(done), LOAD, "left_semi")
        else:
            audited = None
    # Loads go by their place in time: one row per load is numbered here, and
    # every value of the table then carries a number instead of a file's name.
    order = F.row_number().over(Window.orderBy(loads.LOADED_AT, loads.FILE))
    keys = bounded_side(keys.withColumn("load", order.cast("bigint")))

    text = [as_text(F.col(c), t).alias(c) for c, t in bronze_rows.dtypes]
    rows = bronze_rows.join(keys, LOAD).select("load", *text)
    # A value carries its column's place in the table: tasks hold very many of these keys.
    values = rows.select("load", F.posexplode(F.array(*bronze_rows.columns)).alias("place", profiling.VALUE)).where(F.col(profiling.VALUE).isNotNull())
    counts = values.groupBy("load", "place", profiling.VALUE).agg(F.count(F.lit(1)).alias("n"))
    # The least load and its count in one number, which needs no sorting.
    first = counts.groupBy("place", profiling.VALUE).agg(F.min(F.col("load") * MOST_ROWS + F.col("n")).alias("x"))
    name = F.get(F.array(*map(F.lit, bronze_rows.columns)), F.col("place")).alias(profiling.COLUMN)
    first = first.select(F.shiftright("x", 40).alias("load"), name, profiling.VALUE, (F.col("x") % MOST_ROWS).alias("n"))
    if seen is not None:
        first = first.join(seen, [profiling.COLUMN, profiling.VALUE], "left_anti")
    named = lambda df: df.join(keys, "load").select(*LOAD, *[c for c in df.columns if c != "load"])
    if audited is None:
        store.replace_table(named(first), database, SEEN)
    else:
        store.append_by_name(named(first), database, SEEN)
    first = spark.table(f"`{database}`.`{SEEN}`").join(keys, LOAD, "left_semi")
    if audited is not None:
        first = first.distinct()  # a run that stopped may have stored the same values

    column = F.col(profiling.COLUMN).alias("coluna")
    # Rows and nulls take one row of numbers per load, not another count of every value.
    nulls = [F.count_if(F.col(c).isNull()).alias(c) for c in bronze_rows.columns]
    sizes = rows.groupBy("load").agg(F.count(F.lit(1)).alias("_rows"), *nulls).unpivot(["load", "_rows"], bronze_rows.columns, "coluna", "nulos")
    sizes = sizes.withColumnRenamed("_rows", "linhas")
    best = Window.partitionBy(*LOAD, profiling.COLUMN).orderBy(F.desc("n"), profiling.VALUE)
    top = first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    top = top.groupBy(*LOAD, column).agg(F.sort_array(F.collect_list(F.struct("rank", profiling.VALUE, "n"))).alias("top"))
    fresh = first.groupBy(*LOAD, column).agg(F.count(F.lit(1)).alias("novos"))
    per_load = named(sizes).join(fresh, [*LOAD, "coluna"], "left").join(top, [*LOAD, "coluna"], "left").fillna(0, ["novos"])
    so_far = Window.partitionBy("coluna").orderBy(loads.LOADED_AT, loads.FILE).rowsBetween(Window.unboundedPreceding, 0)
    if audited is None:
        per_load = per_load.withColumns({"nulos_antes": F.lit(0), "unicos_antes": F.lit(0)})
    else:
        latest = audited.groupBy("coluna").agg(F.max_by(F.struct("nulos_total", "unicos_total"), at).alias("t"))
        before = latest.select("coluna", F.col("t.nulos_total").alias("nulos_antes"), F.col("t.unicos_total").alias("unicos_antes"))
        per_load = per_load.join(before, "coluna", "left")
    profile = per_load.select(
        *LOAD, "coluna", "linhas", "nulos", "novos",
        F.coalesce(profiling.top_as_json("top"), F.lit("{}")).alias("exemplos_novos"),
        (F.sum("nulos").over(so_far) + F.coalesce("nulos_antes", F.lit(0))).alias("nulos_total"),
        (F.sum("novos").over(so_far) + F.coalesce("unicos_antes", F.lit(0))).alias("unicos_total"),
    )
    if audited is None:
        store.replace_table(profile, database, PROFILE)
    else:
        store.append_by_name(profile, database, PROFILE)
    return spark.table(f"`{database}`.`{PROFILE}`")


def audit_new_loads(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """The column profile of the active register, load by load. By default it
    fills a new database; name one to audit only what came since."""
    return run_audit_new_loads(spark, bronze(spark, base_dir), database or f"auditoria_{uuid.uuid4().hex[:12]}")
