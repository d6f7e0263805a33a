"""Bond history built from the monthly snapshots: current state, versioned
history (type-2 slowly changing dimension) and month-to-month movements.

A bond is (id_servidor_portal, matricula), with a null matricula being one
value. Snapshot rows are the rows of each file's first load, with the
reference month `mes` taken from the file name, so a month loaded late still
counts in its own month and a reloaded file adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadro.functions.dates import month_first_day
from quadro.operators import loads
from quadro.plans.common import SQL_FIRST_LOADS, SQL_MES, bronze
from quadro.sources import store
from quadro.sources.tables import bounded_side

ID = "id_servidor_portal"
MAT = "matricula"
BOND = [ID, MAT]
TRACKED = ["padrao_cargo", "cod_uorg_lotacao", "situacao_vinculo"]


def latest_per_bond(rows: DataFrame) -> DataFrame:
    """One row per bond: the row of its greatest reference month, and among
    that month's rows the one loaded last (the greatest row when several
    still differ, so the choice never depends on partitioning). One
    aggregate with partial combining before the shuffle."""
    cols = [c for c in rows.columns if c not in BOND]
    key = F.struct(F.col("mes").alias("_m"), F.col("_carregado_em").alias("_t"), F.struct(*cols).alias("r"))
    picked = rows.groupBy(*BOND).agg(F.max(key).alias("k"))
    return picked.select(*BOND, "k.r.*")


def current_state(rows: DataFrame) -> DataFrame:
    """The current-bond table from snapshot rows (or from an earlier
    current-bond table unioned with new snapshot rows: the result is the
    same in any order and idempotent)."""
    latest = latest_per_bond(rows)
    newest = rows.agg(F.max("mes")).scalar()
    out = latest.withColumn("ultimo_mes", F.col("mes")).withColumn(
        "presente_no_ultimo_mes", F.col("mes") == newest
    )
    return out.drop("mes")


def current_bonds_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per bond with all bronze columns from its latest reference
    month, that month, and whether it is the newest month of the table."""
    b = bronze(spark, base_dir)
    snap = loads.snapshot_rows(b)
    return current_state(snap).select(*b.columns, "ultimo_mes", "presente_no_ultimo_mes")


def first_load_rows(new_rows: DataFrame, database: str, loads_table: str) -> tuple[DataFrame, DataFrame]:
    """The rows of `new_rows` that came with the first load of their file, and
    the first load of every file merged so far. `loads_table` remembers them, so
    a reload that arrives on its own is known as one."""
    spark = new_rows.sparkSession
    first = loads.first_loads(new_rows)
    if store.table_exists(spark, database, loads_table):
        first = first.unionByName(spark.table(f"`{database}`.`{loads_table}`")).groupBy(loads.FILE).agg(F.min(loads.LOADED_AT).alias(loads.LOADED_AT))
    return new_rows.join(bounded_side(first), [loads.FILE, loads.LOADED_AT], "left_semi"), first


def merge_current_bonds(spark: SparkSession, new_bronze_rows: DataFrame, database: str, table: str = "servidores_atual") -> DataFrame:
    """Merge new loads into the current-bond table: changed bonds are updated,
    new ones inserted, absent ones flagged through presente_no_ultimo_mes. The
    stored rows take part as rows of their own ultimo_mes, so merging the same
    input again changes nothing and months that load late never override later
    ones. Files may come in any order; the loads of one file come as they were
    made, and only the first one counts."""
    cols = new_bronze_rows.columns
    rows, first = first_load_rows(new_bronze_rows, database, f"{table}_cargas")
    snap = loads.with_month(rows).select(*cols, "mes")
    if store.table_exists(spark, database, table):
        old = spark.table(f"`{database}`.`{table}`").withColumn("mes", F.col("ultimo_mes"))
        snap = snap.unionByName(old.select(*cols, "mes"))
    merged = current_state(snap).select(*cols, "ultimo_mes", "presente_no_ultimo_mes")
    store.replace_table(merged, database, table)
    store.replace_table(first, database, f"{table}_cargas")
    return spark.table(f"`{database}`.`{table}`")


def month_rows_per_bond(snap: DataFrame) -> DataFrame:
    """One row per (bond, mes) with the tracked values: the row loaded last,
    ties broken by the smallest tracked values as text (nulls first). One
    aggregate: min_by over (negated load time, values as text), so a
    bond-month with very many rows is combined map-side, never sorted in
    one task."""
    order = F.struct(
        (-F.unix_micros(F.col("_carregado_em").cast("timestamp"))).alias("t"),
        *[F.col(c).cast("string").alias(f"s{i}") for i, c in enumerate(TRACKED)],
    )
    picked = snap.groupBy(*BOND, "mes").agg(F.min_by(F.struct(*TRACKED), order).alias("v"), F.max(loads.LOADED_AT).alias(loads.LOADED_AT))
    return picked.select(*BOND, "mes", loads.LOADED_AT, *[F.col(f"v.{c}").alias(c) for c in TRACKED])


def versions(per_month: DataFrame) -> DataFrame:
    """Maximal runs of a bond's present months with equal tracked values. `meses`
    lists each run's months with their load times."""
    w = Window.partitionBy(*BOND).orderBy("mes")
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag("mes").over(w).isNull()
    flagged = per_month.withColumn("_new", (first | changed).cast("int")).withColumn(
        "_last", F.max("mes").over(Window.partitionBy(*BOND))
    )
    flagged = flagged.withColumn("_v", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = flagged.groupBy(*BOND, "_v").agg(
        F.min("mes").alias("valid_from"),
        F.max("mes").alias("valid_to"),
        F.max("_last").alias("_last"),
        *[F.first(c, ignorenulls=False).alias(c) for c in TRACKED],
        F.sort_array(F.collect_list(F.struct("mes", loads.LOADED_AT))).alias("meses"),
    )
    return runs.select(
        *BOND,
        "valid_from",
        "valid_to",
        *TRACKED,
        (F.col("valid_to") == F.col("_last")).alias("is_current"),
        "meses",
    )


def bond_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned history of each bond's grade, unit and status: one row per
    period in which they stayed the same."""
    snap = loads.snapshot_rows(bronze(spark, base_dir))
    return versions(month_rows_per_bond(snap)).drop("meses")


def merge_bond_history(spark: SparkSession, new_bronze_rows: DataFrame, database: str, table: str = "historico_vinculos") -> DataFrame:
    """Merge new loads into the stored history, closing superseded versions.

    Each stored version keeps the months it was present in (`meses`), so a month
    that loads late may split it, and the table always equals
    `bond_history_scd2` over all loads so far. Files may come in any order; of
    the loads of one file only the first one counts."""
    rows, first = first_load_rows(new_bronze_rows, database, f"{table}_cargas")
    months = loads.with_month(rows).select(*BOND, "mes", loads.LOADED_AT, *TRACKED)
    if store.table_exists(spark, database, table):
        old = spark.table(f"`{database}`.`{table}`").select(*BOND, F.explode("meses").alias("m"), *TRACKED)
        months = months.unionByName(old.select(*BOND, "m.mes", f"m.{loads.LOADED_AT}", *TRACKED))
    store.replace_table(versions(month_rows_per_bond(months)), database, table)
    store.replace_table(first, database, f"{table}_cargas")
    return spark.table(f"`{database}`.`{table}`").drop("meses")


def monthly_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admissions, exits and unit, grade and status changes between each
    month and the previous calendar month.

    Each bond-month is reduced to, per tracked column, its smallest and
    largest value (as one-field structs, so null is a value): it holds two
    values when they differ. A bond present in both months changed a column
    when either month holds two values or the single values differ. Plain
    min/max aggregates keep this a single hash aggregate with partial
    combining (no distinct-aggregate expansion)."""
    snap = loads.snapshot_rows(bronze(spark, base_dir))
    aggs = []
    for c in TRACKED:
        aggs.append(F.min(F.struct(c)).alias(f"{c}__v"))
        aggs.append(F.max(F.struct(c)).alias(f"{c}__x"))
    bm = snap.groupBy(*BOND, "mes").agg(*aggs)
    bm = bm.select(
        *BOND, "mes",
        *[(~F.col(f"{c}__v").eqNullSafe(F.col(f"{c}__x"))).alias(f"{c}__n") for c in TRACKED],
        *[F.col(f"{c}__v") for c in TRACKED],
    )
    vtype = {c: bm.schema[f"{c}__v"].dataType for c in TRACKED}
    # Each bond-month meets its previous calendar month by a union and one
    # aggregate on (bond, month), where a null matricula groups as a value.
    cur = bm.select(
        *BOND, "mes", F.lit(True).alias("_m"),
        *[F.col(f"{c}__n") for c in TRACKED],
        *[F.col(f"{c}__v") for c in TRACKED],
        *[F.lit(None).cast("boolean").alias(f"p_{c}__n") for c in TRACKED],
        *[F.lit(None).cast(vtype[c]).alias(f"p_{c}__v") for c in TRACKED],
    )
    prev = bm.select(
        *BOND,
        F.date_format(F.add_months(month_first_day("mes"), 1), "yyyyMM").alias("mes"),
        F.lit(False).alias("_m"),
        *[F.lit(None).cast("boolean").alias(f"{c}__n") for c in TRACKED],
        *[F.lit(None).cast(vtype[c]).alias(f"{c}__v") for c in TRACKED],
        *[F.col(f"{c}__n").alias(f"p_{c}__n") for c in TRACKED],
        *[F.col(f"{c}__v").alias(f"p_{c}__v") for c in TRACKED],
    )
    j = cur.unionByName(prev).groupBy(*BOND, "mes").agg(
        F.max(F.col("_m").cast("int")).alias("_in_m"),
        F.max((~F.col("_m")).cast("int")).alias("_in_p"),
        *[F.max(f"{c}__n").alias(f"{c}__n") for c in TRACKED],
        *[F.max(f"p_{c}__n").alias(f"p_{c}__n") for c in TRACKED],
        *[F.max_by(f"{c}__v", F.col("_m").cast("int")).alias(f"{c}__v") for c in TRACKED],
        *[F.min_by(f"p_{c}__v", F.col("_m").cast("int")).alias(f"p_{c}__v") for c in TRACKED],
    )
    in_m = F.col("_in_m") == 1
    in_p = F.col("_in_p") == 1
    both = in_m & in_p

    def changed(c: str):
        return both & (
            F.col(f"{c}__n") | F.col(f"p_{c}__n") | ~F.col(f"{c}__v").eqNullSafe(F.col(f"p_{c}__v"))
        )

    counts = ["admissions", "exits", "unit_changes", "grade_changes", "status_changes"]
    per_month = j.groupBy("mes").agg(
        F.max(in_m.cast("int")).alias("_present"),
        F.count_if(in_m & ~in_p).alias("admissions"),
        F.count_if(in_p & ~in_m).alias("exits"),
        F.count_if(changed("cod_uorg_lotacao")).alias("unit_changes"),
        F.count_if(changed("padrao_cargo")).alias("grade_changes"),
        F.count_if(changed("situacao_vinculo")).alias("status_changes"),
    )
    # One row per calendar month from here on: ranking the months in one
    # partition is cheap, and it keeps the "after the first month" test out
    # of the scans below.
    months = per_month.filter(F.col("_present") == 1).withColumn(
        "_order", F.row_number().over(Window.orderBy("mes"))
    )
    return months.filter(F.col("_order") > 1).select(
        "mes", *[F.col(c).cast("bigint").alias(c) for c in counts]
    )


_SQL_SNAPSHOT = f"SELECT {SQL_MES} AS mes, * FROM ({SQL_FIRST_LOADS})"

BOND_HISTORY_SCD2_SQL = f"""
WITH s AS ({_SQL_SNAPSHOT}),
m AS (SELECT id_servidor_portal, matricula, mes, padrao_cargo, cod_uorg_lotacao, situacao_vinculo,
             row_number() OVER (PARTITION BY id_servidor_portal, matricula, mes
                                ORDER BY _carregado_em DESC, padrao_cargo ASC NULLS FIRST,
                                         CAST(cod_uorg_lotacao AS VARCHAR) ASC NULLS FIRST,
                                         situacao_vinculo ASC NULLS FIRST) AS r
      FROM s),
p AS (SELECT * EXCLUDE (r) FROM m WHERE r = 1),
f AS (SELECT *,
             CASE WHEN lag(mes) OVER w IS NULL
                    OR padrao_cargo IS DISTINCT FROM lag(padrao_cargo) OVER w
                    OR cod_uorg_lotacao IS DISTINCT FROM lag(cod_uorg_lotacao) OVER w
                    OR situacao_vinculo IS DISTINCT FROM lag(situacao_vinculo) OVER w THEN 1 ELSE 0 END AS nw,
             max(mes) OVER (PARTITION BY id_servidor_portal, matricula) AS last
      FROM p WINDOW w AS (PARTITION BY id_servidor_portal, matricula ORDER BY mes)),
v AS (SELECT *, sum(nw) OVER (PARTITION BY id_servidor_portal, matricula ORDER BY mes
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ver FROM f)
SELECT id_servidor_portal, matricula, min(mes) AS valid_from, max(mes) AS valid_to,
       first(padrao_cargo) AS padrao_cargo, first(cod_uorg_lotacao) AS cod_uorg_lotacao,
       first(situacao_vinculo) AS situacao_vinculo, max(mes) = max(last) AS is_current
FROM v GROUP BY id_servidor_portal, matricula, ver
"""

MONTHLY_MOVEMENTS_SQL = f"""
WITH s AS ({_SQL_SNAPSHOT}),
bm AS (SELECT id_servidor_portal AS i, matricula AS t, mes,
              count(DISTINCT coalesce('v' || CAST(cod_uorg_lotacao AS VARCHAR), 'null')) AS un,
              min(coalesce('v' || CAST(cod_uorg_lotacao AS VARCHAR), 'null')) AS uv,
              count(DISTINCT coalesce('v' || padrao_cargo, 'null')) AS gn,
              min(coalesce('v' || padrao_cargo, 'null')) AS gv,
              count(DISTINCT coalesce('v' || situacao_vinculo, 'null')) AS sn,
              min(coalesce('v' || situacao_vinculo, 'null')) AS sv
       FROM s GROUP BY ALL),
months AS (SELECT DISTINCT mes FROM bm),
pairs AS (SELECT mes, strftime(CAST(strptime(mes, '%Y%m') AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS pmes
          FROM months WHERE mes > (SELECT min(mes) FROM months)),
adm AS (SELECT pairs.mes, count(*) AS n FROM pairs JOIN bm a ON a.mes = pairs.mes
        WHERE NOT EXISTS (SELECT 1 FROM bm b WHERE b.mes = pairs.pmes AND b.i = a.i AND b.t IS NOT DISTINCT FROM a.t)
        GROUP BY 1),
ext AS (SELECT pairs.mes, count(*) AS n FROM pairs JOIN bm b ON b.mes = pairs.pmes
        WHERE NOT EXISTS (SELECT 1 FROM bm a WHERE a.mes = pairs.mes AND b.i = a.i AND b.t IS NOT DISTINCT FROM a.t)
        GROUP BY 1),
chg AS (SELECT pairs.mes,
               count_if(a.un > 1 OR b.un > 1 OR a.uv <> b.uv) AS u,
               count_if(a.gn > 1 OR b.gn > 1 OR a.gv <> b.gv) AS g,
               count_if(a.sn > 1 OR b.sn > 1 OR a.sv <> b.sv) AS st
        FROM pairs JOIN bm a ON a.mes = pairs.mes
        JOIN bm b ON b.mes = pairs.pmes AND b.i = a.i AND b.t IS NOT DISTINCT FROM a.t GROUP BY 1)
SELECT pairs.mes, CAST(coalesce(adm.n, 0) AS BIGINT) AS admissions, CAST(coalesce(ext.n, 0) AS BIGINT) AS exits,
       CAST(coalesce(chg.u, 0) AS BIGINT) AS unit_changes, CAST(coalesce(chg.g, 0) AS BIGINT) AS grade_changes,
       CAST(coalesce(chg.st, 0) AS BIGINT) AS status_changes
FROM pairs LEFT JOIN adm USING (mes) LEFT JOIN ext USING (mes) LEFT JOIN chg USING (mes)
"""
