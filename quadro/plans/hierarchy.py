"""Org-unit hierarchy: paths to the root and headcount rolled up subtrees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.operators import graph, loads
from quadro.plans.common import REFERENCE_MONTH, bronze, units


def unit_paths(u: DataFrame) -> DataFrame:
    """Root, depth, acronym path and ancestor codes of every org unit."""
    return graph.ancestor_paths(u, "cod_uorg", "cod_uorg_pai", "sigla_uorg")


def unit_hierarchy_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every org unit: its root, depth and the path of unit acronyms
    from the root down, joined by ' > '. Units on or below a cycle get
    nulls."""
    return unit_paths(units(spark, base_dir)).select(
        "cod_uorg", F.col("root").alias("root_cod_uorg"), "depth", "path"
    )


UNIT_HIERARCHY_PATHS_SQL = """
WITH RECURSIVE u AS (
  SELECT a.cod_uorg, a.sigla_uorg,
         CASE WHEN p.cod_uorg IS NULL THEN NULL ELSE a.cod_uorg_pai END AS pai
  FROM unidades a LEFT JOIN unidades p ON p.cod_uorg = a.cod_uorg_pai),
w(cod_uorg, cur, path, depth, seen) AS (
  SELECT cod_uorg, cod_uorg, sigla_uorg, 0, [cod_uorg] FROM u
  UNION ALL
  SELECT w.cod_uorg, u.pai, p.sigla_uorg || ' > ' || w.path, w.depth + 1, list_append(w.seen, u.pai)
  FROM w JOIN u ON u.cod_uorg = w.cur JOIN u p ON p.cod_uorg = u.pai
  WHERE NOT list_contains(w.seen, u.pai))
SELECT w.cod_uorg, w.cur AS root_cod_uorg, CAST(w.depth AS INTEGER) AS depth, w.path
FROM w JOIN u ON u.cod_uorg = w.cur WHERE u.pai IS NULL
UNION ALL
SELECT cod_uorg, NULL, NULL, NULL FROM u
WHERE cod_uorg NOT IN (SELECT w.cod_uorg FROM w JOIN u ON u.cod_uorg = w.cur WHERE u.pai IS NULL)
"""


def headcount_rollup_hierarchy(spark: SparkSession, base_dir: str, month: str = REFERENCE_MONTH) -> DataFrame:
    """Bonds of one month per org unit, in the unit itself and in its whole
    subtree.

    Bronze is first reduced to direct bond counts per unit code (one row per
    unit); only that small table is spread over the unit's ancestors, so the
    roll-up costs units x depth rows whatever the size of the register.
    Units on a cycle of parent links are all in each other's subtree."""
    rows = loads.latest_month_rows(bronze(spark, base_dir), month)
    direct = (
        rows.select("id_servidor_portal", "matricula", "cod_uorg_lotacao")
        .filter(F.col("cod_uorg_lotacao").isNotNull())
        .distinct()
        .groupBy(F.col("cod_uorg_lotacao").alias("cod_uorg"))
        .agg(F.count(F.lit(1)).alias("direct_bonds"))
    )
    u = units(spark, base_dir)
    paths = unit_paths(u).select("cod_uorg", "ancestors")
    with_direct = paths.join(direct, "cod_uorg", "left").withColumn(
        "direct_bonds", F.coalesce(F.col("direct_bonds"), F.lit(0))
    )
    credited = with_direct.select(
        F.explode(F.concat(F.coalesce(F.col("ancestors"), F.array().cast("array<bigint>")), F.array("cod_uorg"))).alias(
            "cod_uorg"
        ),
        "direct_bonds",
    )
    # Units on or below a cycle have no path from a root, but ancestors they have.
    rootless = u.join(paths.filter("ancestors is null").select("cod_uorg"), "cod_uorg", "left_semi")
    above = graph.reachable(rootless, "cod_uorg", "cod_uorg_pai").filter("node <> ancestor")
    credited = credited.union(
        above.join(direct, F.col("node") == F.col("cod_uorg")).select(F.col("ancestor").alias("cod_uorg"), "direct_bonds")
    )
    subtree = credited.groupBy("cod_uorg").agg(F.sum("direct_bonds").alias("subtree_bonds"))
    return with_direct.join(subtree, "cod_uorg", "left").select(
        "cod_uorg",
        F.col("direct_bonds").cast("bigint"),
        F.coalesce(F.col("subtree_bonds"), F.lit(0)).cast("bigint").alias("subtree_bonds"),
    )


HEADCOUNT_ROLLUP_HIERARCHY_SQL = """
WITH RECURSIVE u AS (
  SELECT a.cod_uorg, CASE WHEN p.cod_uorg IS NULL THEN NULL ELSE a.cod_uorg_pai END AS pai
  FROM unidades a LEFT JOIN unidades p ON p.cod_uorg = a.cod_uorg_pai),
up(cod_uorg, anc, seen) AS (
  SELECT cod_uorg, cod_uorg, [cod_uorg] FROM u
  UNION ALL
  SELECT up.cod_uorg, u.pai, list_append(up.seen, u.pai) FROM up JOIN u ON u.cod_uorg = up.anc
  WHERE u.pai IS NOT NULL AND NOT list_contains(up.seen, u.pai)),
d AS (SELECT cod_uorg_lotacao AS cod_uorg, count(*) AS n
      FROM (SELECT DISTINCT id_servidor_portal, matricula, cod_uorg_lotacao FROM cadastro_bronze
            WHERE regexp_extract(_arquivo_origem, 'siape/([0-9]{6})', 1) = '202511'
              AND cod_uorg_lotacao IS NOT NULL) GROUP BY 1),
s AS (SELECT up.anc AS cod_uorg, sum(coalesce(d.n, 0)) AS n FROM up LEFT JOIN d ON d.cod_uorg = up.cod_uorg GROUP BY 1)
SELECT u.cod_uorg, CAST(coalesce(d.n, 0) AS BIGINT) AS direct_bonds, CAST(coalesce(s.n, 0) AS BIGINT) AS subtree_bonds
FROM u LEFT JOIN d USING (cod_uorg) LEFT JOIN s USING (cod_uorg)
"""
