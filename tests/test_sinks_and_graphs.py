"""Sinks (catalog tables, JDBC) and the iterative graph operators."""

import random

import pytest
from pyspark.sql import functions as F

from quadro.operators import graph
from quadro.plans.hierarchy import headcount_rollup_hierarchy
from quadro.sources import store


def test_append_twice_doubles_and_adds_columns(spark):
    db = "t_append"
    a = spark.createDataFrame([(1, "x")], "id BIGINT, v STRING")
    store.append_by_name(a, db, "t")
    store.append_by_name(a, db, "t")
    assert spark.table(f"{db}.t").count() == 2
    b = spark.createDataFrame([("y", 2, "novo")], "v STRING, id BIGINT, extra STRING")
    store.append_by_name(b, db, "t")
    rows = sorted(spark.table(f"{db}.t").collect(), key=lambda r: (r["id"], r["v"]))
    assert [r["extra"] for r in rows] == [None, None, "novo"]
    assert rows[-1]["v"] == "y"


def test_replace_twice_keeps_last(spark):
    db = "t_replace"
    store.replace_table(spark.createDataFrame([(1,)], "a INT"), db, "t")
    store.replace_table(spark.createDataFrame([(2,), (3,)], "b INT"), db, "t")
    assert sorted(r[0] for r in spark.table(f"{db}.t").collect()) == [2, 3]
    assert spark.table(f"{db}.t").columns == ["b"]


def test_readers_never_miss_a_table_that_is_replaced(spark):
    db = "t_readers"
    store.replace_table(spark.createDataFrame([(1, 1)], "a INT, b INT"), db, "t")
    seen = []

    def look(_):
        seen.append(spark.table(f"{db}.t").collect())

    before = spark.table(f"{db}.t")
    store.replace_table(spark.createDataFrame([("x",)], "c STRING"), db, "t", check=look)
    assert [tuple(r) for r in seen[0]] == [(1, 1)]
    assert [tuple(r) for r in before.collect()] == [(1, 1)]  # a query planned earlier still finds its rows
    assert [tuple(r) for r in spark.table(f"{db}.t").collect()] == [("x",)]

    def refuse(_):
        raise ValueError

    with pytest.raises(ValueError):
        store.replace_table(spark.createDataFrame([(5,)], "a INT"), db, "t", check=refuse)
    assert spark.table(f"{db}.t").columns == ["c"]


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_a_query_is_read_whole_in_parallel(spark, parts):
    url = store.embedded_database_url("tests_extract")
    rows = [(i if i % 5 else None, f"é {i} ", i // 3, "") for i in range(50)] + [(10**12, None, 1, None)] * 3
    df = spark.createDataFrame(rows, "id BIGINT, name STRING, unit BIGINT, note STRING")
    df.write.format("jdbc").option("url", url).option("dbtable", "PEOPLE").mode("overwrite").save()
    got = store.read_query(spark, url, "SELECT * FROM PEOPLE;", "id", parts)
    assert got.columns == df.columns and got.rdd.getNumPartitions() == parts
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)
    grouped = 'SELECT a."unit", COUNT(*) AS "n" FROM PEOPLE a JOIN PEOPLE b ON a."id" = b."id" GROUP BY a."unit"'
    want = {r["unit"]: r["n"] for r in df.alias("a").join(df.alias("b"), "id").groupBy("a.unit").agg(F.count(F.lit(1)).alias("n")).collect()}
    stored = store.extract_query(spark, url, grouped, "t_extract", "people", "unit", parts)
    assert {r["unit"]: r["n"] for r in stored.collect()} == want


def test_replace_reading_itself(spark):
    db = "t_self"
    store.replace_table(spark.createDataFrame([(1,), (1,), (2,)], "a INT"), db, "t")
    store.replace_table(spark.table(f"{db}.t").distinct(), db, "t")
    assert sorted(r[0] for r in spark.table(f"{db}.t").collect()) == [1, 2]


def test_jdbc_publish_round_trip(spark):
    url = store.embedded_database_url("tests_publish")
    df = spark.createDataFrame([(1, "á", None), (2, None, 2.5)], "id BIGINT, t STRING, d DOUBLE")
    store.publish_jdbc(df, url, "PUB")
    store.publish_jdbc(df.filter("id = 2"), url, "PUB")
    back = store.read_jdbc(spark, url, "PUB", df.schema).collect()
    assert [tuple(r) for r in back] == [(2, None, 2.5)]


def test_publish_statements_by_database():
    assert store.swap_statements("jdbc:postgresql://host/db", "s.pub_new", "s.pub", True) == ["DROP TABLE s.pub", "ALTER TABLE s.pub_new RENAME TO pub"]
    assert store.swap_statements("jdbc:derby:memory:x", "PUB_NEW", "PUB", False) == ["RENAME TABLE PUB_NEW TO PUB"]


def _brute_components(ids, links):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for i, k in links:
        by_key.setdefault(k, []).append(i)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for i in ids:
        comp.setdefault(find(i), []).append(i)
    out = {}
    for root, members in comp.items():
        keys = {k for i, k in links if find(i) == root}
        for m in members:
            out[m] = (min(members), len(members), len(keys))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    ids = list(range(1, 121))
    links = sorted({(rnd.choice(ids), f"k{rnd.randrange(90)}") for _ in range(110)})
    got = graph.id_key_components(
        spark.createDataFrame([(i,) for i in ids], "id BIGINT"),
        spark.createDataFrame(links, "id BIGINT, cpf STRING"),
        "id",
        "cpf",
    )
    have = {r["id"]: (r["person_id"], r["n_ids"], r["n_cpfs"]) for r in got.collect()}
    assert have == _brute_components(ids, links)


def test_ancestor_paths_with_cycle_and_missing_parent(spark):
    units = [
        (1, None, "A"), (2, 1, "B"), (3, 2, "C"), (4, 3, "D"), (5, 99, "E"), (6, 7, "F"), (7, 6, "G"), (8, 7, "H"),
    ]
    df = spark.createDataFrame(units, "cod BIGINT, pai BIGINT, sigla STRING")
    got = {r["cod"]: (r["root"], r["depth"], r["path"]) for r in graph.ancestor_paths(df, "cod", "pai", "sigla").collect()}
    assert got[1] == (1, 0, "A")
    assert got[4] == (1, 3, "A > B > C > D")
    assert got[5] == (5, 0, "E")
    assert got[6] == got[7] == got[8] == (None, None, None)


def test_reachable_ancestors_on_and_below_a_cycle(spark):
    df = spark.createDataFrame([(6, 7), (7, 5), (5, 6), (8, 7), (9, 8)], "cod BIGINT, pai BIGINT")
    got = {tuple(r) for r in graph.reachable(df, "cod", "pai").collect()}
    ring = {5, 6, 7}
    assert got == {(a, b) for a in (5, 6, 7, 8, 9) for b in ring} | {(9, 8)}
    assert graph.reachable(df.limit(0), "cod", "pai").count() == 0


def test_subtrees_on_a_cycle_count_all_their_units(spark, scratch_dir):
    units = [(1, None, "A"), (2, 1, "B"), (6, 7, "F"), (7, 6, "G"), (8, 7, "H")]
    spark.createDataFrame(units, "cod_uorg BIGINT, cod_uorg_pai BIGINT, sigla_uorg STRING").write.parquet(f"{scratch_dir}/unidades.parquet")
    bonds = [(i, str(i), unit, "siape/202511_Cadastro.csv") for i, unit in enumerate([1, 2, 2, 6, 7, 8, 8])]
    columns = "id_servidor_portal BIGINT, matricula STRING, cod_uorg_lotacao BIGINT, _arquivo_origem STRING"
    spark.createDataFrame(bonds, columns).write.parquet(f"{scratch_dir}/cadastro_bronze.parquet")
    got = {r["cod_uorg"]: (r["direct_bonds"], r["subtree_bonds"]) for r in headcount_rollup_hierarchy(spark, str(scratch_dir)).collect()}
    assert got == {1: (1, 3), 2: (2, 2), 6: (1, 4), 7: (1, 4), 8: (2, 2)}


def test_deep_chain(spark):
    n = 300
    units = [(i, i - 1 if i > 1 else None, f"U{i}") for i in range(1, n + 1)]
    df = spark.createDataFrame(units, "cod BIGINT, pai BIGINT, sigla STRING")
    got = graph.ancestor_paths(df, "cod", "pai", "sigla").filter(F.col("cod") == n).first()
    assert got["depth"] == n - 1 and got["root"] == 1 and got["path"].count(" > ") == n - 1
    assert got["ancestors"] == list(range(1, n))


def test_components_of_a_long_chain(spark):
    # Made-up chain id1 - k1 - id2 - k2 - ... - id400: one component.
    n = 400
    links = [(i, f"k{i}") for i in range(1, n)] + [(i + 1, f"k{i}") for i in range(1, n)]
    got = graph.id_key_components(
        spark.createDataFrame([(i,) for i in range(1, n + 1)], "id BIGINT"),
        spark.createDataFrame(links, "id BIGINT, cpf STRING"),
        "id",
        "cpf",
        max_rounds=30,
    )
    rows = got.collect()
    assert {r["person_id"] for r in rows} == {1}
    assert {(r["n_ids"], r["n_cpfs"]) for r in rows} == {(n, n - 1)}
