"""Error bounds of the bounded-memory jobs, laws of the history jobs and the
shape of the physical plans."""

import pytest
from pyspark.sql import functions as F

from quadro.operators import profiling
from quadro.plans import headcount, history, profiles
from quadro.plans.common import bronze


def test_approx_distinct_within_bounds(spark, sf001):
    exact = {r["column_name"]: r["n_distinct"] for r in profiles.distinct_counts(spark, sf001).collect()}
    approx = {r["column_name"]: r["approx_distinct"] for r in profiles.approx_distinct_counts(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for c, n in exact.items():
        if n < 100:
            assert approx[c] == n, c
        else:
            assert abs(approx[c] - n) <= 0.05 * n, c


def test_frequent_values_guarantees(spark, sf001):
    b = bronze(spark, sf001)
    n = b.count()
    exact = profiling.value_counts(b).collect()
    got = {(r["column_name"], r["value"]): r["n_est"] for r in profiles.approx_top_values(spark, sf001).collect()}
    true = {(r["column_name"], r["value"]): r["n"] for r in exact}
    for key, cnt in true.items():
        if cnt >= 0.01 * n:
            assert key in got, key
    for key, est in got.items():
        assert true[key] >= 0.9 * 0.01 * n
        assert abs(est - true[key]) <= 0.001 * n


def test_tenure_quantiles_rank_error(spark, sf001):
    from quadro.functions.dates import parse_br_date
    from quadro.operators import loads

    rows = loads.latest_month_rows(bronze(spark, sf001), "202511").select(
        "id_servidor_portal", "matricula", "cod_org_lotacao", "data_ingresso_orgao"
    ).distinct()
    d = parse_br_date("data_ingresso_orgao")
    days = rows.select("cod_org_lotacao", F.datediff(F.lit("2025-11-30").cast("date"), d).alias("x")).filter(
        d.isNotNull() & (d <= F.lit("2025-11-30").cast("date"))
    )
    groups = {}
    for r in days.collect():
        groups.setdefault(r["cod_org_lotacao"], []).append(r["x"])
    out = {r["cod_org_lotacao"]: r for r in headcount.approx_tenure_quantiles(spark, sf001).collect()}
    assert out.keys() == groups.keys()
    for org, xs in groups.items():
        xs.sort()
        n = len(xs)
        assert out[org]["n"] == n
        tol = max(1, 0.01 * n)
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = out[org][name]
            lo = sum(1 for x in xs if x < v) + 1
            hi = sum(1 for x in xs if x <= v)
            target = q * n
            assert lo - tol <= target <= hi + tol, (org, name)


def test_stratified_sample(spark, sf001):
    s = headcount.stratified_audit_sample(spark, sf001)
    again = headcount.stratified_audit_sample(spark, sf001)
    assert sorted(map(tuple, s.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    pop = (
        bronze(spark, sf001).filter(F.col("_arquivo_origem").contains("siape/202511"))
        .select("cod_uorg_lotacao", "id_servidor_portal", "matricula").distinct()
    )
    sizes = {r[0]: r[1] for r in pop.groupBy("cod_uorg_lotacao").count().collect()}
    got = {r[0]: r[1] for r in s.groupBy("cod_uorg_lotacao").count().collect()}
    assert got == {u: min(10, n) for u, n in sizes.items()}
    assert s.exceptAll(pop.select(*s.columns)).count() == 0
    assert s.distinct().count() == s.count()


def test_current_bonds_one_row_per_bond_and_latest_month(spark, sf001):
    cur = history.current_bonds_upsert(spark, sf001)
    assert cur.count() == cur.select("id_servidor_portal", "matricula").distinct().count()
    bad = cur.filter(F.col("ultimo_mes") != F.regexp_extract("_arquivo_origem", r"siape/(\d{6})", 1))
    assert bad.count() == 0


def test_merge_current_bonds_order_free_and_idempotent(spark, sf001):
    b = bronze(spark, sf001)
    late = b.filter(F.col("_arquivo_origem").contains("202507"))
    rest = b.subtract(late)
    db = "t_current"
    history.merge_current_bonds(spark, rest, db, "a")
    history.merge_current_bonds(spark, late, db, "a")
    once = history.merge_current_bonds(spark, late, db, "a")
    direct = history.current_bonds_upsert(spark, sf001)
    key = ["id_servidor_portal", "matricula", "ultimo_mes", "presente_no_ultimo_mes"]
    assert sorted(map(tuple, once.select(*key).collect()), key=repr) == sorted(
        map(tuple, direct.select(*key).collect()), key=repr
    )


def test_history_merge_appends_months(spark, sf001):
    b = bronze(spark, sf001)
    first = b.filter(~F.col("_arquivo_origem").contains("202511"))
    last = b.filter(F.col("_arquivo_origem").contains("202511"))
    db = "t_hist"
    history.merge_bond_history(spark, first, db, "h")
    merged = history.merge_bond_history(spark, last, db, "h")
    direct = history.bond_history_scd2(spark, sf001)
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [profiles.audit_profile_report, headcount.headcount_by_org_month])
def test_no_python_udf(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_profile_scans_once(spark, sf001):
    df = profiles.audit_profile_report(spark, sf001)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final
    assert "WindowGroupLimit" in final and "Partial" in final


def test_results_ignore_partitioning(spark, tiny):
    from tests.oracle import rows_of_spark

    from quadro.operators import loads
    from quadro.plans.headcount import bonds_by_org_month

    b = bronze(spark, tiny)
    spread = b.repartition(7, "nome")
    for op in (
        profiling.profile_table,
        lambda d: bonds_by_org_month(d),
        lambda d: history.versions(history.month_rows_per_bond(loads.snapshot_rows(d))),
        lambda d: history.current_state(loads.snapshot_rows(d)).drop("_carregado_em"),
    ):
        assert rows_of_spark(op(b)) == rows_of_spark(op(spread))


def test_frequent_values_hot_key_many_partitions(spark):
    # Made-up column: one value holds a third of the rows, spread over 16
    # partitions, next to many rare values and one value just under 1%.
    n = 30_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 113 == 1, F.lit("near"))
        .otherwise(F.concat(F.lit("v"), (F.col("id") % 9000).cast("string")))
        .alias("a")
    ).repartition(16)
    got = {r["value"]: r["n_est"] for r in profiling.frequent_values(df, 0.01).collect()}
    exact = {r["value"]: r["n"] for r in profiling.value_counts(df).collect()}
    assert got == {v: c for v, c in exact.items() if c >= 0.01 * n}
    assert got["hot"] == n // 3


def test_approx_distinct_over_many_partitions(spark, sf001):
    b = bronze(spark, sf001)
    exact = {r["column_name"]: r["n_distinct"] for r in profiling.distinct_counts(b).collect()}
    approx = {r["column_name"]: r["approx_distinct"]
              for r in profiling.approx_distinct_counts(b.repartition(40), buckets=7).collect()}
    for c, n in exact.items():
        assert (approx[c] == n) if n < 100 else abs(approx[c] - n) <= 0.05 * n, c
    empty = profiling.approx_distinct_counts(b.limit(0))
    assert {r["approx_distinct"] for r in empty.collect()} == {0}
