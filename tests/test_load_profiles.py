"""Loads compared with one another, and the profile that grows load by load."""

import datetime as dt
import re
from collections import Counter

from pyspark.sql import functions as F

from quadro.operators import profiling
from quadro.plans import load_profiles
from quadro.plans.common import bronze
from quadro.sources import store


def test_reloads_are_compared_row_by_row(spark):
    def load(file, day, *names):
        return [(n, file, dt.datetime(2025, 1, day)) for n in names]

    rows = load("a", 1, "x", "x", "y", None) + load("a", 2, None, "y", "x", "x") + load("a", 3, "x", "y", "y") + load("a", 4, "new") + load("b", 1, "x")
    df = spark.createDataFrame(rows, "nome STRING, _arquivo_origem STRING, _carregado_em TIMESTAMP_NTZ")
    got = {r["_carregado_em"].day: tuple(r)[2:] for r in load_profiles.compare_reloads(df).collect()}
    assert got == {2: (4, 4, 0, 0, True), 3: (4, 3, 2, 1, False), 4: (4, 1, 4, 1, False)}
    assert load_profiles.compare_reloads(df.where("_arquivo_origem = 'b'")).isEmpty()


def plain_profile(rows, names):
    """Brute force over rows with the file and load time last."""
    result, seen, nulls = {}, {n: set() for n in names}, Counter()
    for load in sorted({(r[-1], r[-2]) for r in rows}):
        own = [r for r in rows if (r[-1], r[-2]) == load]
        for i, name in enumerate(names):
            values = Counter(str(r[i]) for r in own if r[i] is not None)
            new = {v: n for v, n in values.items() if v not in seen[name]}
            seen[name] |= set(new)
            nulls[name] += len(own) - values.total()
            top = ",".join(f'"{v}":{n}' for v, n in sorted(new.items(), key=lambda x: (-x[1], x[0]))[:5])
            result[load[1], load[0], name] = (len(own), len(own) - values.total(), len(new), "{" + top + "}", nulls[name], len(seen[name]))
    return result


def test_profile_load_by_load_equals_one_run_and_brute_force(spark, monkeypatch):
    rows = [(i % (day + 7) or None, "abcdefgh"[i * day % 8], f"f{i % 2}", dt.datetime(2025, 1, day)) for day in range(1, 5) for i in range(40)]
    df = spark.createDataFrame(rows, "n BIGINT, t STRING, _arquivo_origem STRING, _carregado_em TIMESTAMP_NTZ")
    table = lambda profile: {tuple(r)[:3]: tuple(r)[3:] for r in profile.collect()}
    want = plain_profile(rows, df.columns)
    upto = lambda day: df.where(F.dayofmonth("_carregado_em") <= day)
    run = lambda day, db="t_profile": load_profiles.run_audit_new_loads(spark, upto(day), db)

    run(1)
    append = store.append_by_name

    def stopping(rows, database, name):
        if name == load_profiles.PROFILE:
            raise KeyboardInterrupt
        append(rows, database, name)

    with monkeypatch.context() as m:
        m.setattr(store, "append_by_name", stopping)
        try:
            run(2)
        except KeyboardInterrupt:
            pass
    run(3)
    got = table(run(4))
    assert len(run(4).collect()) == len(got) == len(want)
    assert got == want
    late = df.where(F.dayofmonth("_carregado_em") > 1)
    load_profiles.run_audit_new_loads(spark, late, "t_profile_late")
    assert table(run(4, "t_profile_late")) == want


def test_last_load_equals_the_audit_report(spark, tiny):
    profile = load_profiles.audit_new_loads(spark, tiny)
    last = profile.groupBy("coluna").agg(F.max("nulos_total"), F.max("unicos_total"))
    report = profiling.profile_table(bronze(spark, tiny)).select("Coluna", "Nulos", "Unicos")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, report.collect()))


def test_nulls_nan_repeated_rows_and_an_empty_table(spark):
    day = lambda d: dt.datetime(2025, 1, d)
    rows = [(None, float("nan"), "f", day(1))] * 2 + [("", -0.0, "f", day(2)), ("", 0.0, "f", day(2)), (None, None, "f", day(2))]
    df = spark.createDataFrame(rows, "t STRING, x DOUBLE, _arquivo_origem STRING, _carregado_em TIMESTAMP_NTZ")
    table = lambda profile: {(r["_carregado_em"].day, r["coluna"]): tuple(r)[3:] for r in profile.where("coluna IN ('t', 'x')").collect()}
    want = {
        (1, "t"): (2, 2, 0, "{}", 2, 0), (1, "x"): (2, 2, 0, "{}", 2, 0),
        (2, "t"): (3, 1, 1, '{"":2}', 3, 1), (2, "x"): (3, 1, 1, '{"0.0":2}', 3, 1),
    }
    assert table(load_profiles.run_audit_new_loads(spark, df, "t_profile_odd")) == want
    load_profiles.run_audit_new_loads(spark, df.where(F.dayofmonth("_carregado_em") == 1), "t_profile_odd_steps")
    assert table(load_profiles.run_audit_new_loads(spark, df, "t_profile_odd_steps")) == want
    assert load_profiles.run_audit_new_loads(spark, df.limit(0), "t_profile_empty").isEmpty()


def test_first_values_of_loads_are_found_without_sorting(spark, monkeypatch):
    plans, replace = [], store.replace_table

    def noting(rows, database, table, *rest):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        replace(rows, database, table, *rest)

    monkeypatch.setattr(store, "replace_table", noting)
    rows = [(i, "f", dt.datetime(2025, 1, 1 + i % 2)) for i in range(9)]
    df = spark.createDataFrame(rows, "n BIGINT, _arquivo_origem STRING, _carregado_em TIMESTAMP_NTZ")
    load_profiles.run_audit_new_loads(spark, df, "t_profile_plan")
    assert "HashAggregate" in plans[0] and "SortAggregate" not in plans[0]
    counting = r"HashAggregate\(keys=\[load#\d+L, \w+#\d+, value#"
    assert re.search(counting, plans[0]) and not re.search(counting, plans[1])  # values are counted once
