"""The write steps of the jobs: loads with restart, snapshot replacement,
partitioned silver, the exported audit report and the panel tables."""

import csv
import datetime as dt
import glob
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from quadro.operators import loads
from quadro.plans import ingestion, marts, profiles
from quadro.plans.common import bronze, landing
from quadro.sources import store


def test_ingest_active_twice_loads_once(spark, sf001):
    db = "t_ingest"
    land = landing(spark, sf001)
    first = ingestion.run_ingest_active(spark, land, db)
    assert first.filter(F.col("status") == "SUCESSO").count() == first.count() == 2
    n = spark.table(f"{db}.cadastro_bronze").count()
    assert n == ingestion.ingest_active_register(spark, sf001).count()
    again = ingestion.run_ingest_active(spark, land, db)
    assert again.count() == 0
    assert spark.table(f"{db}.cadastro_bronze").count() == n
    log = spark.table(f"{db}.registro_cargas").collect()
    assert all(r["linhas_lidas"] is not None for r in log)


def received(*files):
    """Landing records of made-up files: (path, header, records)."""
    rows = [(path, i, line.encode("latin-1"), dt.datetime(2025, 12, 5)) for path, *lines in files for i, line in enumerate(lines)]
    return rows, "arquivo STRING, linha BIGINT, conteudo BINARY, recebido_em TIMESTAMP_NTZ"


@pytest.mark.parametrize("stop_at", [1, 3, 5, 6, 8])
def test_a_stopped_load_run_again_loads_everything_once(spark, monkeypatch, stop_at):
    db = f"t_stop_{stop_at}"
    file = lambda name, *lines: (f"entrada/siape/{name}", "ID_SERVIDOR_PORTAL;NOME", *lines)
    store.append_by_name(spark.createDataFrame([(0, "early", "siape/202511_Cadastro_01_01.csv", dt.datetime(2025, 11, 1))], "id_servidor_portal BIGINT, nome STRING, _arquivo_origem STRING, _carregado_em TIMESTAMP_NTZ"), db, "cadastro_bronze")
    land = spark.createDataFrame(*received(file("202512_Cadastro_01_01.csv", "1;A", "1;A", "2;B;too long", ""), file("202512_Cadastro_01_02.csv", "3;C"), file("202512_Cadastro_01_99.csv")))
    steps = iter(range(100))

    def stopping(write):
        def run(*args, **kwargs):
            if next(steps) == stop_at:
                raise KeyboardInterrupt
            done = write(*args, **kwargs)
            if next(steps) == stop_at:
                raise KeyboardInterrupt
            return done

        return run

    with monkeypatch.context() as m:
        for name in ("append_by_name", "write_load", "replace_table"):
            m.setattr(store, name, stopping(getattr(store, name)))
        try:
            ingestion.run_ingest_active(spark, land, db)
            stopped = False
        except KeyboardInterrupt:
            stopped = True
    assert stopped or stop_at > 7
    late = spark.createDataFrame(*received(file("202512_Cadastro_02_01.csv", "4;D")))
    ingestion.run_ingest_active(spark, land.union(late), db)
    ingestion.run_ingest_active(spark, land.union(late), db)
    assert sorted(r["nome"] for r in spark.table(f"{db}.cadastro_bronze").collect()) == ["A", "A", "C", "D", "early"]
    assert [r["linha"] for r in spark.table(f"{db}.cadastro_bronze_rejeitados").collect()] == [3]
    log = spark.table(f"{db}.registro_cargas").collect()
    assert sorted((r["arquivo"][-9:-4], r["linhas_lidas"], r["status"]) for r in log) == [("01_01", 3, "SUCESSO"), ("01_02", 1, "SUCESSO"), ("01_99", 0, "SUCESSO"), ("02_01", 1, "SUCESSO")]
    assert sorted(r["id_carga"] for r in log) == [1, 2, 3, 4]


def test_a_load_that_lost_or_changed_a_row_is_no_success(spark, monkeypatch):
    land = spark.createDataFrame(*received(("entrada/siape/202512_Cadastro_01_01.csv", "ID_SERVIDOR_PORTAL;NOME;CPF", "1;A;", "2;;B")))
    write = store.write_load
    damages = {"lost": lambda df: df.limit(1), "doubled": lambda df: df.union(df.limit(1)), "moved": lambda df: df.withColumns({"nome": F.col("cpf"), "cpf": F.col("nome")})}
    for name, damage in damages.items():
        with monkeypatch.context() as m:
            m.setattr(store, "write_load", lambda df, *rest, damage=damage: write(damage(df) if "nome" in df.columns else df, *rest))
            with pytest.raises(RuntimeError, match="202512_Cadastro_01_01"):
                ingestion.run_ingest_active(spark, land, f"t_damage_{name}")
        ingestion.run_ingest_active(spark, land, f"t_damage_{name}")
        assert spark.table(f"t_damage_{name}.cadastro_bronze").count() == 2


def test_retirees_keep_long_records_and_log_what_was_read(spark):
    header = "ID_SERVIDOR_PORTAL;NOME"
    land = spark.createDataFrame(*received(("entrada/aposentados/202511_Aposentados_01.csv", header, "9;old"), ("entrada/aposentados/202512_Aposentados_01.csv", header, "1;A", "2;B;C")))
    log = ingestion.run_ingest_retirees(spark, land, "t_retired").collect()
    assert [(r["linhas_lidas"], r["modo"], r["status"]) for r in log] == [(2, "replace", "SUCESSO")]
    assert [r["nome"] for r in spark.table("t_retired.aposentados_bronze").collect()] == ["A"]
    assert [r["conteudo"] for r in spark.table("t_retired.aposentados_bronze_rejeitados").collect()] == ["2;B;C"]


def test_headers_are_read_once_a_load(spark, monkeypatch, scratch_dir):
    header = "ID_SERVIDOR_PORTAL;NOME"
    path = os.path.join(scratch_dir, "landing")
    spark.createDataFrame(*received(("entrada/siape/202512_Cadastro_01_01.csv", header, "1;A"), ("entrada/aposentados/202512_Aposentados_01.csv", header, "2;B"))).write.parquet(path)
    land, plans = spark.read.parquet(path), {}

    def noting(write):
        def run(df, database, table, *rest, **named):
            plans[table] = df._jdf.queryExecution().executedPlan().toString()
            write(df, database, table, *rest, **named)

        return run

    for name in ("write_load", "replace_table"):
        monkeypatch.setattr(store, name, noting(getattr(store, name)))
    ingestion.run_ingest_active(spark, land, "t_scans")
    ingestion.run_ingest_retirees(spark, land, "t_scans")
    for table in ("cadastro_bronze", "aposentados_bronze"):
        assert len(re.findall(r"FileScan parquet \[arquivo[^]]*conteudo", plans[table])) == 1
        assert spark.table(f"t_scans.{table}").count() == 1


def test_no_received_files_change_nothing(spark):
    land = spark.createDataFrame([], received()[1])
    for run in (ingestion.run_ingest_active, ingestion.run_ingest_retirees):
        assert run(spark, land, "t_nothing").isEmpty()
    assert not store.table_exists(spark, "t_nothing", "aposentados_bronze")


def test_new_column_reads_null_for_earlier_rows(spark, sf001):
    db = "t_newcol"
    store.append_by_name(bronze(spark, sf001), db, "cadastro_bronze")
    ingestion.run_ingest_active(spark, landing(spark, sf001), db)
    t = spark.table(f"{db}.cadastro_bronze")
    assert "data_nomeacao_cargofuncao" in t.columns
    old = t.filter(~F.col("_arquivo_origem").contains("202512"))
    assert old.filter(F.col("data_nomeacao_cargofuncao").isNotNull()).count() == 0


def test_retiree_replace_is_idempotent(spark, sf001):
    db = "t_ret"
    land = landing(spark, sf001)
    ingestion.run_ingest_retirees(spark, land, db)
    a = spark.table(f"{db}.aposentados_bronze").drop("_carregado_em").collect()
    ingestion.run_ingest_retirees(spark, land, db)
    b = spark.table(f"{db}.aposentados_bronze").drop("_carregado_em").collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    log = spark.table(f"{db}.registro_cargas").collect()
    assert {r["modo"] for r in log} == {"replace"}


def test_export_profile_report(spark, tiny, scratch_dir):
    report = profiles.audit_profile_report(spark, tiny)
    out = os.path.join(scratch_dir, "dicionario")
    from quadro.operators import profiling

    profiles.export_profile_report(profiling.profile_table(bronze(spark, tiny)), out)
    files = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8", newline="") as fh:
        rows = list(csv.reader(fh, delimiter=";", quotechar='"', doublequote=True))
    assert rows[0] == ["Coluna", "Nulos", "Unicos", "Exemplos"]
    assert [r[0] for r in rows[1:]] == bronze(spark, tiny).columns
    by_col = {r["Coluna"]: r for r in report.collect()}
    for r in rows[1:]:
        assert int(r[1]) == by_col[r[0]]["Nulos"]
        assert json.loads(r[3]) == json.loads(by_col[r[0]]["Exemplos"])


def test_panel_tables(spark, tiny):
    db = "t_panel"
    marts.write_workforce_fact(marts.workforce_fact(spark, tiny), db)
    marts.write_workforce_dimensions(marts.workforce_dimensions(spark, tiny), db)
    fact = spark.table(f"{db}.dm_forca_trabalho")
    assert fact.agg(F.sum("appointments")).first()[0] == spark.table(f"{db}.dm_situacao").agg(F.sum("rows")).first()[0]


def test_load_generic_run(spark, sf001):
    db = "t_generic"
    st = ingestion.run_load_generic_csv(spark, landing(spark, sf001), db)
    n_ok = ingestion.load_generic_csv(spark, sf001).filter("status = 'ok'").agg(F.sum("n_rows")).first()[0]
    assert spark.table(f"{db}.internacoes").count() == n_ok
    assert st.filter(F.col("error").isNotNull()).count() == 1
    assert dict(spark.table(f"{db}.internacoes").dtypes)["OBITO"] == "boolean"


def test_generic_run_keeps_the_stored_columns(spark):
    def files(name, *lines):
        rows = [(f"entrada/hospital/{name}", i, line.encode(), dt.datetime(2025, 1, 1)) for i, line in enumerate(lines)]
        return spark.createDataFrame(rows, "arquivo STRING, linha BIGINT, conteudo BINARY, recebido_em TIMESTAMP_NTZ")

    ingestion.run_load_generic_csv(spark, files("a.csv", "ID,NOME", "1,x"), "t_generic_again")
    second = ingestion.run_load_generic_csv(spark, files("b.csv", "ID,NOME,EXTRA", "2,y,z"), "t_generic_again")
    assert "EXTRA" in second.first()["error"]
    third = ingestion.run_load_generic_csv(spark, files("c.csv", "nome,id", "w,3"), "t_generic_again")
    assert third.first()["error"] is None
    assert {tuple(r) for r in spark.table("t_generic_again.internacoes").collect()} == {(1, "x"), (3, "w")}


def test_load_time_is_lineage(spark, sf001):
    t = dt.datetime(2026, 1, 6, 2, 0, 26)
    rows = ingestion.ingest_active_register(spark, sf001, load_time=t)
    assert {r[0] for r in rows.select("_carregado_em").distinct().collect()} == {t}


def test_matches_table(spark, tiny):
    from quadro.plans import identity

    m = identity.match_active_retired(spark, tiny)
    identity.write_matches(m, "t_matches")
    assert spark.table("t_matches.stg_movimentacoes").count() == m.count()
