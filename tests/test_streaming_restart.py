"""Streaming jobs stopped half way and restarted from their checkpoints give
the same result as the batch jobs over the whole table."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from quadro.operators import loads
from quadro.plans import ingestion
from quadro.plans.common import bronze
from quadro.sources import store
from quadro.sources.tables import read_table
from quadro.streaming import register_stream as rs
from tests.oracle import rows_of_spark


def _write_loads(b, folder, load_keys, start=0):
    for i, (f, t) in enumerate(load_keys, start=start):
        part = b.filter((F.col("_arquivo_origem") == f) & (F.col("_carregado_em") == t))
        part.coalesce(1).write.parquet(os.path.join(folder, f"load_{i:05d}"))
        time.sleep(0.02)


def test_dedup_and_headcount_survive_restart(spark, tiny, scratch_dir):
    b = bronze(spark, tiny)
    keys = [tuple(r) for r in b.select("_arquivo_origem", "_carregado_em").distinct()
            .orderBy("_carregado_em", "_arquivo_origem").collect()]
    src = os.path.join(scratch_dir, "src")
    half = len(keys) // 2
    _write_loads(b, src, keys[:half])
    out, seen, ck = (os.path.join(scratch_dir, d) for d in ("out", "seen", "ck"))
    table, ck2 = os.path.join(scratch_dir, "hc"), os.path.join(scratch_dir, "ck2")
    def stream():
        return rs.read_stream(spark, os.path.join(src, "*"), b.schema)

    rs.run_dedup_reloads(stream(), out, seen, ck)
    rs.run_monthly_headcount(stream(), table, ck2)
    # The rest of the loads arrive while the jobs are stopped.
    _write_loads(b, src, keys[half:], start=half)
    rs.run_dedup_reloads(stream(), out, seen, ck)
    rs.run_dedup_reloads(stream(), out, seen, ck)
    got = rs.read_batches(spark, out, b.columns)
    assert rows_of_spark(got) == rows_of_spark(loads.earliest_load_rows(b))
    counts = rs.run_monthly_headcount(stream(), table, ck2)
    keyed = b.select(F.regexp_extract("_arquivo_origem", r"siape/(\d{6})", 1).alias("mes"),
                     "id_servidor_portal", "matricula")
    want = keyed.groupBy("mes").agg(
        F.count_distinct(F.struct("id_servidor_portal", "matricula")).alias("bonds"),
        F.count_distinct("id_servidor_portal").alias("people"),
    )
    assert rows_of_spark(counts) == rows_of_spark(want)


def test_files_arriving_in_turns_with_a_stop_load_as_in_one_batch(spark, scratch_dir, monkeypatch):
    # Made-up records: two files in turns, one record ahead of its turn, one file that grows later.
    lines = {"01": ["ID_SERVIDOR_PORTAL;NOME", "1;A", "1;A", "2;B;x", "", "3;C"], "02": ["NOME;ID_SERVIDOR_PORTAL", "D;4", "E;5"]}
    arrivals = [("01", 0), ("02", 0), ("01", 1), ("02", 2), ("02", 1), ("01", 2), ("01", 3), ("01", 5), ("01", 4)]
    schema = "arquivo STRING, linha BIGINT, conteudo BINARY, recebido_em TIMESTAMP_NTZ"
    record = lambda f, i: (f"entrada/siape/202512_Cadastro_01_{f}.csv", i, lines[f][i].encode(), dt.datetime(2025, 12, 5))
    src = os.path.join(scratch_dir, "records")

    def arrive(part):
        for f, i in part:
            spark.createDataFrame([record(f, i)], schema).coalesce(1).write.parquet(os.path.join(src, f"{time.time_ns()}"))
            time.sleep(0.02)

    def run():
        stream = rs.read_stream(spark, os.path.join(src, "*"), spark.createDataFrame([], schema).schema, 2)
        return rs.run_ingest_records(stream, os.path.join(scratch_dir, "kept"), os.path.join(scratch_dir, "ck"), "t_stream")

    arrive(arrivals[:5])
    write = store.write_load

    def stopping(df, database, table, *rest):
        write(df, database, table, *rest)
        if table == "cadastro_bronze":
            raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(store, "write_load", stopping)
        with pytest.raises(Exception, match="stopped"):
            run()
    run()
    arrive(arrivals[5:])
    got = run().drop("_carregado_em")
    land = spark.createDataFrame([record(f, i) for f in lines for i in range(len(lines[f]))], schema)
    ingestion.run_ingest_active(spark, land, "t_stream_batch")
    want = spark.table("t_stream_batch.cadastro_bronze").select(got.columns)
    assert rows_of_spark(got) == rows_of_spark(want) and got.count() == 5
    assert [r["linha"] for r in spark.table("t_stream.cadastro_bronze_rejeitados").collect()] == [3]


def test_stream_over_the_received_files_equals_the_batch_job(spark, tiny):
    got = rs.stream_ingest_register_files(spark, tiny).drop("_carregado_em")
    want = ingestion.ingest_active_register(spark, tiny).drop("_carregado_em")
    assert got.columns == want.columns
    assert rows_of_spark(got) == rows_of_spark(want)


def test_small_files_share_a_batch(spark, scratch_dir):
    spark.range(60).repartition(6).write.parquet(os.path.join(scratch_dir, "numbers.parquet"))
    sizes = []
    stream = rs.table_stream(spark, scratch_dir, "numbers")
    sink = stream.writeStream.foreachBatch(lambda df, batch: sizes.append(df.count()))
    sink.option("checkpointLocation", os.path.join(scratch_dir, "ck")).trigger(availableNow=True).start().awaitTermination()
    assert sizes == [60]


def split_table(spark, tiny, folder, name):
    read_table(spark, tiny, name).repartition(4).write.parquet(os.path.join(folder, f"{name}.parquet"))


def committed_batches(folder):
    return [f for d, _, names in os.walk(folder) if d.endswith("commits") for f in names if f.isdigit()]


def test_reloads_in_a_table_of_several_files_are_dropped_in_one_batch(spark, tiny, scratch_dir, monkeypatch):
    split_table(spark, tiny, scratch_dir, "cadastro_bronze")
    monkeypatch.setattr(rs, "scratch_path", lambda *_: os.path.join(scratch_dir, "kept"))
    got = rs.stream_dedup_reloads(spark, scratch_dir)
    assert rows_of_spark(got) == rows_of_spark(loads.earliest_load_rows(bronze(spark, tiny)))
    assert committed_batches(scratch_dir) == ["0"]


def test_a_table_of_several_files_is_routed_in_one_batch(spark, tiny, scratch_dir, monkeypatch):
    split_table(spark, tiny, scratch_dir, "cadastro_bronze")
    monkeypatch.setattr(rs, "scratch_path", lambda *_: os.path.join(scratch_dir, "kept"))
    got = rs.stream_quarantine_records(spark, scratch_dir)
    assert rows_of_spark(got) == rows_of_spark(rs.quarantine_reason(bronze(spark, tiny)).where("motivo is not null"))
    assert committed_batches(scratch_dir) == ["0", "0"]  # one for each sink


def test_received_records_in_several_files_load_in_one_batch(spark, tiny, scratch_dir, monkeypatch):
    for name in ("cadastro_bronze", "arquivos_entrada"):
        split_table(spark, tiny, scratch_dir, name)
    monkeypatch.setattr(rs, "scratch_path", lambda *_: os.path.join(scratch_dir, "kept"))
    got = rs.stream_ingest_register_files(spark, scratch_dir).drop("_carregado_em")
    assert rows_of_spark(got) == rows_of_spark(ingestion.ingest_active_register(spark, tiny).drop("_carregado_em"))
    assert committed_batches(scratch_dir) == ["0"]
