"""Structured Streaming jobs over the register's loads.

Sources are file streams: bronze loads as Parquet files appended to a folder
(read oldest first, as they were loaded) and landing records as Parquet
files of (arquivo, linha, conteudo, recebido_em). Every job keeps its
progress in its checkpoint folder, so a stopped job resumes where it
stopped:

* stateless routing writes through file sinks, which commit each
  micro-batch exactly once;
* jobs that need memory across batches either use Spark's state store
  (deduplication and aggregation) or write each micro-batch's output to a
  folder named by its batch id. A replayed batch overwrites its own folder,
  and the state a batch reads is limited to earlier batch folders, so a
  replay produces the same rows and never duplicates them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadro.functions.cpf import cpf_missing, cpf11
from quadro.functions.register import ACTIVE_STATUSES
from quadro.functions.text import month_of_source
from quadro.plans.common import BRONZE, LANDING
from quadro.session import DEFAULT_CONF, scratch_path
from quadro.sources import store
from quadro.sources.tables import Database, bounded_side, read_table, table_path

FILE = "_arquivo_origem"
LOADED_AT = "_carregado_em"
# Every micro-batch has a fixed cost of its own (planning, commits, state
# snapshots), so batches follow the size of the input, not its number of files.
BATCH_SIZE = 1 << 30  # bytes


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = 1) -> DataFrame:
    """A Parquet file stream, oldest files first. A micro-batch takes up to
    `files_per_batch` files, or with None as many as make up BATCH_SIZE."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_SIZE)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _earlier_batches(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """Rows written by batches before `batch_id` (empty before the first)."""
    if not _exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id BIGINT").parquet(root).filter(F.col("batch_id") < batch_id).drop(
        "batch_id"
    )


def _wait(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- reloads


def dedup_reloads_batch(batch: DataFrame, batch_id: int, out_dir: str, seen_dir: str) -> None:
    """Keep the rows of each file's first load: the load time remembered
    from earlier batches, or for a file first seen now, the earliest load
    time of this batch."""
    spark = batch.sparkSession
    seen = bounded_side(_earlier_batches(spark, seen_dir, batch_id, f"{FILE} STRING, first_load TIMESTAMP_NTZ"))
    # One row per source file of this micro-batch: bounded by the batch's size.
    loads = batch.groupBy(FILE).agg(F.min(LOADED_AT).alias("_batch_first"))
    j = batch.join(F.broadcast(loads), FILE).join(seen, FILE, "left")
    first = F.coalesce(F.col("first_load"), F.col("_batch_first"))
    kept = j.filter(F.col(LOADED_AT) == first).select(*batch.columns)
    kept.write.mode("overwrite").parquet(_batch_dir(out_dir, batch_id))
    new_files = loads.join(seen, FILE, "left_anti").select(FILE, F.col("_batch_first").alias("first_load"))
    new_files.write.mode("overwrite").parquet(_batch_dir(seen_dir, batch_id))


def run_dedup_reloads(stream: DataFrame, out_dir: str, seen_dir: str, checkpoint: str, available_now: bool = True):
    """Append each micro-batch's kept rows under `out_dir`; the files seen so
    far are remembered under `seen_dir`."""
    w = stream.writeStream.foreachBatch(lambda df, b: dedup_reloads_batch(df, b, out_dir, seen_dir)).option(
        "checkpointLocation", checkpoint
    )
    q = (w.trigger(availableNow=True) if available_now else w).start()
    if available_now:
        _wait(q)
    return q


def read_batches(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame:
    """All rows the batches wrote under `out_dir`, in the given columns."""
    return spark.read.parquet(out_dir).select(*columns)


# --------------------------------------------------------------- headcount


def monthly_headcount_streams(stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bonds, people) per month as two streaming aggregations over
    deduplicated keys: state holds each distinct bond-month and
    person-month once, so reloads and repeats add nothing and late months
    are counted whenever they arrive."""
    keyed = stream.select(month_of_source(FILE).alias("mes"), "id_servidor_portal", F.col("matricula"))
    bonds = keyed.dropDuplicates(["mes", "id_servidor_portal", "matricula"]).groupBy("mes").agg(
        F.count(F.lit(1)).alias("bonds")
    )
    people = keyed.select("mes", "id_servidor_portal").dropDuplicates(["mes", "id_servidor_portal"]).groupBy(
        "mes"
    ).agg(F.count(F.lit(1)).alias("people"))
    return bonds, people


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the newest batch folder under `root`."""
    df = spark.read.parquet(root)
    return df.filter(F.col("batch_id") == df.agg(F.max("batch_id")).scalar()).drop("batch_id")


@contextmanager
def state_off_heap(spark: SparkSession) -> Iterator[None]:
    """Streams started meanwhile keep their state in RocksDB, so the number of
    distinct keys isn't bound by executor heaps. A restarted stream goes on
    with the store it began with."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, DEFAULT_CONF[name])
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_monthly_headcount(stream: DataFrame, table_dir: str, checkpoint: str) -> DataFrame:
    """Maintain the monthly headcount table (bonds and people per month).
    Each aggregation writes its complete, small result after every
    micro-batch into that batch's folder (the newest folder is the table);
    the state store keeps the distinct keys across restarts."""
    spark = stream.sparkSession
    bonds, people = monthly_headcount_streams(stream)
    for name, agg in (("bonds", bonds), ("people", people)):
        target = f"{table_dir.rstrip('/')}/{name}"
        writer = (
            agg.writeStream.outputMode("complete")
            .foreachBatch(lambda df, b, t=target: df.write.mode("overwrite").parquet(_batch_dir(t, b)))
            .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
            .trigger(availableNow=True)
        )
        with state_off_heap(spark):
            q = writer.start()
        _wait(q)
    b = latest_batch(spark, f"{table_dir.rstrip('/')}/bonds")
    p = latest_batch(spark, f"{table_dir.rstrip('/')}/people")
    return b.join(p, "mes", "full").select(
        "mes", F.coalesce("bonds", F.lit(0)).cast("bigint").alias("bonds"),
        F.coalesce("people", F.lit(0)).cast("bigint").alias("people"),
    )


# -------------------------------------------------------------- quarantine


def quarantine_reason(df: DataFrame) -> DataFrame:
    """Add motivo: 'cpf_missing', 'cpf_malformed', 'status' or null."""
    d = cpf11("cpf")
    reason = (
        F.when(cpf_missing("cpf"), F.lit("cpf_missing"))
        .when(d.isNull(), F.lit("cpf_malformed"))
        .when(~F.coalesce(F.col("situacao_vinculo").isin(*ACTIVE_STATUSES), F.lit(False)), F.lit("status"))
    )
    return df.withColumn("motivo", reason)


def run_quarantine_routing(stream: DataFrame, silver_dir: str, quarantine_dir: str, checkpoint: str) -> None:
    """Route every streamed row: passing rows to the silver stream table,
    the others with their motivo to quarantine. Two file sinks, each
    committing every micro-batch exactly once."""
    routed = quarantine_reason(stream)
    sinks = (
        (routed.filter(F.col("motivo").isNull()).drop("motivo"), silver_dir, "silver"),
        (routed.filter(F.col("motivo").isNotNull()), quarantine_dir, "quarantine"),
    )
    for df, path, name in sinks:
        q = (
            df.writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
            .trigger(availableNow=True)
            .start(path)
        )
        _wait(q)


# ------------------------------------------------------- landing ingestion


LANDING_SCHEMA = "arquivo STRING, linha BIGINT, conteudo BINARY, recebido_em TIMESTAMP_NTZ"


FILE_RANGES = "arquivo STRING, n BIGINT, upto BIGINT"


def _load_time(spark: SparkSession, root: str, batch_id: int) -> dt.datetime:
    """The load time of a batch, kept so that a replay writes the same load."""
    folder = _batch_dir(f"{root}/times", batch_id)
    if not _exists(spark, f"{folder}/_SUCCESS"):
        now = spark.createDataFrame([(dt.datetime.now(),)], "at TIMESTAMP_NTZ")
        now.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder).first()["at"]


def ingest_records_batch(batch: DataFrame, batch_id: int, root: str, database: str, table: str) -> None:
    """Keep this batch's landing records, then load every file of which all
    records up to the last one known have arrived: those not loaded before.

    So files may arrive in turns, in any order and over any number of batches,
    and more records of a file follow when they come. Kept records are
    partitioned by file, and small per-batch counts tell which files are
    complete, so a batch reads the records of the files it loads only. All that
    a batch writes carries its id or its load time, and a replay overwrites it."""
    from quadro.plans.ingestion import header_names, parse_register, register_columns, register_records

    spark = batch.sparkSession
    batch = batch.persist()
    batch.write.mode("overwrite").partitionBy("arquivo").parquet(_batch_dir(f"{root}/records", batch_id))
    arrived = batch.groupBy("arquivo").agg(F.count(F.lit(1)).alias("n"), F.max("linha").alias("upto"))
    arrived.write.mode("overwrite").parquet(_batch_dir(f"{root}/arrived", batch_id))
    batch.unpersist()

    arrived = _earlier_batches(spark, f"{root}/arrived", batch_id + 1, FILE_RANGES).groupBy("arquivo").agg(F.sum("n").alias("n"), F.max("upto").alias("upto"))
    loaded = _earlier_batches(spark, f"{root}/loaded", batch_id, FILE_RANGES).groupBy("arquivo").agg(F.max("upto").alias("loaded"))
    ready = arrived.where("n = upto + 1").join(loaded, "arquivo", "left").where("loaded is null or loaded < upto")
    ready.select("arquivo", "n", "upto").write.mode("overwrite").parquet(_batch_dir(f"{root}/loaded", batch_id))
    if ready.isEmpty():
        return
    kept = spark.read.schema(f"{LANDING_SCHEMA}, batch_id BIGINT").parquet(f"{root}/records").where(F.col("batch_id") <= batch_id)
    new = kept.join(bounded_side(ready.select("arquivo", "loaded")), "arquivo").where("linha = 0 or loaded is null or linha > loaded")
    records = register_records(new.drop("batch_id", "loaded"), "siape/")
    load_time = _load_time(spark, root, batch_id)
    stored = spark.table(f"`{database}`.`{table}`").columns if store.table_exists(spark, database, table) else []
    rows, rejected = parse_register(records, register_columns(stored, header_names(records)), load_time)
    store.write_load(rejected, database, f"{table}_rejeitados", LOADED_AT, load_time)
    store.write_load(rows, database, table, LOADED_AT, load_time)


def run_ingest_records(stream: DataFrame, root: str, checkpoint: str, database: str, table: str = "cadastro_bronze") -> DataFrame:
    """Load streamed landing records of the active register into a bronze table
    and return it. `root` keeps the records that have arrived."""
    siape = stream.filter(F.col("arquivo").startswith("entrada/siape/"))
    q = (
        siape.writeStream.foreachBatch(lambda df, b: ingest_records_batch(df, b, root, database, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _wait(q)
    return read_table(stream.sparkSession, Database(database), table)


# ------------------------------------------- streams over the stored tables


def table_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The files of a stored table as a stream, in batches of bounded size. The
    pattern lets a table of a single file be a stream too."""
    return read_stream(spark, f"{table_path(base_dir, name)}*", read_table(spark, base_dir, name).schema, None)


def stream_dedup_reloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The active register without reloads of files the stream has seen."""
    root = scratch_path(spark, "stream-dedup")
    stream = table_stream(spark, base_dir, BRONZE)
    run_dedup_reloads(stream, f"{root}/out", f"{root}/seen", f"{root}/checkpoint")
    return read_batches(spark, f"{root}/out", stream.columns)


def stream_monthly_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bonds and people per reference month, kept up over the stream of loads."""
    root = scratch_path(spark, "stream-headcount")
    return run_monthly_headcount(table_stream(spark, base_dir, BRONZE), f"{root}/table", f"{root}/checkpoint")


def stream_quarantine_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streamed rows without a usable CPF or active status, with the reason."""
    root = scratch_path(spark, "stream-quarantine")
    stream = table_stream(spark, base_dir, BRONZE)
    run_quarantine_routing(stream, f"{root}/silver", f"{root}/quarantine", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/quarantine").select(*stream.columns, "motivo")


def stream_ingest_register_files(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Received active-register records loaded as a stream. By default the rows
    go to a new database whose table has the register's columns."""
    root = scratch_path(spark, "stream-ingest")
    database = database or f"fluxo_{uuid.uuid4().hex[:12]}"
    if not store.table_exists(spark, database, BRONZE):
        store.replace_table(read_table(spark, base_dir, BRONZE).limit(0), database, BRONZE, [LOADED_AT])
    rows = run_ingest_records(table_stream(spark, base_dir, LANDING), root, f"{root}/checkpoint", database)
    return rows.select(*[c for c in rows.columns if c not in (FILE, LOADED_AT)], FILE, LOADED_AT)


# Reference SQL of the drained results, for tests against the whole table.
STREAM_MONTHLY_HEADCOUNT_SQL = """
SELECT nullif(regexp_extract(_arquivo_origem, 'siape/([0-9]{6})', 1), '') AS mes,
       CAST(count(DISTINCT (id_servidor_portal, matricula)) AS BIGINT) AS bonds,
       CAST(count(DISTINCT id_servidor_portal) AS BIGINT) AS people
FROM cadastro_bronze GROUP BY 1
"""

STREAM_QUARANTINE_RECORDS_SQL = """
WITH t AS (SELECT *, regexp_replace(cpf, '^\\s+|\\s+$', '', 'g') AS _t FROM cadastro_bronze),
r AS (SELECT * EXCLUDE (_t), CASE
        WHEN _t IS NULL OR _t = '' OR _t IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A') THEN 'cpf_missing'
        WHEN NOT regexp_full_match(regexp_replace(_t, '[.\\-]', '', 'g'), '[0-9]{11}') THEN 'cpf_malformed'
        WHEN situacao_vinculo IS NULL OR situacao_vinculo NOT IN ('ATIVO PERMANENTE', 'CONTRATO TEMPORARIO',
             'NOMEADO CARGO COMIS.', 'CEDIDO/REQUISITADO', 'RESIDENCIA E PMM') THEN 'status' END AS motivo
      FROM t)
SELECT * FROM r WHERE motivo IS NOT NULL
"""
