"""Hospital admissions: files loaded by their path whatever their columns, and
the monthly report over them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.functions.register import GENERIC_NULL_TOKENS, LANDING_PREFIX, NUMBER_PATTERN
from quadro.plans.common import landing
from quadro.plans.ingestion import HOSPITAL_FOLDER, UTF8
from quadro.sources import landing as lz
from quadro.sources import store

ADMISSIONS = "internacoes_recebidas"


def column_names(headers: DataFrame) -> list[str]:
    """Every column of the files in lower case, by its first place in a header.
    One row per different name reaches the driver."""
    names = headers.select(F.posexplode("header").alias("at", "name")).groupBy("name").agg(F.min("at").alias("at"))
    return [r["name"] for r in names.orderBy("at", "name").collect()]


def run_load_files(spark: SparkSession, landing_rows: DataFrame, database: str, table: str = ADMISSIONS, paths: list[str] | None = None) -> DataFrame:
    """Load comma-separated files by path (a file or a folder; by default all
    hospital files) and return one row per file: arquivo, status, n_rows, n_rejected.

    `table` holds the records of all files with every column that any of them
    has, found by name without regard to case or order; a column that a file
    lacks is null there. Records with more fields than their header go to
    `<table>_rejeitados` with file, linha and reason. The report is also stored
    as `<table>_arquivos`."""
    chosen = F.lit(False)
    for path in paths or [LANDING_PREFIX + HOSPITAL_FOLDER]:
        chosen |= F.col("arquivo").startswith(path) if path.endswith("/") else F.col("arquivo") == path
    records = lz.decoded(landing_rows.where(chosen), UTF8)
    headers = lz.headers(records, ",")
    data = lz.with_headers(lz.data_records(records, ","), headers)
    long = lz.too_long(data)
    rejected = data.where(long).select("arquivo", "linha", F.lit("too_many_fields").alias("motivo"), F.col("text").alias("conteudo"))
    rows = lz.typed_rows(data.where(~long), [(n, "string") for n in column_names(headers)], GENERIC_NULL_TOKENS)
    store.replace_table(rejected, database, f"{table}_rejeitados")
    store.replace_table(rows.withColumnsRenamed({"arquivo": "_arquivo", "linha": "_linha"}), database, table)

    count = lambda name, file: spark.table(f"`{database}`.`{name}`").groupBy(F.col(file).alias("arquivo")).agg(F.count(F.lit(1)).alias("n"))
    files = records.groupBy("arquivo").agg(F.max(F.col("linha") == 0).alias("has_header"))
    files = files.join(count(table, "_arquivo").withColumnRenamed("n", "n_rows"), "arquivo", "left")
    files = files.join(count(f"{table}_rejeitados", "arquivo").withColumnRenamed("n", "n_rejected"), "arquivo", "left").fillna(0)
    status = F.when(~F.col("has_header"), "no header").when(F.col("n_rejected") > 0, "partly loaded").otherwise("ok")
    store.replace_table(files.select("arquivo", status.alias("status"), "n_rows", "n_rejected"), database, f"{table}_arquivos")
    return spark.table(f"`{database}`.`{table}_arquivos`")


def iso_date(text: Column) -> Column:
    """A real date written yyyy-mm-dd, else null."""
    return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.char_length(text) == 10), text.try_cast("date"))


def admissions_by_month(rows: DataFrame) -> DataFrame:
    """Admissions, deaths, mean stay and total value per hospital and month of
    admission; columns that no file had count as null."""
    missing = [c for c in ("hospital", "data_internacao", "data_alta", "obito", "valor_total") if c not in rows.columns]
    rows = rows.withColumns({c: F.lit(None).cast("string") for c in missing})
    came, left = iso_date(F.col("data_internacao")), iso_date(F.col("data_alta"))
    value = F.when(F.col("valor_total").rlike(NUMBER_PATTERN), F.col("valor_total").try_cast("double"))
    return rows.groupBy("hospital", F.date_format(came, "yyyyMM").alias("mes")).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_if(F.lower("obito") == "true").alias("deaths"),
        F.avg(F.when(left >= came, F.datediff(left, came))).alias("mean_stay_days"),
        F.sum(value).alias("total_value"),
    )


def hospital_admissions_monthly(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Load every received hospital file and report admissions per hospital and
    month. By default the files go to a new database."""
    database = database or f"hospital_{uuid.uuid4().hex[:12]}"
    run_load_files(spark, landing(spark, base_dir), database)
    return admissions_by_month(spark.table(f"`{database}`.`{ADMISSIONS}`"))
