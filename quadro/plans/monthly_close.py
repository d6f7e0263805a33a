"""The month-end job: load the received files, rebuild silver, audit the
register and renew the workforce panel.

Every step reads the tables that earlier steps stored. When a step is done, it
is noted with the versions of the tables it read. A later run leaves out steps
whose tables have not changed since, so it resumes after a stop where the last
run ended, and does nothing when there is nothing new.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.functions.text import month_of_source
from quadro.operators import cleaning, loads, profiling
from quadro.plans import identity, ingestion, marts, publication
from quadro.plans.common import BRONZE, LOAD_LOG, RETIREES, bronze, landing, retirees
from quadro.session import scratch_path
from quadro.sources import store
from quadro.sources.tables import Database, read_table

SILVER = "servidores_prata"
PANEL = "dm_forca_trabalho"
STEPS_DONE = "fechamento_passos"


def import_tables(spark: SparkSession, base_dir: str, database: str) -> None:
    """Store the register tables of a folder in a database that lacks them, the
    active register by load."""
    for name, partitions in ((BRONZE, ["_carregado_em"]), (RETIREES, None), (LOAD_LOG, None)):
        if not store.table_exists(spark, database, name):
            store.replace_table(read_table(spark, base_dir, name), database, name, partitions)


def _run_step(spark: SparkSession, database: str, name: str, month: str, reads: list[str], run) -> None:
    """Run a step and note it, unless it is noted for these versions of its tables."""
    versions = ", ".join(f"{t} {store.table_version(spark, database, t)}" for t in reads)
    if store.table_exists(spark, database, STEPS_DONE):
        done = spark.table(f"`{database}`.`{STEPS_DONE}`")
        if not done.where((F.col("passo") == name) & (F.col("mes") == month) & (F.col("leu") == versions)).isEmpty():
            return
    run()
    note = spark.createDataFrame([(name, month, versions)], "passo STRING, mes STRING, leu STRING")
    store.append_by_name(note.withColumn("concluido_em", F.localtimestamp()), database, STEPS_DONE)


def silver_panel(silver: DataFrame, active: DataFrame, retired: DataFrame, month: str) -> DataFrame:
    """The workforce panel of one month from the stored silver rows; rows of
    reloaded files don't count, which the `active` register tells."""
    rows = loads.latest_month_rows(silver, month)
    first = loads.first_loads(loads.latest_month_rows(active, month))
    panel = marts.workforce_panel(rows.join(first, [loads.FILE, loads.LOADED_AT], "left_semi"), retired)
    return panel.select(F.lit(month).alias("mes"), *panel.columns)


def run_monthly_close(spark: SparkSession, landing_rows: DataFrame, database: str, report_path: str) -> DataFrame:
    """Run the month-end job over a database with the register tables and return
    the workforce panel of the newest month. The audit report goes under
    `report_path`."""
    ingestion.run_ingest_active(spark, landing_rows, database)
    ingestion.run_ingest_retirees(spark, landing_rows, database)

    tables = Database(database)
    month = bronze(spark, tables).agg(F.max(month_of_source())).first()[0]
    step = lambda name, reads, run: _run_step(spark, database, name, month, reads, run)
    step("silver", [BRONZE], lambda: store.replace_table(cleaning.build_silver(bronze(spark, tables)), database, SILVER))
    step("movements", [BRONZE, RETIREES], lambda: identity.write_matches(identity.match_active_retired(spark, tables, month), database))
    step("audit", [BRONZE], lambda: publication.export_report(profiling.profile_table(bronze(spark, tables)), report_path))
    step(
        "panel",
        [SILVER, BRONZE, RETIREES],
        lambda: store.replace_table(
            silver_panel(read_table(spark, tables, SILVER), bronze(spark, tables), retirees(spark, tables), month), database, PANEL
        ),
    )
    return read_table(spark, tables, PANEL)


def monthly_register_close(spark: SparkSession, base_dir: str, database: str | None = None, report_path: str | None = None) -> DataFrame:
    """The month-end job over the tables and received files of a folder. By
    default it fills a new database; name one to resume or repeat a run."""
    database = database or f"fechamento_{uuid.uuid4().hex[:12]}"
    import_tables(spark, base_dir, database)
    report_path = report_path or f"{scratch_path(spark, 'auditoria')}/{publication.REPORT_FILE}"
    return run_monthly_close(spark, landing(spark, base_dir), database, report_path)
