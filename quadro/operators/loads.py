"""Load-level operators over bronze tables.

A *load* is the set of rows sharing `_arquivo_origem` and `_carregado_em`: one
append of one source file. Appends are not idempotent, so a file loaded twice
leaves two loads. These operators find, keep or count loads without ever
shuffling the bronze rows themselves: the load keys are aggregated first (a
tiny table, one row per file) and joined back, which AQE broadcasts by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.functions.text import month_of_source
from quadro.sources.tables import bounded_side

FILE = "_arquivo_origem"
LOADED_AT = "_carregado_em"


def first_loads(bronze: DataFrame) -> DataFrame:
    """(file, loaded_at) of the earliest load of every source file."""
    return bronze.groupBy(FILE).agg(F.min(LOADED_AT).alias(LOADED_AT))


def earliest_load_rows(bronze: DataFrame) -> DataFrame:
    """Rows of each file's earliest load only; repeats inside it are kept.

    Reloads of an already loaded file are dropped. Running it on its own
    output changes nothing. The key table has one row per file and is
    broadcast once its size is proven, so bronze rows are never shuffled.
    """
    keys = bounded_side(first_loads(bronze))
    return bronze.join(keys, [FILE, LOADED_AT], "left_semi").select(*bronze.columns)


def with_month(df: DataFrame, name: str = "mes") -> DataFrame:
    return df.withColumn(name, month_of_source(FILE))


def snapshot_rows(bronze: DataFrame) -> DataFrame:
    """Earliest-load rows with their reference month `mes`."""
    return with_month(earliest_load_rows(bronze))


def latest_month_rows(bronze: DataFrame, month: str, first_load_only: bool = False) -> DataFrame:
    """Rows of one reference month; the month filter is pushed to the scan as
    a prefix match on the lineage column before the exact month check."""
    rows = bronze.filter(F.col(FILE).contains(f"siape/{month}"))
    rows = rows.filter(month_of_source(FILE) == month)
    return earliest_load_rows(rows) if first_load_only else rows


def load_fingerprints(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(file, n, checksum) of loaded rows. The checksum adds up a hash of each
    row over `columns`, so row order doesn't matter, and one row changed, lost or
    doubled changes it. Null and empty text differ, and so do nulls in
    different columns."""
    filled = F.concat(*[F.col(c).isNotNull().cast("int").cast("string") for c in columns])
    row_hash = F.xxhash64(filled, *columns).cast("decimal(38,0)")
    return rows.groupBy(FILE).agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash).alias("checksum"))


def duplicate_rows_per_load(bronze: DataFrame) -> DataFrame:
    """Per load: rows, distinct rows and duplicates (rows - distinct rows)."""
    per_row = bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(FILE, LOADED_AT)
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("duplicates", F.col("rows") - F.col("distinct_rows"))
        .select(FILE, LOADED_AT, "rows", "distinct_rows", "duplicates")
    )
