"""Reading the register tables and sizing small sides of joins."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.sources.store import stored_table

# Above this many rows a dimension is joined by shuffle instead of broadcast.
BROADCAST_MAX_ROWS = 2_000_000


@dataclass(frozen=True)
class Database:
    """A catalog database, for every job that takes a folder of tables: with
    `Database("registro")` it reads what earlier jobs stored there."""

    name: str


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str | Database, name: str) -> DataFrame:
    """One table of a folder holding `<name>.parquet` entries, or of a database."""
    if isinstance(tables, Database):
        # Another session may have added rows or columns since this one looked.
        spark.catalog.refreshTable(f"`{tables.name}`.`{stored_table(spark, tables.name, name) or name}`")
        return spark.table(f"`{tables.name}`.`{name}`")
    return spark.read.parquet(table_path(tables, name))


def bounded_side(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """A derived side table (one row per file, per unit, ...) ready to join.

    Without cost-based statistics Spark sizes an aggregate like its input,
    so at scale it would plan a shuffle of the large side and only switch to
    a broadcast after that shuffle ran. Here the small table is counted
    first (a pass over the few columns it needs) and broadcast when the
    count proves it small; above the bound it joins by shuffle."""
    return F.broadcast(small) if small.count() <= max_rows else small


def join_small(
    large: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join with `small` broadcast only when its row count is proven under
    `max_rows`; otherwise a shuffle join (and AQE) handles it.

    Use for stored dimension tables, whose count comes from file metadata.
    Derived small tables are left to AQE, which broadcasts by measured size.
    """
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return large.join(small, on, how)
