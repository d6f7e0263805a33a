"""Sinks: catalog tables, their replacement, and databases over JDBC.

Every table is a view over a stored table of its own name and a tag, such as
`cadastro_bronze__3f09...`. Writing a table anew fills another stored table and
then points the view to it, in one catalog statement: a reader sees the old
rows or the new ones, also when the columns change, and a job that stops
earlier leaves the old ones. Stored tables that this process replaced are
dropped, all but the last, which queries may still be reading; those of earlier
runs stay until someone drops them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BEHIND = "quadro.stored_table"
CHANGE = "quadro.change"

_replaced: dict[tuple[str, str, str], list[str]] = {}


def _ident(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"`{database}`.`{table}`")


def _properties(spark: SparkSession, database: str, table: str) -> dict[str, str]:
    if not table_exists(spark, database, table):
        return {}
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_ident(database, table)}").collect()}


def stored_table(spark: SparkSession, database: str, table: str) -> str | None:
    """The stored table behind `table`; None if there is no such table yet."""
    return _properties(spark, database, table).get(BEHIND)


def table_version(spark: SparkSession, database: str, table: str) -> str | None:
    """A text that changes with every write to the table."""
    return _properties(spark, database, table).get(CHANGE)


def _point(spark: SparkSession, database: str, table: str, behind: str) -> None:
    spark.sql(
        f"CREATE OR REPLACE VIEW {_ident(database, table)} "
        f"TBLPROPERTIES ('{BEHIND}' = '{behind}', '{CHANGE}' = '{uuid.uuid4().hex}') AS SELECT * FROM {_ident(database, behind)}"
    )


def replace_table(
    df: DataFrame,
    database: str,
    table: str,
    partition_by: list[str] | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> None:
    """Replace all rows and columns of `database.table` by those of `df`, which
    may read the table itself. `check` gets the stored rows before readers do;
    if it raises, the table stays as it was."""
    spark = df.sparkSession
    ensure_database(spark, database)
    behind = f"{table}__{uuid.uuid4().hex[:12]}"
    writer = df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(_ident(database, behind))
    if check:
        check(spark.table(_ident(database, behind)))
    _point(spark, database, table, behind)
    own = _replaced.setdefault((spark.sparkContext.applicationId, database, table), [])
    own.append(behind)
    while len(own) > 2:
        spark.sql(f"DROP TABLE {_ident(database, own.pop(0))}")


def _with_columns_of(df: DataFrame, database: str, table: str) -> DataFrame:
    """`df` in the stored table's columns, matched by name: columns it lacks
    are null, and columns the table lacks are added to it."""
    spark = df.sparkSession
    behind = _ident(database, stored_table(spark, database, table))
    have = set(spark.table(behind).columns)
    new_fields = [f for f in df.schema.fields if f.name not in have]
    if new_fields:
        spark.sql(f"ALTER TABLE {behind} ADD COLUMNS ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in new_fields)})")
    fields = spark.table(behind).schema.fields
    return df.select(*[(F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])


def append_by_name(df: DataFrame, database: str, table: str) -> None:
    """Append rows matching columns by name. The table is created if absent;
    columns it lacks are added (earlier rows read null there) and columns the
    frame lacks are written as null, as a SQL INSERT by name would."""
    spark = df.sparkSession
    behind = stored_table(spark, database, table)
    if not behind:
        replace_table(df, database, table)
        return
    _with_columns_of(df, database, table).write.insertInto(_ident(database, behind))
    _point(spark, database, table, behind)


def write_load(df: DataFrame, database: str, table: str, column: str, loaded_at: datetime) -> None:
    """Make `df` the rows of one load: those whose `column` is `loaded_at`.

    The table is partitioned by load, and a load written again takes the place
    of what an earlier attempt left, so a rerun neither loses nor doubles rows.
    A table stored without these partitions is stored anew with them once."""
    spark = df.sparkSession
    rows = df.withColumn(column, F.lit(loaded_at).cast("timestamp_ntz"))
    behind = stored_table(spark, database, table)
    if not behind:
        replace_table(rows, database, table, [column])
        return
    if column not in [c.name for c in spark.catalog.listColumns(_ident(database, behind)) if c.isPartition]:
        replace_table(spark.table(_ident(database, table)), database, table, [column])
        behind = stored_table(spark, database, table)
    aligned = _with_columns_of(rows, database, table).drop(column)
    names = ", ".join(f"`{c}`" for c in aligned.columns)
    spark.sql(
        f"INSERT OVERWRITE TABLE {_ident(database, behind)} PARTITION (`{column}` = TIMESTAMP_NTZ'{loaded_at}') ({names}) SELECT * FROM {{rows}}",
        rows=aligned,
    )
    _point(spark, database, table, behind)


def embedded_database_url(name: str) -> str:
    """JDBC url of an in-process Derby database (no server, no port)."""
    return f"jdbc:derby:memory:{name};create=true"


def _jdbc_execute(spark: SparkSession, url: str, statements: list[str]) -> None:
    """Run DDL statements in one transaction on the driver's connection."""
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.executeUpdate(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def _jdbc_table_exists(spark: SparkSession, url: str, table: str) -> bool:
    """Whether the table exists, its name in the case the database stores."""
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url)
    try:
        about = conn.getMetaData()
        if about.storesLowerCaseIdentifiers():
            table = table.lower()
        elif about.storesUpperCaseIdentifiers():
            table = table.upper()
        schema, _, name = table.rpartition(".")
        rs = about.getTables(None, schema or None, name, None)
        return bool(rs.next())
    finally:
        conn.close()


def swap_statements(url: str, staging: str, table: str, exists: bool) -> list[str]:
    """DDL that puts the staging table in the place of `table`."""
    rename = "RENAME TABLE {} TO {}" if url.startswith("jdbc:derby:") else "ALTER TABLE {} RENAME TO {}"
    return [f"DROP TABLE {table}"] * exists + [rename.format(staging, table.rpartition(".")[2])]


def publish_jdbc(df: DataFrame, url: str, table: str, num_partitions: int | None = None) -> None:
    """Replace a database table in one step: write every row to a staging
    table in parallel (one connection per partition, batched inserts), then
    drop the live table and rename the staging table inside one
    transaction. If the staging write fails the live table is untouched."""
    spark = df.sparkSession
    staging = f"{table}_STG_{uuid.uuid4().hex[:8].upper()}"
    writer = df.write.format("jdbc").option("url", url).option("dbtable", staging).option("batchsize", 10000)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    writer.mode("errorifexists").save()
    _jdbc_execute(spark, url, swap_statements(url, staging, table, _jdbc_table_exists(spark, url, table)))


def query_bounds(spark: SparkSession, url: str, query: str, column: str) -> tuple | None:
    """The least and greatest value of `column` in the result of `query`."""
    reader = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", True)
    row = reader.option("query", f'SELECT MIN("{column}") AS "low", MAX("{column}") AS "high" FROM ({query}) q').load().first()
    return None if row["low"] is None else (row["low"], row["high"])


def read_query(spark: SparkSession, url: str, query: str, column: str | None = None, parts: int = 8) -> DataFrame:
    """The result of a SELECT statement, read over `parts` connections side by side.

    `column` (a number, date or timestamp of the result) divides the rows into
    ranges between its least and greatest value. The first range also takes
    nulls and all that lies below, the last one all above, so rows that arrive
    meanwhile or repeat a value are read once as well. Without `column`, and
    where it is null throughout, one connection reads all. Names follow the
    database: put them in quotes in the query to keep lower case."""
    reader = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", True).option("fetchsize", 10_000)
    query = query.strip().rstrip(";")
    bounds = query_bounds(spark, url, query, column) if column and parts > 1 else None
    if bounds:
        reader = reader.options(partitionColumn=f'"{column}"', lowerBound=str(bounds[0]), upperBound=str(bounds[1]), numPartitions=parts)
    return reader.option("dbtable", f"({query}) q").load()


def extract_query(
    spark: SparkSession, url: str, query: str, database: str, table: str, column: str | None = None, parts: int = 8
) -> DataFrame:
    """Store the result of a SELECT statement as a table of the lake and return
    it. See `read_query`; the source database is only read."""
    replace_table(read_query(spark, url, query, column, parts), database, table)
    return spark.table(_ident(database, table))


def read_jdbc(spark: SparkSession, url: str, table: str, schema: StructType | None = None) -> DataFrame:
    """Read a database table back, cast to `schema` when given (databases
    without a text type return large-object columns)."""
    df = spark.read.format("jdbc").option("url", url).option("dbtable", table).load()
    if schema is None:
        return df
    upper = {c.upper(): c for c in df.columns}
    return df.select(*[F.col(upper[f.name.upper()]).cast(f.dataType).alias(f.name) for f in schema.fields])
