"""Delimited files on storage: the register's ';' Latin-1 dialect and the
default comma UTF-8 dialect.

Spark's CSV source splits files across tasks (unless records may hold quoted
line breaks, which forces one task per file). Fields are read as text and
typed afterwards by the library's own rules, so identifiers such as '018'
keep their zeros. Spark pads short records with nulls and would silently cut
long ones; here the read schema has one column more than the header, so a
long record fills it and either fails the read or is set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadro.functions.register import GENERIC_NULL_TOKENS, LANDING_NULL_TOKENS
from quadro.operators.cleaning import lowercase_columns
from quadro.sources.landing import null_tokens

CORRUPT = "_registro_corrompido"
EXTRA = "_campo_excedente"
# No field text is read as null by the CSV source itself (it accepts one
# null token only); empty fields and the missing-value tokens are nulled in
# a projection afterwards.
NO_NULL_TOKEN = "\u0000"


def _reader(spark: SparkSession, sep: str, encoding: str, multiline: bool):
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NO_NULL_TOKEN)
    )


def header_columns(spark: SparkSession, path: str, sep: str, encoding: str) -> list[str]:
    """Column names from the header line (reads only what the header needs)."""
    return _reader(spark, sep, encoding, False).csv(path).columns


def _has_separators(record, sep: str, n: int):
    """Whether a record has at least `n` separators outside quotes. Quoted
    fields are cut out only where the plain count reaches `n`."""
    count = lambda text: F.length(text) - F.length(F.replace(text, F.lit(sep), F.lit("")))
    return F.when(count(record) >= n * len(sep), count(F.regexp_replace(record, '"[^"]*"', "")) >= n * len(sep)).otherwise(False)


def scan_csv_dialect(
    spark: SparkSession,
    path: str | list[str],
    sep: str = ";",
    encoding: str = "ISO-8859-1",
    schema: T.StructType | str = "text",
    tokens=LANDING_NULL_TOKENS,
    multiline: bool = False,
    long_records: str = "fail",
    file_column: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(rows, set_aside) of a headed delimited file or folder.

    `schema` is a StructType, "text" (every column a string) or "infer"
    (text, then typed by quadro.plans.dictionary.column_types rules).
    Empty fields and `tokens` read as null. `long_records` is "fail" (raise
    when a record has more fields than the header) or "set_aside" (return
    them with their raw text). Set `multiline` when quoted fields may hold
    line breaks, and `file_column` to add each row's file."""
    if isinstance(schema, T.StructType):
        fields = list(schema.fields)
    else:
        fields = [T.StructField(c, T.StringType()) for c in header_columns(spark, path, sep, encoding)]
    # One column more than the header, so that a record of the right length
    # counts as incomplete and only one of exactly one field too many as whole.
    read_schema = T.StructType(
        [T.StructField(f.name, T.StringType()) for f in fields]
        + [T.StructField(EXTRA, T.StringType()), T.StructField(CORRUPT, T.StringType())]
    )
    raw = (
        _reader(spark, sep, encoding, multiline)
        .option("mode", "PERMISSIVE")
        .option("columnPruning", False)  # a record's length is judged by all its fields
        .option("columnNameOfCorruptRecord", CORRUPT)
        .schema(read_schema)
        .csv(path)
    )
    long_flag = F.col(EXTRA).isNotNull() | F.col(CORRUPT).isNull() | _has_separators(F.col(CORRUPT), sep, len(fields))
    set_aside = raw.filter(long_flag).select(
        F.input_file_name().alias("arquivo"),
        F.coalesce(
            F.col(CORRUPT), F.concat_ws(sep, *[F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in raw.columns[:-1]])
        ).alias("conteudo"),
    )
    if long_records == "fail":
        bad = set_aside.limit(1).collect()
        if bad:
            raise ValueError(f"record with more fields than the header in {bad[0]['arquivo']}")
    rows = raw.filter(~long_flag)
    cols = []
    for f in fields:
        v = null_tokens(F.col(f"`{f.name}`"), tokens)
        if f.dataType != T.StringType():
            v = v.try_cast(f.dataType)
        cols.append(v.alias(f.name))
    if file_column:
        cols.append(F.input_file_name().alias(file_column))
    rows = rows.select(*cols)
    if schema == "infer":
        rows = typed_by_values(rows)
    return rows, set_aside


def scan_csv_by_name(
    spark: SparkSession, paths: list[str], sep: str = ",", encoding: str = "UTF-8", tokens=GENERIC_NULL_TOKENS
) -> tuple[DataFrame, DataFrame]:
    """(rows, set_aside) of headed files whose columns differ in order, case or
    number: all their columns as text, under lower-case names and null where a
    file lacks one, and `arquivo`.

    The header of each given path is read on its own; paths with equal headers
    are then scanned together."""
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        by_header.setdefault(tuple(header_columns(spark, path, sep, encoding)), []).append(path)
    parts = []
    for header, files in by_header.items():
        schema = T.StructType([T.StructField(c.lower(), T.StringType()) for c in header])
        parts.append(scan_csv_dialect(spark, files, sep, encoding, schema, tokens, multiline=True, long_records="set_aside", file_column="arquivo"))
    rows, set_aside = parts[0]
    for more, aside in parts[1:]:
        rows, set_aside = rows.unionByName(more, allowMissingColumns=True), set_aside.union(aside)
    return rows, set_aside


def typed_by_values(df: DataFrame) -> DataFrame:
    """Cast text columns to the narrowest type all their values support
    (bigint, double, boolean, else string), found in one aggregate pass."""
    from quadro.plans.dictionary import column_types

    types = {r["column_name"]: r["data_type"] for r in column_types(df).collect()}
    out = []
    for c in df.columns:
        t = types[c]
        v = F.col(f"`{c}`")
        if t == "boolean":
            v = F.lower(v) == "true"
        elif t in ("bigint", "double"):
            v = v.try_cast(t)
        out.append(v.alias(c))
    return df.select(*out)


def scan_csv_default(spark: SparkSession, path: str, tokens=("NA", "N/A", "NULL", "null", "NaN", "#N/A")) -> DataFrame:
    """A comma, UTF-8 headed file of unknown schema, typed from its values."""
    rows, _ = scan_csv_dialect(spark, path, ",", "UTF-8", "infer", tokens, multiline=True, long_records="fail")
    return rows


def scan_csv_sample(spark: SparkSession, path: str, n: int = 100, sep: str = ";", encoding: str = "ISO-8859-1") -> DataFrame:
    """The first `n` data records of one file, as text (a sample for schema
    discovery; the limit is the feature)."""
    rows, _ = scan_csv_dialect(spark, path, sep, encoding, "text", long_records="set_aside")
    return rows.limit(n)


def ingest_register_file(spark: SparkSession, path: str, database: str, table: str, mode: str = "append") -> int:
    """Read a register file (';', Latin-1), lower-case its header names and
    append it to (or replace) a bronze table with lineage. Returns the rows
    written, counted by the write itself."""
    from pyspark.sql import Observation

    from quadro.sources import store

    rows, _ = scan_csv_dialect(spark, path)
    rows = lowercase_columns(rows)
    for c in ("id_servidor_portal", "cod_uorg_lotacao", "cod_org_lotacao"):
        if c in rows.columns:
            rows = rows.withColumn(c, F.col(c).try_cast("bigint"))
    rows = rows.withColumn("_arquivo_origem", F.input_file_name()).withColumn(
        "_carregado_em", F.localtimestamp()
    )
    seen = Observation("linhas")
    rows = rows.observe(seen, F.count(F.lit(1)).alias("n"))
    if mode == "append":
        store.append_by_name(rows, database, table)
    else:
        store.replace_table(rows, database, table)
    return int(seen.get["n"])
