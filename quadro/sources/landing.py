"""Landing-zone files: one row per received record, parsed on the executors.

The landing table holds each file as (arquivo, linha, conteudo) rows, linha 0
being the header and conteudo the record's raw bytes. A record is parsed with
JVM expressions only: decoded from its charset, a trailing CR dropped, split
on separators outside double quotes, quotes removed and doubled quotes
undone. Fields are matched to names through the file's own header, so files
with reordered or extra columns load by name. Every record is parsed where it
lies; only the headers (one small row per file) are joined to the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.functions.register import LANDING_PREFIX


def decoded(records: DataFrame, charset: str) -> DataFrame:
    """Add `text`: the record decoded from `charset` without a trailing CR.
    UTF-8 input with invalid byte sequences gets replacement characters
    instead of failing the task (a Latin-1 file read as UTF-8 shows them)."""
    if charset.upper().replace("-", "") == "UTF8":
        raw = F.make_valid_utf8(F.col("conteudo").cast("string"))
    else:
        raw = F.decode(F.col("conteudo"), charset)
    return records.withColumn("text", F.regexp_replace(raw, "\r$", ""))


def split_fields(text: Column, sep: str) -> Column:
    """Raw fields of a record: split on `sep` where it is outside quotes
    (an even number of quotes follows it), trailing empty fields kept.
    Records without any quote take a plain split."""
    s = "\\" + sep if sep in ".|^$*+?()[]{}\\" else sep
    quoted = F.split(text, f'{s}(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)
    return F.when(F.instr(text, '"') == 0, F.split(text, s, -1)).otherwise(quoted)


def unquote(field: Column) -> Column:
    """A field without its surrounding quotes, doubled quotes undone."""
    inner = F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"$', 1), '""', '"')
    return F.when(field.rlike(r'(?s)^".*"$'), inner).otherwise(field)


def parsed_fields(text: Column, sep: str) -> Column:
    return F.transform(split_fields(text, sep), unquote)


def null_tokens(field: Column, tokens) -> Column:
    """Null for an empty field or one of the missing-value tokens."""
    return F.when((field == "") | field.isin(*tokens), F.lit(None)).otherwise(field)


def files_under(landing: DataFrame, folder: str) -> DataFrame:
    return landing.filter(F.col("arquivo").startswith(LANDING_PREFIX + folder))


def short_path(c: str = "arquivo") -> Column:
    """The landing path without its prefix, as bronze lineage stores it."""
    return F.regexp_replace(F.col(c), "^" + LANDING_PREFIX, "")


def headers(records: DataFrame, sep: str, lower: bool = True) -> DataFrame:
    """(arquivo, header): the parsed header names of each file."""
    h = records.filter(F.col("linha") == 0).select("arquivo", parsed_fields(F.col("text"), sep).alias("header"))
    if lower:
        h = h.withColumn("header", F.transform("header", F.lower))
    return h


def data_records(records: DataFrame, sep: str) -> DataFrame:
    """Non-blank data records with their parsed fields."""
    return records.filter((F.col("linha") > 0) & (F.col("text") != "")).withColumn(
        "fields", parsed_fields(F.col("text"), sep)
    )


def with_headers(data: DataFrame, hdr: DataFrame) -> DataFrame:
    """Attach each file's header. The header table has one row per file and
    is broadcast once its size is proven, so records are parsed where they
    lie and never shuffled by file (one file may hold most records)."""
    from quadro.sources.tables import bounded_side

    return data.join(bounded_side(hdr), "arquivo", "inner")


def field_by_name(name: str) -> Column:
    """The field under header `name`; null when the header lacks it or the
    record is short."""
    pos = F.array_position(F.col("header"), name)
    return F.when((pos > 0) & (pos <= F.size("fields")), F.element_at(F.col("fields"), pos.cast("int")))


def too_long(df: DataFrame) -> Column:
    return F.size("fields") > F.size("header")


def typed_rows(df: DataFrame, columns: list[tuple[str, str]], tokens) -> DataFrame:
    """One output column per (name, type): text fields with null tokens
    nulled, BIGINT columns cast (null when the text is not an integer)."""
    out = []
    for name, typ in columns:
        v = null_tokens(field_by_name(name), tokens)
        if typ != "string":
            v = v.try_cast(typ)
        out.append(v.alias(name))
    return df.select(*out, "arquivo", "linha")


def field_count(text: Column, sep: str) -> Column:
    return F.size(split_fields(text, sep))
