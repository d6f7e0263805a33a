"""Text column expressions: trimming, name keys, status normalisation, lineage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadro.functions.register import ACCENTED_CAPITALS, PLAIN_CAPITALS


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The characters Java regular expressions call white space (\s).
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def is_blank(c: Column | str) -> Column:
    """True for text that is empty once surrounding white space is removed."""
    return strip_ws(c) == F.lit("")


def collapse_ws(c: Column | str) -> Column:
    """Trim and reduce inner runs of white space to a single space."""
    return F.regexp_replace(strip_ws(c), r"\s+", " ")


def name_key(c: Column | str) -> Column:
    """Comparable person name: trimmed, upper case, no accents, single spaces."""
    upper = F.upper(collapse_ws(c))
    return F.translate(upper, ACCENTED_CAPITALS, PLAIN_CAPITALS)


def normalize_status(c: Column | str) -> Column:
    """Employment status trimmed, upper-cased, single-spaced; null stays null."""
    return F.upper(collapse_ws(c))


def month_of_source(c: Column | str = "_arquivo_origem") -> Column:
    """Reference month YYYYMM: the six digits after 'siape/' in a source path."""
    m = F.regexp_extract(col_of(c), r"siape/(\d{6})", 1)
    return F.when(m != "", m)


def as_text(c: Column | str, data_type: str) -> Column:
    """Render a value as comparable text: integers in plain digits, timestamps
    as 'YYYY-MM-DD HH:MM:SS', strings unchanged."""
    c = col_of(c)
    if data_type.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if data_type == "date":
        return F.date_format(c, "yyyy-MM-dd")
    if data_type in ("double", "float"):
        # -0.0 and 0.0 are one value; NaN is treated as missing.
        return F.when(~F.isnan(c), (c + F.lit(0.0)).cast("string"))
    return c.cast("string")
