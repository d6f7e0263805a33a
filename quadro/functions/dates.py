"""Date expressions for the register's dd/mm/yyyy text dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadro.functions.text import col_of, strip_ws

BR_DATE = r"^\d{2}/\d{2}/\d{4}$"


def parse_br_date(c: Column | str) -> Column:
    """DATE for text of the exact form dd/mm/yyyy naming a real calendar
    date; null for anything else (31/02/2010, 00/00/0000, ISO text, prose)."""
    c = col_of(c)
    return F.when(c.rlike(BR_DATE), F.try_to_date(c, "dd/MM/yyyy"))


def month_first_day(mes: Column | str) -> Column:
    return F.to_date(F.concat(col_of(mes), F.lit("01")), "yyyyMMdd")


def month_last_day(mes: Column | str) -> Column:
    return F.last_day(month_first_day(mes))


def date_class(c: Column | str, mes: Column | str) -> Column:
    """'missing', 'malformed', 'impossible', 'future' or 'valid' for a text
    date seen in the file of month `mes`."""
    c = col_of(c)
    d = parse_br_date(c)
    return (
        F.when(c.isNull() | (strip_ws(c) == ""), F.lit("missing"))
        .when(~c.rlike(BR_DATE), F.lit("malformed"))
        .when(d.isNull(), F.lit("impossible"))
        .when(d > month_last_day(mes), F.lit("future"))
        .otherwise(F.lit("valid"))
    )


DATE_CLASSES = ("missing", "malformed", "impossible", "future", "valid")
