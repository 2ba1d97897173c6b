"""Mixed-format textual dates.

Publication exports carry dates in several textual forms. Parsing tries a finite list of
forms in order and keeps the first that fits, so a slash date that reads both ways is taken
month first, and day first only when month first is impossible.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Date forms tried in order: ISO, month-first slash, day-first slash, full and short English month names.
DATE_FORMS: tuple[str, ...] = ("yyyy-M-d", "M/d/yyyy", "d/M/yyyy", "d MMMM yyyy", "d MMM yyyy")

_EDGE_SPACE = r"^\s+|\s+$"


def trimmed(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def is_blank(c: Column) -> Column:
    """True for null, empty and white-space-only strings."""
    return c.isNull() | (trimmed(c) == "")


def _in_form(text: Column, form: str) -> Column:
    """The date that ``text`` gives in ``form``, else null.

    A failed attempt costs many times a successful one, so none is made without the form's separator.
    """
    separator = re.search(r"[-/ .,:]", form)
    parsed = F.try_to_date(text, form)
    return F.when(text.contains(separator[0]), parsed) if separator else parsed


def parse_first_form(c: Column, forms: Sequence[str] = DATE_FORMS) -> Column:
    """The date of the first form that fits the trimmed text, else null."""
    t = trimmed(c)
    return F.coalesce(*[_in_form(t, f) for f in forms])


def first_form_name(c: Column, forms: Sequence[str] = DATE_FORMS) -> Column:
    """Name of the first fitting form, 'blank' for blank text, 'none' when nothing fits."""
    t = trimmed(c)
    expr = F.when(is_blank(c), F.lit("blank"))
    for f in forms:
        expr = expr.when(F.try_to_date(t, f).isNotNull(), F.lit(f))
    return expr.otherwise(F.lit("none"))


def normalize_date(c: Column, forms: Sequence[str] = DATE_FORMS, on_error: str = "raise", raw: Column | None = None) -> Column:
    """Parse mixed textual dates to DATE.

    Blank text gives null. Text that fits no form fails the job when ``on_error='raise'``
    (the default) and gives null when ``on_error='null'``. ``raw``, when given, is the text
    quoted in the failure message (``c`` may be an already trimmed copy of it).
    """
    if on_error not in ("raise", "null"):
        raise ValueError("on_error must be 'raise' or 'null'")
    parsed = parse_first_form(c, forms)
    if on_error == "null":
        return F.when(is_blank(c), F.lit(None).cast("date")).otherwise(parsed)
    failure = F.raise_error(F.concat(F.lit("unparseable date: '"), raw if raw is not None else c, F.lit("'")))
    return (
        F.when(is_blank(c), F.lit(None).cast("date"))
        .when(parsed.isNull(), failure.cast("date"))
        .otherwise(parsed)
    )


def normalize_dates(df: DataFrame, column: str = "date", forms: Sequence[str] = DATE_FORMS, on_error: str = "raise") -> DataFrame:
    """Normalize the column named ``column`` in place; tables without it pass unchanged."""
    if column not in df.columns:
        return df
    return df.withColumn(column, normalize_date(F.col(column), forms, on_error))
