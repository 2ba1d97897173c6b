"""Text helpers: empty-to-null, opt-in journal-name cleaning and title keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Literal escape debris left by a broken export: a backslash, 'x' and two hex digits.
ESCAPE_DEBRIS = r"\\x[0-9a-fA-F]{2}"

_DEBRIS_LENGTH = 4


def empty_to_null(c: Column) -> Column:
    """Empty strings become null; everything else is kept as stored."""
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def empty_strings_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply ``empty_to_null`` to the given string columns (all string columns by default)."""
    names = columns if columns is not None else [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.select(*[empty_to_null(F.col(n)).alias(n) if n in names else F.col(n) for n in df.columns])


def clean_name(c: Column) -> Column:
    """Clean a journal name so that equal journals compare equal.

    Removes every literal backslash-x-two-hex-digit sequence, replaces each run of white space
    with one space and trims. An empty result is null. Case and accents are kept.

    Removing a sequence can join its neighbours into a new one ("\\x4" + "\\x41" + "1"), so names
    that hold debris are searched as often as sequences fit into them. Cleaning twice therefore
    equals cleaning once.
    """
    passes = F.sequence(F.lit(1), F.greatest(F.floor(F.length(c) / _DEBRIS_LENGTH), F.lit(1)).cast("int"))
    clean = F.aggregate(passes, c, lambda name, _: F.regexp_replace(name, ESCAPE_DEBRIS, ""))
    out = F.when(c.rlike(ESCAPE_DEBRIS), clean).otherwise(c)
    out = F.trim(F.regexp_replace(out, r"\s+", " "))
    return F.when(out == "", F.lit(None).cast("string")).otherwise(out)


def title_key(title: Column) -> Column:
    """A title's letters and digits in lower case, with one space for whatever lies between."""
    return F.trim(F.regexp_replace(F.lower(title), r"[^\p{L}\p{Nd}]+", " "))
