"""Column expressions shared by the jobs (all built-in, JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_text(c: str | Column) -> Column:
    """Trimmed, lower-cased text; comparison form of categories, regions, channels."""
    return F.lower(F.trim(col_of(c)))


def id_number(c: str | Column) -> Column:
    """The digits of an identifier such as ``C0000012345`` read as a number."""
    return F.regexp_replace(col_of(c), r"[^0-9]", "").try_cast("bigint")


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (never an error)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def parse_date_any(c: str | Column, patterns: tuple[str, ...] = ("yyyy-MM-dd", "dd/MM/yyyy")) -> Column:
    """Parse trimmed text as a date in the first matching pattern; null otherwise.

    Each pattern is guarded by a regular expression of its exact shape, so
    partial matches and impossible calendar dates give null instead of an
    error or a shifted date.
    """
    shapes = {
        "yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}$",
        "dd/MM/yyyy": r"^\d{2}/\d{2}/\d{4}$",
        "yyyy/MM/dd": r"^\d{4}/\d{2}/\d{2}$",
    }
    text = F.trim(col_of(c))
    out = None
    for p in patterns:
        parsed = F.when(text.rlike(shapes[p]), F.try_to_date(text, p))
        out = parsed if out is None else F.coalesce(out, parsed)
    return out


def to_number(c: str | Column, strip: str | None = None) -> Column:
    """Text to double; optional characters to remove first; bad text gives null."""
    text = F.trim(col_of(c))
    if strip:
        text = F.regexp_replace(text, strip, "")
    return text.try_cast("double")


def to_integer(c: str | Column) -> Column:
    return F.trim(col_of(c)).try_cast("int")
