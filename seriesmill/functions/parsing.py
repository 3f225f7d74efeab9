"""Column expressions that read provider text into typed values.

All of them are null-safe and never raise, whatever the session's ANSI setting:
bad input gives null and the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number: optional sign, digits with at most one point, optional
# exponent. Spark's own cast is more lenient (it takes "1d", "NaN", "0x1p3"),
# so the text is checked against this grammar first.
PLAIN_DECIMAL_REGEX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Day-first provider dates, exactly two, two and four digits.
DMY_REGEX = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
ISO_DATE_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Leading and trailing white space, as Python's float() and str.strip() see it.
EDGE_SPACE_REGEX = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), EDGE_SPACE_REGEX, "")


def parse_plain_decimal(text: Column | str) -> Column:
    """Text read as a plain decimal number, surrounding white space ignored; else null."""
    t = strip_spaces(text)
    return F.when(t.rlike(PLAIN_DECIMAL_REGEX), t.try_cast("double"))


def parse_decimal_comma(text: Column | str) -> Column:
    """Like :func:`parse_plain_decimal` after every comma becomes a point ("1.234,56" is null)."""
    return parse_plain_decimal(F.translate(_col(text), ",", "."))


def parse_int_text(text: Column | str) -> Column:
    """Text read as an integer (optional sign, surrounding white space ignored); else null."""
    t = strip_spaces(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def parse_int_prefix(text: Column | str, pos: int, length: int) -> Column:
    """Integer made of characters ``pos..pos+length-1`` (1-based) of a text; null unless they read as one."""
    return parse_int_text(F.substring(_col(text), pos, length))


def parse_dmy_date(text: Column | str) -> Column:
    """``dd/MM/yyyy`` text as a date; null for other shapes and impossible dates."""
    t = _col(text)
    return F.when(t.rlike(DMY_REGEX), F.try_to_date(t, "dd/MM/yyyy"))


def parse_iso_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date; null for other shapes and impossible dates."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_REGEX), F.try_to_date(t, "yyyy-MM-dd"))


def month_start_date(year: Column | str, month: Column | str) -> Column:
    """First day of a month; null unless the year is 1..9999 and the month 1..12."""
    y, m = _col(year), _col(month)
    ok = y.between(1, 9999) & m.between(1, 12)
    return F.when(ok, F.make_date(y.cast("int"), m.cast("int"), F.lit(1)))


def format_dmy(d: Column | str) -> Column:
    return F.date_format(_col(d), "dd/MM/yyyy")


def format_year_month(d: Column | str) -> Column:
    return F.date_format(_col(d), "yyyyMM")


def format_period_range(start: Column | str, end: Column | str) -> Column:
    """``yyyyMM-yyyyMM`` month range of two dates."""
    return F.concat(format_year_month(start), F.lit("-"), format_year_month(end))
