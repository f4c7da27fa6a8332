"""Parsing of exported text: numbers, times of day and date-time stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around exported text: the characters of \s in Java
# regular expressions (space, tab, line feed, vertical tab, form feed, return).
WS_CHARS = " \t\n\x0b\f\r"
DIGITS = "0123456789"


def trim_ws(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(text, F.lit(WS_CHARS))


def _only(text: Column, chars: str) -> Column:
    """True when ``text`` consists of the given characters only."""
    return F.translate(text, chars, "") == ""


def parse_number(text: Column) -> Column:
    """The value of a trimmed plain decimal text, or null when it is none.

    A plain decimal has an optional sign, digits, an optional fraction and an
    optional exponent, all in ASCII. Null, empty, NaN, 'n/a', '-', comma
    decimals, full-width digits and values that overflow to infinity give
    null. The check is a character filter plus Spark's own number parser,
    which rejects every arrangement of those characters that is not a number.
    """
    t = trim_ws(text)
    value = t.try_cast("double")
    ok = _only(t, DIGITS + "+-.eE") & (F.abs(value) < F.lit(float("inf")))
    return F.when(ok, value)


def parse_time_of_day(text: Column) -> Column:
    """Seconds since midnight of a trimmed ``H:M:S`` text, or null if invalid.

    Each part has one or two ASCII digits; H <= 23, M <= 59, S <= 59. The
    parts are cut with plain string functions, without a regular expression
    or an intermediate array, since this runs once per trace row.
    """
    t = trim_ws(text)
    parts = [F.substring_index(t, ":", 1),
             F.substring_index(F.substring_index(t, ":", 2), ":", -1),
             F.substring_index(t, ":", -1)]
    h, m, s = (p.try_cast("int") for p in parts)
    ok = _only(t, DIGITS + ":") & (F.length(t) - F.length(F.replace(t, F.lit(":"), F.lit(""))) == 2)
    for p in parts:
        ok = ok & F.length(p).between(1, 2)
    ok = ok & (h <= 23) & (m <= 59) & (s <= 59)
    return F.when(ok, h * 3600 + m * 60 + s)


def split_stamp(stamp: Column) -> tuple[Column, Column]:
    """Date token and time token of a ``<date> <time>`` stamp.

    The stamp is split on runs of white space and must give exactly two
    tokens; otherwise both are null.
    """
    tokens = F.split(trim_ws(stamp), r"\s+")
    two = F.size(tokens) == 2
    return F.when(two, tokens.getItem(0)), F.when(two, tokens.getItem(1))
