"""Readers for text fields: numbers, dates, years and Python-style list text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal or exponent number, optionally signed, with blanks around it.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
NAN_PATTERN = r"^\s*NaN\s*$"
YEAR_PATTERN = r"^[1-9][0-9]{3}$"
MONTH_PATTERN = r"^[1-9][0-9]{3}-[0-9]{2}$"
DAY_PATTERN = r"^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}$"
# Any of the three date forms above, tested in one match.
DATE_PATTERN = r"^[1-9][0-9]{3}(-[0-9]{2}(-[0-9]{2})?)?$"
# A complete list of quoted strings: [], ['a'], ["a's", 'b'] ...
# The repetition is possessive: it never backtracks, so a list may have any number of items.
_ITEM = r"""(?:'[^']*'|"[^"]*")"""
LIST_PATTERN = rf"^\s*\[\s*(?:{_ITEM}(?:\s*,\s*{_ITEM})*+\s*)?\]\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Text to double: a decimal or exponent number after trimming, 'NaN' to NaN, else null."""
    c = _col(c)
    return (
        F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))
        .when(c.rlike(NAN_PATTERN), F.lit(float("nan")))
    )


def parse_number_or_null(c: Column | str) -> Column:
    """Text to double with NaN and unreadable text both null, from one pattern test.

    Equals ``null_if_nan(parse_number(c))``: text matching the number pattern never reads
    as NaN, so the NaN branch can be left out.
    """
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))


def null_if_nan(c: Column) -> Column:
    """NaN becomes null; other values pass."""
    return F.when(~F.isnan(c), c)


def parse_date(c: Column | str) -> Column:
    """Text to date: YYYY is 1 January, YYYY-MM the first of the month, YYYY-MM-DD that day.

    Years 1000 to 9999 only; impossible days and anything else give null. One pattern test
    picks the form; the missing month and day are appended by the text's length
    (4, 7 or 10 characters take '-01-01', '-01' or nothing).
    """
    t = F.trim(_col(c))
    padded = F.concat(t, F.substr(F.lit("-01-01"), F.length(t) - F.lit(3)))
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(padded, "yyyy-MM-dd"))


def parse_year(c: Column | str) -> Column:
    """Text to an integer year 1000 to 9999 after trimming, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(YEAR_PATTERN), t.try_cast("int"))


def parse_list(c: Column | str) -> Column:
    """Python-style list text to a sorted array of its distinct strings.

    Items may be single- or double-quoted and are kept exactly (case, blanks, Unicode).
    Null text or text that is not a complete list gives null; '[]' gives an empty array.
    """
    c = _col(c)
    items = F.regexp_extract_all(c, F.lit(r"""'([^']*)'|"([^"]*)\""""), 0)
    unquoted = F.transform(items, lambda s: F.substring(s, 2, F.length(s) - 2))
    return F.when(c.rlike(LIST_PATTERN), F.array_sort(F.array_distinct(unquoted))).cast(
        T.ArrayType(T.StringType())
    )
