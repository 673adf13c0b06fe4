"""Readers of text fields, on small hand-made rows (odd values included)."""

import datetime as dt

from pyspark.sql import functions as F

from cadenza.functions.parse import (null_if_nan, parse_date, parse_list, parse_number,
                                     parse_number_or_null, parse_year)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_numbers(spark):
    vals = ["4.1e-05", " 0.5 ", "1,5", "x", "?", "-", "n/a", "", "NaN", None, "+3", ".5", "5.", "1d", "Infinity"]
    got = _one_col(spark, vals, parse_number)
    assert got[:2] == [4.1e-05, 0.5]
    assert got[2:8] == [None] * 6
    assert got[8] != got[8]  # NaN
    assert got[9] is None
    assert got[10:13] == [3.0, 0.5, 5.0]
    assert got[13:] == [None, None]


def test_number_or_null_equals_nan_to_null(spark):
    vals = ["4.1e-05", " 0.5 ", "NaN", " NaN ", "nan", "1e999", "-1e999", "\t2.5", "+.5e+3", "", None,
            "1d", "Infinity", "0x10", "--1", "3.", "-0"]
    one = _one_col(spark, vals, parse_number_or_null)
    two = _one_col(spark, vals, lambda c: null_if_nan(parse_number(c)))
    assert one == two
    assert all(v is None or v == v for v in one)


def test_dates(spark):
    vals = ["1922", "1922-03", "2019-02-30", "1950-13-01", "1970-06-00", "0000", "unknown", "",
            " 2020", "19xx", "2020-12-31", None]
    got = _one_col(spark, vals, parse_date)
    assert got == [dt.date(1922, 1, 1), dt.date(1922, 3, 1), None, None, None, None, None, None,
                   dt.date(2020, 1, 1), None, dt.date(2020, 12, 31), None]
    odd = ["1922-3", "19220", "1922-03-1", "1922-03-011", "1922-", "1922-03-", " 1999-07-04 ", "2000-02-29",
           "1900-02-29", "1922-03 "]
    assert _one_col(spark, odd, parse_date) == [None, None, None, None, None, None, dt.date(1999, 7, 4),
                                                dt.date(2000, 2, 29), None, dt.date(1922, 3, 1)]


def test_years(spark):
    assert _one_col(spark, ["2001", " 1999 ", "0", "20xx", "", None], parse_year) == [2001, 1999, None, None, None, None]


def test_lists(spark):
    vals = ["['rock', 'pop']", '["rock", "pop"]', "[]", "['rock', 'pop'", None, "['b', 'a', 'b']",
            "[\"children's music\", 'Rock', 'rock ']", "junk"]
    got = _one_col(spark, vals, parse_list)
    assert got == [["pop", "rock"], ["pop", "rock"], [], None, None, ["a", "b"],
                   ["Rock", "children's music", "rock "], None]


def test_lists_of_any_length(spark):
    vals = [str([f"genre {i}" for i in range(50_000)]), "['a',]", "['a', 'b'", "['a' 'b']", " [ 'a' , \"b's\" ] "]
    got = _one_col(spark, vals, parse_list)
    assert len(got[0]) == 50_000
    assert got[1:] == [None, None, None, ["a", "b's"]]
