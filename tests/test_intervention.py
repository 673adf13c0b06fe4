"""Interrupted time-series fits recover planted effects and flag bad series."""

import math

import pytest
from pyspark.sql import functions as F

from cadenza.operators import intervention as I


def _design():
    return I.Design(t0=2000, cycle=40.0, order=3, origin=1970)


def _events(spark, rows):
    return spark.createDataFrame(rows, "event_name string, ds string, lower_window int, upper_window int").withColumn(
        "ds", F.to_date("ds"))


PEAKS = [("innovation_peak", "1966-01-01", 0, 0), ("innovation_peak", "1993-01-01", 0, 0)]


def _planted(t):
    y = 100 + 2 * (t - 1942) + 30 * (t >= 2000) + 5 * max(t - 2000, 0) + 12 * (t in (1966, 1993))
    return y + 8 * math.sin(2 * math.pi * (t - 1970) / 40)


def test_planted_effects_are_recovered(spark):
    rows = [(1, t, float(_planted(t))) for t in range(1942, 2020)]
    rows += [(2, t, 1.0) for t in range(1995, 2002)]  # too short for 11 terms
    series = spark.createDataFrame(rows, "series int, year int, y double")
    coefs = {(r["series"], r["term"]): r for r in I.fit_coefficients(I.full_design(series, _design(), _events(spark, PEAKS)), _design()).collect()}
    assert coefs[(1, "level_change")]["coef"] == pytest.approx(30, abs=1e-6)
    assert coefs[(1, "slope_change")]["coef"] == pytest.approx(5, abs=1e-6)
    assert coefs[(1, "innovation_peak")]["coef"] == pytest.approx(12, abs=1e-6)
    assert coefs[(1, "sin1")]["coef"] == pytest.approx(8, abs=1e-6)
    for t in ("cos1", "sin2", "cos2", "sin3", "cos3"):
        assert coefs[(1, t)]["coef"] == pytest.approx(0, abs=1e-6)
    assert coefs[(1, "level_change")]["status"] == "ok"
    assert coefs[(1, "level_change")]["n"] == 78 and coefs[(1, "level_change")]["dof"] == 67
    assert coefs[(2, "level_change")]["status"] == "too_short"
    assert coefs[(2, "level_change")]["coef"] is None
    # the event never fires in series 2, so its term is left out there
    assert (2, "innovation_peak") not in coefs


def test_components_sum_to_the_fit(spark):
    rows = [(1, t, float(_planted(t)) + (t % 3)) for t in range(1942, 2020)]
    series = spark.createDataFrame(rows, "series int, year int, y double")
    fitted = I.fit_values(I.full_design(series, _design(), _events(spark, PEAKS)), _design())
    bad = fitted.where(F.abs(F.col("trend") + F.col("cycle") + F.col("events") + F.col("intervention")
                             - F.col("fitted")) > 1e-6).count()
    assert bad == 0
    assert fitted.where(~((F.col("lower") <= F.col("fitted")) & (F.col("fitted") <= F.col("upper")))).count() == 0


def test_rank_deficient_series(spark):
    # every year after 2000: step and intercept coincide
    rows = [(1, t, float(t)) for t in range(2000, 2030)]
    series = spark.createDataFrame(rows, "series int, year int, y double")
    statuses = {r["status"] for r in I.fit_coefficients(I.full_design(series, _design(), _events(spark, PEAKS)), _design()).collect()}
    assert statuses == {"rank_deficient"}


def test_event_terms_from_table(spark):
    ev = _events(spark, [*PEAKS, PEAKS[1], ("dip", "1980-01-01", -1, 1), ("none", "1980-01-01", 1, -1)])
    terms = {(r["term"], r["period"]) for r in I.event_terms(ev).collect()}
    assert terms == {("innovation_peak", 1966), ("innovation_peak", 1993), ("dip", 1980), ("dip_-1", 1979), ("dip_1", 1981)}
    series = spark.createDataFrame([(1, 1979, 5.0), (1, 1993, 5.0)], "series int, year int, y double")
    values = {(r["year"], r["term"]): r["value"] for r in I.its_event_values(series, ev).collect()}
    assert values == {(y, t): int((t, y) in terms) for y in (1979, 1993) for t, _ in terms}


def test_events_may_have_any_name(spark):
    names = {"dot.com peak": 1950, "sin1": 1960, "trend": 1970}
    bump = {1950: 3.0, 1960: 4.0, 1970: 5.0}
    rows = [(1, t, 100 + 2.0 * (t - 1942) + bump.get(t, 0.0)) for t in range(1942, 2020)]
    series = spark.createDataFrame(rows, "series int, year int, y double")
    events = _events(spark, [(name, f"{year}-06-01", 0, 0) for name, year in names.items()])
    coefs = I.fit_coefficients(I.full_design(series, _design(), events), _design()).collect()
    found = {r["term"]: r["coef"] for r in coefs}
    assert len(found) == len(coefs)
    assert found["dot.com peak"] == pytest.approx(3, abs=1e-6)
    assert found["sin1 (event)"] == pytest.approx(4, abs=1e-6) and found["sin1"] == pytest.approx(0, abs=1e-6)
    assert found["trend (event)"] == pytest.approx(5, abs=1e-6) and found["trend"] == pytest.approx(2, abs=1e-6)


def test_no_two_terms_share_a_name(spark):
    events = _events(spark, [("strike", "1970-01-01", 0, 1), ("strike_1", "1980-01-01", 0, 0), ("trend", "1990-01-01", 0, 1),
                             ("trend (event)", "1995-01-01", 0, 0), ("tour (event)", "1996-01-01", 0, 0), ("knot_1960", "1997-01-01", 0, 0)])
    named = {(r["term"], r["period"]) for r in I.event_terms(events).collect()}
    assert named == {("strike", 1970), ("strike_1", 1971), ("strike_1 (event)", 1980), ("trend (event)", 1990), ("trend_1", 1991),
                     ("trend (event) (event)", 1995), ("tour (event)", 1996), ("knot_1960", 1997)}
    bent = {r["term"] for r in I.event_terms(events, I.Design(knots=(1960,))).collect()}
    assert "knot_1960 (event)" in bent and "knot_1960" not in bent
    series = spark.createDataFrame([(1, 1980, 5.0), (1, 1971, 5.0)], "series int, year int, y double")
    ones = {(r["year"], r["term"]) for r in I.its_event_values(series, events).where("value = 1").collect()}
    assert ones == {(1971, "strike_1"), (1980, "strike_1 (event)")}


def test_every_year_as_change_year(spark):
    rows = [(1, t, float(_planted(t)) + (t % 3)) for t in range(1942, 2020)]
    series = spark.createDataFrame(rows, "series int, year int, y double")
    designed = I.full_design(series, _design(), _events(spark, PEAKS))
    found = {r["t0"]: r for r in I.fit_placebos(designed, _design()).collect()}
    coefs = {r["term"]: r["coef"] for r in I.fit_coefficients(designed, _design()).collect()}
    assert set(found) == set(range(1942, 2020))
    assert found[2000]["level_change"] == pytest.approx(coefs["level_change"])
    assert found[2000]["slope_change"] == pytest.approx(coefs["slope_change"])
    assert min((r for r in found.values() if r["status"] == "ok"), key=lambda r: r["rss"])["t0"] == 2000
    assert {found[t]["status"] for t in (1942, 1943, 2019)} == {"rank_deficient"}


def test_knots_and_penalty(spark):
    bend = lambda t: 3.0 * (t - 1942) - 4 * max(t - 1970, 0) + 20 * (t >= 2000)
    rows = [(1, t, bend(t)) for t in range(1942, 2020)] + [(2, t, float(t)) for t in range(2000, 2030)]
    series = spark.createDataFrame(rows, "series int, year int, y double")
    fit = lambda **more: {(r["series"], r["term"]): r for r in I.fit_coefficients(
        I.full_design(series, I.Design(**more)), I.Design(**more)).collect()}
    free = fit(knots=(1970,))
    assert free[1, "knot_1970"]["coef"] == pytest.approx(-4, abs=1e-6) and free[1, "level_change"]["coef"] == pytest.approx(20, abs=1e-6)
    held = fit(knots=(1970,), ridge=1e9)
    assert abs(held[1, "knot_1970"]["coef"]) < 1e-2 and abs(held[1, "sin1"]["coef"]) < 1e-2
    # the penalty leaves the intervention alone, so a series without earlier years stays unsolved
    assert held[2, "level_change"]["status"] == "rank_deficient"
    parts = I.fit_values(I.full_design(series, I.Design(knots=(1970,))), I.Design(knots=(1970,)))
    assert parts.where("abs(trend + cycle + events + intervention - fitted) > 1e-6").isEmpty()
