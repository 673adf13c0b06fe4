"""Interrupted time-series regression for many series at once.

Model, per series: y = a + b (t - t0) + level [t >= t0] + slope max(t - t0, 0)
+ event indicators + Fourier terms of a long cycle + error, fitted by least squares.

The design columns are Spark expressions. Each series is solved by one grouped pandas
call; a group holds one row per period of one series, so its size is bounded by the
number of periods, never by the size of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
import zlib
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza import config

BASE_TERMS = ["intercept", "trend", "level_change", "slope_change"]


@dataclass(frozen=True)
class Design:
    """What the design contains beside its events: intervention time and the Fourier cycle."""

    t0: int = config.ITS_T0
    cycle: float = config.ITS_CYCLE
    order: int = config.ITS_ORDER
    origin: int = config.ITS_ORIGIN
    #: Periods from which the trend may have another slope.
    knots: tuple[int, ...] = ()
    #: Penalty on the squared coefficients of knots, events and cycle; 0 for plain least squares.
    ridge: float = 0.0

    @property
    def fourier_terms(self) -> list[str]:
        return [f"{wave}{k}" for k in range(1, self.order + 1) for wave in ("sin", "cos")]

    @property
    def knot_terms(self) -> list[str]:
        return [f"knot_{knot}" for knot in self.knots]


def event_terms(events: DataFrame, design: Design = Design()) -> DataFrame:
    """Rows (term, period): the periods in which each event term is 1.

    ``events`` holds event_name, ds, lower_window and upper_window (null: 0). For every offset o
    from the lower to the upper window there is a term, 1 in period p when p - o is the year of
    one of the event's dates. It is named after the event, with _o unless o is 0. An event that is
    called like another term of the model, such as "trend" or the "strike_1" of an event "strike",
    gets " (event)" behind its name, so no two terms share one. A window whose lower end exceeds its
    upper end is empty; repeated rows count once.
    """
    dated = events.where(F.col("event_name").isNotNull() & F.col("ds").isNotNull()).select(
        "event_name", F.year("ds").alias("y"), F.coalesce("lower_window", F.lit(0)).cast("int").alias("lo"),
        F.coalesce("upper_window", F.lit(0)).cast("int").alias("hi"))
    each = dated.where("lo <= hi").select("event_name", "y", F.explode(F.sequence("lo", "hi")).alias("o"))
    shifted = F.concat_ws("_", "event_name", "o")
    taken = each.where("o <> 0").select(shifted.alias("bare"), F.lit(True).alias("taken")).distinct()
    # the mark itself does not tell names apart: "trend" and "trend (event)" both get one more
    marked = each.withColumn("bare", F.regexp_replace("event_name", r"( \(event\))+\z", "")).join(taken, "bare", "left")
    clash = F.col("taken").isNotNull() | F.col("bare").isin(*BASE_TERMS, *design.fourier_terms, *design.knot_terms)
    name = F.when(F.col("o") != 0, shifted).when(clash, F.concat("event_name", F.lit(" (event)"))).otherwise(F.col("event_name"))
    return marked.select(name.alias("term"), (F.col("y") + F.col("o")).alias("period")).distinct()


def design_columns(design: Design, period: str = "year") -> dict[str, Column]:
    t = F.col(period)
    cols = {
        "step": F.when(t >= design.t0, 1).otherwise(0),
        "ramp": F.greatest(t - F.lit(design.t0), F.lit(0)),
    }
    phase = (t - F.lit(design.origin)).cast("double") * F.lit(2 * np.pi / design.cycle)
    for k in range(1, design.order + 1):
        cols[f"sin{k}"] = F.sin(phase * F.lit(float(k)))
        cols[f"cos{k}"] = F.cos(phase * F.lit(float(k)))
    return cols


def its_design(series: DataFrame, design: Design, period: str = "year") -> DataFrame:
    """(series, period, y, step, ramp)."""
    c = design_columns(design, period)
    return series.select("series", period, F.col("y").cast("double").alias("y"),
                         c["step"].alias("step"), c["ramp"].cast("int").alias("ramp"))


def its_event_values(series: DataFrame, events: DataFrame, period: str = "year", design: Design = Design()) -> DataFrame:
    """(series, period, term, value), one row per event term; ``events`` as in event_terms.

    Each term gets a calendar of the periods that the series span, which is joined by period.
    """
    span = series.agg(F.min(period).alias("first"), F.max(period).alias("last")).first()
    periods = F.sequence(F.lit(span["first"]).cast("int"), F.lit(span["last"]).cast("int"))
    fired = event_terms(events, design)
    calendar = fired.select("term").distinct().select("term", F.explode(periods).alias("period"))
    values = calendar.join(fired.withColumn("value", F.lit(1)), ["term", "period"], "left")
    return series.select("series", F.col(period)).join(values.withColumnRenamed("period", period), period).select(
        "series", period, "term", F.coalesce("value", F.lit(0)).alias("value"))


def its_fourier(series: DataFrame, design: Design, period: str = "year") -> DataFrame:
    c = design_columns(design, period)
    return series.select("series", period, *[c[n].alias(n) for n in design.fourier_terms])


def full_design(series: DataFrame, design: Design, events: DataFrame | None = None,
                period: str = "year") -> DataFrame:
    """series, period, y, the design columns and the event terms that are 1, ready for the solve.

    Event terms travel as an array of names, so an event may have any name.
    """
    c = design_columns(design, period)
    designed = series.select(
        "series", F.col(period).alias("period"), F.col("y").cast("double").alias("y"),
        c["step"].cast("double").alias("level_change"), c["ramp"].cast("double").alias("slope_change"),
        *[c[f].cast("double").alias(f) for f in design.fourier_terms],
    )
    if events is None:
        return designed.withColumn("events", F.array().cast("array<string>"))
    fired = event_terms(events, design).groupBy("period").agg(F.sort_array(F.collect_set("term")).alias("events"))
    return designed.join(fired, "period", "left")


def _matrix(pdf: pd.DataFrame, design: Design) -> tuple[list[str], list[str], np.ndarray]:
    """Names, kinds (base, event, cycle) and values of the terms. Event terms that are never 1 in
    the series are left out."""
    terms = list(BASE_TERMS)
    cols = [np.ones(len(pdf)), pdf["period"].to_numpy(float) - design.t0,
            pdf["level_change"].to_numpy(float), pdf["slope_change"].to_numpy(float)]
    fired = [set() if e is None else set(e) for e in pdf["events"]]
    names = sorted(set().union(*fired))
    for name in names:
        terms.append(name)
        cols.append(np.array([float(name in f) for f in fired]))
    for f in design.fourier_terms:
        terms.append(f)
        cols.append(pdf[f].to_numpy(float))
    terms += design.knot_terms
    for knot in design.knots:
        cols.append(np.maximum(pdf["period"].to_numpy(float) - knot, 0))
    kinds = (["base"] * len(BASE_TERMS) + ["event"] * len(names) + ["cycle"] * len(design.fourier_terms)
             + ["knot"] * len(design.knots))
    return terms, kinds, np.column_stack(cols)


@dataclass
class SeriesFit:
    terms: list[str]
    kinds: list[str]
    X: np.ndarray
    y: np.ndarray
    status: str
    coef: np.ndarray | None = None
    xtx_inv: np.ndarray | None = None
    s2: float | None = None

    @property
    def n(self) -> int:
        return int(self.X.shape[0])

    @property
    def dof(self) -> int:
        return self.n - len(self.terms)


def solve_series(pdf: pd.DataFrame, design: Design) -> SeriesFit:
    """Least squares for one series, with a status instead of an error for bad series."""
    pdf = pdf.sort_values("period")
    terms, kinds, X = _matrix(pdf, design)
    y = pdf["y"].to_numpy(float)
    n, p = X.shape
    if n <= p:
        return SeriesFit(terms, kinds, X, y, "too_short")
    if np.linalg.matrix_rank(X) < p and not design.ridge:
        return SeriesFit(terms, kinds, X, y, "rank_deficient")
    if design.ridge:
        return _penalised(SeriesFit(terms, kinds, X, y, "ok"), design.ridge)
    coef, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ coef
    s2 = float(resid @ resid) / (n - p)
    xtx_inv = np.linalg.inv(X.T @ X)
    return SeriesFit(terms, kinds, X, y, "ok", coef, xtx_inv, s2)


def _penalised(fit: SeriesFit, ridge: float) -> SeriesFit:
    """Least squares with a penalty on all terms but level, trend and intervention."""
    cross = fit.X.T @ fit.X
    penalised = cross + np.diag([0.0 if kind == "base" else ridge for kind in fit.kinds])
    if np.linalg.matrix_rank(penalised) < len(fit.terms):
        return replace(fit, status="rank_deficient")
    inverse = np.linalg.inv(penalised)
    coef = inverse @ (fit.X.T @ fit.y)
    rest = fit.y - fit.X @ coef
    return replace(fit, coef=coef, xtx_inv=inverse @ cross @ inverse, s2=float(rest @ rest) / fit.dof)


COEF_SCHEMA = ("series {key}, term string, coef double, std_err double, lower double, "
               "upper double, n int, dof int, status string")
FITTED_SCHEMA = ("series {key}, period int, y double, fitted double, lower double, upper double, "
                 "trend double, cycle double, events double, intervention double")


def _coef_rows(design: Design, z: float):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        key = pdf["series"].iloc[0]
        fit = solve_series(pdf, design)
        rows = []
        for j, term in enumerate(fit.terms):
            if fit.status == "ok":
                se = float(np.sqrt(max(fit.s2 * fit.xtx_inv[j, j], 0.0)))
                c = float(fit.coef[j])
                rows.append((key, term, c, se, c - z * se, c + z * se, fit.n, fit.dof, fit.status))
            else:
                rows.append((key, term, None, None, None, None, fit.n, fit.dof, fit.status))
        return pd.DataFrame(rows, columns=["series", "term", "coef", "std_err", "lower", "upper",
                                           "n", "dof", "status"])
    return fn


def _fitted_rows(design: Design, z: float):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        key = pdf["series"].iloc[0]
        fit = solve_series(pdf, design)
        cols = ["series", "period", "y", "fitted", "lower", "upper", "trend", "cycle", "events",
                "intervention"]
        if fit.status != "ok":
            return pd.DataFrame([], columns=cols)
        X, b = fit.X, fit.coef
        fitted = X @ b
        lev = np.einsum("ij,jk,ik->i", X, fit.xtx_inv, X)
        half = z * np.sqrt(np.clip(fit.s2 * (1.0 + lev), 0.0, None))
        part = {name: X[:, j] * b[j] for j, name in enumerate(fit.terms)}
        zero = np.zeros(fit.n)
        trend = part["intercept"] + part["trend"] + sum((part[t] for t, kind in zip(fit.terms, fit.kinds) if kind == "knot"), zero)
        cycle = sum((part[t] for t, kind in zip(fit.terms, fit.kinds) if kind == "cycle"), zero)
        ev = sum((part[t] for t, kind in zip(fit.terms, fit.kinds) if kind == "event"), zero)
        inter = part["level_change"] + part["slope_change"]
        periods = pdf.sort_values("period")["period"].to_numpy()
        return pd.DataFrame({
            "series": key, "period": periods.astype("int32"), "y": fit.y, "fitted": fitted,
            "lower": fitted - half, "upper": fitted + half, "trend": trend, "cycle": cycle,
            "events": ev, "intervention": inter,
        })[cols]
    return fn


def _key_type(df: DataFrame) -> str:
    return df.schema["series"].dataType.simpleString()


def fit_coefficients(designed: DataFrame, design: Design, z: float = config.NORMAL_975) -> DataFrame:
    """One row per (series, term): estimate, standard error, bounds, n, dof and status."""
    schema = COEF_SCHEMA.format(key=_key_type(designed))
    return designed.groupBy("series").applyInPandas(_coef_rows(design, z), schema)


def fit_values(designed: DataFrame, design: Design, z: float = config.NORMAL_975) -> DataFrame:
    """One row per (series, period) of every 'ok' series: fit, band and its four parts."""
    schema = FITTED_SCHEMA.format(key=_key_type(designed))
    return designed.groupBy("series").applyInPandas(_fitted_rows(design, z), schema)


def effects(coefs: DataFrame, names: Sequence[str] = ("level_change", "slope_change")) -> DataFrame:
    """The intervention terms of each series, null estimates kept for failed series."""
    return coefs.where(F.col("term").isin(*names)).select(
        "series", F.col("term").alias("effect"), "coef", "lower", "upper", "n", "status"
    )


def effects_wide(coefs: DataFrame) -> DataFrame:
    """One row per series with level and slope change side by side."""
    lv = F.col("term") == "level_change"
    sl = F.col("term") == "slope_change"
    return coefs.groupBy("series").agg(
        F.first("n").alias("n"), F.first("status").alias("status"),
        F.max(F.when(lv, F.col("coef"))).alias("level_change"),
        F.max(F.when(lv, F.col("lower"))).alias("level_lower"),
        F.max(F.when(lv, F.col("upper"))).alias("level_upper"),
        F.max(F.when(sl, F.col("coef"))).alias("slope_change"),
        F.max(F.when(sl, F.col("lower"))).alias("slope_lower"),
        F.max(F.when(sl, F.col("upper"))).alias("slope_upper"),
    )


PLACEBO_SCHEMA = ("series {key}, t0 int, n int, status string, level_change double, "
                  "slope_change double, rss double")


def _placebo_rows(design: Design):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        key, rows = pdf["series"].iloc[0], []
        for t0 in sorted(pdf["period"].unique().tolist()):
            after = pdf["period"] - t0
            fit = solve_series(pdf.assign(level_change=(after >= 0).astype(float), slope_change=after.clip(lower=0).astype(float)), design)
            found = (None, None, None)
            if fit.status == "ok":
                found = (*(float(fit.coef[fit.terms.index(e)]) for e in ("level_change", "slope_change")), fit.s2 * fit.dof)
            rows.append((key, t0, fit.n, fit.status, *found))
        return pd.DataFrame(rows, columns=["series", "t0", "n", "status", "level_change", "slope_change", "rss"])
    return fn


def fit_placebos(designed: DataFrame, design: Design) -> DataFrame:
    """The fit of every series with each of its periods in turn as the intervention time."""
    return designed.groupBy("series").applyInPandas(_placebo_rows(design), PLACEBO_SCHEMA.format(key=_key_type(designed)))


BAYES_SCHEMA = ("series {key}, effect string, mean double, lower double, upper double, "
                "samples int, n int, status string")


def _bayes_rows(design: Design, samples: int, level: float, prior_scale: float, seed: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        key = pdf["series"].iloc[0]
        fit = solve_series(pdf, design)
        cols = ["series", "effect", "mean", "lower", "upper", "samples", "n", "status"]
        names = ["level_change", "slope_change"]
        if fit.status != "ok":
            return pd.DataFrame([(key, e, None, None, None, samples, fit.n, fit.status) for e in names],
                                columns=cols)
        X, y = fit.X, fit.y
        n, p = X.shape
        # Conjugate normal / inverse-gamma posterior with a weak N(0, prior_scale^2 s2) prior.
        prec = X.T @ X + np.eye(p) / prior_scale ** 2
        cov = np.linalg.inv(prec)
        mean = cov @ (X.T @ y)
        a = n / 2.0
        resid = y - X @ mean
        b = 0.5 * (resid @ resid + mean @ (np.eye(p) / prior_scale ** 2) @ mean)
        rng = np.random.default_rng([seed, zlib.crc32(str(key).encode())])
        sigma2 = b / rng.gamma(a, 1.0, size=samples)
        chol = np.linalg.cholesky((cov + cov.T) / 2.0)
        draws = mean + (rng.standard_normal((samples, p)) @ chol.T) * np.sqrt(sigma2)[:, None]
        tail = (1.0 - level) / 2.0
        out = []
        for e in names:
            j = fit.terms.index(e)
            d = draws[:, j]
            out.append((key, e, float(d.mean()), float(np.quantile(d, tail)),
                        float(np.quantile(d, 1.0 - tail)), samples, n, "ok"))
        return pd.DataFrame(out, columns=cols)
    return fn


def fit_bayesian(designed: DataFrame, design: Design, samples: int = 500, level: float = 0.95,
                 prior_scale: float = 1e3, seed: int = 0) -> DataFrame:
    """Posterior samples of the level and slope change per series, with credible bounds."""
    schema = BAYES_SCHEMA.format(key=_key_type(designed))
    return designed.groupBy("series").applyInPandas(
        _bayes_rows(design, samples, level, prior_scale, seed), schema
    )
