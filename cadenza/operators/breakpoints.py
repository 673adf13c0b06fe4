"""Years in which the trend of a series breaks: the best split into straight pieces.

Every series is solved by one grouped call over one row per period. The least squared error of
every split comes from the errors of all possible pieces, by dynamic programming from the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TIE = 1e-6


def line(period: np.ndarray, y: np.ndarray) -> tuple[float, float | None, float]:
    """Least-squares line through the points: its value at the first period, its slope (None for
    one point) and the sum of squared residuals."""
    x, mean = period - period.mean(), y.mean()
    spread = float(x @ x)
    slope = float(x @ (y - mean)) / spread if spread > 0 else None
    rest = y - mean - (slope or 0.0) * x
    return float(mean + (slope or 0.0) * x[0]), slope, float(rest @ rest)


def best_split(period: np.ndarray, y: np.ndarray, shortest: int = 5, penalty: float = 3.0) -> list[int]:
    """Places where the pieces of the best split begin, the first one 0.

    A split into m + 1 pieces costs n ln(RSS / n) + penalty * m * ln(n). Of splits that cost the
    same within TIE, the one with fewest pieces wins, then the one that breaks earlier.
    """
    n = len(y)
    least = 1e-9 * float(y @ y)
    if n < 2 * shortest or least == 0:
        return [0]
    error = np.full((n, n + 1), np.inf)
    for i in range(n):
        for j in range(i + shortest, n + 1):
            error[i, j] = line(period[i:j], y[i:j])[2]
    # rest[m][i]: least error of the periods from i on in m + 1 pieces
    rest = [error[:, n]]
    while len(rest) < n // shortest:
        rest.append(np.array([min((error[i, j] + rest[-1][j] for j in range(i + shortest, n - shortest + 1)), default=np.inf) for i in range(n)]))
    cost = [n * np.log(max(r[0], least) / n) + penalty * m * np.log(n) for m, r in enumerate(rest)]
    limit = min(cost) + TIE
    m = next(m for m, c in enumerate(cost) if c <= limit)
    allowed = max(n * np.exp((limit - penalty * m * np.log(n)) / n), rest[m][0])
    breaks, spent = [0], 0.0
    for left in range(m, 0, -1):
        i = breaks[-1]
        j = next(j for j in range(i + shortest, n) if spent + error[i, j] + rest[left - 1][j] <= allowed * (1 + 1e-12))
        spent += error[i, j]
        breaks.append(j)
    return breaks


def trend_segments(series: DataFrame, shortest: int = 5, penalty: float = 3.0) -> DataFrame:
    """Rows (series, segment, first, last, periods, level, slope) of (series, year, y): the straight
    pieces of each series in order, with the line's value at its first year and change a year.

    Pieces have at least ``shortest`` years that are present. Rows with a null year or y are left
    out; an empty table gives an empty one."""
    kind = series.schema["series"].dataType.simpleString()

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("year")
        year, y = pdf["year"].to_numpy(float), pdf["y"].to_numpy(float)
        starts = best_split(year, y, shortest, penalty)
        rows = []
        for k, (i, j) in enumerate(zip(starts, [*starts[1:], len(y)]), 1):
            level, slope, _ = line(year[i:j], y[i:j])
            rows.append((pdf["series"].iloc[0], k, int(year[i]), int(year[j - 1]), j - i, level, slope))
        return pd.DataFrame(rows, columns=["series", "segment", "first_year", "last_year", "years", "level", "slope"]).astype({"slope": float})

    return (series.dropna(subset=["series", "year", "y"]).groupBy("series").applyInPandas(
        solve, f"series {kind}, segment int, first_year int, last_year int, years int, level double, slope double"))
