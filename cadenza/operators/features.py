"""Feature vectors, their first and second moments in one pass, and scaling.

``feature_moments`` is the only pass over the entity table that the scaler, PCA and SVD
need: every task sums products of its rows with one matrix product per Arrow batch, and
the count, the means and the d(d+1)/2 sample covariances follow from the added-up sums.
Scaling, the scaled covariance and the scaled Gram matrix all follow from those numbers on
the driver (d x d values).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza import config


def assemble_features(df: DataFrame, columns: Sequence[str] = config.FEATURE_COLUMNS,
                      keep: Sequence[str] = ("id", "year"), out: str = "features") -> DataFrame:
    """Pack ordered columns into an array<double>, keeping the key columns."""
    return df.select(*keep, F.array(*[F.col(c).cast("double") for c in columns]).alias(out))


def features_expr(columns: Sequence[str] = config.FEATURE_COLUMNS) -> Column:
    return F.array(*[F.col(c).cast("double") for c in columns])


@dataclass(frozen=True)
class Moments:
    """Count, means and sample covariance matrix of a set of feature columns."""

    names: tuple[str, ...]
    n: int
    mean: np.ndarray
    cov: np.ndarray

    @property
    def sd(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.cov), 0.0, None))

    def _inv_sd(self) -> np.ndarray:
        sd = self.sd
        return np.where(sd > 0, 1.0 / np.where(sd > 0, sd, 1.0), 0.0)

    def scaled_cov(self) -> np.ndarray:
        """Covariance of the features divided by their standard deviations."""
        s = self._inv_sd()
        return self.cov * np.outer(s, s)

    def scaled_gram(self) -> np.ndarray:
        """Z'Z of the scaled, uncentred matrix: (n - 1) cov + n mean mean', rescaled."""
        s = self._inv_sd()
        gram = (self.n - 1) * self.cov + self.n * np.outer(self.mean, self.mean)
        return gram * np.outer(s, s)


def _product_sums(shift: np.ndarray):
    """Task function: sums over this task's rows of the products of all pairs of elements of
    (1, vector - shift), as rows (i, j, total) with i <= j."""
    d = len(shift) + 1
    i, j = np.triu_indices(d)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d))
        for batch in batches:
            values = pc.fill_null(batch.column(0).flatten(), 0.0).to_numpy(zero_copy_only=False)
            x = np.ones((batch.num_rows, d))
            x[:, 1:] = values.reshape(-1, d - 1) - shift
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])],
                                         ["i", "j", "total"])

    return run


def feature_moments(df: DataFrame, vector_col: str, names: Sequence[str]) -> Moments:
    """Count, means and covariances of the vector's elements, in one pass.

    Rows without a vector of full length are left out. Sums are taken about one row's values, so
    large means don't swamp small deviations. Without rows everything is 0."""
    d = len(names)
    vectors = df.select(F.col(vector_col).cast("array<double>").alias("v")).where(F.size("v") == d)
    first = vectors.first()
    if first is None:
        return Moments(tuple(names), 0, np.zeros(d), np.zeros((d, d)))
    shift = np.array([x or 0.0 for x in first["v"]])
    sums = np.zeros((d + 1, d + 1))
    totals = vectors.mapInArrow(_product_sums(shift), "i int, j int, total double")
    for r in totals.groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        sums[r["i"], r["j"]] = sums[r["j"], r["i"]] = r["total"]
    n = round(sums[0, 0])
    mean = sums[0, 1:] / n
    cov = (sums[1:, 1:] - n * np.outer(mean, mean)) / max(n - 1, 1)
    # a constant element leaves only rounding behind
    flat = np.diag(cov) <= 1e-14 * np.maximum(np.diag(sums)[1:] / n, mean * mean)
    cov[flat] = cov[:, flat] = 0.0
    return Moments(tuple(names), n, mean + shift, cov)
