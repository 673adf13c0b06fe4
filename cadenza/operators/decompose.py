"""PCA and truncated SVD of a scaled feature matrix, from its one-pass moments.

Both decompositions are d x d eigenproblems solved on the driver; projecting rows is a
plain column expression, so scores stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.vectors import project
from cadenza.operators.features import Moments

SIGN_TIE = 1e-9


def orient(vectors: np.ndarray) -> np.ndarray:
    """Sign each column so its element of largest absolute value is positive.

    When two elements are within 1e-9 of the largest, the earlier one decides.
    """
    out = vectors.copy()
    for j in range(out.shape[1]):
        col = out[:, j]
        top = np.max(np.abs(col))
        i = int(np.nonzero(np.abs(col) >= top - SIGN_TIE)[0][0])
        if col[i] < 0:
            out[:, j] = -col
    return out


def _eigh_desc(m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    vals, vecs = np.linalg.eigh((m + m.T) / 2.0)
    order = np.argsort(vals)[::-1]
    return vals[order], vecs[:, order]


def choose_k(cumulative: Sequence[float], threshold: float) -> int:
    """Smallest 1-based component whose cumulative ratio reaches the threshold, else all."""
    for j, c in enumerate(cumulative, start=1):
        if c >= threshold:
            return j
    return len(cumulative)


@dataclass(frozen=True)
class PCAFit:
    names: tuple[str, ...]
    eigenvalues: np.ndarray
    vectors: np.ndarray  # d x d, columns are oriented unit eigenvectors
    k: int
    threshold: float

    @property
    def explained(self) -> np.ndarray:
        lam = np.clip(self.eigenvalues, 0.0, None)
        return lam / lam.sum()

    @property
    def cumulative(self) -> np.ndarray:
        return np.cumsum(self.explained)

    @property
    def k_reference(self) -> int:
        """The count the original analysis used: the zero-based position, at least 1."""
        return max(1, self.k - 1)

    def basis(self, k: int | None = None) -> list[list[float]]:
        k = self.k if k is None else k
        return [self.vectors[:, j].tolist() for j in range(k)]


def fit_pca(moments: Moments, threshold: float = 0.95, k: int | None = None) -> PCAFit:
    """Eigendecomposition of the scaled covariance; k from the threshold unless given."""
    vals, vecs = _eigh_desc(moments.scaled_cov())
    vecs = orient(vecs)
    lam = np.clip(vals, 0.0, None)
    cum = np.cumsum(lam / lam.sum())
    chosen = k if k is not None else choose_k(cum, threshold)
    return PCAFit(moments.names, vals, vecs, int(chosen), threshold)


@dataclass(frozen=True)
class SVDFit:
    names: tuple[str, ...]
    singular_values: np.ndarray  # listed (non-zero, at most max_k), descending
    total_energy: float          # sum of all squared singular values
    vectors: np.ndarray          # d x len(singular_values), oriented right singular vectors
    k: int
    threshold: float

    @property
    def ratio(self) -> np.ndarray:
        return self.singular_values ** 2 / self.total_energy

    @property
    def cumulative(self) -> np.ndarray:
        return np.cumsum(self.ratio)

    def basis(self, k: int | None = None) -> list[list[float]]:
        k = self.k if k is None else k
        return [self.vectors[:, j].tolist() for j in range(k)]


def fit_svd(moments: Moments, threshold: float = 0.95, max_k: int = 10,
            normalize: str = "total") -> SVDFit:
    """Truncated SVD of the scaled, uncentred matrix from its Gram matrix Z'Z.

    Ratios divide by the energy of all singular values (``normalize='total'``) or of the
    listed ones only (``'retained'``). Zero singular values are dropped.
    """
    vals, vecs = _eigh_desc(moments.scaled_gram())
    vals = np.clip(vals, 0.0, None)
    total = float(vals.sum())
    keep = vals > max(vals[0], 0.0) * 1e-12 if vals.size else np.array([], bool)
    vals, vecs = vals[keep], vecs[:, keep]
    m = min(max_k, len(moments.names), vals.size)
    s = np.sqrt(vals[:m])
    v = orient(vecs[:, :m])
    energy = total if normalize == "total" else float((s ** 2).sum())
    cum = np.cumsum(s ** 2 / energy)
    k = choose_k(cum, threshold)
    return SVDFit(moments.names, s, energy, v, int(k), threshold)


def pca_spectrum(spark: SparkSession, fit: PCAFit) -> DataFrame:
    rows = [(j + 1, float(e), float(c)) for j, (e, c) in enumerate(zip(fit.explained, fit.cumulative))]
    return spark.createDataFrame(rows, "component int, explained double, cumulative double")


def pca_k(spark: SparkSession, fit: PCAFit) -> DataFrame:
    row = [(fit.k, float(fit.cumulative[fit.k - 1]), fit.k_reference)]
    return spark.createDataFrame(row, "k int, cumulative double, k_reference int")


def loadings(spark: SparkSession, names: Sequence[str], vectors: np.ndarray, k: int) -> DataFrame:
    """Long table (feature, component, weight) of the first k oriented vectors."""
    rows = [(names[i], j + 1, float(vectors[i, j])) for i in range(len(names)) for j in range(k)]
    return spark.createDataFrame(rows, "feature string, component int, weight double")


def svd_spectrum(spark: SparkSession, fit: SVDFit) -> DataFrame:
    rows = [(j + 1, float(s), float(r), float(c))
            for j, (s, r, c) in enumerate(zip(fit.singular_values, fit.ratio, fit.cumulative))]
    return spark.createDataFrame(rows, "component int, singular_value double, ratio double, cumulative double")


def svd_k(spark: SparkSession, fit: SVDFit) -> DataFrame:
    return spark.createDataFrame([(fit.k, float(fit.cumulative[fit.k - 1]))], "k int, cumulative double")


def pca_scores_expr(vector_col: str, fit: PCAFit, k: int | None = None):
    """Array of the first k PCA scores (uncentred dot products)."""
    return project(vector_col, fit.basis(k)).cast(T.ArrayType(T.DoubleType()))


def svd_u_expr(vector_col: str, fit: SVDFit, k: int | None = None):
    """Array of the left singular vector elements (z . v_j) / s_j."""
    k = fit.k if k is None else k
    return project(vector_col, fit.basis(k), fit.singular_values[:k].tolist())


def svd_score_expr(vector_col: str, fit: SVDFit, j: int):
    """The j-th (1-based) SVD coordinate u_j s_j = z . v_j; null beyond the listed rank."""
    if j > fit.singular_values.size or j > fit.k:
        return F.lit(None).cast("double")
    return project(vector_col, [fit.vectors[:, j - 1].tolist()])[0]
