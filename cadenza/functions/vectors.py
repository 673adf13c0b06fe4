"""Array-of-double arithmetic, unrolled into plain expressions when the width is known."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot_literal(vec: Column | str, weights: Sequence[float]) -> Column:
    """vec . weights for a fixed weight vector, as one arithmetic expression."""
    v = _col(vec)
    terms = [v[i] * F.lit(float(w)) for i, w in enumerate(weights)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def project(vec: Column | str, basis: Sequence[Sequence[float]], scale: Sequence[float] | None = None) -> Column:
    """Array of dot products of ``vec`` with each basis vector (optionally divided by scale)."""
    parts = []
    for j, b in enumerate(basis):
        e = dot_literal(vec, b)
        if scale is not None:
            e = e / F.lit(float(scale[j]))
        parts.append(e)
    return F.array(*parts)


def pinned(arr: Column) -> Column:
    """The same array, computed once per row.

    Downstream expressions that read many elements of a computed array would otherwise have
    the whole computation inlined for every element; an identity transform keeps Catalyst
    from collapsing the producing projection into its consumers.
    """
    return F.transform(arr, lambda x: x)
