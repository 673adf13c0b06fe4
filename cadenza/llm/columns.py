"""Column expressions that Spark's functions lack: bound values and running sums of an array."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadenza.llm.tables import SPACE


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where a nested lambda reads it often."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_sums(values: Column) -> Column:
    """Sums of an array's first 1, 2, ... elements, by doubling the summed span."""
    rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1.0)).cast("int"))

    def add(sums: Column, k: Column) -> Column:
        span = F.pow(F.lit(2), k).cast("int")
        return F.transform(sums, lambda x, i: x + F.when(i >= span, F.get(sums, i - span)).otherwise(0))

    return F.aggregate(rounds, values, add)


def text_words(text: Column) -> Column:
    """The words of a text: what stands between ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")
