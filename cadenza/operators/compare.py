"""What differs between two versions of a table, repeated rows counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows (key, status, removed, added), one for each key whose rows differ.

    Rows of both versions that agree in all columns (nulls being equal) are paired off one to one;
    ``removed`` and ``added`` count the others on each side. The status is 'added' if the old
    version lacks the key, 'removed' if the new one does, else 'changed'. Only keys and digests are
    shuffled, counted per task first.
    """
    if set(old.columns) != set(new.columns):
        raise ValueError("the two versions have different columns")
    # JSON leaves null fields out, so null differs from any text
    digest = F.sha2(F.to_json(F.struct(*sorted(old.columns))), 256).alias("digest")
    side = lambda df, a, b: df.select(F.col(key), digest, F.lit(a).alias("old"), F.lit(b).alias("new"))
    rows = side(old, 1, 0).unionByName(side(new, 0, 1)).groupBy(key, "digest").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    unpaired = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    keys = rows.groupBy(key).agg(F.sum("old").alias("old"), F.sum("new").alias("new"),
                                 unpaired("old", "new").alias("removed"), unpaired("new", "old").alias("added"))
    status = F.when(F.col("old") == 0, "added").when(F.col("new") == 0, "removed").otherwise("changed")
    return keys.where("removed + added > 0").select(key, status.alias("status"), "removed", "added")
