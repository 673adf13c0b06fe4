"""Quality rules: plain limits, then robust multivariate outliers per language and source.

Every document has a vector of transformed text statistics. For each language and source the
minimum-covariance-determinant estimate is the mean and covariance of the half of its documents
that lie closest together, so that junk may fill almost the other half; documents far from it by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.columns import let, text_words
from cadenza.llm.tables import any_columns, documents, store

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Spread below which a statistic's differences within a group mean nothing, in the order of FEATURES.
FLOORS = (0.06, 0.12, 0.12, 0.12, 0.06)
FEATURES = ("word_length", "symbols", "dup_lines", "repeats", "capitals")
CORE = 0.51
#: Makes the covariance of the closest 51% of five-dimensional normal data that of all of it.
CONSISTENCY = 1.89
#: Fall of a determinant's logarithm below which it has settled.
SETTLED = 1e-3
#: Squared distance that one in a million five-dimensional normal vectors exceeds.
CUTOFF = 36.6
MIN_GROUP = 100
_PLACE_BITS = 27


def _repeated_words(w: Column) -> Column:
    """Words in three-word windows that occur twice or more, in time of sorting the windows.

    Windows are sorted by the upper bits of their hash with their place in the lower bits;
    neighbours are then compared by their full hashes.
    """
    place = lambda x: x.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).cast("int")

    def places(h: Column) -> Column:
        packed = F.sort_array(F.transform(h, lambda x, i: F.shiftleft(x, _PLACE_BITS).bitwiseOR(i.cast("long"))))

        def repeated(p: Column) -> Column:
            same = lambda x, y: F.coalesce((F.shiftright(x, _PLACE_BITS) == F.shiftright(y, _PLACE_BITS)) & (F.get(h, place(x)) == F.get(h, place(y))), F.lit(False))
            return F.sort_array(F.transform(F.filter(p, lambda x, i: same(x, F.get(p, i + 1)) | same(x, F.when(i > 0, F.get(p, i - 1)))), place))

        return let(packed, repeated)

    windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    covered = lambda q: F.aggregate(F.transform(q, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(q, i + 1) - x, F.lit(3)))), F.lit(0), lambda a, b: a + b)
    return F.when(F.size(w) < 4, 0).otherwise(let(let(windows, places), covered))


def text_statistics(text: Column) -> Column:
    """Counts of a text as a struct of longs; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    symbols = sum((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(s), F.lit(""))) for s in "#*$%&|<>"), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    capitals = F.length(F.regexp_replace(text, r"\P{Lu}+", ""))
    counts = let(text_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    return let(counts, lambda c: F.struct(
        c["n_words"].alias("n_words"), c["word_chars"].alias("word_chars"), symbols.cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        c["n_repeat_words"].alias("n_repeat_words"), capitals.cast("long").alias("n_capitals")))


def _features(s: Column) -> list[Column]:
    words = F.greatest(s["n_words"], F.lit(1)).cast("double")
    return [F.log(F.greatest(s["word_chars"], F.lit(1)) / words), F.sqrt(s["n_symbols"] / words), F.sqrt(s["n_dup_lines"] / words),
            F.sqrt(s["n_repeat_words"] / words), F.sqrt(s["n_capitals"] / F.greatest(s["word_chars"], F.lit(1)))]


def _group(level: int, lang: str = "lang", source: str = "source") -> Column:
    """Name of a document's group: 0 language and source, 1 language, 2 all; null is a value."""
    part = lambda c: F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-"))
    return F.concat_ws("/", F.lit(str(level)), *[part(c) for c in (lang, source)[:2 - level]])


def _distance(x: list[Column], model: Column) -> Column:
    """Squared Mahalanobis distance: the squared length after whitening by the inverse factor."""
    total = F.lit(0.0)
    for i in range(len(x)):
        part = sum((model[f"k{i}{j}"] * (x[j] - model[f"m{j}"]) for j in range(i + 1)), F.lit(0.0))
        total = total + part * part
    return total


def _whitened(moments: DataFrame, scale: float) -> DataFrame:
    """Group means and the inverse of the covariance's Cholesky factor, entry by entry, and the
    logarithm of the determinant (``size``)."""
    p = len(FEATURES)
    df = moments
    for i in range(p):
        for j in range(i + 1):
            left = F.col(f"c{i}{j}") * scale + (FLOORS[i] ** 2 if i == j else 0.0)
            for k in range(j):
                left = left - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            df = df.withColumn(f"l{i}{j}", F.sqrt(left) if i == j else left / F.col(f"l{j}{j}"))
    for j in range(p):
        df = df.withColumn(f"k{j}{j}", 1 / F.col(f"l{j}{j}"))
        for i in range(j + 1, p):
            left = sum((F.col(f"l{i}{k}") * F.col(f"k{k}{j}") for k in range(j, i)), F.lit(0.0))
            df = df.withColumn(f"k{i}{j}", -left / F.col(f"l{i}{i}"))
    keep = [f"m{j}" for j in range(p)] + [f"k{i}{j}" for i in range(p) for j in range(i + 1)]
    size = sum((2 * F.log(F.col(f"l{j}{j}")) for j in range(p)), F.lit(0.0))
    return df.select("group", "start", "before", F.struct(*keep).alias("model"), size.alias("size"))


def fit_groups(scored: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates (group, model) of rows (lang, source, x0, x1, ...).

    Starts from medians and quartile ranges, and from each statistic's shortest half, which junk on
    one side does not move. Each step takes the closest half of a group and their mean and
    covariance, until the determinant falls no more; the least one counts. Groups of fewer than
    MIN_GROUP documents get no estimate of their own.
    """
    p = len(FEATURES)
    x = [F.col(f"x{j}") for j in range(p)]
    rows = scored.select(F.explode(F.array(*[_group(k) for k in range(3)])).alias("group"), *x)
    parts = rows.groupBy("group").agg(F.count("*").alias("n"), *[F.percentile_approx(x[j], [k / 20 for k in range(21)], 1000).alias(f"q{j}") for j in range(p)])
    parts = store(parts.where(F.col("n") >= MIN_GROUP), "parts")

    def start(name: str, half) -> DataFrame:
        halves = [half(F.col(f"q{j}")) for j in range(p)]
        return parts.select("group", F.lit(name).alias("start"), F.lit(float("inf")).alias("before"), *[h["middle"].alias(f"m{j}") for j, h in enumerate(halves)],
                            *[(F.pow(halves[i]["width"] / 1.349, 2) if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i in range(p) for j in range(i + 1)])

    between = lambda q, k, middle: F.struct((F.get(q, k + 10) - F.get(q, k)).alias("width"), middle.alias("middle"))
    quartiles = start("quartiles", lambda q: between(q, F.lit(5), F.get(q, F.lit(10))))
    shortest = start("shortest", lambda q: F.array_min(F.transform(F.sequence(F.lit(0), F.lit(10)), lambda k: between(q, k, F.get(q, k + 5)))))
    falling = store(_whitened(quartiles.unionByName(shortest), 1.0).withColumn("size", F.lit(float("inf"))), "groups")
    found = falling.where("false")
    while not falling.isEmpty():
        near = rows.join(falling.select("group", "start", F.col("size").alias("before"), "model"), "group").withColumn("d", _distance(x, F.col("model")))
        # stored, so that its size is known and no row moves to its group's task for the join
        core = store(near.groupBy("group", "start").agg(F.percentile_approx("d", CORE, 1000).alias("most")), "cores")
        moments = near.join(core, ["group", "start"]).where("d <= most").groupBy("group", "start", "before").agg(
            *[F.avg(x[j]).alias(f"m{j}") for j in range(p)],
            *[F.covar_pop(x[i], x[j]).alias(f"c{i}{j}") for i in range(p) for j in range(i + 1)])
        step = store(_whitened(moments, CONSISTENCY), "groups")
        found, falling = found.unionByName(step), step.where(F.col("size") < F.col("before") - SETTLED)
    return store(found.groupBy("group").agg(F.min_by("model", "size").alias("model")), "groups")


def judge(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of every document with its statistics and verdict, one row per row.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls in the latter are groups of their own.
    Adds the structs ``_statistics`` (see text_statistics) and ``_verdict``: ``base_failed`` for
    fewer than 50 words or more than half of them in repeated three-word windows; ``distance``,
    squared, from the document's group (its language, or all documents, if the group is small;
    null if even these are few); ``kept``.
    """
    measured = docs.select(*columns, *[F.col(c).alias(f"_{c}") for c in ("lang", "source")], text_statistics(F.col("text")).alias("_statistics"))
    measured = store(measured, "statistics")
    s = F.col("_statistics")
    failed = (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED_PERCENT * s["n_words"])
    vectors = measured.where(~failed).select(F.col("_lang").alias("lang"), F.col("_source").alias("source"), *[f.alias(f"x{j}") for j, f in enumerate(_features(s))])
    models = fit_groups(store(vectors, "vectors"))
    named = measured
    for level in range(3):
        model = models.select(F.col("group").alias("_group"), F.col("model").alias(f"_model{level}"))
        named = named.withColumn("_group", _group(level, "_lang", "_source")).join(model, "_group", "left").drop("_group")
    distance = _distance(_features(s), F.coalesce("_model0", "_model1", "_model2"))
    verdict = F.struct(failed.alias("base_failed"), distance.alias("distance"), (~failed & F.coalesce(distance <= CUTOFF, F.lit(True))).alias("kept"))
    return named.select(*columns, "_statistics", verdict.alias("_verdict"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    counts = [f"_statistics.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judge(documents(spark, data_dir), ["doc_id"]).select("doc_id", *counts, "_verdict.base_failed", "_verdict.kept", "_verdict.distance")


@any_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    return judge(docs, docs.columns).where("_verdict.kept").select(*docs.columns)
