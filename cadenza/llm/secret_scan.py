"""Secrets in texts: known forms by pattern, and random-looking strings by their entropy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.columns import let, running_sums
from cadenza.llm.tables import documents

#: Kind: pattern, group that is measured, its least length, and words of which a text has one.
FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
               ("password", "passwd", "secret", "token", "apikey", "api_key")),
    "access": ("AKIA[A-Z0-9]+", 0, 20, ("akia",)),
    "hex": ("[0-9a-f]{24,}", 0, 24, ()),
}
WINDOW = 20
#: Longer candidates are measured in overlapping parts, since finding a place in a string takes time in its length.
PART = 256
CANDIDATE = "[A-Za-z0-9+/_=-]{%d,}" % WINDOW
#: Character classes, narrowest first, with the entropy in bits a character from which a window is
#: taken for random. Twenty different characters have 4.3. Numbers alone never count.
CLASSES = (("[0-9]+", None), ("[0-9a-fA-F]+", 3.0), ("[A-Za-z_/=-]+", 3.8), ("[A-Za-z0-9_-]+", 3.6), (".+", 3.8))
UUID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
#: Strings that look random but are no secrets.
ALLOWED = (UUID,)
#: Paths, dates, and words joined by signs: only what is left without their plain parts is measured.
JOINED = (r"[^/]*+/[^/]*+/[^/]*+/.*", r"[0-9]{4}-[0-9]{2}-.*", r"[A-Za-z]++(?:[_/=-](?:[A-Za-z]++|[0-9]++))*+")
#: A UUID, or a word (also several with capitals, as in camelCase) or short number or one after the other.
PLAIN = (r"(?<![A-Za-z0-9])(?:" + UUID + r"|(?=[A-Za-z0-9])(?:[A-Za-z]?[a-z]{1,18}+(?:[A-Z][a-z]{1,18}+)*+|[A-Z]{1,12}+|[a-z])?+[0-9]{0,8}+)"
         r"(?![A-Za-z0-9])")


SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"


def _none() -> Column:
    return F.array().cast(SPANS)


def _whole(value: Column, pattern: str) -> Column:
    return value.rlike(f"^(?:{pattern})$")


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy of any ``window`` characters in a row, in bits a character.

    With counts c the entropy is log2(window) - sum(c * log2(c)) / window. Moving on by one
    changes two counts, so only their two terms of the sum are replaced.
    """
    parts = F.regexp_extract_all(value, F.lit(f"(?=(.{{{window},{PART + window - 1}}})).{{1,{PART}}}"), F.lit(1))
    return F.array_max(F.transform(parts, lambda part: _part_entropy(part, window)))


def _part_entropy(value: Column, window: int) -> Column:
    term = lambda c: F.when(c > 1, c * F.log2(c.cast("double"))).otherwise(0.0)
    count = lambda text, char: F.length(text) - F.length(F.replace(text, char, F.lit("")))
    head = F.substring(value, 1, window)
    first = F.aggregate(F.array_distinct(F.split(head, "")), F.lit(0.0), lambda s, c: s + F.when(c == "", 0.0).otherwise(term(count(head, c))))

    def move(state: Column, i: Column) -> Column:
        old, new = value.substr(i, F.lit(1)), value.substr(i + window, F.lit(1))
        stay = value.substr(i + 1, F.lit(window - 1))
        total = (state["total"] - term(count(stay, old) + 1) + term(count(stay, old))
                 - term(count(stay, new)) + term(count(stay, new) + 1))
        return F.struct(total.alias("total"), F.least(state["least"], total).alias("least"))

    steps = F.when(F.length(value) > window, F.sequence(F.lit(1), F.length(value) - window)).otherwise(F.array().cast("array<int>"))
    least = let(first, lambda s: F.aggregate(steps, F.struct(s.alias("total"), s.alias("least")), move)["least"])
    return F.log2(F.lit(float(window))) - least / window


def looks_random(value: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Whether a string reaches its character class's entropy and is on no allow-list.

    A path or date may hold a secret, and random characters may look like a path, so of joined
    parts only the plain ones are left out of the measure.
    """
    limit = reduce(lambda rest, c: F.when(_whole(value, c[0]), F.lit(c[1]).cast("double")).otherwise(rest), reversed(CLASSES), F.lit(None).cast("double"))
    known, joined = (reduce(lambda a, b: a | b, [_whole(value, p) for p in patterns], F.lit(False)) for patterns in (allowed, JOINED))
    measured = F.when(joined, F.regexp_replace(value, PLAIN, "")).otherwise(value)
    return F.coalesce(F.when(limit.isNotNull() & ~known, let(measured, lambda m: window_entropy(m)) >= limit), F.lit(False))


def _spans(text: Column, kind: str, pattern: str, group: int, accept) -> Column:
    """Spans of all accepted matches: what lies between matches gives their places."""
    lengths = lambda a: F.transform(a, lambda x: F.length(x))
    found = lambda g: F.regexp_extract_all(text, F.lit(pattern), F.lit(g))
    ends = lambda m: running_sums(F.zip_with(lengths(m), F.slice(lengths(F.split(text, pattern, -1)), F.lit(1), F.size(m)), lambda a, b: a + b))
    span = lambda m, e: F.struct((e - F.length(m)).alias("start"), F.lit(list([*FORMS, "entropy"]).index(kind)).alias("order"), e.alias("end"), F.lit(kind).alias("kind"))
    spans = let(found(0), lambda m: F.when(F.size(m) == 0, _none()).otherwise(
        let(ends(m), lambda e: F.zip_with(m, e, span)).cast(SPANS)))
    values = found(group)
    return let(values, lambda v: F.when(F.size(v) == 0, _none()).otherwise(
        let(spans, lambda s: F.filter(s, lambda x, i: accept(F.get(v, i))))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Secrets of every text: one row (doc_id, found) per input row, in one pass without a shuffle.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``found`` lists structs
    (start, order, end, kind) in code points, end exclusive: assignments to names such as
    "password", access keys, long hex strings, and "entropy" for strings with a window of random
    characters that are on no allow-list and overlap none of the others. Null and empty texts
    have none.
    """
    text, low = F.col("text"), F.lower("text")

    def form(kind: str) -> Column:
        pattern, group, least, hints = FORMS[kind]
        spans = _spans(text, kind, pattern, group, lambda v: F.length(v) >= least)
        present = reduce(lambda a, b: a | b, [F.contains(low, F.lit(h)) for h in hints]) if hints else text.rlike(pattern)
        return F.when(present, spans).otherwise(_none())

    base = F.concat(*[form(kind) for kind in FORMS])
    random = F.when(text.rlike(CANDIDATE), _spans(text, "entropy", CANDIDATE, 0, lambda v: looks_random(v, allowed))).otherwise(_none())
    apart = lambda s, known: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    both = let(base, lambda b: F.concat(b, F.filter(random, lambda s: apart(s, b))))
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text")).select("doc_id", both.alias("found"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    of = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = _listed(F.filter("found", lambda s: s["kind"] != "entropy"))
    return find_secrets(documents(spark, data_dir)).select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(base, 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
