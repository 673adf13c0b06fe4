"""Pages allowed or blocked by their URL: rules written by hand, and rules learned from these.

A hand-written rule names a host, whose subdomains it covers too, and the start of a path. Pages
that such a rule blocks are the labels. FP-growth finds the combinations of URL tokens (parts of
the host and of the path) that many of them share. A combination blocks further pages if at least
a given share of all pages that have it are blocked by hand; pages without a label count as not
blocked, so a word that clean pages use as well condemns nobody. Learned rules are looked up by
their rarest token.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What a page that is blocked by hand has among its tokens.
BLOCKED = "blocked"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_PARTS = re.compile(r"([^/?#]*)([^?#]*)")


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks the pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    host, path = _PARTS.match(rest).groups() if found else ("", "")
    return host.translate(_LOWER), path


def url_tokens(host: str, path: str) -> set[str]:
    """Parts of the host (``.part``) and of the path (``/part``)."""
    return {f".{x}" for x in host.split(".") if x} | {f"/{x}" for x in path.split("/") if x}


class RuleBook:
    """Hand-written rules by host."""

    def __init__(self, rules: Sequence[UrlRule]):
        self.by_host = defaultdict(list)
        for rule in rules:
            self.by_host[rule.host].append(rule)

    def find(self, host: str, path: str) -> UrlRule | None:
        """The longest rule that fits; of equally long ones, that of the longer host."""
        best, rest = None, host
        while rest:
            for rule in self.by_host.get(rest, ()):
                if path.startswith(rule.path) and (best is None or len(str(rule)) > len(str(best))):
                    best = rule
            rest = rest.partition(".")[2]
        return best


class TokenRules:
    """Combinations of tokens, each filed under the token that fewest combinations have."""

    def __init__(self, combinations: Sequence[Sequence[str]]):
        common = defaultdict(int)
        for tokens in combinations:
            for token in tokens:
                common[token] += 1
        self.index = defaultdict(list)
        # a combination that includes a shorter one adds nothing
        for tokens in sorted({frozenset(x) for x in combinations}, key=lambda x: (len(x), sorted(x))):
            if self.find(tokens) is None:
                self.index[min(tokens, key=lambda t: (common[t], t))].append(tokens)

    def find(self, tokens: frozenset[str] | set[str]) -> frozenset[str] | None:
        """The shortest combination that these tokens hold (by its text on a tie)."""
        held = [rule for token in tokens for rule in self.index.get(token, ()) if rule <= tokens]
        return min(held, key=lambda x: (len(x), sorted(x)), default=None)


def _baskets(book: RuleBook, kept: frozenset[str] | None = None):
    """Task function: each page's tokens (of ``kept``, if given), and BLOCKED if a rule blocks it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for url in batch.column(0).to_pylist():
                host, path = host_and_path(url)
                rule = book.find(host, path)
                tokens = url_tokens(host, path)
                tokens = sorted(tokens if kept is None else tokens & kept)
                out.append([*tokens, *([BLOCKED] if rule and rule.verdict == "block" else [])])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.list_(pa.string()))], ["items"])

    return run


def learn_token_rules(urls: DataFrame, rules: Sequence[UrlRule], min_support: float = 0.001, min_pages: int = 5,
                      min_confidence: float = 0.5) -> TokenRules:
    """Combinations of tokens in the one column of ``urls`` that speak for a blocked page.

    Pages blocked by hand that have the combination make at least ``min_support`` of all pages and
    ``min_pages`` pages, and at least ``min_confidence`` of the pages that have it. So the number of
    combinations is bounded however many pages there are.
    """
    book, schema = RuleBook(rules), "items array<string>"
    baskets = urls.mapInArrow(_baskets(book), schema)
    pages = baskets.count()
    least = max(min_support * pages, min_pages)
    counted = (baskets.select(F.explode("items").alias("token"), F.pmod(F.xxhash64("items"), F.lit(1 << 31)).alias("page"))
               .groupBy("token").agg(F.count("*").alias("n"), F.sum("page").alias("page"))
               .where((F.col("n") >= least) & (F.col("n") < pages)))
    # tokens that always stand on the same pages count as one, and those on every page say nothing
    twins = counted.groupBy("n", "page", F.col("token") == BLOCKED).agg(F.min("token").alias("token"))
    kept = frozenset(r["token"] for r in twins.select("token").collect())
    if BLOCKED not in kept:
        return TokenRules([])
    items = urls.mapInArrow(_baskets(book, kept), schema)
    model = FPGrowth(minSupport=least / pages, minConfidence=min_confidence).fit(items)
    found = model.associationRules.where(F.col("consequent")[0] == BLOCKED).select("antecedent").collect()
    return TokenRules([r["antecedent"] for r in found])


def _judge(book: RuleBook, learned: TokenRules):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths, named, verdicts, patterns = [], [], [], [], []
            for url in batch.column(1).to_pylist():
                host, path = host_and_path(url)
                rule = book.find(host, path)
                pattern = None if rule else learned.find(url_tokens(host, path))
                hosts.append(host)
                paths.append(path)
                named.append(str(rule) if rule else None)
                verdicts.append(rule.verdict if rule else "block" if pattern else "allow")
                patterns.append(" ".join(sorted(pattern)) if pattern else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(x, pa.string()) for x in (hosts, paths, named, verdicts, patterns)]],
                ["page_id", "host", "path", "rule", "verdict", "pattern"])

    return run


def judge_pages(pages: DataFrame, rules: Sequence[UrlRule] = DEFAULT_RULES, **limits) -> DataFrame:
    """One row per page: page_id, host, path, the hand-written rule that decides it (or null), the
    verdict, and the learned combination of tokens that blocks it, if one does.

    ``limits`` are those of :func:`learn_token_rules`. A page that no rule fits and no combination
    blocks is allowed, one with a null url or without ``://`` among them. Repeated rows stay; an
    empty table gives an empty one; other columns are ignored.
    """
    learned = learn_token_rules(pages.select("url"), rules, **limits)
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url").mapInArrow(
        _judge(RuleBook(rules), learned), f"page_id {kind}, host string, path string, rule string, verdict string, pattern string")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the pages of a folder."""
    return judge_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
