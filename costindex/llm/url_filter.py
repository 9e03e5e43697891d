"""URL filtering by pattern rules that are indexed by their rarest literal token.

A rule is ``host/path``: it fits its host and every subdomain, if the URL's path
starts with the rule's path, in which ``*`` stands for any characters.  Each
rule is filed under the one of its literal tokens (host labels and whole path
segments) that the fewest URLs contain.  A URL's tokens fetch the candidate
rules, and only those run their regular expression.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Country and language sections of the example sites, as verdict and rule.
DEFAULT_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str = "url") -> tuple:
    """(host, path) columns of a URL column; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), r"(?s)\A.*?://(.*)\z", 1)
    host = F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return host, path


def rule_tokens(rule: str) -> list[str]:
    """The literals a URL must contain as a whole host label or path segment."""
    host, _, path = rule.partition("/")
    segments = path.split("/")[:-1]  # the last may go on in the URL
    return [t for t in [*host.split("."), *segments] if t and "*" not in t]


def rule_patterns(rule: str) -> tuple[re.Pattern, re.Pattern]:
    """The regular expressions of a rule for a whole host and the start of a path."""
    host, _, path = rule.partition("/")
    host, path = (".*".join(re.escape(part) for part in x.split("*")) for x in (host, f"/{path}"))
    return re.compile(rf"(?s)(?:.*\.)?{host}"), re.compile(rf"(?s){path}")


def token_counts(hosts_paths: DataFrame, tokens: Sequence[str]) -> dict[str, int]:
    """How many URLs contain each of the rules' tokens."""
    split = F.split(F.concat_ws("/", F.translate("host", ".", "/"), "path"), "/")
    found = (
        hosts_paths.select(F.explode(F.array_distinct(split)).alias("token"))
        .where(F.col("token").isin(list(tokens)))
        .groupBy("token")
        .count()
    )
    return {r["token"]: r["count"] for r in found.collect()}  # at most one row per rule token


def filter_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
    url: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    The longest rule that fits wins; of equally long ones, the first given.  A
    URL that no rule fits gets a null rule and the ``default`` verdict.  Null
    URLs and those without ``://`` have an empty host and path.  Columns of
    ``pages`` with the names of the new ones are replaced.
    """
    host, path = url_parts(url)
    parts = pages.withColumns({"host": host, "path": path})
    tokens = sorted({t for _, rule in rules for t in rule_tokens(rule)})
    counts = token_counts(parts, tokens)
    index: dict[str | None, list[tuple[int, str]]] = defaultdict(list)
    for number, (_, rule) in enumerate(rules):
        rarest = min(rule_tokens(rule), key=lambda t: (counts.get(t, 0), t), default=None)
        index[rarest].append((number, rule))  # without a literal: tried for every URL
    verdicts = [verdict for verdict, _ in rules]

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        filed = {t: [(n, r, *rule_patterns(r)) for n, r in found] for t, found in index.items()}
        for hosts, paths in batches:
            out = []
            for h, p in zip(hosts, paths):
                candidates = list(filed.get(None, ()))
                for token in {*h.split("."), *p.split("/")}:
                    candidates += filed.get(token, ()) if token else ()
                fits = [(-len(r), n, r) for n, r, a, b in candidates if a.fullmatch(h) and b.match(p)]
                best = min(fits, default=None)
                out.append((best[2], verdicts[best[1]]) if best else (None, default))
            yield pd.DataFrame(out, columns=["rule", "verdict"])

    judged = parts.withColumn("_judged", judge("host", "path"))
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its host, path, winning rule and verdict."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")
