"""URL filtering by host rules and, where none fits, by character models.

Two smoothed variable-order Markov models are learned, one from accepted and
one from rejected URLs. A URL is judged by the difference of its code lengths
under both, per byte, against a threshold that is calibrated on labelled URLs
that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.context_trees import ContextTree, build_tree, code_length_column, smoothed
from basketlens.llm.storage import write_and_reread

ALLOW, BLOCK = "allow", "block"
ORDER = 5
MAX_CONTEXTS = 20_000
# Share of accepted URLs that the threshold may reject.
MAX_FALSE_REJECTS = 0.01
# Steps per bit in which the threshold is chosen, so that any number of URLs has few different values.
STEPS = 10_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class UrlModel:
    tree: ContextTree
    threshold: float


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case; empty if there is no ://."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """struct(length, rule, verdict) of the longest of ``rules`` that fits, else null.

    A rule such as ("block", "example.net/en/") fits its host and all
    subdomains where the path starts with the rule's path. Rules are a short
    list: each is one comparison per row.
    """
    fits = []
    for verdict, rule in rules:
        rule_host, slash, rest = rule.partition("/")
        known = (host == rule_host) | host.endswith("." + rule_host)
        fits.append(F.when(known & path.startswith(slash + rest), F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    nothing = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    return F.array_max(F.array(nothing, *fits))


def learn_urls(labelled: DataFrame, url_col: str = "url", verdict_col: str = "verdict") -> UrlModel | None:
    """Learn from all different URLs that have a verdict; a quarter of them calibrates the threshold.

    Returns None unless there are URLs of both verdicts.
    """
    rows = labelled.select(F.col(url_col).alias("url"), F.col(verdict_col).alias("verdict")).where("url is not null and verdict is not null")
    rows = write_and_reread(rows.distinct(), "labelled-urls")
    quarter = F.pmod(F.xxhash64(F.lit("calibrate"), "url"), F.lit(4)) == 0
    tree = build_tree(rows.where(~quarter), "verdict", "url", ORDER, smoothed, MAX_CONTEXTS, max_grams=None)
    if tree.classes != [ALLOW, BLOCK]:
        return None
    accepted = rows.where(quarter & (F.col("verdict") == ALLOW)).select(_difference(tree, F.col("url")).alias("d"))
    threshold = accepted.agg(F.percentile(F.floor(F.col("d") * STEPS) / STEPS, F.lit(MAX_FALSE_REJECTS))).first()[0]
    return UrlModel(tree, 0.0 if threshold is None else min(threshold, 0.0))


def _difference(tree: ContextTree, url: Column) -> Column:
    bits = code_length_column(tree, url)
    return F.aggregate(bits, F.lit(0.0), lambda seen, b: b - seen) / F.nullif(F.octet_length(url), F.lit(0))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``difference`` to every row.

    The longest fitting rule decides; URLs with a rule are also what the
    models learn from. All others are blocked if their ``difference`` (bits
    per byte that the model of accepted URLs saves) is below the threshold. A
    null or empty URL has difference 0 and is allowed, as is every URL without
    a rule if the rules leave one model nothing to learn. Columns of these
    names are replaced.
    """
    rows = pages.drop(*{"host", "path", "rule", "verdict", "difference"} - {url_col})
    url = F.col(url_col)
    parted = rows.withColumns({"_host": host_of(url), "_path": path_of(url)})
    ruled = parted.withColumn("_rule", longest_rule(F.col("_host"), F.col("_path"), rules))
    model = learn_urls(ruled.select(url.alias("url"), F.col("_rule.verdict").alias("verdict")))
    difference = F.coalesce(_difference(model.tree, url), F.lit(0.0)) if model else F.lit(0.0)
    judged = ruled.withColumn("_difference", difference)
    by_model = F.when(F.col("_difference") < (model.threshold if model else 0.0), BLOCK).otherwise(ALLOW)
    return judged.select(
        *[F.col(f"`{c}`") for c in rows.columns],
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", by_model).alias("verdict"),
        F.col("_difference").alias("difference"),
    )
