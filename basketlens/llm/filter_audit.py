"""What each document filter removes, in every order in which the filters could run.

A set of filters that has run is a state of the subset lattice; running one more
is an edge from that state to a larger one. What an edge removes depends on the
state alone, not on the order in which it was reached, so every edge is counted
once. A forward pass counts the orders that reach each state and a backward pass
those that lead on from it; their product weighs the edge in the Shapley sum of its
filter. The steps of each single order are read from the same edges.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import permutations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts of fewer words fail "short".
MIN_WORDS = 100
# Percent of words that are different, below which a text fails "repetitive".
MIN_DISTINCT = 80
# Percent of capital letters A-Z among all characters, above which a text fails "shouting".
MAX_CAPITALS = 10
MARKS = re.compile(r"[#$%&*|]")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# Bits of the text filters, and of "copy": the text of a document with a smaller id again.
SHORT, REPETITIVE, SHOUTING, MARKED, COPY = (1 << i for i in range(5))


def failed_text_filters(text: str | None) -> int:
    """The text filters that a whole text fails, as bits; null is an empty text."""
    text = text or ""
    encoded = text.encode("utf-8", "replace")
    words = encoded.split()  # bytes are split at ASCII white space only
    failed = SHORT if len(words) < MIN_WORDS else 0
    if 100 * len(set(words)) < MIN_DISTINCT * len(words):
        failed |= REPETITIVE
    if 100 * (len(encoded) - len(encoded.translate(None, CAPITALS))) > MAX_CAPITALS * len(text):
        failed |= SHOUTING
    return failed | (MARKED if MARKS.search(text) else 0)


def count_failures(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """How many documents of each part fail which filters: (part, failed, good, toxic, n).

    ``failed`` holds the bits above. Parts are the values of a column, null being empty
    text. ``good`` and ``toxic`` tell whether ``labels`` says so in any of its rows
    for the document's id; a null id has no labels. Among equal texts, null and
    empty ones included, the rows with the smallest id are no copies; a missing id
    comes after all others. Repeated rows count each time.
    """

    @F.pandas_udf(T.IntegerType())
    def failures(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([failed_text_filters(t) for t in texts], dtype="int32")

    labelled = labels.groupBy("doc_id").agg(
        *[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    )
    rows = docs.select(
        "doc_id",
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_hash"),
        failures("text").alias("failed"),
    ).join(labelled, "doc_id", "left")
    kind = ["text_hash", "part", "failed", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]]
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id")
    # Rows of one id first, so that the smallest id of a text also says how many rows it has. Copies
    # then shrink to a few rows per text before anything looks at a text as a whole.
    per_id = rows.groupBy(*kind, rank.alias("rank")).agg(F.count(F.lit(1)).alias("n"))
    kinds = ["text_hash", "part", "failed", "good", "toxic"]
    per_kind = per_id.groupBy(*kinds).agg(F.min(F.struct("rank", "n")).alias("first"), F.sum("n").alias("n"))
    firsts = per_kind.groupBy("text_hash").agg(F.min("first.rank").alias("smallest"))
    originals = F.when(F.col("first.rank") == F.col("smallest"), F.col("first.n")).otherwise(F.lit(0).cast("long"))
    split = per_kind.join(firsts, "text_hash").select(
        "part", "good", "toxic",
        F.inline(F.array(
            F.struct(F.col("failed"), originals.alias("n")),
            F.struct(F.col("failed").bitwiseOR(F.lit(COPY)).alias("failed"), (F.col("n") - originals).alias("n")),
        )),
    )
    return split.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))


def lattice_edges(n_filters: int) -> list[tuple[int, int, int]]:
    """(state, filter bit, orders that take this edge) for every edge of the subset lattice."""
    states = range(1 << n_filters)
    bits = [1 << i for i in range(n_filters)]
    reaching, leaving = [0] * len(states), [0] * len(states)
    reaching[0] = leaving[-1] = 1
    for state in states:  # every state comes after the smaller ones it is reached from
        reaching[state] += sum(reaching[state ^ bit] for bit in bits if state & bit)
    for state in reversed(states):
        leaving[state] += sum(leaving[state | bit] for bit in bits if not state & bit)
    return [(state, bit, reaching[state] * leaving[state | bit]) for state in states for bit in bits if not state & bit]


def audit_orders(failures: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per part, order of the filters, and step.

    ``failures`` is a table as ``count_failures`` returns it; ``names`` names the filters
    from the lowest bit on. Documents count within their part: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing its filter but removed before),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost``
    (removed by it and labelled so), and ``shapley``, the documents that its filter
    removes summed over all orders. The result has n! orders for n filters; without
    documents it is empty.
    """
    spark = failures.sparkSession
    edges = lattice_edges(len(names))
    steps = []
    for order in permutations(range(len(names))):
        state = 0
        for step, i in enumerate(order, start=1):
            steps.append(("".join(names[j] for j in order), step, state, 1 << i))
            state |= 1 << i
    edge = F.inline(F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(("state", "bit", "orders"), e)]) for e in edges]))
    failed, state, bit, n = (F.col(c) for c in ("failed", "state", "bit", "n"))
    fails, gone = failed.bitwiseAND(bit) != 0, failed.bitwiseAND(state) != 0

    def total(condition, name: str):
        return F.sum(F.when(condition, n).otherwise(0)).alias(name)

    counted = failures.select("*", edge).groupBy("part", "state", "bit").agg(
        total(failed.bitwiseAND(state.bitwiseOR(bit)) == 0, "kept"),
        total(fails & ~gone, "removed"),
        total(fails & gone, "redundant"),
        total(failed == bit, "unique_fails"),
        total(fails & ~gone & F.col("good"), "good_lost"),
        total(fails & ~gone & F.col("toxic"), "toxic_lost"),
        F.max("orders").alias("orders"),
    )
    shapley = counted.groupBy("part", "bit").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    # As many rows as all orders have steps.
    of_orders = F.broadcast(spark.createDataFrame(steps, "filter_order string, step int, state int, bit int"))
    return counted.join(shapley, ["part", "bit"]).join(of_orders, ["state", "bit"]).select(
        "part", "filter_order", "step",
        "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley",
    )
