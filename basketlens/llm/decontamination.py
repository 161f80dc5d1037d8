"""Detection of benchmark passages in documents by a prefix-filtered containment join.

Every benchmark item is cut into windows of ``window_words`` words. A document
contains a window only if it holds all shingles of it, so it is enough to join
on the window's rarest shingle (the prefix that exact containment needs).
The shingle's place in the window then fixes where the window would start;
starts outside the document are dropped and the rest is compared word by
word. Everything is built from column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import broadcast_if_small, write_and_reread

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
# A document is contaminated if at least one word in so many is part of a benchmark window.
WORDS_PER_HIT = 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of letters, digits and all characters beyond ASCII, with A-Z lower-cased; none for null."""
    return F.coalesce(F.array_remove(F.split(F.translate(text, UPPER, LOWER), NOT_A_WORD), ""), F.array())


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where body uses it in a loop."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def runs(items: Column, size: int | Column) -> Column:
    """Start positions (from 0) of all runs of ``size`` elements; none if the array is shorter."""
    return F.when(F.size(items) >= size, F.sequence(F.lit(0), F.size(items) - size)).otherwise(F.array().cast("array<int>"))


def shingle_hashes(hashes: Column, size: int) -> Column:
    """array<(pos, shingle)> of all runs of ``size`` word hashes."""
    return F.transform(
        runs(hashes, size),
        lambda i: F.struct(i.alias("pos"), F.xxhash64(F.lit(size), *[F.get(hashes, i + k) for k in range(size)]).alias("shingle")),
    )


def all_shingles(text_words: Column, sizes: list[int]) -> Column:
    """The shingles of every given size of an array of words."""
    return bound(
        F.transform(text_words, lambda w: F.xxhash64(w)),
        lambda hashes: F.concat(*[shingle_hashes(hashes, size) for size in sizes]),
    )


def item_windows(items: DataFrame, item_col: str, text_col: str, window_words: int) -> DataFrame:
    """(item, window): distinct windows of each item; an item with fewer words is one window."""
    worded = items.select(F.col(item_col).cast("string").alias("item"), words(F.col(text_col)).alias("w")).where(F.size("w") > 0)
    size = F.least(F.size("w"), F.lit(window_words))
    return worded.select("item", F.explode(F.transform(runs(F.col("w"), size), lambda i: F.slice("w", i + 1, size))).alias("window")).distinct()


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """How much of each document lies inside occurrences of benchmark windows.

    Returns one row per row of ``docs``: ``id_col``, ``n_words``, ``n_hit``
    (words inside any occurrence), ``items`` (sorted ids, as strings, of the
    items with occurring windows) and ``contaminated`` (some word is hit, and
    at least one in ``words_per_hit``). Null and wordless texts have no words
    and are clean; such items have no windows. Rows that agree in id and text
    get the same result. Other columns are ignored.
    """
    text = F.col(text_col)
    keyed = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.xxhash64(text), F.lit(0)).alias("version"), words(text).alias("w"))
    windows = write_and_reread(item_windows(items, item_col, item_text_col, window_words), "windows")
    contents = windows.select("window").distinct().select("window", F.xxhash64("window").alias("window_id"))
    lengths = [r[0] for r in contents.select(F.least(F.size("window"), F.lit(SHINGLE_WORDS))).distinct().collect()]
    sizes = sorted(lengths) or [SHINGLE_WORDS]

    of_windows = contents.select(
        "window", "window_id",
        F.inline(F.concat(*[
            F.when(F.least(F.size("window"), F.lit(SHINGLE_WORDS)) == size, all_shingles(F.col("window"), [size])).otherwise(
                F.array().cast("array<struct<pos:int,shingle:bigint>>")
            )
            for size in sizes
        ])),
    )
    of_windows = write_and_reread(of_windows, "window-shingles")
    known = write_and_reread(of_windows.select("shingle").distinct(), "known-shingles")

    # One pass over the documents finds where they hold any shingle of a window, with the words around it.
    before = window_words - 1
    shingled = keyed.select("doc", "version", "w", all_shingles(F.col("w"), sizes).alias("shingles"))
    occurring = shingled.select("doc", "version", "w", F.inline("shingles")).join(broadcast_if_small(known), "shingle")
    first = F.greatest(F.col("pos") - before, F.lit(0))
    occurring = write_and_reread(
        occurring.select("doc", "version", "shingle", "pos", first.alias("first"), F.slice("w", first + 1, F.lit(2 * window_words)).alias("around")),
        "occurrences",
    )

    # The rarest shingle of each window, by its number of occurrences in all documents.
    counts = occurring.groupBy("shingle").agg(F.count("*").alias("n"))
    ranked = of_windows.join(counts, "shingle").groupBy("window_id", "window").agg(
        F.min(F.struct("n", "shingle", "pos")).alias("rarest"), F.count("*").alias("found")
    )
    prefixes = ranked.select("window_id", "window", F.col("rarest.shingle").alias("shingle"), F.col("rarest.pos").alias("offset"))
    prefixes = write_and_reread(prefixes, "prefixes")

    start = F.col("pos") - F.col("offset")
    size = F.size("window")
    inside = (start >= 0) & (start - F.col("first") + size <= F.size("around"))
    same = F.when(inside, F.slice("around", start - F.col("first") + 1, size) == F.col("window"))
    hits = write_and_reread(
        occurring.join(prefixes, "shingle").where(same).select("doc", "version", "window_id", start.alias("start"), size.alias("size")).distinct(),
        "hits",
    )

    # Words of a document that any occurrence covers: spans in order, each counted from where the last one ended.
    spans = F.sort_array(F.collect_set(F.struct("start", "size")))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["start"] + s["size"]).alias("end"),
            (acc["n"] + F.greatest(F.lit(0), s["start"] + s["size"] - F.greatest(acc["end"], s["start"]))).alias("n"),
        ),
    )
    hit_words = hits.groupBy("doc", "version").agg(covered["n"].alias("n_hit"))
    item_ids = windows.select("item", F.xxhash64("window").alias("window_id"))
    hit_items = (
        hits.select("doc", "version", "window_id").distinct().join(item_ids, "window_id")
        .groupBy("doc", "version").agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    totals = keyed.select("doc", "version", F.size("w").cast("long").alias("n_words"))
    found = hit_words.withColumnRenamed("doc", "hit_doc").join(
        hit_items.withColumnRenamed("doc", "item_doc"),
        (F.col("hit_doc").eqNullSafe(F.col("item_doc"))) & (hit_words["version"] == hit_items["version"]),
    ).select("hit_doc", hit_words["version"].alias("hit_version"), "n_hit", "items")
    joined = totals.join(found, totals["doc"].eqNullSafe(found["hit_doc"]) & (totals["version"] == found["hit_version"]), "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return joined.select(
        F.col("doc").alias(id_col),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (words_per_hit * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
