"""Near-duplicate documents by MinHash and an LSH forest.

A signature holds, for each of many hash functions, the smallest hash of the
text's word shingles; two sets agree in a position as often as they are similar.
Sorting signatures brings those with a long common prefix together: where many
texts are alike the neighbours share a deep prefix, elsewhere a shallow one, so
depth adapts to each region by itself. Several orders that start at different
positions give similar texts several chances to meet. Neighbours that agree
well enough belong to one family.

In a family of thousands of edited copies, a text may be similar to a few of the
others only, which need not be its neighbours. So the full shingle sets of a family are
all compared with each other, in tiles that spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components
from basketlens.llm.storage import broadcast_if_small, scratch_tables, write_and_reread

POSITIONS = 64  # of a signature, 16 bits each
ORDERS = 16
# Neighbours on either side that a signature is compared with in each order.
NEIGHBOURS = 8
# Share of equal positions below which texts aren't proposed. At a similarity of 0.85 the
# share has a standard deviation of 0.045, so about one pair in a million lies below.
MIN_AGREEMENT = 0.64
# Rows of one task of the sorted orders.
ROWS_PER_TASK = 50_000
# Sets of a family, and shingles in them, that form one block. A task compares two blocks at a time.
BLOCK_SETS = 500
BLOCK_SHINGLES = 500_000
# Different shingles that are counted at a time when sets are compared.
COLUMNS = 4096
# Shingles hashed by all functions at a time, so that long texts need little memory.
BLOCK = 16_384

ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Odd factors, one per hash function and one per word of a shingle.
_FACTORS = np.random.default_rng(7).integers(1 << 62, size=POSITIONS + 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=200_000)
def _word_hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def shingle_set(text: str | None, shingle_words: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the text's different shingles; the whole text where it is shorter than one."""
    words = (text or "").encode("utf-8", "replace").translate(ASCII_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    size = min(shingle_words, len(words))
    hashes = np.fromiter(map(_word_hash, words), np.uint64, len(words))
    n = len(words) - size + 1
    # A shorter text is never equal to a full shingle, hence the number of words.
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total += hashes[i : i + n] * _FACTORS[POSITIONS + i]
    return np.unique(_mixed(total))


def signature(shingles: np.ndarray) -> bytes:
    """POSITIONS numbers of 16 bits: the top of the smallest hash under each function, spread once more."""
    smallest = np.full(POSITIONS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), BLOCK):
        hashed = shingles[at : at + BLOCK, None] * _FACTORS[:POSITIONS]
        smallest = np.minimum(smallest, (hashed ^ (hashed >> np.uint64(29))).min(axis=0))
    return (_mixed(smallest) >> np.uint64(48)).astype(">u2").tobytes()


def with_signatures(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, row, text, n_shingles, set_key, signature); equal sets have equal keys, empty ones have none."""
    schema = "n_shingles long, set_key long, signature binary"

    @F.pandas_udf(schema)
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingle_set(text, shingle_words) for text in texts]
            keys = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
            yield pd.DataFrame({
                "n_shingles": [len(s) for s in sets],
                "set_key": pd.array(keys, "Int64"),  # floats in between would lose digits
                "signature": [signature(s) if len(s) else None for s in sets],
            })

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), described(text_col).alias("d"))
    return rows.select("id", F.monotonically_increasing_id().alias("row"), "text", "d.*")


def lowest_reached(n: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the lowest one that it reaches by the edges from ``one`` to ``other``."""
    reached = np.arange(n)
    while True:
        ends = reached[one], reached[other]
        further = reached.copy()
        for end in ends:
            np.minimum.at(further, end, np.minimum(*ends))
        further = further[further]
        if (further == reached).all():
            return reached
        reached = further


def propose(signatures: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, that connect alike neighbours in the sorted orders; ``signatures`` is a written (key, signature).

    Many alike neighbours are each paired with the smallest key among them, not with one another.

    The two rows at the border of neighbouring tasks don't meet. As there is one
    border in ROWS_PER_TASK rows, and each order puts it elsewhere, no pair depends on it.
    """
    step = 2 * POSITIONS // ORDERS
    turned = [
        F.struct(F.lit(i).alias("order"), F.concat(F.substring("signature", 1 + i * step, 2 * POSITIONS), F.substring("signature", 1, i * step)).alias("label"))
        for i in range(ORDERS)
    ]
    tasks = signatures.count() * ORDERS // ROWS_PER_TASK + 1
    labels = signatures.select("key", F.inline(F.array(*turned)))
    in_order = labels.repartitionByRange(tasks, "order", "label", "key").sortWithinPartitions("order", "label", "key")

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            # The last rows of a batch are also neighbours of the next one's first rows.
            frame = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            kept = frame.tail(NEIGHBOURS)
            keys, place = np.unique(frame["key"].to_numpy(np.int64), return_inverse=True)
            order = frame["order"].to_numpy()
            marks = np.frombuffer(b"".join(frame["label"]), ">u2").reshape(len(frame), POSITIONS)
            one, other = [], []
            for gap in range(1, min(NEIGHBOURS, len(frame) - 1) + 1):
                near = ((marks[gap:] == marks[:-gap]).mean(axis=1) >= MIN_AGREEMENT) & (order[gap:] == order[:-gap])
                one.append(place[gap:][near])
                other.append(place[:-gap][near])
            if one:
                reached = lowest_reached(len(keys), np.concatenate(one), np.concatenate(other))
                moved = reached != np.arange(len(keys))
                yield pd.DataFrame({"a": keys[reached[moved]], "b": keys[moved]})

    return in_order.mapInPandas(neighbours, "a long, b long").distinct()


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the place of the first one that a chain of links reaches; linked sets have ``percent`` of their union in common."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles of one set only add nothing to what two sets share.
    shared = times[column] > 1
    owner, column = np.repeat(np.arange(n), sizes)[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    in_order = np.argsort(column)
    owner, column = owner[in_order], column[in_order]
    both = np.zeros((n, n))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, (first, first + COLUMNS)))
        marks = np.zeros((n, COLUMNS), np.float32)
        marks[owner[part], column[part] - first] = 1
        both += marks @ marks.T
    return lowest_reached(n, *np.nonzero(100 * both >= percent * (sizes[:, None] + sizes - both)))


def in_blocks(families: DataFrame, write) -> DataFrame:
    """Add ``block`` and ``blocks``, the number of them in the family, to a written (key, family, n_shingles, ...)."""
    needed = F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = write(families.groupBy("family").agg(needed.alias("blocks")), "family-sizes")
    return families.join(broadcast_if_small(sizes), "family").withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))


def compare_families(members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar texts of each family; ``members`` is (key, family, block, blocks, text)."""

    @F.pandas_udf("array<long>")
    def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shingle_set(text, shingle_words).view(np.int64) for text in texts])

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        keys, reached = tile["key"].to_numpy(np.int64), linked(list(tile["shingles"]), percent)
        moved = reached != np.arange(len(keys))
        return pd.DataFrame({"a": keys[moved], "b": keys[reached[moved]]})

    # Every two blocks meet in one tile, in which all sets of both are compared.
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != F.col("block")) | (F.col("blocks") == 1))
    sets = members.select("key", "family", "block", others.alias("others"), shingles("text").alias("shingles"))
    tiles = sets.select("key", "family", "block", "shingles", F.explode("others").alias("other"))
    tiles = tiles.select("key", "family", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("other"), "shingles")
    return tiles.groupBy("family", "one", "other").applyInPandas(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 85
) -> DataFrame:
    """Group documents that have ``percent`` of their different shingles in common.

    Returns one row (id_col, n_shingles, component_id, kept) per input row:
    ``component_id`` is the smallest id that a chain of links reaches and ``kept``
    is true for that id. A text of fewer words than a shingle is one shingle; null
    and wordless texts have none and are linked with nothing. Equal sets are linked
    once, however many rows have them. Repeated rows return each time; a row
    without an id gets its group's smallest id, or none where no row has one, and is
    then kept. Other columns are ignored.
    """
    rows = write_and_reread(with_signatures(docs, id_col, text_col, shingle_words), "signatures")
    sets = rows.where("set_key IS NOT NULL").groupBy(F.col("set_key").alias("key")).agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"), F.min("row").alias("row"),
        F.min("n_shingles").alias("n_shingles"), F.min("signature").alias("signature"),
    )
    with scratch_tables(docs.sparkSession) as write:
        sets = write(sets, "sets")
        families = connected_components(propose(sets.select("key", "signature")), write)
        # The root of a family belongs to it too.
        families = write(families.union(families.select("root", "root").distinct()), "families")
        members = sets.join(broadcast_if_small(families), sets["key"] == families["node"]).select(
            "key", "row", "n_shingles", F.col("root").alias("family")
        )
        members = write(in_blocks(write(members, "members"), write).drop("n_shingles"), "blocks")
        texts = rows.select("row", "text").join(broadcast_if_small(members), "row")
        links = write(compare_families(texts, shingle_words, percent), "links")
        roots = connected_components(links, write)
        rooted = sets.join(broadcast_if_small(roots), sets["key"] == roots["node"], "left").select(
            "key", "first_id", "n", F.coalesce("root", "key").alias("root")
        )
        rooted = write(rooted, "rooted")
        # Texts that resemble no other are their own group and need no lookup.
        smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.sum("n").alias("size")).where("size > 1")
        groups = rooted.join(smallest, "root").select("key", "component_id")
        groups = write_and_reread(groups, "groups")
    return spread_groups(rows, groups, id_col)


def spread_groups(rows: DataFrame, groups: DataFrame, id_col: str) -> DataFrame:
    """Give every row the group of its set. One set may hold a large share of all rows, so its rows are salted."""
    small = broadcast_if_small(groups)
    keys = ["key"]
    rows = rows.select("id", "row", "n_shingles", F.col("set_key").alias("key"))
    if small is groups:
        keys, salts = ["key", "salt"], 16
        rows = rows.withColumn("salt", F.pmod("row", F.lit(salts)).cast("int"))
        small = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    found = rows.join(small.withColumn("grouped", F.lit(True)), keys, "left")
    component = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("id"))
    return found.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )
