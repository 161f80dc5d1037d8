"""Variable-order context trees over bytes, shared by the text classifiers.

One tree serves several classes: a node is a context of up to ``order``
preceding bytes, and holds for every class the code length in bits of each
byte that may follow. How a node blends its own counts with those of its
shorter context is up to the caller (``escaped`` or ``smoothed``). Statistics
are frozen once the tree is built, so a text's code length is a plain sum of
table entries, which numpy looks up for whole batches of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import write_and_reread

# Bytes that are looked up at a time; a longer text is cut into segments that overlap by one context.
SEGMENT = 65_536
BATCH = 1 << 20
# The context before a text's first byte.
LEAD = b"\n"


def escaped(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Prediction by partial matching: followers seen here are coded by their counts, all others
    after an escape, whose probability grows with the number of different followers. Followers
    seen here are excluded from the shorter context's share."""
    total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
    seen = counts > 0
    unseen_share = np.where(seen, 0, shorter).sum(1, keepdims=True)
    complete = unseen_share < 1e-12
    own = counts / np.maximum(total + np.where(complete, 0, kinds), 1)
    after_escape = kinds / np.maximum(total + kinds, 1) * shorter / np.maximum(unseen_share, 1e-12)
    return np.where(total == 0, shorter, np.where(seen, own, after_escape))


def smoothed(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Interpolated Markov model: the shorter context counts as much as there are different followers."""
    total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
    return np.where(total == 0, shorter, (counts + kinds * shorter) / np.maximum(total + kinds, 1))


@dataclass
class ContextTree:
    """``bits[node * symbols + symbol, class]``, and the node one byte further back in ``further``."""

    classes: list[str]
    order: int
    symbol_of: np.ndarray
    further: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each class's model needs for each text, as (text, class)."""
        out = np.zeros((len(texts), len(self.classes)))
        parts: list[bytes] = []
        owners: list[int] = []
        held = 0
        lead = LEAD * self.order
        for i, text in enumerate(texts):
            for at in range(0, len(text), SEGMENT):
                before = text[max(0, at - self.order) : at] if at else lead
                parts.append(before + text[at : at + SEGMENT])
                owners.append(i)
                held += len(parts[-1])
                if held >= BATCH:
                    np.add.at(out, owners, self._of_parts(parts))
                    parts, owners, held = [], [], 0
        if parts:
            np.add.at(out, owners, self._of_parts(parts))
        return out

    def _of_parts(self, parts: list[bytes]) -> np.ndarray:
        symbols = self.symbol_of[np.frombuffer(b"".join(parts), np.uint8)]
        size, width = len(symbols), int(self.symbol_of.max()) + 1
        node = np.zeros(size, np.int32)
        for back in range(1, self.order + 1):
            node[back:] = self.further[node[back:] * width + symbols[:-back]]
        nodes = len(self.bits) // width
        rows = self.bits[np.where(node >= nodes, node - nodes, node) * width + symbols]
        ends = np.cumsum([len(p) for p in parts])
        starts = np.concatenate(([0], ends[:-1])) + self.order
        edges = np.column_stack((starts, ends)).ravel()
        return np.add.reduceat(np.vstack((rows, np.zeros((1, rows.shape[1]), rows.dtype))), edges, axis=0)[::2]


def sample_per_class(labelled: DataFrame, label: str, rows_per_class: int, *key: str) -> DataFrame:
    """About ``rows_per_class`` rows of each class, picked by a hash of ``key``; all rows of a small class."""
    shares = {r[0]: min(1.0, rows_per_class / r[1]) for r in labelled.groupBy(label).count().collect()}
    place = F.pmod(F.xxhash64(F.lit("sample"), *key), F.lit(1_000_000))
    picked = F.lit(False)
    for name, share in shares.items():
        picked = picked | ((F.col(label) == name) & (place < share * 1_000_000))
    return write_and_reread(labelled.where(picked), "sample")


def build_tree(
    labelled: DataFrame, label: str, text: str, order: int, blend: Callable[[np.ndarray, np.ndarray], np.ndarray],
    max_contexts: int, max_grams: int | None = 200_000,
) -> ContextTree:
    """Learn a tree from a table of labelled texts.

    Spark counts the byte sequences of ``order`` + 1 bytes; the driver gets the
    ``max_grams`` most frequent of each class at most, and keeps the
    ``max_contexts`` most frequent contexts. With None as ``max_grams``, Spark also
    picks the contexts and adds up what follows them, so that no occurrence is
    left out, however large the table is.
    """
    lead = LEAD * order

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("label")["text"]:
                found = []
                for value in texts:
                    data = np.frombuffer(lead + value.encode("utf-8", "replace"), np.uint8).astype(np.int64)
                    key = np.zeros(len(data) - order, np.int64)
                    for i in range(order + 1):
                        key = (key << 8) | data[i : len(data) - order + i]
                    found.append(key)
                key, n = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"label": name, "gram": key, "n": n})

    rows = labelled.select(F.col(label).alias("label"), F.col(text).alias("text")).where("label is not null and text is not null")
    counted = rows.mapInPandas(grams, "label string, gram long, n long").groupBy("label", "gram").agg(F.sum("n").alias("n"))
    counted = write_and_reread(counted, "grams")
    classes = sorted(r[0] for r in rows.select("label").distinct().collect())
    if max_grams is None:
        found = _followers(counted, order, max_contexts).toPandas()
        levels = [[found[(found["back"] == back) & (found["label"] == name)] for name in classes] for back in range(order + 1)]
    else:
        levels = [[
            counted.where(F.col("label") == name).orderBy(F.desc("n"), "gram").limit(max_grams).select("gram", "n").toPandas()
            for name in classes
        ]] * (order + 1)
    levels = [[(t["gram"].to_numpy(np.int64), t["n"].to_numpy(np.int64)) for t in tables] for tables in levels]
    return _tree(classes, levels, order, blend, max_contexts)


def _followers(counted: DataFrame, order: int, max_contexts: int) -> DataFrame:
    """(back, label, gram, n): how often each byte follows each of the most frequent contexts of ``back`` bytes."""
    ends = [F.struct(F.lit(back).alias("back"), F.col("gram").bitwiseAND(F.lit((1 << 8 * (back + 1)) - 1)).alias("gram")) for back in range(order + 1)]
    grams = counted.select("label", "n", F.inline(F.array(*ends))).groupBy("back", "label", "gram").agg(F.sum("n").alias("n"))
    grams = write_and_reread(grams.withColumn("context", F.shiftright("gram", 8)), "followers")
    contexts = write_and_reread(grams.groupBy("back", "context").agg(F.sum("n").alias("seen")), "contexts")
    longer = contexts.where("back > 0")
    # A context is at least as frequent as the longer ones that end in it, so these never stay without it.
    most = longer.orderBy(F.desc("seen")).limit(max_contexts + 1).agg(F.count("*"), F.min("seen")).first()
    least = max(2, most[1] + 1 if most[0] > max_contexts else 0)
    kept = contexts.where((F.col("back") == 0) | (F.col("seen") >= least))
    return grams.join(F.broadcast(kept), ["back", "context"]).select("back", "label", "gram", "n")


def _tree(classes, levels, order, blend, max_contexts) -> ContextTree:
    """``levels`` holds, for each length of context, a (gram, n) per class.

    Bytes that were never seen share one symbol, which costs as much as naming one of them.
    """
    if not classes:
        return ContextTree([], order, np.zeros(256, np.int32), np.zeros(0, np.int32), np.zeros((0, 0), np.float32))
    used = np.unique(np.concatenate([g & 255 for g, _ in levels[0]] + [np.array([10])]))
    symbol_of = np.zeros(256, np.int32)
    symbol_of[used] = np.arange(1, len(used) + 1)
    width, others = len(used) + 1, 256 - len(used)

    sizes = []
    for back, tables in enumerate(levels[1:], 1):
        context = np.concatenate([(g >> 8) & ((1 << 8 * back) - 1) for g, _ in tables])
        keys, where = np.unique(context, return_inverse=True)
        sizes.append((keys, np.bincount(where, np.concatenate([n for _, n in tables]), len(keys))))
    every = np.sort(np.concatenate([n for _, n in sizes])) if sizes else np.zeros(0)
    least = max(2, every[-max_contexts] + 1 if len(every) > max_contexts else 0)
    contexts = [np.zeros(1, np.int64)] + [keys[n >= least] for keys, n in sizes]

    first = np.cumsum([0] + [len(x) for x in contexts])
    nodes = int(first[-1])
    further = np.tile(np.arange(2 * nodes, dtype=np.int32)[:, None], (1, width))
    further[:nodes] += nodes  # from here on, a context that goes no deeper stays where it is
    chances = np.empty((nodes, width, len(classes)))
    for back, keys in enumerate(contexts):
        own = slice(first[back], first[back + 1])
        if back:
            up = first[back - 1] + np.searchsorted(contexts[back - 1], keys & ((1 << 8 * (back - 1)) - 1))
            further[up, symbol_of[(keys >> 8 * (back - 1)) & 255]] = np.arange(own.start, own.stop)
        for c, (gram, n) in enumerate(levels[back]):
            context = (gram >> 8) & ((1 << 8 * back) - 1)
            at = np.minimum(np.searchsorted(keys, context), max(len(keys) - 1, 0))
            known = keys[at] == context if len(keys) else np.zeros(len(gram), bool)
            counts = np.zeros((len(keys), width))
            np.add.at(counts, (at[known], symbol_of[gram[known] & 255]), n[known])
            even = np.full((1, width), 1 / 256)
            even[0, 0] = others / 256
            chances[own, :, c] = blend(counts, chances[up, :, c] if back else even)
    bits = -np.log2(np.maximum(chances, 1e-12))
    bits[:, 0] += np.log2(max(others, 1))
    return ContextTree(classes, order, symbol_of, further.ravel(), bits.reshape(-1, len(classes)).astype(np.float32))


def code_length_column(tree: ContextTree, text: Column) -> Column:
    """array<double> with the bits that each class's model needs for a text; null counts as empty."""

    @F.pandas_udf("array<double>")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(tree.code_lengths([(t or "").encode("utf-8", "replace") for t in texts])))

    return lengths(text)
