"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint holds, for each of 64 bits, whether the bit is set in over half
of the hashes of the text's word shingles. Two fingerprints that differ in at
most ``max_bits`` bits must come close in one of a few segments: each
fingerprint looks up the small Hamming ball around its own value in every
segment, and whole distances are verified on what the tables hold there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm.components import connected_components
from basketlens.llm.storage import write_and_reread

WORD = re.compile(rb"[^ \t-\r]+")
ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
HASH_SEED = 42
# Shingles whose bits are unpacked at a time, so that long texts need little memory.
BLOCK = 65_536


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The unsigned 64-bit SimHash of a whole text; 0 for a text without words or null."""
    words = WORD.findall((text or "").encode("utf-8", "replace").translate(ASCII_LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], HASH_SEED) for i, j in spans), np.uint64, len(words) - size + 1)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        block = hashes[at : at + BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 4) -> DataFrame:
    """(id, fp): the fingerprint of every row, as a signed long."""

    @F.pandas_udf(T.LongType())
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            yield pd.Series(values.view(np.int64))

    return docs.select(F.col(id_col).alias("id"), of_texts(F.col(text_col)).alias("fp"))


def segments(max_bits: int, count: int = 3) -> list[tuple[int, int, int]]:
    """(shift, width, radius) of the segments of a 64-bit fingerprint.

    The radii sum up so that fingerprints within ``max_bits`` bits differ by
    no more than its radius in at least one segment.
    """
    count = min(count, max_bits + 1)
    widths = [64 // count + (i < 64 % count) for i in range(count)]
    radii = [(max_bits + 1) // count + (i < (max_bits + 1) % count) - 1 for i in range(count)]
    return [(sum(widths[:i]), w, r) for i, (w, r) in enumerate(zip(widths, radii, strict=True))]


def links(distinct_fps: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most ``max_bits`` bits."""
    fp = F.col("fp")
    entries, probes = [], []
    for k, (shift, width, radius) in enumerate(segments(max_bits)):
        value = F.shiftrightunsigned(fp, shift).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
        entries.append(F.struct(F.lit(k).alias("segment"), value.alias("value")))
        balls = (bits for n in range(radius + 1) for bits in combinations(range(width), n))
        for mask in (sum(1 << bit for bit in bits) for bits in balls):
            probes.append(F.struct(F.lit(k).alias("segment"), value.bitwiseXOR(F.lit(mask).cast("long")).alias("value")))
    table = distinct_fps.select(fp.alias("b"), F.inline(F.array(*entries)))
    ball = distinct_fps.select(fp.alias("a"), F.inline(F.array(*probes)))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return ball.join(table, ["segment", "value"]).where((F.col("a") < F.col("b")) & near).select("a", "b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Group near-duplicate documents; one row (id_col, fingerprint, component_id) per input row.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest id that
    a chain of linked fingerprints reaches. Copies share one fingerprint and
    are linked once, however many they are. Null and wordless texts have
    fingerprint zero and are linked like any other. Repeated rows are
    returned as often as they occur; a null id is never the smallest unless
    its whole group has none. Other columns are ignored.
    """
    rows = write_and_reread(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    firsts = rows.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = connected_components(links(rows.select("fp").distinct(), max_bits))
    rooted = firsts.join(roots, firsts["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = rooted.join(groups, "root").select("fp", "component_id")
    return rows.join(found, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
