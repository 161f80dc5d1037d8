"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are cut into pieces that fit the longest sequence, and pieces are
packed in groups of bounded size, so that no task sees more than one group
however many documents there are. Each group ends with a few open bins at
most, so the loss from grouping is a few sequences in many thousands.
"""

from __future__ import annotations

import base64
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import write_and_reread

CAPACITIES = (2_048, 4_096, 8_192)
# What a sequence costs beside its length, in units of length.
SEQUENCE_COST = 32
PIECES_PER_GROUP = 50_000
# Split of a text into words, as the byte-level BPE vocabularies expect it. Possessive, so that long runs need no stack.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# Tokens of a character at most: one for each byte.
LONGEST_CHARACTER = 4


def pack(lengths: Sequence[int], capacities: Sequence[int], sequence_cost: float = SEQUENCE_COST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing with several bin sizes: (bin, offset, capacity) of each piece.

    A piece goes to the fullest open bin that still has room. If there is
    none, a bin opens in the size with the least cost per unit of what it can
    be expected to hold: the piece and as many of the shorter ones as fit.
    In the end every bin shrinks to the smallest size for its contents.
    """
    lengths = np.asarray(lengths, np.int64)
    sizes = sorted(capacities)
    bin_of, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled: list[int] = []
    room: dict[int, list[tuple[int, int]]] = {}  # free length -> bins (number, size) that have it
    free_lengths: list[int] = []
    rest = int(lengths.sum())
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        rest -= length
        at = bisect_left(free_lengths, length)
        if at < len(free_lengths):
            free = free_lengths[at]
            number, size = room[free].pop()
            if not room[free]:
                del room[free], free_lengths[at]
        else:
            number = len(filled)
            filled.append(0)
            size = min((s for s in sizes if s >= length), key=lambda s: (s + sequence_cost) / max(1, length + min(rest, s - length)))
        bin_of[i], offset[i] = number, filled[number]
        filled[number] += length
        free = size - filled[number]
        if free not in room:
            room[free] = []
            insort(free_lengths, free)
        room[free].append((number, size))
    final = np.array(sizes)[np.searchsorted(sizes, filled)] if filled else np.zeros(0, np.int64)
    return bin_of, offset, final[bin_of]


def pack_documents(
    docs: DataFrame, length: Column, id_col: str = "doc_id", capacities: Sequence[int] = CAPACITIES, pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign every document of a known ``length``, piece by piece, to a sequence.

    One row per piece: ``id_col``, ``piece`` (from 0), ``start`` and
    ``length`` of the piece in its document, ``bin``, ``offset`` in the bin and
    ``capacity`` of the bin. A document of null or no length is one piece of
    length 0. Of equal lengths, the earlier row is packed first. Repeated rows
    are packed as often as they occur. Other columns are ignored.
    """
    longest = max(capacities)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(length, F.lit(0)).cast("long").alias("total"))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(longest).cast("long"))
    pieces = rows.select("id", "total", F.posexplode(starts).alias("piece", "start"))
    cut = pieces.select("id", "piece", "start", F.least(F.col("total") - F.col("start"), F.lit(longest)).alias("length"))
    return _pack_pieces(cut, id_col, capacities, pieces_per_group)


def pack_texts(
    docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
    capacities: Sequence[int] = CAPACITIES, pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign every text, piece by piece, to a sequence of so many tokens.

    ``ranks`` is the content of a tiktoken rank file. ``start`` and ``length``
    count tokens of the whole text, in which the strings of special tokens are
    ordinary text. Texts longer than the longest sequence are cut between two
    characters. A null or empty text is one piece of length 0. The rest is as
    for ``pack_documents``.
    """
    longest = max(capacities)
    if longest < LONGEST_CHARACTER:
        raise ValueError(f"a character may need {LONGEST_CHARACTER} tokens")
    # A worker loads a broadcast value once and keeps it, and with it the encoder made from it.
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})

    @F.pandas_udf("array<long>")
    def starts_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kept = shared.value
        encoder = kept.get("encoder") or kept.setdefault("encoder", TokenCutter(kept["ranks"]))
        for texts in batches:
            yield pd.Series([encoder.cuts(t or "", longest) for t in texts], dtype=object)

    cuts = docs.select(F.col(id_col).alias("id"), starts_of(F.col(text_col)).alias("cuts"))
    pieces = cuts.select("id", "cuts", F.posexplode(F.slice("cuts", 1, F.size("cuts") - 1)).alias("piece", "start"))
    cut = pieces.select("id", "piece", "start", (F.get("cuts", F.col("piece") + 1) - F.col("start")).alias("length"))
    return _pack_pieces(cut, id_col, capacities, pieces_per_group)


class TokenCutter:
    """Finds where the tokens of a text can be parted without parting a character."""

    def __init__(self, ranks: bytes):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("packing", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={})
        self.starts_character = np.ones(max(tokens.values()) + 1, bool)
        # Bytes 10xxxxxx continue a character.
        self.starts_character[[rank for token, rank in tokens.items() if token[0] & 0xC0 == 0x80]] = False

    def cuts(self, text: str, longest: int) -> np.ndarray:
        """Token positions from 0 to the end of the text, at most ``longest`` apart."""
        ids = self.encoding.encode_to_numpy(text, disallowed_special=())
        cuts = [0]
        while len(ids) - cuts[-1] > longest:
            at = cuts[-1] + longest
            while not self.starts_character[ids[at]]:
                at -= 1
            cuts.append(at)
        return np.array([*cuts, len(ids)], np.int64)


def _pack_pieces(pieces: DataFrame, id_col: str, capacities: Sequence[int], pieces_per_group: int) -> DataFrame:
    # Row numbers are written down, so that a task that runs again deals the same pieces to the same group.
    numbered = write_and_reread(pieces.withColumns({"piece": F.col("piece").cast("long"), "row": F.monotonically_increasing_id()}), "pieces")
    groups = -(-numbered.count() // pieces_per_group)
    grouped = numbered.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(max(groups, 1))))

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        number, offset, capacity = pack(rows["length"], capacities)
        return rows[["id", "piece", "start", "length"]].assign(bin=(key[0] << 32) + number, offset=offset, capacity=capacity)

    id_type = numbered.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, piece long, start long, length long, bin long, offset long, capacity long"
    return grouped.groupBy("group").applyInPandas(pack_group, schema).withColumnRenamed("id", id_col)
