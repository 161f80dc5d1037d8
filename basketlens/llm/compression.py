"""Quality rules: word statistics, and bands of zstandard compression ratios.

Repetitive text compresses far better than prose of its length, and random
or encoded text far worse. The whole document and every fixed chunk of it are
compressed, since one repetitive part hardly moves the ratio of a long text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 16_384
LEVEL = 3
# From so many bytes on: lowest and highest ratio of raw to compressed bytes that prose reaches.
# Short texts give the compressor little to refer to, and frames have a fixed cost. From 400 bytes on, the lowest
# ratios lie between those of base64 in lines (1.18 at 500 bytes, 1.26 at 1,000, 1.31 at 4,000) and of Chinese
# prose (1.24 at 400 bytes, 1.38 at 700), which compresses least.
BANDS = (
    (0, 0.0, 3.0),
    (200, 1.05, 3.5),
    (400, 1.19, 3.5),
    (500, 1.24, 3.5),
    (700, 1.3, 3.5),
    (1_000, 1.35, 4.5),
    (4_000, 1.4, 6.0),
    (16_000, 1.5, 7.0),
    (100_000, 1.6, 9.0),
)
# Share of a document's chunks that may lie outside their band.
MAX_BAD_CHUNKS = 0.25
SYMBOLS = b"#*$%&|<>"
WHITE = " \t\n\v\f\r"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def repeated_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Number of words inside windows of ``size`` words that occur more than once."""
    if len(words) <= size:
        return 0
    ids: dict[bytes, int] = {}
    number = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    window, kinds = number[: len(words) - size + 1], len(ids)
    for i in range(1, size):
        if kinds * len(ids) >= 1 << 63:
            window = np.unique(window, return_inverse=True)[1]
            kinds = len(window)
        window, kinds = window * len(ids) + number[i : len(words) - size + 1 + i], kinds * len(ids)
    order = np.sort(window)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    edge = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(window, twice))
    edge[starts] += 1
    edge[starts + size] -= 1
    return int(np.count_nonzero(np.cumsum(edge)))


def repeated_lines(text: bytes) -> int:
    """Number of lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def in_band(raw: int, packed: int) -> bool:
    _, low, high = next(b for b in reversed(BANDS) if raw >= b[0])
    return low <= raw / packed <= high


def assess(text: str | None, compress) -> tuple:
    """The columns that ``assess_quality`` adds, for one text."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()  # bytes split at ASCII white space only
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    packed = len(compress(data))
    chunks = [data[at : at + CHUNK_BYTES] for at in range(0, len(data), CHUNK_BYTES)]
    bad = sum(not in_band(len(c), len(compress(c))) for c in chunks) if len(chunks) > 1 else 0
    fits = in_band(len(data), packed) and bad <= MAX_BAD_CHUNKS * len(chunks)
    return (
        len(words), len(text) - sum(map(text.count, WHITE)), sum(data.count(s) for s in SYMBOLS), repeated_lines(data), repeated,
        failed, fits and not failed, len(data) / packed, bad,
    )


COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, n_bad_chunks long"
)


def assess_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word statistics, the compression ratio and a verdict to every row.

    ``base_failed``: under ``MIN_WORDS`` words, or more than
    ``MAX_REPEATED_PERCENT`` % of them in repeated windows of five words.
    ``kept``: not so, and the ratio of the whole text and of nearly all its
    chunks lie in the band for their lengths. A null text counts as empty,
    which fails. Columns of these names are replaced.
    """
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    @F.pandas_udf(COLUMNS)
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compress = zstandard.ZstdCompressor(level=LEVEL).compress
        for texts in batches:
            yield pd.DataFrame([assess(t, compress) for t in texts], columns=names)

    rows = docs.drop(*set(names) - {text_col})
    found = rows.withColumn("_found", of_texts(F.col(text_col)))
    return found.select(*[F.col(f"`{c}`") for c in rows.columns], "_found.*")
