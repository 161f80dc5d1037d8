"""Token counts of every prefix of a text under a byte-level BPE vocabulary.

Dynamic programming over a word's prefixes: the tokens of a prefix are those
of a shorter prefix plus one last token, and exactly one last token is
compatible with what precedes it. A text's words are solved once each and
their counts chained, so that truncation and budget questions are answered
from the stored counts, without encoding again.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Solved words and pairs that a worker keeps; beyond, it starts afresh.
CACHED_WORDS = 700_000
CACHED_PAIRS = 1_000_000
CACHED_CHARS = 64
# White space by the Unicode property, which differs a little from Python's.
BLANKS = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _patterns() -> tuple[re.Pattern, re.Pattern]:
    """The vocabulary's split of a text into pieces, and units: white space with the piece after it."""
    ranges: dict[str, list[list[int]]] = {"L": [], "N": []}
    for code in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(code))[0]
        if kind in ranges:
            found = ranges[kind]
            if found and found[-1][1] == code - 1:
                found[-1][1] = code
            else:
                found.append([code, code])
    letter, number = ("".join(f"{re.escape(chr(a))}-{re.escape(chr(b))}" for a, b in ranges[k]) for k in "LN")
    words = f"[{letter}]+| ?[{number}]+| ?[^{BLANKS}{letter}{number}]+"
    piece = f"'(?:s|t|re|ve|m|ll|d)| ?{words}|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+"
    unit = f"[{BLANKS}]*(?<! )'(?:s|t|re|ve|m|ll|d)|[{BLANKS}]*(?:{words.replace(' ?', '')})|[{BLANKS}]+"
    return re.compile(piece), re.compile(unit)


class Cache(dict):
    """Solves missing short keys once, up to ``size`` of them."""

    def __init__(self, solve: Callable[[str], bytes | None], size: int = CACHED_WORDS):
        super().__init__()
        self.solve, self.size = solve, size

    def __missing__(self, key: str) -> bytes | None:
        value = self.solve(key)
        if len(key) <= CACHED_CHARS:
            if len(self) >= self.size:
                self.clear()
            self[key] = value
        return value


class PrefixCounter:
    """Token counts of all prefixes, as steps: by how much each character changes the count."""

    def __init__(self, tokenizer_json: str):
        self.units, self.spaced = Cache(self._unit_steps), Cache(self._spaced_steps)
        parts = json.loads(tokenizer_json)
        coded = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the file writes as themselves
        byte_of = {chr(b): b for b in coded} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in coded)}
        raw = lambda token: bytes(byte_of[c] for c in token)
        self.special = [t["content"] for t in parts["added_tokens"] if t["special"]]
        named = {t["content"] for t in parts["added_tokens"]}
        self.tokens = {raw(t) for t in parts["model"]["vocab"] if t not in named}
        merges = (m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"])
        self.rank = {(raw(a), raw(b)): i for i, (a, b) in enumerate(merges)}
        self.longest = max(map(len, self.tokens))
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self.piece, self.unit = _patterns()

    def _merged(self, data: bytes) -> list[bytes]:
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.rank.get(pair, sys.maxsize), i) for i, pair in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == sys.maxsize:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compatible(self, before: bytes, token: bytes) -> bool:
        if len(self.fits) >= CACHED_PAIRS:
            self.fits.clear()
        fits = self.fits[before, token] = self._merged(before + token) == ([before, token] if before else [token])
        return fits

    def of_bytes(self, data: bytes) -> list[int]:
        """Number of tokens of each prefix of a single piece, from the empty one on."""
        counts, last, tokens, fits, longest = [0], [b""], self.tokens, self.fits, self.longest
        for end in range(1, len(data) + 1):
            for start in range(max(0, end - longest), end):
                token = data[start:end]
                if token in tokens:
                    known = fits.get((last[start], token))
                    if known or known is None and self._compatible(last[start], token):
                        counts.append(counts[start] + 1)
                        last.append(token)
                        break
            else:
                raise ValueError(f"the vocabulary has no tokens for {data[:end]!r}")
        return counts

    def _of_piece(self, piece: str) -> list[int]:
        counts = self.of_bytes(piece.encode())
        if piece.isascii():
            return counts
        return [counts[n] for n in accumulate((len(c.encode()) for c in piece), initial=0)]

    def _unit_steps(self, unit: str) -> bytes:
        blank = len(unit) - len(unit.lstrip(BLANKS))
        word = unit[blank:]
        if word.startswith("'") and word[1:].isalpha():  # a cut contraction is an apostrophe and letters
            counts = [sum(self._of_piece(p)[-1] for p in self.piece.findall(unit[:n])) for n in range(len(unit) + 1)]
        elif not blank or unit[0] == " " and blank == 1:
            counts = self._of_piece(unit)
        else:
            counts = self._of_piece(unit[:blank])  # white space at the end of a prefix is one piece
            if word:
                tied = unit[blank - 1] == " "
                base = counts[blank - 1] + (0 if tied else self._of_piece(unit[blank - 1])[-1])
                counts += [base + n for n in self._of_piece(" " * tied + word)[1 + tied :]]
        return _as_steps(counts)

    def _spaced_steps(self, chunk: str) -> bytes | None:
        """Steps of a space and what follows it up to the next one; None if white space surrounds that space."""
        if not chunk or chunk[0] in BLANKS or chunk[-1] in BLANKS:
            return None
        return b"".join(map(self.units.__getitem__, self.unit.findall(" " + chunk)))

    def steps(self, text: str) -> bytes:
        """Change of the token count at each character. A special token counts as one once it is complete."""
        if not any(s in text for s in self.special):
            return self._plain_steps(text)
        *pairs, rest = re.split("(" + "|".join(map(re.escape, self.special)) + ")", text)
        out = []
        for part, token in zip(pairs[::2], pairs[1::2], strict=True):
            steps = self._plain_steps(part + token[:-1])  # up to its last character, it is ordinary text
            out += [steps, bytes([(1 - _total(steps[len(part) :])) & 255])]
        return b"".join([*out, self._plain_steps(rest)])

    def _plain_steps(self, text: str) -> bytes:
        first, *chunks = text.split(" ")
        found = list(map(self.spaced.__getitem__, chunks))
        if None in found or first[-1:] in BLANKS:
            return b"".join(map(self.units.__getitem__, self.unit.findall(text)))
        return b"".join([*map(self.units.__getitem__, self.unit.findall(first)), *found])


def _total(steps: bytes) -> int:
    return int(np.frombuffer(steps, np.int8).sum(dtype=np.int64))


def _as_steps(counts: list[int]) -> bytes:
    return bytes([(b - a) & 255 for a, b in zip(counts, counts[1:], strict=False)])


def count_tokens(docs: DataFrame, tokenizer_json: str, text_col: str = "text", limit: int = 1024, keep_prefixes: bool = False) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fit_chars`` to every row.

    ``fit_chars`` is the length of the longest prefix within ``limit`` tokens.
    With ``keep_prefixes``, ``token_steps`` stores the count at every prefix,
    for ``tokens_of_prefix`` and ``longest_prefix``. A null text counts as
    empty. Columns of these names are replaced.
    """
    # A worker loads a broadcast value once and keeps it, and with it the words that it has solved.
    shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer_json})
    columns = "n_tokens long, fit_chars long" + ", token_steps binary" * keep_prefixes

    @F.pandas_udf(columns)
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        kept = shared.value
        counter = kept.get("counter") or kept.setdefault("counter", PrefixCounter(kept["tokenizer"]))
        for texts in batches:
            steps = [counter.steps(t or "") for t in texts]
            totals = [_total(s) for s in steps]
            fits = [fit(s, limit) if n > limit else len(s) for n, s in zip(totals, steps, strict=True)]
            found = pd.DataFrame({"n_tokens": totals, "fit_chars": fits})
            yield found.assign(token_steps=steps) if keep_prefixes else found

    rows = docs.drop(*{"n_bytes", "n_tokens", "over_limit", "fit_chars", "token_steps"} - {text_col})
    found = rows.withColumn("_found", of_texts(F.col(text_col)))
    return found.select(
        *[F.col(f"`{c}`") for c in rows.columns],
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        "_found.*",
        (F.col("_found.n_tokens") > limit).alias("over_limit"),
    )


def fit(steps: bytes, budget: int) -> int:
    """Length of the longest prefix whose token count is within ``budget``."""
    within = np.flatnonzero(np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64) <= budget)
    return int(within[-1]) + 1 if len(within) else 0


def tokens_of_prefix(steps: Column, chars: Column) -> Column:
    """Token count of the first ``chars`` characters, from stored ``token_steps``."""

    @F.pandas_udf("long")
    def counted(steps: pd.Series, chars: pd.Series) -> pd.Series:
        return pd.Series([_total(s[:n]) for s, n in zip(steps, chars, strict=True)])

    return counted(steps, chars)


def longest_prefix(steps: Column, budget: Column) -> Column:
    """Number of characters of the longest prefix within ``budget`` tokens, from stored ``token_steps``."""

    @F.pandas_udf("long")
    def fitted(steps: pd.Series, budget: pd.Series) -> pd.Series:
        return pd.Series([fit(s, n) for s, n in zip(steps, budget, strict=True)])

    return fitted(steps, budget)
