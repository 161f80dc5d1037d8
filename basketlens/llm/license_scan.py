"""Licences of files, from notices in their text or from the nearest licence file above them.

Headers, paragraphs and whole licence files are compared with standard notices
by the cosine of sparse TF-IDF vectors.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.license_templates import TEMPLATES
from basketlens.llm.storage import write_and_reread

NOTICE = r"(?i)licen[sc]e|public domain|permission is hereby granted|redistribution and use"
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-].*)?$"
MIN_COSINE = 0.6
SPEAKS_OF_LICENSE = re.compile(NOTICE)
COMMENT = re.compile(r"\s*(?://+|/?\*+/?|#+|;+|%+|--+|<!--)!?")
COMMENT_END = re.compile(r"(?:\*+/|-->)\s*$")
TERM = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")


def notices_of(text: str, is_license_file: bool = False) -> set[str]:
    """What may be a licence notice in a file: lines, paragraphs and whole comments, and a licence file as a whole.

    Comment signs are left out, so that a notice reads alike in every language.
    """
    found = {text} if is_license_file else set()
    for is_comment, run in groupby(text.split("\n"), lambda line: COMMENT.match(line) is not None):
        lines = [COMMENT_END.sub("", COMMENT.sub("", line, count=1) if is_comment else line).strip() for line in run]
        if is_comment:
            found.add(" ".join(lines))
        for filled, paragraph in groupby(lines, bool):
            if filled:
                together = list(paragraph)
                found.update(together)
                found.add(" ".join(together))
    return {notice for notice in found if SPEAKS_OF_LICENSE.search(notice)}


class LicenseMatcher:
    """Finds the closest template of a notice.

    The rarity of a term is counted over the templates, so that a file's
    licence doesn't depend on the other files. Terms that no template has are the rarest.
    """

    def __init__(self, templates: Sequence[tuple[str, str]] = TEMPLATES):
        counts = [Counter(TERM.findall(text.lower())) for _, text in templates]
        spread = Counter(term for count in counts for term in count)
        self.unknown = math.log(len(templates) + 1) + 1
        self.rarity = {term: math.log((len(templates) + 1) / (n + 1)) + 1 for term, n in spread.items()}
        self.licenses = [name for name, _ in templates]
        self.weights: dict[str, list[tuple[int, float]]] = defaultdict(list)  # term -> templates with it
        for i, count in enumerate(counts):
            for term, weight in self._vector(count).items():
                self.weights[term].append((i, weight))

    def _vector(self, count: Counter) -> dict[str, float]:
        weights = {term: n * self.rarity.get(term, self.unknown) for term, n in count.items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        return {term: w / norm for term, w in weights.items()}

    def closest(self, notice: str) -> tuple[float, str]:
        """Negative cosine and licence of the closest template; of equally close ones, the alphabetically first licence."""
        cosines = [0.0] * len(self.licenses)
        for term, weight in self._vector(Counter(TERM.findall(notice.lower()))).items():
            for i, wanted in self.weights.get(term, ()):
                cosines[i] += weight * wanted
        cosine, name = min((-round(c, 9), name) for c, name in zip(cosines, self.licenses, strict=True))
        return cosine, name

    def of_file(self, text: str, is_license_file: bool) -> tuple[str | None, float | None]:
        """Licence of the closest notice in a file and its cosine, if close enough."""
        cosine, name = min(map(self.closest, notices_of(text, is_license_file)), default=(0.0, ""))
        return (name, -cosine) if -cosine >= MIN_COSINE else (None, None)


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """Add ``own_license``, ``cosine``, ``license`` and ``inherited_from`` to every file.

    Of all notices in a file, the closest to a template decides
    ``own_license``. A licence file (LICENSE, COPYING) speaks for its directory
    and all below, unless a nearer one does. Files without a licence of their
    own take that one, and ``inherited_from`` names its directory. Null paths
    and texts have no licence; of several licence files in a directory the
    alphabetically first licence counts. Texts are read whole, whatever their
    length. Columns of these names are replaced.
    """

    @F.pandas_udf("license string, cosine double")
    def closest_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        matcher = LicenseMatcher()
        for texts, whole in batches:
            found = [matcher.of_file(t or "", w) for t, w in zip(texts, whole, strict=True)]
            yield pd.DataFrame(found, columns=["license", "cosine"])

    added = {"own_license", "cosine", "license", "inherited_from"} - {path_col, text_col}
    rows = files.drop(*added)
    path, text = F.col(path_col), F.col(text_col)
    is_license_file = F.coalesce(F.regexp_extract(path, r"([^/]*)$", 1).rlike(LICENSE_FILE), F.lit(False))
    keyed = rows.withColumn("_folder", F.regexp_extract(path, r"^(.*?)/?[^/]*$", 1))
    # Other texts have no notice, so they needn't be sent to Python.
    own = closest_of(F.when(text.rlike(NOTICE), text), is_license_file)

    speaking = keyed.where(is_license_file).select("_folder", own.alias("_own")).where("_own.license is not null")
    by_folder = write_and_reread(speaking.groupBy(F.col("_folder").alias("above")).agg(F.min("_own.license").alias("theirs")), "folder-licenses")
    folders = keyed.select("_folder").where("_folder is not null").distinct()
    parts = F.split("_folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        folders.select("_folder", F.explode(F.array_distinct(above)).alias("above")).join(by_folder, "above")
        .groupBy("_folder").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "theirs")).alias("_near"))
    )
    joined = keyed.withColumn("_own", own).join(write_and_reread(nearest, "nearest-licenses"), "_folder", "left")
    return joined.select(
        *[F.col(f"`{c}`") for c in rows.columns],
        F.col("_own.license").alias("own_license"),
        F.col("_own.cosine").alias("cosine"),
        F.coalesce("_own.license", "_near.theirs").alias("license"),
        F.when(F.col("_own.license").isNull(), F.col("_near.above")).alias("inherited_from"),
    )
