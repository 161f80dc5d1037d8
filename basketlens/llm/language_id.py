"""Language identification by prediction by partial matching.

One byte model per language is learned from a sample of labelled texts. A
text's language is the one whose model codes it in the fewest bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.context_trees import ContextTree, build_tree, code_length_column, escaped, sample_per_class

UNDETERMINED = "und"
ORDER = 4
SAMPLE_ROWS = 1_000
MAX_CONTEXTS = 6_000


def learn_languages(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    sample_rows: int = SAMPLE_ROWS, order: int = ORDER, max_contexts: int = MAX_CONTEXTS,
) -> ContextTree:
    """Learn a model per value of ``lang_col`` from about ``sample_rows`` texts of each.

    Rows without text or language are left out.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    return build_tree(sample_per_class(rows, "lang", sample_rows, "id"), "lang", "text", order, escaped, max_contexts)


def identify_language(docs: DataFrame, languages: ContextTree, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to every row.

    ``score`` is the probability of the chosen language if all are equally
    likely beforehand; ``bits_per_byte`` says how well its model codes the
    text. A text that is null or has no letters is ``und`` with score 0 and
    no ``bits_per_byte``; so is every text if no language was learned. Columns
    of these names are replaced.
    """
    text = F.col(text_col)
    has_letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(languages.classes))
    rows = docs.drop("lang_pred", "score", "bits_per_byte")
    coded = rows.withColumn("_bits", code_length_column(languages, text) if languages.classes else F.array().cast("array<double>"))
    least = F.array_min("_bits")
    names = F.array(*[F.lit(c) for c in languages.classes]).cast("array<string>")
    chances = F.aggregate("_bits", F.lit(0.0), lambda total, bits: total + F.pow(F.lit(2.0), least - bits))
    return coded.select(
        *[F.col(f"`{c}`") for c in rows.columns],
        F.when(has_letters, F.get(names, F.array_position("_bits", least).cast("int") - 1)).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(has_letters, 1 / chances).otherwise(0.0).alias("score"),
        F.when(has_letters, least / F.octet_length(text)).alias("bits_per_byte"),
    )
