"""From raw documents to packed training sequences.

Stages, in order: documents in no known language go; lines that repeat
elsewhere go; one document of each group of near duplicates stays; documents
with benchmark passages go; the rest is packed into sequences. Every stage
works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.decontamination import find_contamination
from basketlens.llm.fingerprint_dedup import near_duplicates
from basketlens.llm.language_id import UNDETERMINED, identify_language, learn_languages
from basketlens.llm.line_dedup import deduplicate_lines
from basketlens.llm.packing import pack_texts
from basketlens.llm.queries import tokenizer_file
from basketlens.llm.storage import write_and_reread
from basketlens.session import path_join

# A text that its best language model codes in more bits than its bytes have is in no known language.
MAX_BITS_PER_BYTE = 8


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters, and those that no language model can predict."""
    found = identify_language(docs, learn_languages(docs))
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("bits_per_byte") <= MAX_BITS_PER_BYTE)
    return found.where(known).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one occurrence of each line, near copies included."""
    reduced = deduplicate_lines(docs)
    return reduced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add ``_row``, which differs for all rows of a table read from Parquet files, whatever their ids are."""
    return docs.withColumn("_row", F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group: that with the smallest id, and one without an id only if none has any."""
    keyed = with_row_keys(docs)
    ranked = keyed.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row").alias("rank"), "text")
    groups = near_duplicates(ranked, id_col="rank", shingle_words=4, max_bits=4)
    first = groups.where(F.col("rank._row") == F.col("component_id._row")).select("rank._row")
    return keyed.join(first, "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is taken from benchmark items, with or without an id."""
    keyed = with_row_keys(docs)
    found = find_contamination(keyed, spark.read.parquet(path_join(sf_dir, "benchmark.parquet")), id_col="_row")
    return keyed.join(found.where("contaminated").select("_row"), "_row", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every piece of every document to a training sequence of so many tokens."""
    return pack_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; each result is written and read again."""
    docs = spark.read.parquet(path_join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
