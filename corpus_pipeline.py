"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate and encode.

Every stage takes a session, the previous stage's output, and the data directory. All but the last preserve their
input columns, regardless of column names. Every stage accepts an empty DataFrame, and long texts are processed
without truncation. See the operators' docstrings for tie-breaking rules.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    length,
    struct,
    when,
)

from kelpline.llm import pieces
from kelpline.llm.corpus import read_table
from kelpline.llm.decontamination import drop_contaminated
from kelpline.llm.expressions import WORD_PATTERN
from kelpline.llm.piece_lattice import PieceModel
from kelpline.llm.quality import drop_low_quality, fit_line_model
from kelpline.llm.simhash import drop_near_duplicates
from kelpline.llm.substring_dedup import remove_repeated_passages
from kelpline.sources.scratch import materialize, temporary_tables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate, including null and empty ones.

    The line model is trained on the labelled documents in ``sf_dir``. Null ids and duplicate rows have no effect.
    """
    model = fit_line_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates.

    Exact duplicate rows count as a group, as do all texts without words.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and drop documents that lose every word.

    ``n_chars`` is recomputed for shortened texts. Other rows are unchanged, including null or empty texts and null ids.
    """
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("row")), min_words=50
    )
    is_unchanged = col("n_removed") == 0
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = when(is_unchanged, col("row")).when(
        col("text").rlike(WORD_PATTERN), updated_row
    )
    return deduped_df.select(inline(array_compact(array(row))))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the benchmark table; null and empty texts are kept."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), shingle_words=5, threshold=0.8
    )


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Add token ``ids``, their ``score`` and the next-best ``alternatives`` to each row; null for null text."""
    return pieces.encode(docs, PieceModel.load())


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_dedup", simhash_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    with temporary_tables(spark) as write_temp_table:
        for _, stage in STAGES[:-1]:
            docs = write_temp_table(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
