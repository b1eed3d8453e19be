"""End-to-end queries over a data directory's tables. Each query takes a SparkSession and the directory path."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    count,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from kelpline.functions.logic import null_to_false
from kelpline.llm import chat, pieces
from kelpline.llm.capture_index import url_ranges
from kelpline.llm.corpus import read_table
from kelpline.llm.decontamination import find_contamination
from kelpline.llm.expressions import let, extract_words
from kelpline.llm.language_model import score_chunks, train_language_model
from kelpline.llm.licenses import scan_licenses
from kelpline.llm.piece_lattice import PieceModel
from kelpline.llm.quality import fit_line_model, evaluate_quality
from kelpline.llm.simhash import simhash_components
from kelpline.llm.substring_dedup import remove_repeated_passages
from kelpline.llm.warc import fetch_pages, write_archive
from kelpline.llm.word_ids import encode_documents
from kelpline.sources.scratch import new_scratch_folder


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def piece_segmentations(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document with its top four segmentations and check that the ids decode to the original text."""
    model = PieceModel.load(model_path)
    round_trip = pieces.decode("ids", model).eqNullSafe(col("text"))
    encoded = pieces.encode(_read_texts(spark, data_dir), model)
    return encoded.withColumns(
        {"n_pieces": array_size("ids").cast("long"), "round_trip": round_trip}
    ).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents; report the removed spans and a digest of the rest."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir)).withColumn(
        "kept", extract_words("text")
    )
    return deduplicated.select(
        "doc_id",
        (F.size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
        "removed_spans",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions or grants."""
    return scan_licenses(_read_texts(spark, data_dir))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, fetch each by URL through the capture index, and summarize the fetched records."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = output_dir or new_scratch_folder(spark)
    write_archive(pages, archive_dir)
    size = length("payload").cast("long")
    digest = sha2("payload", 256)
    return fetch_pages(url_ranges(pages), archive_dir).select(
        "page_id",
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    return find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a trigram model on an 80% split, selected by a checksum of doc_id, and score all documents."""
    docs = _read_texts(spark, data_dir)
    held_out = null_to_false(crc32(col("doc_id").cast("string")) % 5 == 1)
    model, train_chunks = train_language_model(
        docs.filter(~held_out), output_dir or new_scratch_folder(spark)
    )
    scores = score_chunks(
        model, train_chunks, encode_documents(docs.filter(held_out), model.vocabulary)
    )
    train_tokens = lit(model.layout.totals.tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest doc_id in its near-duplicate cluster."""
    components = simhash_components(_read_texts(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a line classifier on the labelled documents and report whether each document passes the quality filter."""
    docs = _read_texts(spark, data_dir)
    evaluated = evaluate_quality(
        docs, fit_line_model(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "content_share",
        "boilerplate_lines"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Expand conversations into training examples and summarize each conversation's parsed turns and target text."""

    def summarize_turns(parsed_turns: Column) -> Column:
        lines = transform(
            parsed_turns,
            lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
        )
        digest = sha2(array_join(lines, ""), 256)
        return struct(
            F.size(parsed_turns).cast("long").alias("n_turns"),
            digest.alias("turns_sha256"),
        )

    examples = chat.expand_examples(turns, keep_unanswered=True).select(
        "conv_id",
        length("text").alias("chars"),
        struct("n_turns", chat.extract_target_text().alias("text")).alias("trained"),
        when(col("is_whole"), let(chat.parse_turns("text"), summarize_turns)).alias(
            "whole"
        ),
    )
    conversations = examples.groupBy("conv_id").agg(
        F.max("whole").alias("whole"),
        array_join(sort_array(collect_list("trained"))["text"], "").alias("trained"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    return conversations.select(
        "conv_id",
        "whole.*",
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
