"""Queries that run each operator with its production settings over a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lower, lpad, sha2

from toolscape.llm.chat import format_chats
from toolscape.llm.decontamination import flag_contamination
from toolscape.llm.documents import text_or_empty
from toolscape.llm.pii import find_pii, fit_pii
from toolscape.llm.pii_patterns import BASE_KINDS
from toolscape.llm.quality_classifier import fit_quality, score_quality
from toolscape.llm.quality_rules import apply_quality_rules
from toolscape.llm.sentence_pieces import decode, encode
from toolscape.llm.simhash import near_duplicate_groups
from toolscape.llm.token_counts import count_tokens
from toolscape.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from toolscape.llm.vocabulary import read_piece_model, read_word_pieces
from toolscape.operators.joins import lookup_join
from toolscape.sources.tables import load_raw_table


def word_piece_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the words, WordPiece tokens and unknown words in each document."""
    counts_df = count_tokens(
        _load_documents(spark, data_dir), read_word_pieces(vocabulary)
    )
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to the original text."""
    model = read_piece_model(model_file)
    decoded_df = decode(encode(_load_documents(spark, data_dir), model), model)
    round_trip = (col("decoded") == text_or_empty()).alias("round_trip")
    return decoded_df.select(
        "doc_id", "piece_ids", "n_pieces", "n_byte_pieces", round_trip
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        _load_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on the same corpus."""
    docs = _load_documents(spark, data_dir)
    return score_quality(docs, fit_quality(docs)).select("doc_id", "score", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark and list the matching items."""
    return flag_contamination(
        _load_documents(spark, data_dir), load_raw_table(spark, data_dir, "benchmark")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and its cohort's outlier check."""
    return apply_quality_rules(_load_documents(spark, data_dir))


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the maximal conversations as ChatML, with their training spans."""
    return format_chats(load_raw_table(spark, data_dir, "conversations"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its base rule matches."""
    docs = _load_documents(spark, data_dir)
    pii_df = find_pii(docs, fit_pii(docs)).withColumn(
        "base", expr("filter(spans, span -> span.certain)")
    )
    counts = (
        expr(f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in BASE_KINDS
    )
    digest = sha2(_format_spans("base"), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id", *counts, digest, _format_spans("spans").alias("spans")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the 25% holdout set."""
    docs = _load_documents(spark, data_dir)
    scored_df = score_toxicity(
        docs, toxicity_model(docs, load_raw_table(spark, data_dir, "labels"))
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_model(docs: DataFrame, labels_df: DataFrame) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the 25% held out for evaluation."""
    train_labels_df = (
        labels_df.filter(~_is_held_out()).select("doc_id", "toxic").distinct()
    )
    return fit_toxicity(
        lookup_join(docs.select("doc_id", "text"), train_labels_df, ["doc_id"], "inner")
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_raw_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _format_spans(spans_col: str) -> Column:
    return expr(
        f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    )
