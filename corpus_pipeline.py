"""Corpus preprocessing pipeline: toxicity filtering, near-deduplication, decontamination, PII redaction, tokenization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from toolscape.llm.decontamination import drop_contaminated
from toolscape.llm.pii import fit_pii, redact_pii
from toolscape.llm.queries import toxicity_model
from toolscape.llm.sentence_pieces import encode
from toolscape.llm.simhash import drop_near_duplicates
from toolscape.llm.toxicity import drop_toxic
from toolscape.llm.vocabulary import read_piece_model
from toolscape.sources.scratch import materialize
from toolscape.sources.tables import load_raw_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents predicted to be toxic.

    Null and empty texts are kept. Documents with a null label or id are excluded from training.
    """
    return drop_toxic(
        docs, toxicity_model(docs, load_raw_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster.

    Null texts and texts with no words form one cluster. Duplicate rows are kept once, and null ids rank last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept. Rows that share an id are evaluated independently.
    """
    return drop_contaminated(docs, load_raw_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    No rows are dropped. A null text stays null and gets a null ``n_chars``.
    """
    return redact_pii(docs, fit_pii(docs)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece ids.

    No rows are dropped. Null and empty texts produce no tokens. Output columns overwrite columns of the same name.
    """
    return encode(docs, read_piece_model())


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table in ``sf_dir``, materializing each output to Parquet.

    Every stage processes long texts without truncation, preserves extra columns, and returns no rows for empty input.
    """
    docs = load_raw_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
