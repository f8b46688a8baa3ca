"""Helpers for document tables, which have an integer ``doc_id`` and a ``text`` column, both nullable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64

from toolscape.operators.grouping import find_duplicate_keys
from toolscape.operators.joins import lookup_join
from toolscape.sources.scratch import Stored, store


def text_or_empty(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def document_key() -> Column:
    """Build a composite key from ``doc_id`` and a text hash to distinguish documents with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")


def exclude_documents(docs: DataFrame, excluded_keys: Stored) -> DataFrame:
    """Drop rows whose ``document`` key is in ``excluded_keys``, preserving all columns."""
    return lookup_join(
        _with_document_key(docs), excluded_keys, ["document"], "anti"
    ).select("row.*")


def select_unique_documents(docs: DataFrame, selected_keys: Stored) -> DataFrame:
    """Return one row per ``document`` key in ``selected_keys``, preserving all columns."""
    return (
        lookup_join(_with_document_key(docs), selected_keys, ["document"], "semi")
        .dropDuplicates(["document"])
        .select("row.*")
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate a table stored on disk. If duplicates are few, only row hashes and duplicate rows are shuffled."""
    hashed = df.select(struct("*").alias("row"), xxhash64("*").alias("digest"))
    duplicate_digests = store(find_duplicate_keys(hashed, ["digest"]).select("digest"))
    if not duplicate_digests.is_small:
        return df.distinct()
    unique_rows, duplicate_rows = (
        lookup_join(hashed, duplicate_digests, ["digest"], how).select("row.*")
        for how in ("anti", "semi")
    )
    return unique_rows.union(duplicate_rows.distinct())


def _with_document_key(docs: DataFrame) -> DataFrame:
    """Add the document key, nesting the input columns in a struct to avoid name collisions in joins."""
    return docs.select(struct("*").alias("row"), document_key())
