"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct

from toolscape.llm.documents import (
    document_key,
    select_unique_documents,
    text_or_empty,
    exclude_documents,
)
from toolscape.llm.pigeonhole import BITS, unpack_bits, find_near_duplicate_edges
from toolscape.llm.tasks import with_computed
from toolscape.operators.components import connected_components
from toolscape.operators.joins import lookup_join
from toolscape.sources.scratch import materialize, store

SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of a table with ``doc_id`` and ``text``.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``; no
    pair is missed. ``component_id`` is the lowest id in the connected component. Fingerprints are
    deduplicated before the search, so a heavily duplicated text adds no search cost.

    Null and blank texts have fingerprint 0 and are grouped normally; long texts are not truncated.
    Duplicate rows are preserved. Null ids are linked normally, but ``component_id`` is null only if every
    id in the component is null. Other columns are ignored. Empty input gives empty output.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "document.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the lowest id in each group from ``near_duplicate_groups``, preserving all columns.

    Ties on id are broken by a hash of the text, and exact duplicates are reduced to one row.
    """
    groups_df = _assign_components(docs, shingle_words, max_distance)
    duplicates = store(
        groups_df.groupBy("document", "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    canonical_duplicates = duplicates.narrowed(duplicates.rows.filter("is_first"))
    unique_df = exclude_documents(docs, duplicates)
    return (
        unique_df
        if canonical_duplicates.rows.isEmpty()
        else unique_df.union(select_unique_documents(docs, canonical_duplicates))
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in over half of the word shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. Shingles are weighted by frequency. A text with
    fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    hashed_df = with_computed(
        docs.select(document_key(), "text"),
        text_or_empty().cast("binary"),
        lambda text: (fingerprint(text, shingle_words),),
        "fingerprint bigint",
    )
    fingerprints_df = materialize(hashed_df.drop("text"))
    sort_key = struct(isnull("document.doc_id").alias("lacks_id"), "document")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n")
        )
    )
    components_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "component")
    # Most documents have no duplicates, so they can be left out of the lookup table.
    duplicates_df = lookup_join(distinct_df, components_df, ["fingerprint"]).filter(
        "n > 1 OR component IS NOT NULL"
    )
    members_df = materialize(
        duplicates_df.selectExpr(
            "fingerprint", "first", "nvl(component, fingerprint) AS component"
        )
    )
    canonical_df = members_df.groupBy("component").agg(
        F.min("first")["document"].alias("leader")
    )
    lookup_df = lookup_join(members_df, canonical_df, ["component"]).select(
        "fingerprint", "leader"
    )
    canonical_key = coalesce("leader", "document")
    return lookup_join(fingerprints_df, lookup_df, ["fingerprint"]).withColumns(
        {
            "component_id": canonical_key["doc_id"],
            "is_first": canonical_key == col("document"),
        }
    )
