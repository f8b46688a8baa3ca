"""Find all pairs of strings at edit distance 1 using equi-joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from toolscape.limits import max_task_rows, num_sort_partitions
from toolscape.operators.columns import drop_null_rows
from toolscape.operators.joins import hot_key_condition
from toolscape.sources.scratch import materialize

_CELLS_PER_TASK = 16
_LENGTH_SQL = "length(text)"
_MIDPOINT_SQL = f"int({_LENGTH_SQL} DIV 2)"
_IS_EVEN_LENGTH_SQL = f"{_LENGTH_SQL} % 2 = 0"
# Each string gets three blocking keys: its left half, its right half, and whichever half of a string one
# code point longer is not covered by those two. Each key is a side marker followed by the substring.
_BLOCKING_KEY_SQL = f"""CASE
    WHEN part = 0 THEN '<' || left(text, {_MIDPOINT_SQL})
    WHEN part = 1 THEN '>' || right(text, {_LENGTH_SQL} - {_MIDPOINT_SQL})
    WHEN {_IS_EVEN_LENGTH_SQL} THEN '>' || right(text, {_MIDPOINT_SQL} + 1)
    ELSE '<' || left(text, {_MIDPOINT_SQL} + 1) END"""
# The deletion positions outside each blocking key. A position just past either end of the string deletes nothing.
_FIRST_POSITION_SQL = f"CASE part WHEN 0 THEN {_MIDPOINT_SQL} + 1 WHEN 1 THEN int({_IS_EVEN_LENGTH_SQL}) ELSE 0 END"
_LAST_POSITION_SQL = f"CASE part WHEN 0 THEN {_LENGTH_SQL} + int({_IS_EVEN_LENGTH_SQL}) WHEN 1 THEN {_MIDPOINT_SQL} ELSE 0 END"


def one_edit_pairs(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Find each group's pairs ``text_a``, ``text_b`` that differ by one inserted, deleted or substituted code point.

    Each string is hashed unchanged and with single code points deleted. For a substitution, both strings are
    equal after a deletion at the same position; for an insertion, a deletion variant of one equals the other.
    Every match is therefore a true pair, and the cost is linear in input and output size, regardless of group
    size. Each pair appears once, in no particular order. ``df`` is read several times.
    """
    texts_df = drop_null_rows(df.select(*by, col(column).alias("text")), *by, "text")
    variants_df = materialize(_find_shared_variants(texts_df, by))
    join_keys = [*by, "variant"]
    deletions_df = variants_df.filter("place > 0").withColumnRenamed("text", "text_a")
    originals_df = variants_df.filter("place = 0").select(
        *join_keys, col("text").alias("text_b")
    )
    substitutions_df = deletions_df.join(
        deletions_df.withColumnRenamed("text_a", "text_b"), [*join_keys, "place"]
    ).filter("text_a < text_b")
    pairs_df = substitutions_df.unionByName(deletions_df.join(originals_df, join_keys))
    # Verify the Levenshtein distance to rule out hash collisions.
    return (
        pairs_df.filter(levenshtein("text_a", "text_b", 1) == 1)
        .select(*by, "text_a", "text_b")
        .distinct()
    )


def _find_shared_variants(texts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each ``variant`` shared with another string, and its deletion position in ``place`` (0 for no deletion).

    A single edit leaves one half of a string intact, so strings are partitioned by their halves, and their
    many variants are generated and compared within a task. Variants are shuffled only for hot blocking
    keys that are too frequent for one task.
    """
    spark = texts_df.sparkSession
    text_count, variant_count = texts_df.agg(
        count("*"), zeroifnull(F.sum(length("text") + 1))
    ).first()
    num_partitions = num_sort_partitions(spark, variant_count)
    blocking_key = xxhash64(*by, expr(_BLOCKING_KEY_SQL))
    keyed_df = texts_df.withColumn("part", explode(lit([0, 1, 2]))).withColumn(
        "half", blocking_key
    )
    is_hot_key = hot_key_condition(
        keyed_df, ["half"], max_task_rows(spark) * text_count // max(variant_count, 1)
    )

    bucketed_df = (
        keyed_df.filter(~is_hot_key)
        .withColumn("cell", pmod("half", lit(num_partitions * _CELLS_PER_TASK)))
        .drop("half")
    )
    partitioned_df = (
        bucketed_df.repartition(num_partitions, "cell")
        .distinct()
        .withColumn("half", blocking_key)
    )
    local_matches_df = _filter_matching_variants(
        _generate_deletion_variants(
            _keep_duplicates(partitioned_df, "half", "cell"), by
        ),
        "variant",
        "cell",
    )
    hot_matches_df = _filter_matching_variants(
        _generate_deletion_variants(
            keyed_df.filter(is_hot_key).distinct(), by
        ).repartition(num_partitions, "variant"),
        "variant",
    )
    columns = [*by, "variant", "place", "text"]
    return local_matches_df.select(columns).union(hot_matches_df.select(columns))


def _generate_deletion_variants(keyed_df: DataFrame, by: Sequence[str]) -> DataFrame:
    ranges_df = keyed_df.withColumns(
        {
            "first": expr(_FIRST_POSITION_SQL),
            "last": expr(_LAST_POSITION_SQL),
            "size": expr(_LENGTH_SQL),
        }
    )
    positions_df = ranges_df.filter("first <= last").withColumn(
        "place", explode(sequence("first", "last"))
    )
    variant_text = expr(
        "IF(place = 0, text, left(text, place - 1) || substr(text, place + 1))"
    )
    return positions_df.withColumn("place", expr("place % (size + 1)")).withColumn(
        "variant", xxhash64(*by, variant_text)
    )


def _keep_duplicates(df: DataFrame, *keys: str) -> DataFrame:
    return (
        df.withColumn("copies", count("*").over(Window.partitionBy(*keys)))
        .filter("copies > 1")
        .drop("copies")
    )


def _filter_matching_variants(variants_df: DataFrame, *keys: str) -> DataFrame:
    """Keep insertion and substitution matches. Deletions that match only at different positions are two edits apart."""
    variant_window = Window.partitionBy(*keys)
    position_window = Window.partitionBy(*keys, "place")
    is_insertion = (F.min("place").over(variant_window) == 0) & (
        F.max("place").over(variant_window) > 0
    )
    is_substitution = (col("place") > 0) & (count("*").over(position_window) > 1)
    return (
        _keep_duplicates(variants_df, *keys)
        .withColumn("matches", is_insertion | is_substitution)
        .filter("matches")
    )
