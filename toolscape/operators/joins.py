"""Join a large table, whose keys may be heavily skewed, to a lookup of unknown size."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from toolscape.functions.numeric import in_integers
from toolscape.limits import small_table_bytes
from toolscape.operators.sieve import KeySieve
from toolscape.sources.scratch import Stored, store

# A key is hot if it accounts for more than 1 / _MAX_HOT_KEYS of the rows, which bounds the number of hot keys.
_MAX_HOT_KEYS = 2000
# At this size, the frequent-items sketch's count error is under a quarter of the hot-key threshold.
_MAX_TRACKED_KEYS = 20_000
_MAX_SALTS = 1024


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Stored,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    headroom: int = 1,
) -> DataFrame:
    """Equi-join ``df`` to a lookup that has few rows per key, keeping ``df``'s columns first.

    The lookup is materialized to measure its size, unless it is already stored. It is broadcast if it fits
    within ``headroom`` times the small-table threshold, so ``df`` is not shuffled. With a larger lookup, ``df``
    is read more than once: if hot keys account for most of its rows and their lookup rows are small enough
    to broadcast, only the long tail is shuffled; otherwise the hot keys are salted.
    ``how`` is left, inner, semi or anti.
    """
    join = partial(_join, how=how, match_nulls=match_nulls)
    stored = lookup if isinstance(lookup, Stored) else store(lookup)
    if stored.byte_count <= headroom * small_table_bytes(stored.rows.sparkSession):
        return join(df, broadcast(stored.rows), keys)
    is_hot, mostly_hot = _detect_hot_keys(df, keys)
    if mostly_hot and (hot_lookup := store(stored.rows.filter(is_hot))).is_small:
        hot_joined = join(df.filter(is_hot), broadcast(hot_lookup.rows), keys)
        return hot_joined.unionByName(
            join(df.filter(~is_hot), _with_shuffle_hint(stored), keys)
        )
    salted_df, salted_lookup = _salt(df, _with_shuffle_hint(stored), is_hot)
    return join(salted_df, salted_lookup, [*keys, "_salt"]).drop("_salt")


def sparse_join(
    df: DataFrame,
    lookup: DataFrame | Stored,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join like ``lookup_join``, optimised for a lookup that matches a minority of the rows.

    If the lookup is too large to broadcast, ``df`` is prefiltered so that rows that cannot match skip the shuffle.
    """
    stored = lookup if isinstance(lookup, Stored) else store(lookup)
    if stored.is_small:
        return lookup_join(df, stored, keys, how, match_nulls)
    candidates, unmatched = KeySieve.of(stored, keys).split(df)
    joined = lookup_join(candidates, stored, keys, how, match_nulls)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "anti")
        else joined
    )


def filter_by_keys(
    df: DataFrame, key_table: Stored, keys: Sequence[str], exact: bool = True
) -> DataFrame:
    """Return the rows whose key is in ``key_table``. Null keys match, and ``df`` should have few rows per key.

    With ``exact=False``, no rows are shuffled, but the result may include a few false positives.
    """
    if key_table.is_small:
        return _join(df, broadcast(key_table.rows), keys, "semi", match_nulls=True)
    candidates = KeySieve.of(key_table, keys).caught(df)
    return (
        _join(candidates, _with_shuffle_hint(key_table), keys, "semi", match_nulls=True)
        if exact
        else candidates
    )


def hot_key_condition(df: DataFrame, keys: Sequence[str], row_threshold: int) -> Column:
    """Return a predicate for the keys that are hot in ``df`` and have more than ``row_threshold`` rows."""
    return _detect_hot_keys(df, keys, row_threshold)[0]


def join_one_to_one(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two tables that have one row per key and so need no skew handling. Null keys match."""
    return _join(left, right, keys, how, match_nulls=True)


def _with_shuffle_hint(table: Stored) -> DataFrame:
    """Hint a sort-merge join.

    Spark uses the size on disk, and would otherwise broadcast a table that is small only when compressed.
    """
    return table.rows.hint("merge")


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in keys}
    equals = Column.eqNullSafe if match_nulls else Column.__eq__
    condition = [
        equals(col(key), col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _detect_hot_keys(
    df: DataFrame, keys: Sequence[str], row_threshold: int = 0
) -> tuple[Column, bool]:
    """Return a predicate for the hot keys in ``df``, and whether they account for more than half of its rows."""
    dtypes = dict(df.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'CAST(`{key}` AS {dtypes[key]})' for key in keys)})"
    )
    total, top_keys = df.selectExpr(
        "count(*)", f"approx_top_k({key_hash}, {_MAX_HOT_KEYS}, {_MAX_TRACKED_KEYS})"
    ).first()
    hot_counts = {
        digest: count
        for digest, count in top_keys
        if count * _MAX_HOT_KEYS > total and count > row_threshold
    }
    return in_integers(key_hash, hot_counts), 2 * sum(hot_counts.values()) > total


def _salt(
    df: DataFrame, lookup: DataFrame, is_hot: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys by input partition ID to preserve their distribution, and replicate their lookup rows per salt."""
    hot_key_salts = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SALTS
    )
    num_salts = when(is_hot, hot_key_salts).otherwise(1)
    return (
        df.withColumn("_salt", spark_partition_id() % num_salts),
        lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))),
    )
