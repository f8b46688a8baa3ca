"""A Bloom filter that pre-filters the candidate rows for a join or aggregation without a shuffle."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, expr, xxhash64

from toolscape.limits import small_table_bytes
from toolscape.sources.scratch import Stored, materialize, store

_WORDS_PER_BLOCK = 16
# Allocating 16 bits per key and setting four gives a false positive rate of about 1 in 200.
_KEYS_PER_BLOCK = 64
_BYTES_PER_BLOCK = 208
_WORD_INDEX_SQL = f"int(pmod(shiftrightunsigned(_digest, 24), {_WORDS_PER_BLOCK}))"
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftrightunsigned(_digest, {shift}) & 63))"
    for shift in (0, 6, 12, 18)
)


@dataclass(frozen=True)
class KeySieve:
    """A Bloom filter, stored as a table that is always small enough to broadcast.

    It has no false negatives, even for null keys, but allows false positives, so an exact check must follow.
    Having more keys than fit within the broadcast size limit only raises the false positive rate.
    """

    key_types: dict[str, str]
    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, table: Stored, keys: Sequence[str]) -> "KeySieve":
        """Build a filter from the keys of a table that has few rows per key."""
        return cls._of_digests(
            table.narrowed(table.rows.select(_digest(keys))), table.rows.select(*keys)
        )

    @classmethod
    def of_repeats(cls, df: DataFrame, keys: Sequence[str]) -> "KeySieve":
        """Build a filter from the duplicate keys in ``df``. Only key hashes are shuffled."""
        duplicates_df = (
            df.groupBy(_digest(keys)).count().filter("count > 1").drop("count")
        )
        return cls._of_digests(store(duplicates_df), df.select(*keys))

    @classmethod
    def _of_digests(cls, digests: Stored, keys_df: DataFrame) -> "KeySieve":
        max_blocks = small_table_bytes(keys_df.sparkSession) // _BYTES_PER_BLOCK
        block_count = max(
            1, min(math.ceil(digests.row_count / _KEYS_PER_BLOCK), max_blocks)
        )
        partitioned_df = digests.rows.withColumn(
            "_sieve_block", _block(block_count)
        ).repartition("_sieve_block")
        masks_df = partitioned_df.selectExpr(
            "_sieve_block", f"{_WORD_INDEX_SQL} AS word", f"{_BIT_MASK_SQL} AS bits"
        )
        words = (
            expr(f"bit_or(IF(word = {word}, bits, 0L))")
            for word in range(_WORDS_PER_BLOCK)
        )
        blocks_df = masks_df.groupBy("_sieve_block").agg(array(*words).alias("_words"))
        return cls(dict(keys_df.dtypes), materialize(blocks_df), block_count)

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean column that is true if the filter might contain the row's key."""
        keys = [col(key).try_cast(dtype) for key, dtype in self.key_types.items()]
        hashed_df = df.select("*", _digest(keys)).withColumn(
            "_sieve_block", _block(self.block_count)
        )
        might_contain = expr(
            f"((~_words[{_WORD_INDEX_SQL}]) & ({_BIT_MASK_SQL})) <=> 0L"
        ).alias(flag_column)
        return hashed_df.join(broadcast(self.blocks), "_sieve_block", "left").select(
            *df.columns, might_contain
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches. Each result scans ``df`` separately."""
        flagged_df = self.mark(df, "_caught")
        return flagged_df.filter("_caught").drop("_caught"), flagged_df.filter(
            "NOT _caught"
        ).drop("_caught")

    def caught(self, df: DataFrame) -> DataFrame:
        """Return only the rows whose key might be in the filter."""
        return self.split(df)[0]


def _digest(keys: Sequence[Column | str]) -> Column:
    return xxhash64(*keys).alias("_digest")


def _block(block_count: int) -> Column:
    return expr(f"shiftrightunsigned(_digest, 28) % {block_count}")
