"""Find benchmark passages in training texts using spaced seeds (Ma et al., 2002), allowing word substitutions.

A seed is a hash of the tokens at a mask's 1 positions, ignoring its 0 positions. A seed shared by a text
and a benchmark item is a candidate hit, verified by comparing the surrounding tokens. Tokens are
lowercased runs of letters and digits, or single characters in scripts written without spaces.
Only built-in functions are used.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    isnotnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    transform,
    xxhash64,
    zeroifnull,
)

from toolscape.llm.documents import document_key, text_or_empty, exclude_documents
from toolscape.operators.joins import lookup_join
from toolscape.sources.scratch import materialize, measure_table_size, store

# Prefilter on the seeds' low bits. With at most 2 ** 22 values, the filter can be broadcast for any benchmark size.
_FILTER_MASK = 2**22 - 1
# Scripts written without spaces, plus the kana length marks, which have no specific Unicode script.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}ーｰ"
# Match ASCII first to skip the script lookup for most characters.
_TOKEN_PATTERN = rf"[a-z0-9[\P{{ASCII}}&&[\p{{L}}\p{{M}}\p{{N}}]&&[^{_UNSPACED_SCRIPTS}]]]+|[\p{{L}}\p{{N}}]\p{{M}}*"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned tokens, at most ``max_substitutions`` of them mismatched or out of bounds.

    Items too short to meet this threshold must match exactly and in full, even single words; increase
    ``min_item_tokens`` to exclude them. The masks are validated to detect every overlap, regardless of
    where the substitutions occur.
    """

    masks: tuple[str, ...] = ("1101111", "110010111")
    window: int = 13
    max_substitutions: int = 2
    min_item_tokens: int = 1

    def __post_init__(self):
        if not (
            0 < min(map(len, self.masks)) <= self.window
            and 0 < self.min_item_tokens <= self.window <= 32
        ):
            raise ValueError(
                "A mask and the shortest item must each fit a window of at most 32 tokens"
            )
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substitutions in combinations(range(self.window), self.max_substitutions):
            if not any(placement.isdisjoint(substitutions) for placement in placements):
                raise ValueError(
                    f"The masks miss overlaps with substitutions at {substitutions}"
                )

    @property
    def reach(self) -> int:
        """The maximum number of tokens that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return verified hits: ``document``, ``item_id``, the seed's ``position``, and its best window's ``n_matching``.

    A passage shared by several items is verified once and attributed to each. If the benchmark's seed
    table is small, it is broadcast so that no text is shuffled. Otherwise, only seeds that pass a
    fixed-size prefilter are shuffled, along with their context tokens.
    """
    hits, item_sets = _find_verified_hits(docs, benchmark, rule)
    hits_with_items = lookup_join(hits, item_sets, ["item_set"], "inner")
    return hits_with_items.select(
        "document", explode_outer("item_ids").alias("item_id"), "position", "n_matching"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted ``item_ids`` and the maximum ``n_matching`` for each row of ``docs``.

    Null and empty texts on either side never match, and long texts are not truncated. Duplicate rows
    are preserved, and rows with duplicate or null ids are evaluated on their own text. Items with a null
    id still flag documents but are omitted from ``item_ids``. Extra columns are ignored. An empty benchmark
    flags nothing, and empty ``docs`` produces an empty result.
    """
    hits, item_sets = _find_verified_hits(docs, benchmark, rule)
    best_hits = hits.groupBy("document", "item_set").agg(
        F.max("n_matching").alias("n_matching")
    )
    hits_with_items = lookup_join(best_hits, item_sets, ["item_set"], "inner")
    hits_by_doc = hits_with_items.select(
        "document", "n_matching", explode_outer("item_ids").alias("item_id")
    ).groupBy("document")
    summary = hits_by_doc.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("n_matching").alias("best"),
    )
    return lookup_join(docs.select(document_key()), summary, ["document"]).select(
        "document.doc_id",
        isnotnull("best").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        zeroifnull("best").alias("n_matching"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving the input columns."""
    hits, _ = _find_verified_hits(docs, benchmark, rule)
    return exclude_documents(docs, store(hits.select("document").distinct()))


def _find_verified_hits(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """Return verified hits tagged with their passage's ``item_set``, and a lookup from ``item_set`` to ``item_ids``."""
    items = _with_tokens(benchmark, col("item_id")).filter(
        F.size("tokens") >= rule.min_item_tokens
    )
    min_matches = least(
        F.size("tokens"), lit(rule.window - rule.max_substitutions)
    ).alias("needed")
    is_short = F.size("tokens") < min(map(len, rule.masks))
    short_sizes = sorted(
        size
        for (size,) in items.filter(is_short)
        .select(F.size("tokens"))
        .distinct()
        .collect()
    )
    short_item_seeds = items.filter(is_short).withColumns(
        {"position": lit(0), "seed": xxhash64("tokens")}
    )
    item_seeds = _generate_seeds(items, rule).unionByName(
        short_item_seeds.withColumn("around", _context_tokens(rule))
    )
    seeds_by_passage = item_seeds.groupBy(
        "seed", col("around").alias("item_around"), min_matches
    )
    passage_items = seeds_by_passage.agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    passages = materialize(passage_items.withColumn("item_set", xxhash64("item_ids")))
    benchmark_seeds = measure_table_size(passages.drop("item_ids"))
    doc_seeds = _generate_seeds(
        _with_tokens(docs, document_key()), rule, short_sizes
    ).drop("tokens")
    if not benchmark_seeds.is_small:
        low_bits = broadcast(
            benchmark_seeds.rows.selectExpr(
                f"seed & {_FILTER_MASK} AS low_bits"
            ).distinct()
        )
        doc_seeds = materialize(
            doc_seeds.join(low_bits, expr(f"seed & {_FILTER_MASK} = low_bits"), "semi")
        )
    candidate_hits = lookup_join(
        doc_seeds, benchmark_seeds, ["seed"], "inner"
    ).withColumn("n_matching", _max_window_matches(rule))
    verified_hits = candidate_hits.filter("n_matching >= needed").select(
        "document", "item_set", "position", "n_matching"
    )
    return verified_hits, passages.select("item_set", "item_ids").distinct()


def _with_tokens(df: DataFrame, key: Column) -> DataFrame:
    """Select the key and the text's token hashes. The ``explode`` prevents downstream filters from re-tokenising."""
    tokens = regexp_extract_all(lower(text_or_empty()), lit(_TOKEN_PATTERN), 0)
    return df.select(
        key,
        explode(array(transform(tokens, lambda token: xxhash64(token)))).alias(
            "tokens"
        ),
    )


def _generate_seeds(
    tokenised: DataFrame, rule: OverlapRule, short_sizes: Iterable[int] = ()
) -> DataFrame:
    """Generate one row per position and mask that fits, with the ``seed`` and its context tokens in ``around``.

    Items shorter than every mask are hashed whole, so n-grams of each length in ``short_sizes`` also become seeds.
    """
    seed_specs = [
        (len(mask), f"{mask_index}, {_tokens_at(_mask_offsets(mask))}")
        for mask_index, mask in enumerate(rule.masks)
    ]
    seed_specs += [(size, _tokens_at(range(size))) for size in short_sizes]
    seed_exprs = (
        f"if(position + {span} <= size(tokens), xxhash64({hash_args}), NULL)"
        for span, hash_args in seed_specs
    )
    positions = tokenised.selectExpr(
        "*", "posexplode(tokens) AS (position, token)"
    ).drop("token")
    seeds = positions.withColumn(
        "seed", expr(f"explode(array({', '.join(seed_exprs)}))")
    ).filter("seed IS NOT NULL")
    return seeds.withColumn("around", _context_tokens(rule))


def _tokens_at(offsets: Iterable[int]) -> str:
    return ", ".join(f"get(tokens, position + {offset})" for offset in offsets)


def _context_tokens(rule: OverlapRule) -> Column:
    return expr(f"array({_tokens_at(range(-rule.reach, rule.window))})")


def _max_window_matches(rule: OverlapRule) -> Column:
    """Return the maximum matching token count over windows starting 0 to ``rule.reach`` tokens before the hit."""
    match_bits = (
        "transform(around, (token, i) -> if(token = item_around[i], 1L << i, 0L))"
    )
    window_counts = ", ".join(
        f"bit_count(bits & {(2**rule.window - 1) << start}L)"
        for start in range(rule.reach + 1)
    )
    return expr(
        f"aggregate({match_bits}, 0L, (bits, bit) -> bits | bit, bits -> array_max(array({window_counts})))"
    )
