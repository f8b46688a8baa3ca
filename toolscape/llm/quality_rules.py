"""Reject texts that fail either of two base rules or are statistical outliers for their language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    explode,
    expr,
    lit,
    log1p,
    sqrt,
    struct,
    when,
)

from toolscape.llm.documents import text_or_empty
from toolscape.llm.robust_distance import (
    chi_square_quantile,
    fit_robust_estimates,
    with_distance,
)
from toolscape.llm.text_statistics import ratio_or_zero, with_statistics
from toolscape.operators.joins import lookup_join
from toolscape.sources.scratch import materialize, store

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SOURCE, _LANGUAGE, _TABLE = range(3)

# DuckDB reference implementation of the counts and base rules. Not designed to scale.
BASE_RULES_SQL = r"""
WITH parsed AS (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM parsed
), windows AS (
    SELECT place, start, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM placed WINDOW text AS (PARTITION BY place ORDER BY start)
), covered AS (
    SELECT place, unnest([start, start + 1, start + 2]) AS word_no
    FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY place, phrase) > 1)
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parsed LEFT JOIN (SELECT place, count(DISTINCT word_no) AS repeated FROM covered GROUP BY place) USING (place)
"""


def apply_quality_rules(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    confidence: float = 0.9999,
    min_cohort_size: int = 30,
) -> DataFrame:
    """Evaluate the quality rules on ``doc_id``, ``text``, ``lang`` and ``source`` using only built-in functions.

    Returns ``doc_id``, the ``COUNT_COLUMNS`` from ``with_statistics``, ``base_failed`` (too few words or too
    much repetition), ``kept`` and ``robust_distance``. A text that passes the base rules is kept if its
    squared distance from its cohort is within the chi-square quantile at ``confidence``. A cohort consists
    of the passing texts for one language and source. Cohorts smaller than ``min_cohort_size`` fall back to
    the language or, if that is also too small, to the whole table regardless of its size.

    Null texts have no words, and long texts are not truncated. A null language or source is its own group.
    Duplicate rows are preserved and get the same result, but feature vectors are deduplicated per cohort so
    that duplicates cannot dominate its estimate. Other columns are ignored. Empty input gives empty output.
    """
    stats_df = with_statistics(
        docs.select("doc_id", "lang", "source", text_or_empty().alias("text"))
    )
    base_failed = expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    features = _feature_columns()
    features_df = materialize(
        stats_df.select(
            "doc_id",
            "lang",
            "source",
            *COUNT_COLUMNS,
            base_failed.alias("base_failed"),
            array(*features).alias("x"),
        )
    )
    points_df = materialize(
        features_df.filter("NOT base_failed").select(_explode_cohorts(), "x").distinct()
    )
    cohort_lookup = store(_narrowest_cohorts(features_df, points_df, min_cohort_size))
    active_cohorts = cohort_lookup.narrowed(
        cohort_lookup.rows.select("cohort").distinct()
    )
    estimates = fit_robust_estimates(
        materialize(lookup_join(points_df, active_cohorts, ["cohort"], "semi")),
        len(features),
    )
    with_cohort_df = lookup_join(
        features_df, cohort_lookup, ["lang", "source"], match_nulls=True
    )
    is_inlier = col("distance") <= chi_square_quantile(confidence, len(features))
    return with_distance(with_cohort_df, estimates, len(features)).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~col("base_failed") & is_inlier).alias("kept"),
        sqrt("distance").alias("robust_distance"),
    )


def _feature_columns() -> list[Column]:
    """Return variance-stabilised features, each scaled so that one unit is acceptable variation in prose.

    Text length is excluded because an unusually long text is not necessarily low quality.
    """

    def arcsine_transform(numerator_col: str, denominator_col: str) -> Column:
        return asin(sqrt(ratio_or_zero(numerator_col, denominator_col)))

    return [
        log1p(ratio_or_zero("word_chars", "n_words")) / 0.08,
        arcsine_transform("n_symbols", "word_chars") / 0.04,
        arcsine_transform("n_capitals", "word_chars") / 0.07,
        arcsine_transform("n_dup_lines", "n_lines") / 0.17,
        arcsine_transform("n_repeat_words", "n_words") / 0.25,
    ]


def _explode_cohorts() -> Column:
    """Explode each row into one row per ``cohort`` level: source, language and whole table."""

    def build_cohort_key(level: int, *keys: str) -> Column:
        fields = (
            when(lit(key in keys), col(key)).alias(key) for key in ("lang", "source")
        )
        return struct(lit(level).alias("level"), *fields)

    cohort_keys = array(
        build_cohort_key(_SOURCE, "lang", "source"),
        build_cohort_key(_LANGUAGE, "lang"),
        build_cohort_key(_TABLE),
    )
    return explode(cohort_keys).alias("cohort")


def _narrowest_cohorts(
    features_df: DataFrame, points_df: DataFrame, min_cohort_size: int
) -> DataFrame:
    """Map each ``lang`` and ``source`` to the narrowest ``cohort`` with enough points, or else the whole table."""
    candidates_df = (
        features_df.select("lang", "source").distinct().select("*", _explode_cohorts())
    )
    cohort_sizes_df = lookup_join(
        candidates_df, points_df.groupBy("cohort").count(), ["cohort"]
    )
    eligible_df = cohort_sizes_df.filter(
        (col("count") >= min_cohort_size) | (col("cohort.level") == _TABLE)
    )
    return eligible_df.groupBy("lang", "source").agg(F.min("cohort").alias("cohort"))
