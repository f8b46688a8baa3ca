"""Impute missing categories for tools that would otherwise be excluded from the marts.

The model is a decision list. Each feature (the ``clue`` column), such as a name token or a combination of
numeric bins within a vertical, predicts its most frequent category, and the highest-confidence match is used.
The model has one row per feature, so training and scoring costs do not grow with the number of categories.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    max_by,
    min_by,
    regexp_extract_all,
    rint,
    struct,
    transform,
    xxhash64,
)

from toolscape.catalog import STARTING_PRICE
from toolscape.functions.numeric import magnitude
from toolscape.models.holdout import part, with_split
from toolscape.operators.grouping import summarise
from toolscape.operators.joins import lookup_join
from toolscape.plans.cleaning import load_tools
from toolscape.sources.parquet import publish, read_table_with_size
from toolscape.sources.scratch import materialize, scratch_path

log = logging.getLogger(__name__)

INPUT_COLUMNS = ("tool_name", "vertical", STARTING_PRICE, "rating", "features_count")

# Pseudo-count of misclassifications added when computing a rule's confidence.
_CONFIDENCE_SMOOTHING = 2
# Every tool has this feature, so every tool gets a prediction. All other features are hashes.
_FALLBACK_FEATURE = 0


def train_category_model(tools: DataFrame, path: str) -> None:
    """Train on labelled tools, and publish each feature's most frequent category and its confidence.

    Features seen only once are dropped: most name tokens are unique brand names with no predictive value.
    """
    counts = summarise(
        tools.select("category", _explode_features()),
        ["clue", "category"],
        tools=count("*"),
    )
    rules = summarise(
        counts,
        ["clue"],
        suggestion=min_by("category", struct(-col("tools"), "category")),
        confidence=F.max("tools") / (F.sum("tools") + _CONFIDENCE_SMOOTHING),
        support=F.sum("tools"),
    )
    publish(
        rules.filter((col("support") > 1) | (col("clue") == _FALLBACK_FEATURE)), path
    )


def predict_categories(
    tools: DataFrame, path: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``listing_id``, the ``keep`` columns and ``predicted_category`` (null if the model at ``path`` is empty)."""
    rules = read_table_with_size(tools.sparkSession, path)
    matches = lookup_join(
        tools.select("listing_id", *keep, _explode_features()), rules, ["clue"]
    )
    top_prediction = max_by("suggestion", struct("confidence", "suggestion"))
    return matches.groupBy("listing_id", *keep).agg(
        top_prediction.alias("predicted_category")
    )


def learned_category_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each tool's category and use the predictions to impute missing categories."""
    path = f"{output_dir or scratch_path(spark)}/category_model.parquet"
    tools = materialize(
        load_tools(spark, data_dir, ["listing_id", "category", *INPUT_COLUMNS])
    )
    tools = with_split(tools, isnotnull("category"))
    train_category_model(part(tools, "train"), path)
    predictions = materialize(
        predict_categories(tools, path, keep=["split", "category"])
    )
    accuracy = (
        part(predictions, "test")
        .agg(expr("avg(int(predicted_category = category))"))
        .first()[0]
    )
    log.info("Test accuracy on category: %s", accuracy)
    imputed = coalesce("category", "predicted_category").alias("filled_category")
    return predictions.select("listing_id", "split", "predicted_category", imputed)


def _explode_features() -> Column:
    """Explode a tool's features into one row each, in the ``clue`` column."""
    vertical = col("vertical")
    tokens = regexp_extract_all(
        lower(coalesce("tool_name", lit(""))), lit(r"\p{L}+"), 0
    )
    bins = (
        magnitude(col(STARTING_PRICE)),
        rint(col("rating") * 4),
        magnitude(col("features_count"), 3),
    )
    base_features = array(
        lit(_FALLBACK_FEATURE),
        xxhash64(vertical),
        xxhash64(vertical, lit("figures"), *bins),
    )
    token_features = transform(
        array_distinct(tokens), lambda token: xxhash64(vertical, lit("word"), token)
    )
    return explode(concat(base_features, token_features)).alias("clue")
