"""Model-based imputation of prices and ratings, which outperforms the median imputation in standard cleaning.

A ridge regression on a tool's other attributes gives a base prediction, which is corrected by the mean
residual of its category. The corrections are kept in a table, so there is no limit on category cardinality.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expm1,
    lit,
    log1p,
    when,
    zeroifnull,
)

from toolscape.catalog import (
    HIGHEST_PRICE,
    MAX_PRICE,
    MAX_RATING,
    NUMERIC_COLUMNS,
    STARTING_PRICE,
)
from toolscape.functions.numeric import clamp, log_amount
from toolscape.models.holdout import part, with_split
from toolscape.models.linear import (
    Weights,
    linear_score,
    one_hot_encode_vertical,
    weights_to_df,
)
from toolscape.operators.columns import union_all, drop_null_rows
from toolscape.operators.grouping import summarise
from toolscape.operators.imputation import MedianFill, fill_medians, fit_medians
from toolscape.operators.joins import lookup_join
from toolscape.plans.cleaning import PRICE_FILL, RATING_FILL, load_tools
from toolscape.sources.parquet import publish, read_table_with_size
from toolscape.sources.scratch import materialize, scratch_path

log = logging.getLogger(__name__)

_RIDGE_PENALTY = 1e-3
# Shrink each category's correction towards zero, as if it had this many extra rows with zero residual.
_PRIOR_WEIGHT = 5
_MAX_PLAN_COUNT = 8


@dataclass(frozen=True)
class NumericImputationModel:
    """Imputation model for the target column of ``baseline``, whose valid values range from 0 to ``highest``."""

    baseline: MedianFill
    highest: float
    log_scale: bool

    @property
    def column(self) -> str:
        return self.baseline.column

    def labelled(self) -> Column:
        """Return a predicate for rows whose target value is a valid training label."""
        return col(self.column).between(0, self.highest)

    def train(self, tools: DataFrame, path: str) -> None:
        """Fit on labelled tools, and publish the weights and per-category corrections as one table."""
        features = self._inputs()
        label = self._scaled(col(self.column))
        weights = _fit_ridge(tools, features, label)
        correction = F.sum(label - linear_score(features, weights)) / (
            count("*") + _PRIOR_WEIGHT
        )
        corrections = summarise(tools, ["category"], correction=correction)
        publish(
            union_all([weights_to_df(tools.sparkSession, weights), corrections]), path
        )

    def predict(self, tools: DataFrame, path: str) -> DataFrame:
        """Add ``predicted`` using the model published at ``path``; null if the model had no training data."""
        model_table = read_table_with_size(tools.sparkSession, path)
        weights = dict(
            drop_null_rows(model_table.rows, "term").select("term", "weight").collect()
        )
        joined = lookup_join(
            tools,
            model_table.narrowed(model_table.rows.select("category", "correction")),
            ["category"],
        )
        score = linear_score(self._inputs(), weights) + zeroifnull("correction")
        prediction = clamp(expm1(score) if self.log_scale else score, 0.0, self.highest)
        return joined.select(*tools.columns, prediction.alias("predicted"))

    def held_out_errors(self, predictions: DataFrame) -> Row:
        """Return the mean absolute errors ``model`` and ``median_rule`` for the test split, on the model's scale."""
        medians = fit_medians(part(predictions, "train"), [self.baseline])
        masked_df = part(predictions, "test").withColumns(
            {
                "truth": self._scaled(col(self.column)),
                self.column: lit(None).cast("double"),
            }
        )
        prediction_cols = {"model": "predicted", "median_rule": self.column}
        errors = {
            name: avg(F.abs(self._scaled(col(column)) - col("truth")))
            for name, column in prediction_cols.items()
        }
        return summarise(
            fill_medians(masked_df, [self.baseline], medians), [], **errors
        ).first()

    def _scaled(self, value: Column) -> Column:
        return log1p(value) if self.log_scale else value

    def _inputs(self) -> dict[str, Column]:
        """Build the features: non-target numeric columns, their null indicators, plan flags and one-hot vertical."""
        numeric_features = {
            STARTING_PRICE: log_amount(col(STARTING_PRICE)),
            HIGHEST_PRICE: log_amount(col(HIGHEST_PRICE)),
            "plan_count": clamp(col("plan_count"), 0, _MAX_PLAN_COUNT),
            "rating": when(col("rating").between(0, MAX_RATING), col("rating")),
            "features_count": log_amount(col("features_count")),
        }
        del numeric_features[self.column]
        flags = {
            "free_plan": col("free_plan"),
            "is_paid": col(STARTING_PRICE) > 0,
            "one_plan": col("plan_count") == 1,
        }
        flags |= {
            f"no_{name}": value.isNull() for name, value in numeric_features.items()
        }
        features = numeric_features | flags | one_hot_encode_vertical()
        return {
            name: zeroifnull(value.cast("double")) for name, value in features.items()
        }


PRICE_MODEL = NumericImputationModel(PRICE_FILL, MAX_PRICE, log_scale=True)
RATING_MODEL = NumericImputationModel(RATING_FILL, MAX_RATING, log_scale=False)


def learned_price_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each tool's highest plan price and use the predictions to impute missing prices."""
    imputed = _impute_with_model(
        spark,
        data_dir,
        PRICE_MODEL,
        f"{output_dir or scratch_path(spark)}/price_model.parquet",
    )
    return imputed.toDF("listing_id", "split", "predicted_price", "filled_price")


def learned_rating_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each tool's rating and use the predictions to impute missing ratings."""
    imputed = _impute_with_model(
        spark,
        data_dir,
        RATING_MODEL,
        f"{output_dir or scratch_path(spark)}/rating_model.parquet",
    )
    return imputed.toDF("listing_id", "split", "predicted_rating", "filled_rating")


def _impute_with_model(
    spark: SparkSession, data_dir: str, model: NumericImputationModel, path: str
) -> DataFrame:
    columns = ["listing_id", "category", "vertical", "free_plan", *NUMERIC_COLUMNS]
    tools = with_split(
        materialize(load_tools(spark, data_dir, columns)), model.labelled()
    )
    model.train(part(tools, "train"), path)
    predictions = model.predict(tools, path)
    errors = model.held_out_errors(predictions)
    log.info(
        "Test error on %s: model %s, median rule %s",
        model.column,
        errors.model,
        errors.median_rule,
    )
    return predictions.select(
        "listing_id", "split", "predicted", coalesce(model.column, "predicted")
    )


def _fit_ridge(tools: DataFrame, features: dict[str, Column], label: Column) -> Weights:
    if tools.isEmpty():
        return {}
    train_df = tools.select(
        array_to_vector(array(*features.values())).alias("features"),
        label.alias("label"),
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(train_df)
    return {
        "intercept": model.intercept,
        **dict(zip(features, model.coefficients.toArray().tolist())),
    }
