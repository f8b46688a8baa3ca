"""Deterministic train/test split of tools."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

HOLDOUT_MODULUS = 5


def with_split(tools: DataFrame, is_labelled: Column) -> DataFrame:
    """Add ``split``: test for labelled tools with an id divisible by 5, train for other labelled tools, else unlabelled."""
    is_holdout = col("listing_id") % HOLDOUT_MODULUS == 0
    split = (
        when(is_labelled & is_holdout, "test")
        .when(is_labelled, "train")
        .otherwise("unlabelled")
    )
    return tools.withColumn("split", split)


def part(tools: DataFrame, split: str) -> DataFrame:
    """Filter the tools to the given split."""
    return tools.filter(col("split") == split)
