"""Bin rows into tiers by the exact quantiles of a column, globally or per group."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from toolscape.functions.binning import quantile_tier
from toolscape.operators.joins import lookup_join
from toolscape.operators.quantiles import exact_quantiles, get_column_stat

Edges = Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class QuantileBinner:
    """Bins values into tiers named ``labels``, with edges at the quantiles ``probabilities``, from 0 to 1.

    In every method, ``tier_columns`` maps each output column to its source column.
    """

    probabilities: Sequence[float]
    labels: Sequence[str]

    def edge_table(
        self, df: DataFrame, tier_columns: Mapping[str, str], by: Sequence[str] = ()
    ) -> DataFrame:
        """Compute one row of bin edges per group and source column."""
        return exact_quantiles(
            df,
            by,
            list(tier_columns.values()),
            dict(zip(self._names, self.probabilities)),
        )

    def read_edges(self, edges_df: DataFrame) -> Edges:
        """Collect an ungrouped ``edge_table`` into a mapping from column name to bin edges."""
        return {
            row.column_name: [row[name] for name in self._names]
            for row in edges_df.collect()
        }

    def by_edges(
        self, df: DataFrame, tier_columns: Mapping[str, str], edges: Edges
    ) -> DataFrame:
        """Assign tiers using precomputed bin edges, which may come from another table."""
        for name, column in tier_columns.items():
            edge_values = edges.get(column, [None] * len(self.probabilities))
            edge_literals = [lit(value).cast("double") for value in edge_values]
            df = df.withColumn(
                name, quantile_tier(col(column), edge_literals, self.labels)
            )
        return df

    def overall(self, df: DataFrame, tier_columns: Mapping[str, str]) -> DataFrame:
        """Assign tiers using the quantiles of the whole table."""
        return self.by_edges(
            df, tier_columns, self.read_edges(self.edge_table(df, tier_columns))
        )

    def within(
        self, df: DataFrame, tier_columns: Mapping[str, str], by: Sequence[str]
    ) -> DataFrame:
        """Assign tiers using the quantiles of each row's group."""
        edges_df = (
            self.edge_table(df, tier_columns, by)
            .groupBy(*by)
            .agg(
                *(
                    array(
                        *(get_column_stat(column, edge) for edge in self._names)
                    ).alias(name)
                    for name, column in tier_columns.items()
                )
            )
        )
        tiered_df = lookup_join(df, edges_df, by, match_nulls=True)
        for name, column in tier_columns.items():
            group_edges = [col(name)[index] for index in range(len(self.probabilities))]
            tiered_df = tiered_df.withColumn(
                name, quantile_tier(col(column), group_edges, self.labels)
            )
        return tiered_df

    @property
    def _names(self) -> list[str]:
        return [f"edge_{index}" for index in range(len(self.probabilities))]
