"""Column expressions for binning numeric values and mapping labels."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import create_map, floor, least, lit, try_element_at, when


def fixed_bins(
    value: Column,
    upper_bounds: Sequence[float | Column],
    labels: Sequence[str],
    null_label: str | None = None,
) -> Column:
    """Return the label of the first matching bin. Upper bounds are inclusive, and the last bin is unbounded."""
    label_expr = when(value.isNull(), lit(null_label))
    for upper_bound, label in zip(upper_bounds, labels[:-1], strict=True):
        label_expr = label_expr.when(value <= upper_bound, label)
    return label_expr.otherwise(labels[-1])


def quantile_tier(
    value: Column, edges: Sequence[Column], labels: Sequence[str]
) -> Column:
    """Return a value's tier, given bin edges ordered from minimum to maximum.

    Duplicate edges make the tiers ambiguous, in which case every row gets the middle label.
    """
    strictly_increasing = reduce(
        and_, (lower < upper for lower, upper in pairwise(edges))
    )
    return when(strictly_increasing, fixed_bins(value, edges[1:-1], labels)).otherwise(
        labels[len(labels) // 2]
    )


def equal_width_bin(value: Column, low: float, high: float, num_bins: int) -> Column:
    """Return the 1-based bin index. The last bin includes ``high``; values below ``low`` go in bin 0."""
    bin_index = least(
        floor((value - low) / ((high - low) / num_bins)) + 1, lit(num_bins)
    )
    return when(value < low, 0).when(value <= high, bin_index).cast("int")


def map_labels(value: Column, mapping: Mapping) -> Column:
    """Map values using a small dictionary. Unmapped values become null."""
    map_expr = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(map_expr, value)


def label_position(value: Column, labels: Sequence[str]) -> Column:
    """Return a sort key that puts labels in the given order."""
    return map_labels(value, {label: position for position, label in enumerate(labels)})
