"""Brute-force, single-machine reference implementations for results that cannot be expressed in SQL."""

import re
import unicodedata
from collections.abc import Hashable, Iterable

import numpy as np
import pandas as pd


def listings(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/listings.parquet").sort_values("listing_id")


def tools(data_dir: str) -> pd.DataFrame:
    return (
        listings(data_dir)
        .drop_duplicates("tool_name")
        .set_index("listing_id", drop=False)
        .rename_axis(None)
    )


def updates(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/listing_updates.parquet").drop_duplicates(
        "update_id"
    )


def name_key(name: str | None) -> str | None:
    return " ".join(unicodedata.normalize("NFKC", name or "").lower().split()) or None


def website_key(website: str | None) -> str | None:
    address = re.sub("^https?://", "", (website or "").lower().strip(" ")).removeprefix(
        "www."
    )
    key = re.split("[?#]", address)[0].rstrip("/")
    return key if "." in key else None


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def lowest_connected(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the minimum node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def knn_distances(points: np.ndarray, k: int) -> np.ndarray:
    """Return each point's distances to its k nearest neighbours, in ascending order."""
    return np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[1 : k + 1] for point in points]
    )


def is_approx_quantile(
    values: pd.Series, estimate: float, quantile: float, rank_error: float
) -> bool:
    """Return whether ``estimate`` is the given quantile of the non-null values, within ``rank_error``."""
    non_null = values.dropna()
    return (
        non_null.min() <= estimate <= non_null.max()
        and (non_null < estimate).sum() <= (quantile + rank_error) * len(non_null) + 1
        and (non_null <= estimate).sum() >= (quantile - rank_error) * len(non_null) - 1
    )
