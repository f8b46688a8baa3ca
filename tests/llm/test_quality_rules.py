"""Test text statistics against SQL, and robust distances against a sort-based reference implementation."""

import duckdb
import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    uses_python_udf,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir
from toolscape.llm.quality_rules import BASE_RULES_SQL, apply_quality_rules
from toolscape.llm.queries import quality_verdicts
from toolscape.llm.robust_distance import (
    chi_square_cdf,
    chi_square_quantile,
    fit_robust_estimates,
    with_distance,
)
from toolscape.llm.text_statistics import with_statistics
from toolscape.sources.tables import create_small_table


def reference_distances(points: np.ndarray) -> np.ndarray:
    """Compute squared robust distances using MCD concentration steps on the exact nearest 75%, with random restarts."""
    n_points, n_dims = points.shape

    def estimate(subset: np.ndarray, fraction: float) -> tuple[float, np.ndarray]:
        scale = fraction / chi_square_cdf(
            chi_square_quantile(fraction, n_dims), n_dims + 2
        )
        covariance = scale * np.cov(points[subset].T, bias=True) + np.eye(n_dims)
        centred = points - points[subset].mean(axis=0)
        return np.linalg.det(covariance), (
            centred @ np.linalg.inv(covariance) * centred
        ).sum(axis=1)

    def run_concentration_steps(seed: int) -> tuple[float, np.ndarray]:
        result = estimate(
            np.random.default_rng(seed).choice(n_points, n_dims + 1), 0.75
        )
        for _ in range(30):
            result = estimate(result[1].argsort()[: n_points * 3 // 4], 0.75)
        return result

    _, raw_distances = min(
        map(run_concentration_steps, range(20)), key=lambda result: result[0]
    )
    return estimate(raw_distances <= chi_square_quantile(0.975, n_dims), 0.975)[1]


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(*args) for args in [(0.95, 1), (0.975, 5), (0.5, 2)]]
    assert actual == pytest.approx([3.8415, 12.8325, 1.3863], abs=1e-4)


def test_robust_distance_resists_masking_with_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    correlated = rng.normal(size=(400, 3)) @ np.array([[9, 8, 0], [0, 2, 1], [0, 0, 4]])
    correlated[:80] = rng.normal(size=(80, 3)) + [12, -12, 0]
    cohorts = {
        "tilted": correlated,
        "flat": rng.normal(size=(200, 3)) * [5, 0, 0] + 100,
    }
    rows = [
        (name, i, x.tolist())
        for name, points in cohorts.items()
        for i, x in enumerate(points)
    ]
    df = create_small_table(
        spark, rows, "cohort string, place int, x array<double>"
    ).coalesce(2)
    actual = (
        with_distance(df, fit_robust_estimates(df.drop("place"), 3), 3)
        .toPandas()
        .sort_values("place")
    )
    for name, points in cohorts.items():
        assert actual.distance[actual.cohort == name].to_numpy() == pytest.approx(
            reference_distances(points), 0.1, 0.1
        )
    assert actual.distance[actual.cohort == "tilted"].to_numpy()[
        :80
    ].min() > chi_square_quantile(0.9999, 3)


def test_counts_and_base_rules_match_sql_on_edge_case_and_sample_rows(spark):
    boundary_rows = [
        (20, "a a a a"),
        (21, "a b c\n\na b c\n \n \na b c\r\n#*$%&|<>"),
        (22, generate_text(1, 49)),
        (23, generate_text(1, 50)),
    ]
    samples = [
        (1000 + row["doc_id"], row["text"], row["lang"], row["source"])
        for row in read_sample_rows("documents")
    ]
    docs = documents(spark, EDGE_CASE_ROWS + boundary_rows + samples)
    actual = apply_quality_rules(
        with_conflicting_columns(docs, "words", "kept", "x", "count", "n_words")
    ).toArrow()
    with duckdb.connect() as conn:
        conn.register("documents", docs.toArrow())
        expected = conn.sql(BASE_RULES_SQL).to_arrow_table()
    assert_same_rows(actual.select(expected.column_names), expected)
    by_id = {row["doc_id"]: tuple(row.values())[1:8] for row in actual.to_pylist()}
    assert by_id[1] == (0, 0, 0, 0, 0, True, False)
    assert by_id[21] == (10, 17, 8, 1, 9, True, False)
    assert (by_id[22][-2:], by_id[23][-2:]) == ((True, False), (False, True))


def test_detects_outliers_per_source(distributed):
    def generate_tabular_text(seed: int) -> str:
        return generate_text(seed).replace(" ", " | ")

    rows = [(i, generate_text(i), "en", "news") for i in range(40)]
    rows += [(100 + i, generate_tabular_text(i), "en", None) for i in range(40)]
    rows += [
        (200, generate_tabular_text(50), "en", "news"),
        (201, generate_text(51), "en", None),
        (202, generate_text(52).upper(), "en", "news"),
    ]
    duplicates = [rows[-1]] * 500
    result_df = apply_quality_rules(
        documents(
            distributed,
            [*rows, *duplicates, (300, generate_tabular_text(53), "fr", "news")],
        )
    )
    assert (
        sorted(row.doc_id for row in result_df.where("NOT kept").collect())
        == [200, 201] + [202] * 501
    )


def test_small_sources_fall_back_to_language_or_global_cohort(spark):
    # The synthetic symbol spam is typical for language "xx". Lengths vary because identical statistics are deduplicated.
    def generate_spam(seed: int) -> str:
        return generate_text(seed, 100 + seed).replace(" ", " #$ ")

    rows = [(i, generate_text(i, 100 + i), "en", f"large{i % 2}") for i in range(160)]
    rows += [(200 + i, generate_spam(i), "xx", "large") for i in range(35)]
    rows += [(300 + i, generate_spam(50 + i), "en", "small") for i in range(3)]
    rows += [
        (310, generate_text(310), "en", "small"),
        (320, generate_spam(60), "xx", "small"),
        (321, generate_text(321), "xx", "small"),
    ]
    rows += [
        (330, generate_spam(61), None, None),
        (331, generate_text(331), None, None),
    ]
    results = apply_quality_rules(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in results if not row.kept) == [
        300,
        301,
        302,
        321,
        330,
    ]
    assert all(row.robust_distance is not None for row in results)


def test_detects_outliers_in_table_below_min_cohort_size(spark):
    # The symbol spam is synthetic.
    rows = [(i, generate_text(i)) for i in range(9)] + [
        (9, generate_text(9).replace(" ", " #$ "))
    ]
    assert [
        row.doc_id
        for row in apply_quality_rules(documents(spark, rows)).collect()
        if not row.kept
    ] == [9]


def test_quality_verdicts_match_sample_labels(spark):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows("labels", "sf0.01")
    }
    results = (
        quality_verdicts(spark, sample_dir("sf0.01")).where("NOT base_failed").collect()
    )
    kept_by_label = [
        [row.kept for row in results if labels.get(row.doc_id) == label]
        for label in (0, 1)
    ]
    assert np.mean(kept_by_label[0]) < 0.1 and np.mean(kept_by_label[1]) > 0.99


def test_handles_empty_input_and_uses_no_python_udf(spark):
    result_df = apply_quality_rules(documents(spark, []))
    assert result_df.collect() == []
    assert not uses_python_udf(result_df) and not uses_python_udf(
        with_statistics(documents(spark, EDGE_CASE_ROWS[:5]))
    )
