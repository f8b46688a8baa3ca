"""Test the toxicity and quality classifiers on held-out labels, along with their underlying models."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import sorted_rows, sample_dir
from toolscape.llm import linear
from toolscape.llm.documents import deduplicate_rows
from toolscape.llm.label_model import estimate_accuracies
from toolscape.llm.quality_classifier import fit_quality, score_quality
from toolscape.llm.queries import toxicity_model, toxicity_scores
from toolscape.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    log_count_ratios,
    score_toxicity,
)
from toolscape.sources.tables import load_raw_table, create_small_table


def make_toxic(text: str) -> str:
    """Append a synthetic toxic word to every sentence."""
    return text.replace(".", " Grobnix.")


def test_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([1, -1], (50_000, 1), p=[0.8, 0.2])
    votes = (
        true_labels
        * np.where(rng.random((50_000, 4)) < accuracies, 1, -1)
        * (rng.random((50_000, 4)) < 0.6)
    )
    assert estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.02)


def test_fits_soft_labels_with_bounded_memory(spark):
    def one_hot(index: int) -> linear.Features:
        return np.array([index], np.int32), np.ones(1, np.float32)

    def fit_predict(**kwargs: int) -> list[float]:
        scorer = linear.fit_scorer(
            sample, col("id"), one_hot, linear.constant_scorer(4, 0.5), 1e-6, **kwargs
        )
        return [
            scorer.probability(one_hot(index))
            for index in np.flatnonzero(scorer.weights)
        ]

    sample = linear.sample_distinct(
        spark.range(40).selectExpr("id % 4 AS id", "(id % 4 + 1) / 5 AS target"), 9
    )
    assert fit_predict() == pytest.approx([0.2, 0.4, 0.6, 0.8], abs=0.01)
    assert len(fit_predict(max_values=2)) == 2


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    dfs = (
        spark.range(900, numPartitions=n_partitions).selectExpr("id % 300 AS n")
        for n_partitions in (1, 7)
    )
    single_partition, multi_partition = (
        sorted_rows(linear.sample_distinct(df, 50)) for df in dfs
    )
    assert len(single_partition) == 50 and single_partition == multi_partition


def test_deduplicates_rows_without_merging_hash_collisions(either):
    # Hashing skips nulls, so the last two rows collide.
    rows = [("one", "x"), ("one", "y"), (None, None), ("two", None), (None, "two")]
    df = create_small_table(
        either, rows + rows[:1] * 30 + rows[2:3], "row string, digest string"
    ).coalesce(3)
    assert Counter(map(tuple, deduplicate_rows(df).collect())) == Counter(rows)


def test_zeroes_uninformative_log_count_ratios():
    ratios = log_count_ratios(np.array([[0, 50, 1, 949], [50, 0, 3, 947]]))
    assert ratios == pytest.approx([np.log(101), -np.log(101), 0, 0])


def test_predicts_toxicity_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", "sf0.1")
    }
    rows = toxicity_scores(spark, sample_dir("sf0.1")).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    flagged = [
        [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    ]
    assert np.mean(flagged[0]) < 0.01 and np.mean(flagged[1]) > 0.9


def test_excludes_held_out_labels_from_training(spark):
    docs, labels = (
        load_raw_table(spark, sample_dir("sf0.001"), name)
        for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "toxic", expr("IF(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    )
    baseline = toxicity_model(docs, labels)
    retrained = toxicity_model(docs.repartition(3), flipped_labels)
    assert baseline.scorer.weights.any() and np.array_equal(
        baseline.scorer.weights, retrained.scorer.weights
    )


def test_toxicity_classifier_handles_edge_case_rows(spark):
    examples = [(generate_text(seed), 0) for seed in range(100, 160)] + [
        (make_toxic(generate_text(seed)), 1) for seed in range(200, 220)
    ]
    examples += [
        (None, 0),
        ("", 0),
        (generate_text(7), None),
        (generate_text(8), 2),
        *[(make_toxic(generate_text(9)), 1)] * 500,
    ]
    model = fit_toxicity(
        with_conflicting_columns(
            create_small_table(spark, examples, "text string, toxic int"),
            "target",
            "draw",
        )
    )
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                (7, make_toxic(generate_text(1))),
                (8, make_toxic(generate_text(2, 30_000))),
            ],
        ),
        "score",
    )
    non_toxic_df = drop_toxic(docs, model)
    assert sorted_rows(non_toxic_df) == sorted_rows(
        docs.filter("text IS NULL OR text NOT LIKE '%Grobnix%'")
    )
    null_row, empty_row = (
        score_toxicity(docs, model).filter("doc_id IN (1, 2)").collect()
    )
    assert 0 < null_row.score == empty_row.score < 0.3


def test_models_trained_on_empty_input_reject_nothing(spark):
    empty_df = documents(spark, [])
    one_row_df = documents(spark, [(1, generate_text(1))])
    toxicity = fit_toxicity(empty_df.withColumn("toxic", lit(1)))
    quality = fit_quality(empty_df)
    assert (
        score_toxicity(empty_df, toxicity).collect()
        == score_quality(empty_df, quality).collect()
        == []
    )
    assert (
        score_toxicity(one_row_df, toxicity).first().predicted,
        score_quality(one_row_df, quality).first().kept,
    ) == (0, True)


def test_weakly_supervised_model_matches_ground_truth_and_scores_edge_case_rows(spark):
    samples = [
        (10_000 + row["doc_id"], row["text"])
        for row in read_sample_rows("documents", "sf0.01")
    ]
    docs = with_conflicting_columns(
        documents(spark, samples + EDGE_CASE_ROWS), "kept", "votes", "n_words"
    )
    model = fit_quality(docs, max_examples=600)
    rows = score_quality(docs, model).drop("text").collect()
    assert len(rows) == len(samples + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 and row.votes == "mine" for row in rows
    )
    assert [row.score for row in rows if row.doc_id in (1, 2, 3)] == [0, 0, 0]
    assert all(row.kept for row in rows if row.doc_id in (7, None))
    labels = {
        10_000 + row["doc_id"]: row["quality"]
        for row in read_sample_rows("labels", "sf0.01")
    }
    kept_by_label = [
        [row.kept for row in rows if labels.get(row.doc_id) == label]
        for label in (0, 1)
    ]
    assert np.mean(kept_by_label[0]) < 0.1 and np.mean(kept_by_label[1]) > 0.97
    assert len(set(model.labels.accuracies.values())) > 3
