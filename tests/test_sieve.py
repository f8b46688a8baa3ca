import pytest

from tests.support import sorted_rows
from toolscape.operators.joins import lookup_join, sparse_join
from toolscape.operators.sieve import KeySieve
from toolscape.sources.scratch import store


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    key_filter = KeySieve.of(store(spark.range(1000)), ["id"])
    matched_ids = {
        row.id
        for row in key_filter.caught(
            spark.range(20_000).selectExpr("int(id)")
        ).collect()
    }
    assert matched_ids >= set(range(1000)) and len(matched_ids) < 1400


@pytest.mark.parametrize(
    ("how", "match_nulls"),
    [("left", False), ("inner", True), ("semi", False), ("anti", True)],
)
def test_sparse_join_matches_lookup_join(spark, cramped, how, match_nulls):
    def run_join(join_fn, session):
        df = session.range(3000).selectExpr("id", "nullif(id % 1000, 7) AS key")
        lookup = session.range(400).selectExpr(
            "nullif(id DIV 2, 7) AS key", "id AS value"
        )
        return sorted_rows(join_fn(df, lookup, ["key"], how, match_nulls))

    assert run_join(sparse_join, cramped) == run_join(lookup_join, spark)
