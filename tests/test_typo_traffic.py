from itertools import product

from pyspark.sql.functions import greatest, least

from tests.support import make_listing, sorted_rows, write_tables
from tests.traffic import random_text, traffic
from toolscape.limits import MAX_TASK_ROWS_KEY
from toolscape.operators.typos import one_edit_pairs
from toolscape.plans.matching import near_duplicate_names
from toolscape.sources.tables import create_small_table


def test_names_with_shared_prefix_or_suffix_are_not_shuffled_per_character(
    cramped, tmp_path
):
    names = [random_text(n // 50, 20) + random_text(n % 50, 20) for n in range(2500)]
    names += [name[:-1] for name in names[:100]]
    data_dir = write_tables(
        tmp_path / "in",
        listings=[make_listing(n, name) for n, name in enumerate(names)],
    )
    with traffic(cramped, tmp_path) as io_bytes:
        pairs = sorted_rows(near_duplicate_names(cramped, data_dir))
    assert [pair[:2] for pair in pairs] == [(n, 2500 + n) for n in range(100)]
    assert 0 < io_bytes["shuffled"] < 6 * sum(map(len, names))


def test_one_edit_pairs_returns_each_pair_once_with_skewed_blocking_keys(spark):
    session = spark.newSession()
    session.conf.set(MAX_TASK_ROWS_KEY, 200)
    words = [
        ("".join(word),)
        for size in range(6)
        for word in product("ab\N{ROCKET}", repeat=size)
    ]
    df = create_small_table(session, words, "text string")
    actual = one_edit_pairs(df.union(df), [], "text")
    expected = (
        df.toDF("a").crossJoin(df.toDF("b")).filter("a < b AND levenshtein(a, b) = 1")
    )
    assert sorted_rows(
        actual.select(least("text_a", "text_b"), greatest("text_a", "text_b"))
    ) == sorted_rows(expected)
