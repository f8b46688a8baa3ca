"""Test spaced-seed contamination detection against a brute-force sliding-window reference."""

import random
import re
from collections import Counter
from itertools import combinations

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
from tests.support import plan, sorted_rows, sample_dir
from toolscape.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from toolscape.llm.queries import benchmark_contamination
from toolscape.sources.tables import create_small_table

BENCHMARK_TOKENS = [f"w{i}" for i in range(13)]


def benchmark(spark, *items):
    return create_small_table(spark, items, "item_id bigint, text string").coalesce(1)


def tokens(text: str) -> np.ndarray:
    return np.array(
        [hash(token) for token in re.findall(r"[^\W_]+", text.lower())], np.int64
    )


def overlaps(doc_tokens: np.ndarray, item_tokens: np.ndarray) -> bool:
    matches = np.pad(doc_tokens[:, None] == item_tokens, 12).astype(np.int8)
    n_rows, n_cols = matches.shape
    diagonal_sums = sum(
        matches[step : n_rows - 12 + step, step : n_cols - 12 + step]
        for step in range(13)
    )
    return len(item_tokens) > 0 and diagonal_sums.max() >= min(len(item_tokens), 11)


def reference_item_ids(docs, items) -> list[tuple]:
    items = [(item_id, tokens(text)) for item_id, text in items]
    texts = [(doc_id, tokens(text)) for doc_id, text in docs]
    return [
        (doc_id, [item_id for item_id, item in items if overlaps(text, item)])
        for doc_id, text in texts
    ]


def test_matches_brute_force_on_sample_documents(spark):
    docs = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    expected = reference_item_ids(
        docs, [tuple(row.values()) for row in read_sample_rows("benchmark")]
    )
    assert any(item_ids for _, item_ids in expected)
    assert (
        sorted_rows(
            benchmark_contamination(spark, sample_dir("sf0.001")).select(
                "doc_id", "item_ids"
            )
        )
        == expected
    )


def test_matches_brute_force_on_random_edits(either):
    rng = random.Random(0)
    items = [(i, generate_text(i, rng.randint(6, 30))) for i in range(12)]
    docs = []
    for i in range(200):
        words = [
            word if rng.random() > 0.2 else "other"
            for word in rng.choice(items)[1].split()
        ]
        docs.append(
            (
                i,
                " ".join(
                    [
                        generate_text(99, i % 3),
                        *words[i % 4 :],
                        generate_text(98, i % 2),
                    ]
                ).upper(),
            )
        )
    flagged = flag_contamination(documents(either, docs), benchmark(either, *items))
    assert sorted_rows(flagged.select("doc_id", "item_ids")) == reference_item_ids(
        docs, items
    )


def test_tolerates_two_substitutions_but_not_three(spark):
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (
            len(edit),
            " ".join(
                "x" if i in edit else word for i, word in enumerate(BENCHMARK_TOKENS)
            ),
        )
        for edit in edits
    ]
    flagged = flag_contamination(
        documents(spark, rows), benchmark(spark, (1, " ".join(BENCHMARK_TOKENS)))
    )
    assert Counter(sorted_rows(flagged.drop("item_ids"))) == {
        (2, True, 11): 78,
        (3, False, 0): 286,
    }


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    leak = " ".join(BENCHMARK_TOKENS)
    null_id_text = generate_text(50, 9)
    contaminated = [
        (7, leak),
        (None, leak),
        (8, f"{generate_text(1, 30_000)} {leak}"),
        (9, null_id_text),
        (9, null_id_text),
    ]
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + contaminated), "seed", "item_id", "tokens"
    )
    items = with_conflicting_columns(
        benchmark(
            spark,
            (5, leak),
            (4, leak),
            (None, null_id_text),
            (6, None),
            (7, ""),
            (8, "One"),
        )
    )
    flagged = (
        flag_contamination(docs, items)
        .filter("contaminated")
        .select("doc_id", "item_ids")
    )
    assert sorted_rows(flagged) == [
        (None, [4, 5]),
        (4, [8]),
        (7, [4, 5]),
        (8, [4, 5]),
        (9, []),
        (9, []),
    ]
    clean_df = drop_contaminated(docs, items)
    expected = Counter(EDGE_CASE_ROWS) - Counter([(4, "One")])
    assert (clean_df.columns, Counter(row[:2] for row in clean_df.collect())) == (
        docs.columns,
        expected,
    )


def test_reports_all_items_sharing_a_passage(either):
    context = generate_text(1, 60)
    items = benchmark(
        either, *((i, f"{context} {generate_text(10 + i, 15)}") for i in range(3))
    )
    docs = documents(
        either, [(1, " ".join(context.split()[10:30])), (2, generate_text(12, 15))]
    )
    assert sorted_rows(
        flag_contamination(docs, items).select("doc_id", "item_ids")
    ) == [(1, [0, 1, 2]), (2, [2])]
    pairs = find_overlaps(docs, items).select("document.doc_id", "item_id").distinct()
    assert sorted_rows(pairs) == [(1, 0), (1, 1), (1, 2), (2, 2)]


def test_short_items_require_exact_token_match(either):
    items = [
        (size, " ".join(f"s{size}w{i}" for i in range(size))) for size in range(1, 9)
    ]
    docs = [
        (
            size,
            f"{generate_text(size, 20)} {text.upper()}! {generate_text(0, size % 2)}",
        )
        for size, text in items
    ]
    docs += [
        (10 + size, text.replace(f"w{size // 2}", "other")) for size, text in items
    ]
    flagged = flag_contamination(
        documents(either, docs), benchmark(either, *items)
    ).filter("contaminated")
    assert sorted_rows(flagged.drop("contaminated")) == [
        (size, [size], size) for size, _ in items
    ]


def test_tokenizes_unsegmented_scripts_by_character(spark):
    # The questions are synthetic.
    chinese = "小明有三个苹果又买了五个请问现在一共有几个"
    japanese = "この町でいちばん高いタワーはどれですか"
    thai = "แมวตัวนี้ชอบกินปลาอะไร"
    docs = [
        (1, f"例题{chinese.replace('五', '六')}呢"),
        (2, f"Q1{japanese}と聞いた"),
        (3, f"ถามว่า{thai}"),
        (4, chinese[:9]),
    ]
    flagged = flag_contamination(
        documents(spark, docs), benchmark(spark, (1, chinese), (2, japanese), (3, thai))
    )
    assert sorted_rows(flagged.select("doc_id", "item_ids")) == [
        (1, [1]),
        (2, [2]),
        (3, [3]),
        (4, []),
    ]


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, generate_text(1))]), benchmark(spark)
        ).count()
        == 1
    )
    assert (
        flag_contamination(
            documents(spark, []), benchmark(spark, (1, generate_text(1)))
        ).collect()
        == []
    )


def test_find_overlaps_uses_no_python_udf_or_shuffle(spark):
    overlaps_df = find_overlaps(
        documents(spark, EDGE_CASE_ROWS[:5]), benchmark(spark, (1, generate_text(1)))
    )
    assert not uses_python_udf(overlaps_df) and "hashpartitioning" not in plan(
        overlaps_df
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss overlaps"):
        OverlapRule(masks=("111111",))
