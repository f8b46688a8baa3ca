"""Test WordPiece token counts against naive greedy matching and the Hugging Face tokenizer."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from toolscape.llm.token_counts import LongestMatchAutomaton, count_tokens
from toolscape.llm.vocabulary import read_word_pieces

WORDS = st.text("abc", min_size=1, max_size=4)


def greedy_token_count(word: str, pieces: set[str]) -> int | None:
    count, prefix = 0, ""
    while word:
        length = max(
            (end for end in range(1, len(word) + 1) if prefix + word[:end] in pieces),
            default=0,
        )
        if not length:
            return None
        count, prefix, word = count + 1, "##", word[length:]
    return count


@given(
    st.sets(WORDS, max_size=12),
    st.sets(WORDS, max_size=20),
    st.lists(st.text("abc", min_size=1, max_size=14)),
)
def test_automaton_counts_match_greedy_reference(initial_pieces, continuations, words):
    pieces = initial_pieces | {f"##{piece}" for piece in continuations}
    automaton = LongestMatchAutomaton(pieces)
    assert [automaton.count(word) for word in words] == [
        greedy_token_count(word, pieces) for word in words
    ]


@pytest.mark.parametrize(
    ("word", "count"),
    [("abcdx", 1), ("abcdy", 3), ("abcdz", 4), ("abcd", None), ("b", None)],
)
def test_failure_transition_pops_multiple_pieces(word, count):
    assert (
        LongestMatchAutomaton(["a", "abcdx", "##b", "##c", "##cdy", "##dz"]).count(word)
        == count
    )


def test_counts_match_wordpiece_tokenizer(spark):
    pieces = read_word_pieces()
    vocab = {piece: index for index, piece in enumerate(["[UNK]", *pieces])}
    tokenizer = Tokenizer(
        models.WordPiece(vocab, unk_token="[UNK]", max_input_chars_per_word=1000)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    rows = (
        [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
        + EDGE_CASE_ROWS[:-1]
        + [(0, "a𝔘b c")]
    )
    actual = count_tokens(documents(spark, rows), pieces).collect()
    assert len(actual) == len(rows)
    for row in actual:
        encoded = tokenizer.encode(row.text or "")
        assert row[-3:] == (
            len(set(encoded.word_ids)),
            len(encoded.ids),
            encoded.ids.count(0),
        )


def test_tokenizes_very_long_word_and_preserves_other_columns(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("x\n##xx\n##x\n")
    docs = with_conflicting_columns(
        documents(spark, [(1, "x" * 1_000_001)]), "n_tokens"
    )
    counts_df = count_tokens(docs, read_word_pieces(str(tmp_path / "vocab.txt")))
    assert counts_df.columns == [*docs.columns, "n_words", "n_unknown"]
    assert tuple(counts_df.select("n_tokens", "`a.b`", "_").first()) == (
        500_001,
        "mine",
        "mine",
    )


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), ["a"]).collect() == []
