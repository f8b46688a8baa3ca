"""Test encoding against brute-force search and the SentencePiece library, and decoding with round trips."""

import base64
import random
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from toolscape.llm.double_array import NO_KEY, DoubleArrayTrie
from toolscape.llm.sentence_pieces import UnigramEncoder, decode, encode
from toolscape.llm.vocabulary import PieceModel, default_model_path, read_piece_model
from toolscape.sources.tables import create_small_table


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return read_piece_model()


@settings(deadline=None)
@given(
    st.sets(st.text("ab\x00é", min_size=1, max_size=4)), st.text("ab\x00é", max_size=20)
)
def test_trie_finds_all_key_occurrences(keys, text):
    values = {key.encode(): value for value, key in enumerate(keys)}
    data = text.encode()
    matches = DoubleArrayTrie(values).matches(np.frombuffer(data + b"\xff", np.uint8))
    actual = {
        (end, value)
        for ends, key_ids in matches
        for end, value in zip(ends, key_ids)
        if value != NO_KEY
    }
    ends = range(len(data) + 1)
    assert actual == {
        (end, value)
        for key, value in values.items()
        for end in ends
        if data[:end].endswith(key)
    }


@settings(deadline=None)
@given(
    st.dictionaries(st.text("aé ", min_size=1, max_size=3), st.integers(-9, -1)),
    st.text("aé ", max_size=8),
)
def test_encoder_selects_highest_scoring_segmentation(scores, text):
    scores = dict.fromkeys("aé ", -5) | scores
    pieces = list(scores)
    model = PieceModel(
        {piece: index for index, piece in enumerate(pieces)},
        [],
        len(pieces),
        [*scores.values(), 0],
    )
    chosen = [
        pieces[piece_id]
        for piece_id in UnigramEncoder(model).encode([f"a{text}".encode()])[0].as_py()
    ]
    padded = f" a{text}"
    splits = (
        [0, *np.flatnonzero(mask) + 1, len(padded)]
        for mask in product([0, 1], repeat=len(padded) - 1)
    )
    totals = (
        sum(scores.get(padded[start:end], -1000) for start, end in pairwise(offsets))
        for offsets in splits
    )
    assert "".join(chosen) == padded
    assert sum(map(scores.get, chosen)) == max(totals)


def test_path_scores_match_sentencepiece_in_unigram_mode(model, tmp_path):
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    proto.ParseFromString(
        SentencePieceProcessor(model_file=default_model_path()).serialized_model_proto()
    )
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for piece, score in zip(proto.pieces, model.log_scores):
        piece.score = score
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    unigram = read_piece_model(str(path))
    texts = [row["text"] for row in read_sample_rows("documents")]
    encoded = (
        UnigramEncoder(unigram).encode([text.encode() for text in texts]).to_pylist()
    )
    for actual, expected in zip(
        encoded, SentencePieceProcessor(model_file=str(path)).encode(texts), strict=True
    ):
        assert np.take(unigram.log_scores, actual).sum() == pytest.approx(
            np.take(unigram.log_scores, expected).sum()
        )


def reference_viterbi(text: str, model: PieceModel) -> list[int]:
    """Return the piece IDs of the Viterbi path, computed character by character without splitting the text."""
    padded = f" {text}"
    unknown_score = float(np.float32(min(model.log_scores) - 10))
    paths = [(0.0, [])]
    for end, char in enumerate(padded, 1):
        byte_fallback = (
            paths[-1][0] + unknown_score,
            paths[-1][1] + [model.byte_ids[byte] for byte in char.encode()],
        )
        candidates = [] if char in model.text_ids else [byte_fallback]
        for start in reversed(range(end)):
            if (piece_id := model.text_ids.get(padded[start:end])) is not None:
                score, ids = paths[start]
                candidates.append(
                    (
                        score + float(np.float32(model.log_scores[piece_id])),
                        [*ids, piece_id],
                    )
                )
        paths.append(max(candidates, key=lambda path: path[0]))
    return paths[-1][1]


def test_splitting_preserves_ids_for_unspaced_text_and_tied_scores(model):
    rng = random.Random(0)
    texts = [
        "".join(chr(rng.randrange(0x4E00, 0x5000)) for _ in range(400)),
        base64.b64encode(rng.randbytes(400)).decode(),
        *(
            "".join(f"word{char * length} " for length in range(1, 20))
            for char in "!*#=.ao"
        ),
    ]
    encoded = UnigramEncoder(model).encode([text.encode() for text in texts])
    assert encoded.to_pylist() == [reference_viterbi(text, model) for text in texts]


def test_edge_case_texts_round_trip(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "piece_ids", "decoded"
    )
    rows = decode(encode(docs, model), model).collect()
    processor = SentencePieceProcessor(model_file=default_model_path())
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert (
            row.decoded == (row.text or "") == (processor.decode(row.piece_ids) or "")
        )
        assert (row.n_pieces, row.n_byte_pieces) == (
            len(row.piece_ids),
            sum(map(processor.is_byte, row.piece_ids)),
        )
        assert row["a.b"] == "mine"


def test_ties_and_unknown_characters_without_byte_fallback():
    model = PieceModel({" ": 1, "a": 2, "aa": 3}, [], 0, [0, -1, -1, -2])
    assert UnigramEncoder(model).encode([b"aa", b"", "a日".encode()]).to_pylist() == [
        [1, 2, 2],
        [],
        [1, 2, 0],
    ]


def test_decode_handles_null_control_and_invalid_ids(spark, model):
    word_id = model.text_ids[" the"]
    lead_byte_id = model.byte_ids[0xC3]
    control_id = 1
    id_lists = [
        None,
        [],
        [control_id, word_id, word_id],
        [word_id, None],
        [word_id, -1, 10**6],
        [lead_byte_id],
    ]
    decoded = decode(
        create_small_table(
            spark, [(ids,) for ids in id_lists], "piece_ids array<int>"
        ).coalesce(1),
        model,
    )
    assert [row.decoded for row in decoded.collect()] == [
        "",
        "",
        "the the",
        "the ⁇ ",
        "the ⁇  ⁇ ",
        "�",
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert decode(encode(documents(spark, []), model), model).collect() == []
