"""Load vocabularies from existing tokenizer files."""

import math
import os
from dataclasses import dataclass
from pathlib import Path

from sentencepiece import SentencePieceProcessor

# SentencePiece's marker for a space, and WordPiece's prefix for a piece that continues a word.
SPACE_MARKER = "▁"
CONTINUATION = "##"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with plain spaces in place of its space markers."""

    text_ids: dict[str, int]
    # The id of each of the 256 bytes; empty if the model has no byte fallback.
    byte_ids: list[int]
    unknown_id: int
    log_scores: list[float]


def default_model_path() -> str:
    """Return the path of the default SentencePiece model under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_piece_model(path: str | None = None) -> PieceModel:
    """Read a ``.model`` file. Only the driver opens it; tasks receive the vocabulary in their closures.

    A unigram model stores log probabilities, which are used unchanged. A BPE model stores integer merge ranks
    instead and lists its pieces by descending frequency, so their probabilities are estimated with Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path or default_model_path())
    ids = range(model.get_piece_size())
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    text_ids = [
        piece_id
        for piece_id in ids
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = [model.get_score(piece_id) for piece_id in ids]
    if all(score.is_integer() for score in scores):
        harmonic_sum = sum(1 / rank for rank in range(1, len(text_ids) + 1))
        for rank, piece_id in enumerate(text_ids, 1):
            scores[piece_id] = -math.log(rank * harmonic_sum)
    return PieceModel(
        text_ids={
            model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in text_ids
        },
        byte_ids=sorted(filter(model.is_byte, ids), key=model.id_to_piece),
        unknown_id=model.unk_id(),
        log_scores=scores,
    )


def read_word_pieces(path: str | None = None) -> list[str]:
    """Read a WordPiece vocabulary from a ``.txt`` file with one piece per line, or from a SentencePiece model.

    When converting a model, pieces with a leading space marker become word-initial pieces and the rest become
    continuation pieces. Single characters get both forms, as they do in WordPiece vocabularies.
    """
    if path and path.endswith(".txt"):
        return Path(path).read_text(encoding="utf-8").split()
    pieces = set()
    for piece in read_piece_model(path).text_ids:
        stripped = piece.removeprefix(" ")
        if stripped.split() != [stripped]:
            continue
        if stripped != piece or len(stripped) == 1:
            pieces.add(stripped)
        if stripped == piece or len(stripped) == 1:
            pieces.add(CONTINUATION + stripped)
    return sorted(pieces)
