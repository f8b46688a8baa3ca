"""SentencePiece encoding and decoding using unigram Viterbi search (Kudo, 2018)."""

from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from toolscape.llm.documents import text_or_empty
from toolscape.llm.double_array import NO_KEY, DoubleArrayTrie
from toolscape.llm.tasks import with_computed_batches
from toolscape.llm.vocabulary import PieceModel

# SentencePiece scores an unknown character this far below the rarest piece and decodes it as UNKNOWN_TEXT.
_UNKNOWN_PENALTY = 10.0
UNKNOWN_TEXT = " ⁇ "
# This byte never occurs in valid UTF-8.
_SEPARATOR = 0xFF
_SEGMENT_BATCH_SIZE = 4096


def encode(docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """Add ``piece_ids`` (the segmentation with the highest total log score), ``n_pieces`` and ``n_byte_pieces``.

    A space is prepended to the text; no other normalisation is applied. Out-of-vocabulary characters are
    encoded as UTF-8 bytes, or as the unknown piece if the model has no byte fallback. Literal space markers
    are handled the same way, so they survive decoding. Ties are broken in favour of the shorter last piece.

    Null and empty texts have no pieces, and long texts are not truncated. Rows, including duplicates, are
    encoded independently without a shuffle, so empty input gives empty output. Existing columns with any
    of the three names are replaced; others are preserved.
    """
    encoder = UnigramEncoder(model)
    is_byte_piece = np.isin(np.arange(len(model.log_scores)), model.byte_ids)

    def encode_batch(texts: pa.BinaryArray) -> pa.StructArray:
        ids = encoder.encode(texts.to_pylist())
        offsets = ids.offsets.to_numpy()
        cumulative_byte_pieces = np.searchsorted(
            np.flatnonzero(is_byte_piece[ids.values.to_numpy()]), offsets
        )
        columns = [
            ids,
            np.diff(offsets).astype(np.int64),
            np.diff(cumulative_byte_pieces),
        ]
        return pa.StructArray.from_arrays(
            columns, ["piece_ids", "n_pieces", "n_byte_pieces"]
        )

    schema = "piece_ids array<int>, n_pieces bigint, n_byte_pieces bigint"
    return with_computed_batches(
        docs, text_or_empty(text_col).cast("binary"), encode_batch, schema
    )


def decode(
    encoded_df: DataFrame, model: PieceModel, ids_col: str = "piece_ids"
) -> DataFrame:
    """Add or replace ``decoded``, the text for each list of ids, without the leading space added by ``encode``.

    Space markers become spaces, byte pieces become bytes, and control pieces are dropped. Invalid UTF-8
    decodes to U+FFFD, and null or out-of-range ids decode to the unknown piece. A null list gives an
    empty string. Rows and other columns are handled as in ``encode``.
    """
    piece_bytes = [b""] * len(model.log_scores)
    piece_bytes[model.unknown_id] = UNKNOWN_TEXT.encode()
    for piece, piece_id in model.text_ids.items():
        piece_bytes[piece_id] = piece.encode()
    for byte, piece_id in enumerate(model.byte_ids):
        piece_bytes[piece_id] = bytes([byte])
    id_to_bytes = pa.array(piece_bytes, pa.binary())
    unknown_id = model.unknown_id

    def decode_batch(id_lists: pa.ListArray) -> pa.StructArray:
        raw_ids = id_lists.values.fill_null(unknown_id).to_numpy()
        valid_ids = np.where(
            (raw_ids >= 0) & (raw_ids < len(id_to_bytes)), raw_ids, unknown_id
        )
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, id_to_bytes.take(valid_ids)), b""
        )
        texts = [
            data.decode(errors="replace").removeprefix(" ")
            for data in text_bytes.to_pylist()
        ]
        return pa.StructArray.from_arrays([pa.array(texts, pa.string())], ["decoded"])

    return with_computed_batches(
        encoded_df, col(ids_col), decode_batch, "decoded string"
    )


class UnigramEncoder:
    """Viterbi search over the lattice of matching pieces, vectorised across a batch of texts.

    Each lattice edge is a piece id or a raw byte, with bytes numbered after the pieces. The first byte of
    a character carries the unknown-character score, and continuation bytes score 0.
    """

    def __init__(self, model: PieceModel):
        self._trie = DoubleArrayTrie(
            {piece.encode(): piece_id for piece, piece_id in model.text_ids.items()}
        )
        self._first_byte = len(model.log_scores)
        is_lead_byte = np.arange(256) >> 6 != 0b10
        byte_scores = np.where(
            is_lead_byte, min(model.log_scores) - _UNKNOWN_PENALTY, 0
        )
        byte_ids = model.byte_ids or np.where(is_lead_byte, model.unknown_id, NO_KEY)
        # float32 scores sum exactly in float64, so rounding errors cannot affect tie-breaking.
        self._edge_scores = np.concatenate(
            [model.log_scores, byte_scores, [-np.inf]]
        ).astype(np.float32)
        self._edge_ids = np.concatenate([np.arange(self._first_byte), byte_ids]).astype(
            np.int32
        )
        self._in_no_piece = np.ones((256, 256), bool)
        for pair in {
            pair for piece in model.text_ids for pair in pairwise(piece.encode())
        }:
            self._in_no_piece[pair] = False

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode texts as piece ids, splitting at byte pairs that occur in no piece, since no edge can span them.

        Each distinct segment is searched only once, and segments stay short even in scripts without spaces.
        """
        prefixed_texts = [text and b" " + text for text in texts]
        data = np.frombuffer(b"".join(prefixed_texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, prefixed_texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._in_no_piece[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        path_batches = map(
            self._best_paths,
            batched(segments.dictionary.to_pylist(), _SEGMENT_BATCH_SIZE),
        )
        paths = (
            pa.chunked_array(path_batches, pa.list_(pa.int32()))
            .combine_chunks()
            .take(segments.indices)
        )
        return pa.ListArray.from_arrays(
            paths.offsets.take(np.searchsorted(boundaries, text_offsets)), paths.values
        )

    def _best_paths(self, segments: tuple[bytes, ...]) -> pa.ListArray:
        data = np.frombuffer(bytes([_SEPARATOR]).join([*segments, b""]), np.uint8)
        is_end = data == _SEPARATOR
        is_start = np.roll(is_end, 1)
        lattice = self._lattice(data)
        lengths = np.arange(1, lattice.shape[1] + 1)
        best_scores = np.zeros(len(data))
        best_lengths = np.zeros(len(data), np.int32)
        positions = np.flatnonzero(is_start)
        while len(positions := positions[~is_end[positions]] + 1):
            scores = best_scores.take(
                positions[:, None] - lengths, mode="clip"
            ) + self._edge_scores.take(lattice[positions])
            best_idx = scores.argmax(axis=1)
            best_scores[positions], best_lengths[positions] = (
                scores[np.arange(len(positions)), best_idx],
                best_idx + 1,
            )
        on_path = is_end.copy()
        positions = np.flatnonzero(is_end)
        while len(
            positions := (prev_positions := positions - best_lengths[positions])[
                ~is_start[prev_positions]
            ]
        ):
            on_path[positions] = True
        ends = np.flatnonzero(on_path)
        ids = self._edge_ids[lattice[ends, best_lengths[ends] - 1]]
        offsets = np.searchsorted(
            ends[ids != NO_KEY], np.append(np.flatnonzero(is_start), len(data))
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids[ids != NO_KEY])

    def _lattice(self, data: np.ndarray) -> np.ndarray:
        """Build the lattice, where ``[end, length - 1]`` holds the edge covering those bytes, or ``NO_KEY``."""
        matches = list(self._trie.matches(data))
        lattice = np.full((len(data), len(matches)), NO_KEY, np.int32)
        for column, (ends, piece_ids) in enumerate(matches):
            lattice[ends, column] = piece_ids
        unmatched = np.flatnonzero(lattice[:, 0] == NO_KEY)
        lattice[unmatched, 0] = data[unmatched - 1].astype(np.int32) + self._first_byte
        return lattice
