"""Encode text to SentencePiece ids using suffix array matching, and decode ids back to text.

Each batch is split at byte boundaries that no piece can span, and its distinct fragments are
concatenated and indexed with one suffix array. A binary search per piece finds its occurrences,
which form the edges of a lattice. The edges are sorted by position and relaxed for all fragments
at once. Encoding uses the SentencePiece package only for normalisation. No shuffle is required.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from dewline.llm.arrays import (
    lengths_to_offsets,
    code_points,
    to_list_array,
    concat_ranges,
    run_start_mask,
    to_string_array,
    to_numpy,
    utf8_bytes,
)
from dewline.llm.frames import arrow_udf_columns, split_batch, sanitize_text
from dewline.llm.piece_model import SPACE_MARK, PieceModel
from dewline.llm.suffix_array import build_suffix_array

MAX_MODEL_BYTES = 256 * 1024 * 1024

# Maximum bytes of fragments per suffix array, unless a single fragment is larger.
_LATTICE_BYTES = 256 * 1024
_ENCODED_TEXT_BYTES = 2 * 1024 * 1024
_DECODED_ID_BYTES = 1024 * 1024
_LAST_CHARACTER = chr(0x10FFFF)


def encode_pieces(
    df: DataFrame, model_file: str, text: str = "text", output_col: str = "piece_ids"
) -> DataFrame:
    """Tokenize a text column into piece ids, matching SentencePiece's output for BPE models.

    Unigram models use the highest-scoring segmentation, with ties going to the longer last piece.
    Null or empty text yields an empty array. Rows are encoded independently, so duplicate rows,
    null ids and empty DataFrames need no special handling. Overwrites ``output_col`` if it exists.
    """
    encoder_factory = _broadcast_coder(
        df, _Encoder(PieceModel(Path(model_file).read_bytes()))
    )
    ids = arrow_udf_columns(
        encoder_factory, sanitize_text(text), "ids ARRAY<INT>", _ENCODED_TEXT_BYTES
    )["ids"]
    return df.withColumn(output_col, ids)


def decode_pieces(
    df: DataFrame, model_file: str, ids: str = "piece_ids", output_col: str = "text"
) -> DataFrame:
    """Decode a column of piece ids to text, overwriting ``output_col`` if it exists.

    Null or empty arrays decode to an empty string, and control ids are skipped. Null and
    out-of-vocabulary ids are treated as unknown, and invalid UTF-8 is replaced with U+FFFD. As in
    SentencePiece, U+2581 decodes to a space.
    """
    decoder_factory = _broadcast_coder(
        df, _Decoder(PieceModel(Path(model_file).read_bytes()))
    )
    data = arrow_udf_columns(
        decoder_factory, col(ids), "data BINARY", _DECODED_ID_BYTES
    )["data"]
    return df.withColumn(output_col, make_valid_utf8(data.cast("string")))


def encode_and_verify(df: DataFrame, model_file: str) -> DataFrame:
    """Add ``piece_ids`` as in ``encode_pieces``, and ``round_trip``: whether they decode to the text.

    Each slice is decoded by the worker that encoded it, avoiding a second transfer to Python.
    """
    model = PieceModel(Path(model_file).read_bytes())
    coder_factory = _broadcast_coder(
        df, partial(_verify_round_trip, _Encoder(model), _Decoder(model))
    )
    schema = "piece_ids ARRAY<INT>, round_trip BOOLEAN"
    return df.withColumns(
        arrow_udf_columns(coder_factory, sanitize_text(), schema, _ENCODED_TEXT_BYTES)
    )


def _verify_round_trip(encode: Callable, decode: Callable, texts: pa.Array) -> dict:
    ids = encode(texts)["ids"]
    decoded = pa.concat_arrays(
        [decode(chunk)["data"] for chunk in split_batch(ids, _DECODED_ID_BYTES)]
    )
    return {"piece_ids": ids, "round_trip": pc.equal(decoded, texts.cast(decoded.type))}


def _broadcast_coder(df: DataFrame, coder: Callable) -> Callable[[], Callable]:
    """Broadcast the coder and return a factory for per-task copies. Executors need no model file."""
    serialized = cloudpickle.dumps(coder)
    if len(serialized) > MAX_MODEL_BYTES:
        raise ValueError("the model is too large to broadcast")
    broadcast = df.sparkSession.sparkContext.broadcast(serialized)
    return lambda: cloudpickle.loads(broadcast.value)


class _Encoder:
    def __init__(self, model: PieceModel) -> None:
        self.model, self.gains = model, model.gains()
        pieces = [model.pieces[piece_id] for piece_id in model.text_ids]
        self.depth = max(map(len, pieces))
        # Suffixes that start with a piece sort between its `lowest` and `highest` bounds.
        order = np.argsort(pieces)
        self.piece_ids = model.text_ids[order]
        self.lowest = np.array(pieces)[order]
        self.highest = np.strings.ljust(self.lowest, self.depth, _LAST_CHARACTER)
        self.lengths = np.ones(len(model.pieces), int)
        self.lengths[self.piece_ids] = np.strings.str_len(self.lowest)
        self.byte_ids = np.flatnonzero(model.is_byte)

        data, offsets = utf8_bytes(pa.array(pieces))
        self.splits = np.ones(2**16, bool)
        self.splits[np.delete(_byte_pairs(data), offsets[1:-1] - 1)] = False
        self.splits &= _is_utf8_start_byte(np.arange(2**16) % 256)

    def __call__(self, texts: pa.Array) -> dict:
        normalize = self.model.processor.normalize
        data, offsets = utf8_bytes(
            pa.array(map(normalize, texts.cast(pa.binary()).to_pylist()))
        )
        split_points = np.ones(len(data) + 1, bool)
        split_points[1:-1] = self.splits[_byte_pairs(data)]
        split_points[offsets] = True
        split_points = np.flatnonzero(split_points)
        fragments = to_string_array(data, split_points).dictionary_encode()
        chunks = [
            self._encode(chunk)
            for chunk in split_batch(fragments.dictionary, _LATTICE_BYTES)
        ]
        encoded = pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()
        encoded = encoded.take(fragments.indices)
        ids = to_numpy(encoded.values)
        offsets = to_numpy(encoded.offsets)[split_points.searchsorted(offsets)]
        if not len(self.byte_ids):
            # Without byte fallback, consecutive unknown characters collapse into one unknown piece.
            keep_mask = np.append(
                run_start_mask(ids) | (ids != self.model.unknown), True
            )
            keep_mask[offsets] = True
            ids = ids[keep_mask[:-1]]
            offsets = lengths_to_offsets(keep_mask)[offsets]
        return {"ids": to_list_array(ids, offsets)}

    def _encode(self, fragments: pa.Array) -> pa.ListArray:
        data, byte_offsets = utf8_bytes(fragments)
        is_char_start = _is_utf8_start_byte(data)
        byte_to_char_offset = lengths_to_offsets(is_char_start)
        char_offsets = byte_to_char_offset[byte_offsets]
        path = self._best_paths(char_offsets, *self._edges(code_points(data)))

        ids = path[byte_to_char_offset[1:] - 1]
        emit_mask = is_char_start & (ids >= 0)
        if len(self.byte_ids):
            is_unknown = ids == self.model.unknown
            ids[is_unknown] = self.byte_ids[data[is_unknown]]
            emit_mask |= is_unknown
        return to_list_array(
            ids[emit_mask].astype(np.int32), lengths_to_offsets(emit_mask)[byte_offsets]
        )

    def _edges(self, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of each piece match, plus unknown edges for out-of-vocabulary characters."""
        order = build_suffix_array(characters, self.depth).order
        windows = sliding_window_view(
            np.pad(characters, (0, self.depth - 1)), self.depth
        )
        suffixes = windows[order].view(self.lowest.dtype)[:, 0]
        first_match = suffixes.searchsorted(self.lowest)
        counts = suffixes.searchsorted(self.highest, "right") - first_match
        starts = order[concat_ranges(first_match, counts)]
        ids = np.repeat(self.piece_ids, counts)
        unknown = np.ones(len(characters), bool)
        unknown[starts[self.lengths[ids] == 1]] = False
        unknown = np.flatnonzero(unknown)
        return np.append(starts, unknown), np.append(
            ids, np.full_like(unknown, self.model.unknown)
        )

    def _best_paths(
        self, char_offsets: np.ndarray, starts: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Run Viterbi search and return the id of the piece starting at each character, or -1."""
        sizes = np.diff(char_offsets)
        id_bits = len(self.lengths).bit_length()
        positions = concat_ranges(np.zeros_like(sizes), sizes)
        fragment_ends = np.repeat(char_offsets[1:], sizes)
        # Edges at the same position in different fragments are independent, so relax them together.
        position_order = np.argsort(
            positions.astype(np.min_scalar_type(sizes.max())), kind="stable"
        )
        ranks = np.empty_like(position_order)
        ranks[position_order] = np.arange(len(positions))
        edges = np.sort(ranks[starts] << id_bits | ids)
        edge_offsets = edges.searchsorted(
            lengths_to_offsets(np.bincount(positions)) << id_bits
        )

        # Track the score and last piece of the best path ending at each character.
        scores = np.full(len(positions), -math.inf)
        last_ids = np.full(len(positions), self.model.unknown)
        for position, (edge_start, edge_end) in enumerate(pairwise(edge_offsets)):
            start = position_order[edges[edge_start:edge_end] >> id_bits]
            piece = edges[edge_start:edge_end] & ((1 << id_bits) - 1)
            end = start + self.lengths[piece] - 1
            in_bounds = end < fragment_ends[start]
            start = start[in_bounds]
            piece = piece[in_bounds]
            end = end[in_bounds]
            if position:
                score = scores[start - 1] + self.gains(last_ids[start - 1], piece)
            else:
                score = self.gains(np.full_like(piece, self.model.unknown), piece)
            improved = np.flatnonzero(score > scores[end])
            scores[end[improved]], last_ids[end[improved]] = (
                score[improved],
                piece[improved],
            )

        path = np.full(len(positions), -1)
        end = char_offsets[1:] - 1
        while len(end):
            start = end + 1 - self.lengths[last_ids[end]]
            path[start] = last_ids[end]
            end = start[positions[start] > 0] - 1
        return path


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        surfaces = [piece.replace(SPACE_MARK, " ").encode() for piece in model.pieces]
        surfaces[model.unknown] = model.processor.decode([model.unknown]).encode()
        for byte_value, piece_id in enumerate(np.flatnonzero(model.is_byte)):
            surfaces[piece_id] = bytes([byte_value])
        # A text's first piece uses a second set of surface forms, without the normaliser's dummy prefix.
        adds_dummy_prefix = model.processor.normalize("a").startswith(SPACE_MARK)
        first_piece_surfaces = [
            surface[adds_dummy_prefix and piece.startswith(SPACE_MARK) :]
            for piece, surface in zip(model.pieces, surfaces, strict=True)
        ]
        self.model = model
        self.surfaces = pa.array(surfaces + first_piece_surfaces, pa.large_binary())

    def __call__(self, id_lists: pa.Array) -> dict:
        vocab_size = len(self.model.pieces)
        ids = to_numpy(id_lists.flatten().fill_null(-1))
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self.model.unknown)
        keep_mask = ~self.model.is_control[ids]
        offsets = lengths_to_offsets(keep_mask)[
            lengths_to_offsets(to_numpy(id_lists.value_lengths().fill_null(0)))
        ]
        ids = ids[keep_mask]
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        data, piece_offsets = utf8_bytes(self.surfaces.take(ids))
        return {"data": to_string_array(data, piece_offsets[offsets])}


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80
