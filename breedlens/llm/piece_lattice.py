"""Batched sampling of text segmentations from a SentencePiece vocabulary lattice."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from breedlens.functions.scrambling import GOLDEN_GAMMA, uniform_at
from breedlens.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    expand_runs,
    flatten_bytes,
    to_list_array,
)

_SPACE = ord(" ")
_SPACE_MARK = "▁"
_UNKNOWN = "�".encode()
# Low enough that a byte piece is sampled only where no path of normal pieces exists.
_BYTE_LOG_WEIGHT = -1e4


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return log probabilities: unigram scores as is, or BPE merge ranks mapped by Zipf's law."""
    if (scores != np.round(scores)).any():
        return scores
    zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    return np.log(zipf_weights / zipf_weights.sum())


@dataclass(frozen=True)
class Vocabulary:
    """UTF-8 encoded pieces, their weights, and a trie over them.

    Trie node ``n`` is reached by the transition ``steps[n]``, encoded as ``256 * parent + byte``.
    Nodes 0 to 255 represent single bytes.
    """

    surfaces: list[bytes]
    log_weights: np.ndarray
    steps: pd.Index
    piece_at: np.ndarray
    joins_bytes: np.ndarray
    adds_space: bool

    @classmethod
    def load(cls, model_path: str, alpha: float = 1.0) -> Vocabulary:
        """Load a model, weighting each piece by its probability raised to the power ``alpha``."""
        model = SentencePieceProcessor(model_file=model_path)
        surfaces, normal_ids, fallback_ids = [], [], []
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                fallback_ids.append(piece_id)
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_unknown(piece_id):
                surfaces.append(_UNKNOWN)
            elif model.is_control(piece_id) or model.is_unused(piece_id):
                surfaces.append(b"")
            else:
                normal_ids.append(piece_id)
                surfaces.append(piece.replace(_SPACE_MARK, " ").encode())
        if len(fallback_ids) != 256:
            raise ValueError(
                f"{model_path} has no byte fallback, so it can't encode every text"
            )
        log_weights = np.full(len(model), _BYTE_LOG_WEIGHT)
        scores = np.array([model.get_score(piece_id) for piece_id in normal_ids])
        log_weights[normal_ids] = alpha * _log_probabilities(scores)

        transitions = {byte - 256: byte for byte in range(256)}
        piece_by_node = {}
        joins_bytes = np.zeros(2**16, bool)
        for piece_id in fallback_ids + normal_ids:
            node = surfaces[piece_id][0]
            for prev_byte, byte in pairwise(surfaces[piece_id]):
                joins_bytes[256 * prev_byte + byte] = True
                node = transitions.setdefault(256 * node + byte, len(transitions))
            piece_by_node[node] = piece_id
        piece_at = np.array(
            [piece_by_node.get(node, -1) for node in range(len(transitions))], np.int32
        )
        adds_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
        return cls(
            surfaces,
            log_weights,
            pd.Index(transitions),
            piece_at,
            joins_bytes,
            adds_space,
        )

    def occurrences(self, data: np.ndarray, max_lengths: np.ndarray) -> list[tuple]:
        """Return the start offsets and ids of matching pieces for each length 1, 2, ...

        ``max_lengths`` limits the length of a match starting at each offset.
        """
        start = np.arange(len(data))
        node = data.astype(np.int64)
        matches = []
        while len(start):
            piece = self.piece_at[node]
            terminal = np.flatnonzero(piece >= 0)
            matches.append((start[terminal], piece[terminal]))
            in_bounds = np.flatnonzero(max_lengths[start] > len(matches))
            start = start[in_bounds]
            node = self.steps.get_indexer(
                256 * node[in_bounds] + data[start + len(matches)]
            )
            active = np.flatnonzero(node >= 0)
            start, node = start[active], node[active]
        return matches


class Lattice:
    """A forward-filtered lattice of all piece matches in a batch of byte strings.

    Edges ending at byte ``i`` are stored from index ``first_edge[i]``, longest first. An edge's
    ``chance`` is the probability that a path uses it, given that the path passes through its end.
    """

    def __init__(self, vocabulary: Vocabulary, strings: pa.Array) -> None:
        data, self.bounds = flatten_bytes(strings)
        string_idx, depth = expand_runs(np.diff(self.bounds))
        matches = vocabulary.occurrences(data, np.diff(self.bounds)[string_idx] - depth)
        n_edges = np.zeros(len(data), np.int64)
        for end_offset, (start, _) in enumerate(matches):
            n_edges[start + end_offset] += 1

        # Order edges by the depth of their end, so each step is vectorized across all strings.
        depth_order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        edge_offsets = lengths_to_offsets(n_edges[depth_order])
        self.first_edge = np.empty(len(data), np.int64)
        self.first_edge[depth_order] = edge_offsets[1:]
        self.piece, self.length, source = np.empty((3, edge_offsets[-1]), np.int32)
        for end_offset, (start, piece) in enumerate(matches):
            self.first_edge[start + end_offset] = edge = (
                self.first_edge[start + end_offset] - 1
            )
            self.piece[edge], self.length[edge] = piece, end_offset + 1
            source[edge] = np.where(depth[start] > 0, start, 0)

        # forward[i + 1] is the log weight of all paths up to byte i; forward[0] is the empty path.
        forward = np.zeros(len(data) + 1)
        path_scores = vocabulary.log_weights[self.piece]
        for low, high in pairwise(lengths_to_offsets(np.bincount(depth)).tolist()):
            edges = slice(edge_offsets[low], edge_offsets[high])
            path_scores[edges] += forward[source[edges]]
            group_starts = edge_offsets[low:high] - edges.start
            forward[depth_order[low:high] + 1] = np.logaddexp.reduceat(
                path_scores[edges], group_starts
            )
        self.chance = np.exp(
            path_scores - np.repeat(forward[depth_order + 1], n_edges[depth_order])
        )
        self.chance[edge_offsets[1:] - 1] = np.inf

    def draw_edges(self, last_byte: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        """Sample one edge ending at each ``last_byte``, given ``uniform`` draws between 0 and 1."""
        edge = self.first_edge[last_byte]
        pending = np.arange(len(edge))
        residual = uniform - self.chance[edge]
        while len(active := np.flatnonzero(residual >= 0)):
            pending = pending[active]
            edge[pending] += 1
            residual = residual[active] - self.chance[edge[pending]]
        return edge


def sample(vocabulary: Vocabulary, texts: pa.Array, seeds: np.ndarray) -> pa.ListArray:
    """Sample one segmentation per text, determined only by the text and its seed.

    Every path has a boundary between two bytes that are not adjacent in any piece. The segments
    between these boundaries are independent, so forward filtering runs once per distinct segment
    and each occurrence is sampled separately.
    """
    data, offsets = flatten_bytes(texts)
    if vocabulary.adds_space:
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], _SPACE)
        offsets = offsets + lengths_to_offsets(is_nonempty)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joins_bytes[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    segments = to_binary_array(data, segment_offsets).dictionary_encode()
    lattice = Lattice(vocabulary, segments.dictionary)

    start = segment_offsets[:-1]
    end = segment_offsets[1:]
    last_byte = lattice.bounds[1:][segments.indices.to_numpy()] - 1
    # Shift each seed's random stream so that positions are relative to the start of its text.
    text_seeds = seeds.view(np.uint64) - offsets[:-1].view(np.uint64) * GOLDEN_GAMMA
    segment_seeds = np.repeat(
        text_seeds, np.diff(np.searchsorted(segment_offsets, offsets))
    )
    sampled_ids = np.full(len(data), -1, np.int32)
    while len(end):
        edge = lattice.draw_edges(last_byte, uniform_at(segment_seeds, end))
        length = lattice.length[edge]
        end, last_byte = end - length, last_byte - length
        sampled_ids[end] = lattice.piece[edge]
        active = np.flatnonzero(end > start)
        start = start[active]
        end = end[active]
        last_byte = last_byte[active]
        segment_seeds = segment_seeds[active]
    piece_starts = np.flatnonzero(sampled_ids >= 0)
    return to_list_array(
        sampled_ids[piece_starts],
        np.searchsorted(piece_starts, offsets),
        texts.is_null(),
    )


def decode_to_bytes(vocabulary: Vocabulary, sequences: pa.ListArray) -> pa.Array:
    """Decode each sequence of ids to bytes, stripping the leading space added by encoding."""
    surfaces = pa.array([*vocabulary.surfaces, _UNKNOWN], pa.large_binary())
    ids = sequences.flatten().fill_null(-1).to_numpy().view(np.uint32)
    data, piece_offsets = flatten_bytes(
        surfaces.take(np.minimum(ids, len(surfaces) - 1))
    )
    offsets = piece_offsets[
        lengths_to_offsets(pc.list_value_length(sequences).fill_null(0).to_numpy())
    ]
    texts = to_binary_array(data, offsets)
    if vocabulary.adds_space:
        stripped = pc.binary_replace_slice(texts, 0, 1, "")
        texts = pc.if_else(pc.starts_with(texts, " "), stripped, texts)
    return pc.if_else(sequences.is_null(), None, texts)
