"""A SentencePiece segmentation lattice over UTF-8 bytes, with Viterbi and A* search.

Costs are negative log probabilities stored as fixed-point integers, so sums and ties are exact.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from crashsift.errors import InputError
from crashsift.llm.arrays import lengths_to_offsets, take_rows

UNITS_PER_NAT = 2**16

_SPACE_MARKER = "▁"
_UNREACHABLE_COST = 2**62


class PieceModel:
    """The vocabulary and piece costs of a SentencePiece model with byte fallback.

    Unigram scores are log probabilities and are used directly. BPE scores are merge ranks, so
    pieces are assigned probabilities inversely proportional to rank, following Zipf's law.
    """

    def __init__(self, model_file: str | Path):
        model = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
        self.ids: dict[bytes, int] = {}
        self.byte_ids = np.full(256, -1, np.int32)
        surfaces = [b""] * len(model)
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces[piece_id] = bytes([int(piece[1:-1], 16)])
                self.byte_ids[surfaces[piece_id][0]] = piece_id
            elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
                surfaces[piece_id] = piece.replace(_SPACE_MARKER, " ").encode()
                self.ids[surfaces[piece_id]] = piece_id
        if self.byte_ids.min() < 0 or any(
            b" " in piece.lstrip(b" ") for piece in self.ids
        ):
            raise InputError(
                "the model must have byte fallback and no piece that spans words"
            )
        self.longest = max(map(len, self.ids))
        self.costs = self._costs(np.array(model.get_score(list(range(len(model))))))
        self._surfaces = np.frombuffer(b"".join(surfaces), np.uint8)
        self._surface_bounds = lengths_to_offsets(list(map(len, surfaces)))
        # Build a trie: transition n, keyed by parent * 256 + byte, leads to node n + 1.
        prefixes = sorted(
            {piece[:end] for piece in self.ids for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._moves = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        self._node_pieces = np.array(
            [self.ids.get(prefix, -1) for prefix in prefixes], np.int32
        )

    def spell(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode a ragged array of ids into bytes and offsets. Control ids produce no bytes."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.costs):
            raise ValueError("an id lies outside the model's vocabulary")
        content, piece_offsets = take_rows(self._surfaces, self._surface_bounds, ids)
        return content, piece_offsets[offsets]

    def edges(self, content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every piece that matches within a word, shortest first.

        Characters that are not in the vocabulary also get byte-fallback edges.
        """
        inside_word = np.ones(len(content) + 1, bool)
        inside_word[offsets] = False
        is_continuation = np.append((content & 0xC0) == 0x80, False) & inside_word
        char_offsets = np.flatnonzero(~is_continuation)
        starts = char_offsets[:-1]
        widths = np.diff(char_offsets)
        oov_widths = np.zeros(len(content), np.int64)
        oov_widths[starts] = widths
        nodes = np.zeros(len(starts), np.int64)
        matches = []
        for length in range(1, self.longest + 1):
            nodes = (
                self._moves.get_indexer(nodes * 256 + content[starts + (length - 1)])
                + 1
            )
            pieces = self._node_pieces[nodes]
            matched = np.flatnonzero(pieces >= 0)
            match_starts = starts[matched]
            matches.append((match_starts, match_starts + length, pieces[matched]))
            oov_widths[match_starts[oov_widths[match_starts] == length]] = 0
            active = np.flatnonzero((nodes > 0) & inside_word[starts + length])
            starts, nodes = starts[active], nodes[active]
            if not len(starts):
                break
        fallback_starts = np.flatnonzero(
            np.repeat(oov_widths[char_offsets[:-1]] > 0, widths)
        )
        matches.insert(
            0,
            (
                fallback_starts,
                fallback_starts + 1,
                self.byte_ids[content[fallback_starts]],
            ),
        )
        return tuple(map(np.concatenate, zip(*matches)))

    def _costs(self, scores: np.ndarray) -> np.ndarray:
        pieces = np.array(sorted(self.ids.values()))
        nats = -scores
        if np.array_equal(scores, np.rint(scores)):
            ranks = np.arange(1, len(pieces) + 1)
            nats[pieces] = np.log(ranks * np.sum(1 / ranks))
        nats[self.byte_ids] = nats[pieces].max()
        return np.rint(nats * UNITS_PER_NAT).astype(np.int64)


class Lattice:
    """The segmentation lattice of concatenated words, with the forward Viterbi pass applied.

    ``forward`` is the minimum cost of reaching each byte position. ``ids`` and ``id_bounds`` hold
    each word's best segmentation, with ties going to the longer final piece. ``regrets`` is the
    cost gap between each word's best and second-best segmentations.
    """

    def __init__(self, model: PieceModel, content: bytes, offsets: np.ndarray):
        self.model = model
        self.content = content
        self.bounds = offsets
        starts, ends, pieces = model.edges(np.frombuffer(content, np.uint8), offsets)
        costs = model.costs[pieces]
        self._single_steps = np.zeros(len(content), bool)
        self._single_steps[starts[ends - starts == 1]] = True
        cut_mask = _find_cut_points(starts, ends, len(content))
        self.forward = _viterbi(starts, ends, costs, cut_mask)
        slack = self.forward[starts] + costs - self.forward[ends]
        backpointers = np.zeros(len(content) + 1, np.int64)
        tight_edges = np.flatnonzero(slack == 0)
        np.maximum.at(backpointers, ends[tight_edges], tight_edges)
        path = _backtrack(starts, backpointers, cut_mask)
        self.ids = pieces[backpointers[path]]
        self.id_bounds = np.searchsorted(path, offsets, side="right")
        # Every other segmentation last rejoins the best path through an edge not on that path.
        slack[backpointers[path]] = _UNREACHABLE_COST
        min_slack = np.full(len(content) + 1, _UNREACHABLE_COST)
        np.minimum.at(min_slack, ends, slack)
        self.regrets = np.minimum.reduceat(min_slack[path], self.id_bounds[:-1])

    def best_paths(self, words: Sequence[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Enumerate segmentations of a word sequence by ascending cost, using backward A* search.

        Yields the extra cost over the best path, and the ids for each word. The forward costs are
        an exact heuristic for completing a partial path, so no node is expanded unnecessarily.
        """
        spans = [self.bounds[word : word + 2].tolist() for word in words]
        incoming_edges = {}
        # Break cost ties in LIFO order: deepest path first, then longest piece.
        tiebreaker = count(-1, -1)
        heap = [(0, 0, len(spans) - 1, spans[-1][1], None)]
        while heap:
            extra_cost, _, word, end, tail = heapq.heappop(heap)
            if end == spans[word][0]:
                if word == 0:
                    yield extra_cost, _reconstruct_ids(tail, len(spans))
                    continue
                word, end = word - 1, spans[word - 1][1]
            if end not in incoming_edges:
                incoming_edges[end] = self._arrivals(spans[word][0], end)
            for slack, start, piece in incoming_edges[end]:
                heapq.heappush(
                    heap,
                    (
                        extra_cost + slack,
                        next(tiebreaker),
                        word,
                        start,
                        (word, piece, tail),
                    ),
                )

    def _arrivals(self, word_start: int, end: int) -> list[tuple[int, int, int]]:
        """Return the extra cost, start and id of each edge into ``end``, shortest first."""
        model = self.model
        forward = self.forward.item
        edges = []
        for start in range(end - 1, max(word_start, end - model.longest) - 1, -1):
            piece = model.ids.get(self.content[start:end])
            if piece is None and start == end - 1 and self._single_steps[start]:
                piece = model.byte_ids.item(self.content[start])
            if piece is not None:
                slack = forward(start) + model.costs.item(piece) - forward(end)
                edges.append((slack, start, piece))
        return edges


def _find_cut_points(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions that no edge crosses, which every path must visit."""
    max_ends = np.zeros(size + 1, np.int64)
    np.maximum.at(max_ends, starts + 1, ends)
    return np.maximum.accumulate(max_ends) <= np.arange(size + 1)


def _viterbi(
    starts: np.ndarray, ends: np.ndarray, costs: np.ndarray, cut_mask: np.ndarray
) -> np.ndarray:
    """Compute the minimum cost of reaching each position.

    Segments between cut points are independent, so each vectorized step advances all by one byte.
    """
    cut_points = np.flatnonzero(cut_mask)
    segment_ids = np.cumsum(cut_mask) - 1
    depths = (np.arange(len(cut_mask)) - cut_points[segment_ids])[starts]
    order = np.argsort(
        depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
    )
    starts = starts[order]
    ends = ends[order]
    costs = costs[order]
    min_costs = np.full(len(cut_mask), _UNREACHABLE_COST)
    min_costs[0] = 0
    for lo, hi in pairwise(lengths_to_offsets(np.bincount(depths)).tolist()):
        prefix_costs = min_costs[starts[lo:hi]] if lo else 0
        np.minimum.at(min_costs, ends[lo:hi], prefix_costs + costs[lo:hi])
    min_costs[1:] += np.cumsum(min_costs[cut_points])[segment_ids[:-1]]
    return min_costs


def _backtrack(
    starts: np.ndarray, backpointers: np.ndarray, cut_mask: np.ndarray
) -> np.ndarray:
    """Return the end position of each piece on the best path."""
    visited = cut_mask.copy()
    positions = np.flatnonzero(cut_mask)[1:]
    while len(positions):
        positions = starts[backpointers[positions]]
        positions = positions[~cut_mask[positions]]
        visited[positions] = True
    return np.flatnonzero(visited)[1:]


def _reconstruct_ids(tail: tuple | None, num_words: int) -> list[list[int]]:
    ids = [[] for _ in range(num_words)]
    while tail:
        word, piece, tail = tail
        ids[word].append(piece)
    return ids
