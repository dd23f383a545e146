"""Byte pair encoding (BPE): merge a piece's bytes into tokens, leftmost lowest-rank pair first.

A segment tree has one leaf per byte position. Where an active token starts, the leaf stores the
rank of merging it with the next token, with the position in the low bits. Internal nodes store the
minimum of their children, so the root identifies the next merge. A merge updates three leaves: those
of the two tokens and of the preceding active token. Each update propagates in one step per level.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from loanmart.llm.batches import (
    flatten_text_bytes,
    build_list_array,
    lengths_to_offsets,
)

_NO_PAIR = 1 << 62
_NO_TOKEN = -1
# Pieces shorter than 2^_SHORT_BITS bytes are merged in vectorized batches, with their trees in
# shared arrays. Longer pieces are too rare to amortize the per-step cost and are merged one by one.
_SHORT_BITS = 7


class PairMerger:
    """Applies BPE merges from a vocabulary whose ranks are both token ids and merge order."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each single byte"
            )
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs, self._pair_ranks = np.array(
            [*sorted(pairs), (_NO_PAIR, 0)]
        ).T.copy()

    def merge(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids for each piece."""
        data, offsets = flatten_text_bytes(pieces)
        lengths = np.diff(offsets)
        depths = np.frexp(lengths)[1]
        # Each token id is stored at the position of its first byte.
        tokens = self._byte_ids[data]
        for depth in np.unique(depths[depths <= _SHORT_BITS]).tolist():
            piece_indices = np.flatnonzero(depths == depth)
            positions = np.arange(1 << depth)
            in_bounds = positions < lengths[piece_indices, None]
            byte_indices = (offsets[piece_indices, None] + positions)[in_bounds]
            token_matrix = np.full(in_bounds.shape, _NO_TOKEN)
            token_matrix[in_bounds] = tokens[byte_indices]
            self._merge_in_step(token_matrix, depth)
            tokens[byte_indices] = token_matrix[in_bounds]
        for piece_idx in np.flatnonzero(depths > _SHORT_BITS):
            span = slice(offsets[piece_idx], offsets[piece_idx + 1])
            tokens[span] = self._merge_alone(data[span].tobytes())
        is_active = tokens != _NO_TOKEN
        return build_list_array(
            tokens[is_active].astype(np.int32), lengths_to_offsets(is_active)[offsets]
        )

    def _merge_in_step(self, token_matrix: np.ndarray, depth: int) -> None:
        """Merge each row of token ids in place. Rows must end with at least one `_NO_TOKEN`."""
        n_pieces, n_leaves = token_matrix.shape
        positions = np.arange(n_leaves)
        tokens = token_matrix.ravel()
        next_pos, prev_pos = (
            np.tile((positions + step) % n_leaves, n_pieces) for step in (1, -1)
        )

        def compute_leaf(
            left_ids: np.ndarray, right_ids: np.ndarray, position: np.ndarray
        ) -> np.ndarray:
            pair_keys = left_ids << 32 | right_ids
            pair_indices = np.searchsorted(self._pairs, pair_keys)
            priorities = self._pair_ranks[pair_indices] << depth | position
            return np.where(
                self._pairs[pair_indices] == pair_keys, priorities, _NO_PAIR
            )

        def update_tree(
            row_offsets: np.ndarray, position: np.ndarray, value: np.ndarray | int
        ) -> None:
            node = n_leaves + position
            for _ in range(depth + 1):
                tree_idx = 2 * row_offsets + node
                tree[tree_idx] = value
                value = np.minimum(value, tree[tree_idx ^ 1])
                node = node >> 1

        levels = [
            compute_leaf(token_matrix, np.roll(token_matrix, -1, axis=1), positions)
        ]
        for _ in range(depth):
            levels.append(np.minimum(levels[-1][:, 0::2], levels[-1][:, 1::2]))
        tree = np.hstack([np.full((n_pieces, 1), _NO_PAIR), *reversed(levels)]).ravel()

        row_offsets = np.arange(n_pieces) * n_leaves
        while len(row_offsets := row_offsets[tree[2 * row_offsets + 1] != _NO_PAIR]):
            merged_ids, left = np.divmod(tree[2 * row_offsets + 1], n_leaves)
            right = next_pos[row_offsets + left]
            predecessor = prev_pos[row_offsets + left]
            successor = next_pos[row_offsets + right]
            tokens[row_offsets + left], tokens[row_offsets + right] = (
                merged_ids,
                _NO_TOKEN,
            )
            next_pos[row_offsets + left], prev_pos[row_offsets + successor] = (
                successor,
                left,
            )
            update_tree(row_offsets, right, _NO_PAIR)
            update_tree(
                row_offsets,
                predecessor,
                compute_leaf(
                    tokens[row_offsets + predecessor], merged_ids, predecessor
                ),
            )
            update_tree(
                row_offsets,
                left,
                compute_leaf(merged_ids, tokens[row_offsets + successor], left),
            )

    def _merge_alone(self, piece: bytes) -> list[int]:
        """Merge one piece and return the id of the token starting at each byte, or `_NO_TOKEN`."""
        length, ranks = len(piece), self._ranks
        depth = length.bit_length()
        n_leaves = 1 << depth
        next_pos = list(range(1, length + 2))
        prev_pos = list(range(-1, length))

        def compute_leaf(start: int) -> int:
            end = next_pos[next_pos[start]]
            rank = ranks.get(piece[start:end]) if end <= length else None
            return _NO_PAIR if rank is None else rank << depth | start

        def update_tree(position: int, value: int) -> None:
            node = n_leaves + position
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node = node >> 1

        tree = [_NO_PAIR] * (2 * n_leaves)
        tree[n_leaves : n_leaves + length] = map(compute_leaf, range(length))
        for node in range(n_leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        tokens = self._byte_ids[list(piece)].tolist()
        while tree[1] != _NO_PAIR:
            merged_id, left = divmod(tree[1], n_leaves)
            right = next_pos[left]
            successor = next_pos[right]
            tokens[left], tokens[right] = merged_id, _NO_TOKEN
            next_pos[left], prev_pos[successor] = successor, left
            update_tree(right, _NO_PAIR)
            if left:
                update_tree(prev_pos[left], compute_leaf(prev_pos[left]))
            update_tree(left, compute_leaf(left))
        return tokens
