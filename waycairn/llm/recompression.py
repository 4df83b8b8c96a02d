"""A run-length grammar for longest common extension (LCE) queries on a sequence.

Recompression (Jez, 2016) alternates two steps. Block compression replaces each run of one symbol with a
new symbol. Pair compression randomly partitions the symbols into left and right sets in every round, and
replaces each left-right pair. Equal substrings have the same parse except at their boundaries, so
comparing them symbol by symbol takes a logarithmic number of steps (I, 2017). Symbol ids are assigned by
sorting, so randomness affects only the number of steps, never the result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from waycairn.llm.batches import concat_ranges, run_starts


class _DirectionalParse(NamedTuple):
    """The parse in one direction, indexed by the boundary positions between letters.

    Attributes:
        symbol: The longest symbol that starts at each position.
        copies: For each position, the number of consecutive copies of that symbol within its block.
        child: For each symbol, the first child of its rule in this direction.
        step: 1 for forward, -1 for backward.
    """

    symbol: np.ndarray
    copies: np.ndarray
    child: np.ndarray
    step: int


class Grammar:
    """A run-length grammar over ``letters``: non-negative integers whose first and last values are unique sentinels."""

    def __init__(self, letters: np.ndarray):
        self._symbols = int(letters.max()) + 1
        max_symbols = self._symbols + len(letters)
        n_positions = len(letters) + 1
        self._length = np.ones(max_symbols, np.int32)
        self._exponent = np.ones(max_symbols, np.int32)
        self._ahead, self._back = (
            _DirectionalParse(
                np.pad(letters.astype(np.int32), pad),
                np.ones(n_positions, np.int32),
                np.zeros(max_symbols, np.int32),
                step,
            )
            for pad, step in (((0, 1), 1), ((1, 0), -1))
        )
        sequence = letters.astype(np.int64)
        starts = np.arange(len(letters))
        rng = np.random.default_rng(0)
        while len(sequence) > 1:
            sequence, starts = self._compress_pairs(
                *self._compress_blocks(sequence, starts), rng
            )

    def extension_ahead(
        self, positions_a: np.ndarray, positions_b: np.ndarray
    ) -> np.ndarray:
        """Return the length of the common prefix starting at each pair of distinct positions."""
        return self._extension(self._ahead, positions_a, positions_b)

    def extension_back(
        self, positions_a: np.ndarray, positions_b: np.ndarray
    ) -> np.ndarray:
        """Return the length of the common suffix ending at each pair of distinct positions."""
        return self._extension(self._back, positions_a, positions_b)

    def _compress_blocks(
        self, sequence: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        run_offsets = run_starts(sequence)
        counts = np.diff(run_offsets, append=len(sequence))
        block_offsets = run_offsets[counts > 1]
        counts = counts[counts > 1]
        repeat_indices = concat_ranges(block_offsets + 1, counts - 1)
        self._ahead.copies[starts[repeat_indices]] = (
            np.repeat(block_offsets + counts, counts - 1) - repeat_indices
        )
        self._back.copies[starts[repeat_indices]] = repeat_indices - np.repeat(
            block_offsets, counts - 1
        )
        sequence[block_offsets] = self._name(
            starts[block_offsets],
            sequence[block_offsets],
            sequence[block_offsets],
            counts,
        )
        return sequence[run_offsets], starts[run_offsets]

    def _compress_pairs(
        self, sequence: np.ndarray, starts: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        multiplier, offset = rng.integers(-(2**63), 2**63, 2)
        is_left = sequence * multiplier + offset < 0
        pair_idx = np.flatnonzero(is_left[:-1] & ~is_left[1:])
        sequence[pair_idx] = self._name(
            starts[pair_idx],
            sequence[pair_idx],
            sequence[pair_idx + 1],
            np.ones_like(pair_idx),
        )
        return np.delete(sequence, pair_idx + 1), np.delete(starts, pair_idx + 1)

    def _name(
        self,
        starts: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
        exponent: np.ndarray,
    ) -> np.ndarray:
        """Assign new symbol ids to the blocks or pairs (exponent 1) at ``starts``. Identical rules share an id."""
        is_block = exponent > 1
        rules, rule_indices = np.unique(
            first << 32 | np.where(is_block, exponent, last), return_inverse=True
        )
        symbol_ids = self._symbols + rule_indices
        self._symbols += len(rules)
        length = self._length[first] * exponent + np.where(
            is_block, 0, self._length[last]
        )
        self._length[symbol_ids], self._exponent[symbol_ids] = length, exponent
        self._ahead.child[symbol_ids], self._back.child[symbol_ids] = first, last
        self._ahead.symbol[starts] = self._back.symbol[starts + length] = symbol_ids
        return symbol_ids

    def _extension(
        self, parse: _DirectionalParse, positions_a: np.ndarray, positions_b: np.ndarray
    ) -> np.ndarray:
        """Compute LCE lengths: skip equal symbols and expand the longer of two unequal ones, until two letters differ."""
        match_lengths = np.zeros(len(positions_a), np.int64)
        active = np.arange(len(positions_a))
        positions = np.stack([positions_a, positions_b])
        symbols = parse.symbol[positions]
        copies = parse.copies[positions]
        while len(active):
            lengths = self._length[symbols]
            equal = symbols[0] == symbols[1]
            skip_lengths = np.where(equal, lengths[0] * copies.min(axis=0), 0)
            match_lengths[active] += skip_lengths
            positions = positions + skip_lengths * parse.step
            should_expand = lengths >= lengths[::-1]
            copies = np.where(
                equal,
                parse.copies[positions],
                np.where(should_expand, self._exponent[symbols], copies),
            )
            symbols = np.where(
                equal,
                parse.symbol[positions],
                np.where(should_expand, parse.child[symbols], symbols),
            )
            pending = equal | (lengths.max(axis=0) > 1)
            active = active[pending]
            positions = positions[:, pending]
            symbols = symbols[:, pending]
            copies = copies[:, pending]
        return match_lengths
