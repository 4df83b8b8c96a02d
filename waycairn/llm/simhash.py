"""Column expressions for 64-bit SimHash fingerprints and their multi-index keys.

Each fingerprint bit is the majority vote of that bit across the word hashes (Charikar, 2002). The 64
vote counts are packed as bytes into a struct of eight longs, so summing two structs takes eight additions.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    lit,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    xxhash64,
)

from waycairn.functions.arrays import bind_once

BLOCKS, BLOCK_BITS = 4, 16
_LANES = tuple(f"lane_{shift}" for shift in range(8))
_LOW_BITS = 0x0101010101010101
# Vote counts for this many words fit in a nibble, including the top nibble of a signed long.
MAX_NIBBLE_WORDS = 4


def count_bit_votes(hashes: Sequence[Column]) -> Column:
    """Count the votes per bit for a fixed number of word hashes. The counters support up to 126 words."""
    lanes = (
        [shiftright(value, shift).bitwiseAND(_LOW_BITS) for value in hashes]
        for shift in range(8)
    )
    return struct(
        *(_sum_columns(votes).alias(name) for name, votes in zip(_LANES, lanes))
    )


def count_bit_votes_small(hashes: Sequence[Column]) -> Column:
    """Compute ``count_bit_votes`` for up to ``MAX_NIBBLE_WORDS`` hashes, using nibbles to halve the additions."""
    votes = (
        [shiftright(value, shift).bitwiseAND(0x11 * _LOW_BITS) for value in hashes]
        for shift in range(4)
    )

    def widen_to_bytes(counts: Column) -> Column:
        lanes = [counts[shift] for shift in range(4)] + [
            shiftright(counts[shift], 4) for shift in range(4)
        ]
        return struct(
            *(
                lane.bitwiseAND(0x0F * _LOW_BITS).alias(name)
                for name, lane in zip(_LANES, lanes)
            )
        )

    return bind_once(array(*map(_sum_columns, votes)), widen_to_bytes)


def sum_bit_votes(vote_counts: Sequence[Column]) -> Column:
    """Sum packed vote counts lane by lane."""
    return struct(
        *(
            _sum_columns([counts[name] for counts in vote_counts]).alias(name)
            for name in _LANES
        )
    )


def fingerprint_from_votes(vote_counts: Column, n_words: Column) -> Column:
    """Build a fingerprint from the bits that are set in more than half of the ``n_words`` word hashes."""
    # Bias each count so that it reaches 64 (bit 6 of its byte) if and only if it is a majority.
    bias = (63 - shiftright(n_words, 1)).cast("long") * _LOW_BITS
    majority_bits = (
        shiftright(vote_counts[name] + bias, 6).bitwiseAND(_LOW_BITS) for name in _LANES
    )
    return reduce(
        lambda acc, x: acc.bitwiseOR(x),
        (shiftleft(lane, shift) for shift, lane in enumerate(majority_bits)),
    )


def fingerprint_from_words(words: Column) -> Column:
    """Compute the SimHash fingerprint of an array of words."""
    vote_counts = aggregate(
        words,
        count_bit_votes([]),
        lambda acc, word: sum_bit_votes([acc, count_bit_votes([xxhash64(word)])]),
    )
    return transform(
        array(vote_counts), lambda counts: fingerprint_from_votes(counts, size(words))
    )[0]


def block_key(fingerprint: Column, block: Column, n_words: Column) -> Column:
    """Build the index key for one block of a fingerprint. Only windows of the same size can share a key."""
    value = call_function("shiftright", fingerprint, block * BLOCK_BITS).bitwiseAND(
        (1 << BLOCK_BITS) - 1
    )
    return shiftleft((n_words * BLOCKS + block).cast("long"), BLOCK_BITS).bitwiseOR(
        value
    )


def get_probe_masks(radius: int) -> list[int]:
    """Return the XOR masks that expand indexed block keys to match every fingerprint within Hamming ``radius``.

    Fingerprints that differ in at most ``radius`` bits differ in at most ``radius // BLOCKS`` bits of
    one of their blocks (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
    """
    bit_combinations = (
        bits
        for count in range(radius // BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), count)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def _sum_columns(values: Sequence[Column]) -> Column:
    return reduce(operator.add, values) if values else lit(0).cast("long")
