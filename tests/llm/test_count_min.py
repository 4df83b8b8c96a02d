"""Tests comparing merged count-min sketches with a single global sketch and with exact counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from waycairn.llm.count_min import (
    MESSAGE_SCHEMA,
    ButterflyAllReduce,
    SparseCounters,
    Shape,
)

HASHES = st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)).map(
    lambda values: np.array(values, np.uint64)
)
SHAPES = st.builds(Shape, st.integers(1, 4), st.sampled_from([1, 7, 1000, 2**48]))


def listed(counters):
    return counters.cells.tolist(), counters.full.tolist()


@settings(deadline=None)
@given(SHAPES, HASHES, HASHES)
def test_merged_sketches_equal_sketch_of_combined_input(shape, left, right):
    merged = SparseCounters.merged([shape.sketch(left), shape.sketch(right)])
    all_hashes = np.concatenate([left, right])
    assert listed(merged) == listed(shape.sketch(all_hashes))
    assert listed(
        SparseCounters.unpacked(merged.packed(), len(merged.cells))
    ) == listed(merged)
    assert all(0 <= cell < shape.depth * shape.width for cell in merged.cells)
    counts = Counter(all_hashes.tolist())
    assert all(
        is_repeated
        for is_repeated, item in zip(
            shape.estimated_repeated(merged, all_hashes), all_hashes
        )
        if counts[item] > 1
    )


def test_false_positive_rate_is_low_for_unique_items():
    unique_hashes = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    shape = Shape(2, 1_200_000)
    assert (
        0
        < shape.estimated_repeated(shape.sketch(unique_hashes), unique_hashes).mean()
        < 0.01
    )


@pytest.mark.parametrize(("fan_out", "steps"), [(32, 1), (5, 2), (3, 3)])
def test_all_reduce_returns_global_counters_to_each_block(spark, fan_out, steps):
    rng = np.random.default_rng(1)
    shape = Shape(3, 20_000)
    items = rng.integers(0, 2**64, 9_000, np.uint64)
    blocks = [
        np.append(rng.choice(items, 15 * block_id), items[:1]) for block_id in range(22)
    ] + [items[:0]]
    all_reduce = ButterflyAllReduce(shape, len(blocks), fan_out)
    global_sketch = shape.sketch(np.concatenate(blocks))
    messages = [
        all_reduce.send(shape.sketch(hashes), block_id)
        for block_id, hashes in enumerate(blocks)
    ]

    replies = all_reduce.replies(
        spark.createDataFrame(pa.concat_tables(messages), MESSAGE_SCHEMA)
    ).toArrow()

    assert all_reduce.steps == steps and max(map(len, messages)) <= fan_out
    for block_id, hashes in enumerate(blocks):
        updated_sketch = shape.sketch(hashes).raised_by(
            replies.filter(pc.field("node") == block_id)
        )
        assert (
            updated_sketch.full.tolist()
            == global_sketch.are_full(updated_sketch.cells).tolist()
        )
