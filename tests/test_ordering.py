"""Tests for running sums over groups that span multiple range partitions."""

import random
from collections import Counter

from pyspark.sql.functions import col, desc

from tests.support import collect_dict, get_formatted_plan, override_spark_conf
from waycairn.operators.ordering import with_row_index, with_preceding_sums

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_running_sums_carry_across_partitions_within_each_group(spark, tables):
    rng = random.Random(1)
    rows = [
        (index, rng.choice(["hot"] * 6 + ["a", "b", None]), rng.randrange(9))
        for index in range(900)
    ]
    expected, running_totals = {}, Counter()
    for index, group, amount in rows:
        expected[index] = running_totals[group]
        running_totals[group] += amount

    with override_spark_conf(spark, NO_COALESCE_CONF):
        input_df = tables.of(
            "id int, group string, amount int", rng.sample(rows, len(rows))
        )
        sums_df = with_preceding_sums(input_df, ["group"], ["id"], before=col("amount"))
        assert collect_dict(sums_df, "id", "before") == expected
    assert sums_df.columns == ["id", "group", "amount", "before"]


def test_row_index_avoids_single_partition_shuffle(spark):
    with override_spark_conf(spark, NO_COALESCE_CONF):
        indexed_df = with_row_index(spark.range(500), [desc("id")], "number")
        assert collect_dict(indexed_df, "id", "number") == {
            index: 499 - index for index in range(500)
        }
    assert "SinglePartition" not in get_formatted_plan(indexed_df)
    assert with_row_index(spark.range(0), ["id"], "number").isEmpty()
