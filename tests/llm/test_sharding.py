"""Tests for hierarchical hash sharding: weighted distribution, rebalancing and contiguous slots."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from loanmart.llm.sharding import Shard, build_uniform_layout, assign_shard, with_shards
from tests.comparison import get_physical_plan, values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    has_clashing_columns_intact,
    make_numbered_docs,
    table,
    with_clashing_columns,
)

NUM_KEYS = 40_000
LAYOUT = build_uniform_layout(16)


def count_shard_moves(spark, before: list[Shard], after: list[Shard]) -> Counter:
    """Count the keys reassigned by a layout change for each (old shard, new shard) pair."""
    assignments_df = spark.range(NUM_KEYS).select(
        *(assign_shard(col("id"), layout) for layout in (before, after))
    )
    return values(assignments_df.toDF("old", "new").filter("old != new"))


def test_key_distribution_is_proportional_to_shard_weight(spark):
    layout = [
        replace(shard, weight=1 + shard.number % 3)
        for shard in build_uniform_layout(11)
    ]
    counts = values(
        spark.range(NUM_KEYS).select(assign_shard(col("id"), layout).alias("shard"))
    )
    keys_per_weight = NUM_KEYS / sum(shard.weight for shard in layout[:11])
    assert len(counts) == 11
    for shard in layout[:11]:
        assert counts[(shard.number,)] == pytest.approx(
            shard.weight * keys_per_weight, rel=0.08
        )


@pytest.mark.parametrize("count", [1, 4, 5, 15, 16, 17])
def test_adding_shard_moves_only_its_share_of_keys(spark, count):
    moves = count_shard_moves(
        spark, build_uniform_layout(count), build_uniform_layout(count + 1)
    )
    assert {new for _, new in moves} == {count}
    assert moves.total() == pytest.approx(NUM_KEYS / (count + 1), rel=0.08)


def test_shard_failure_evenly_redistributes_only_its_keys(spark):
    moves = count_shard_moves(
        spark,
        LAYOUT,
        [replace(shard, in_service=shard.number != 5) for shard in LAYOUT],
    )
    assert set(moves) == {(5, new) for new in range(16) if new != 5}
    assert list(moves.values()) == pytest.approx([NUM_KEYS / 16 / 15] * 15, rel=0.3)


def test_increasing_weight_moves_keys_only_into_that_region_rack_or_shard(spark):
    reweighted = replace(LAYOUT[5], weight=3)
    moves = count_shard_moves(spark, LAYOUT, [*LAYOUT[:5], reweighted, *LAYOUT[6:]])
    assert moves
    for old, new in ((LAYOUT[old], LAYOUT[new]) for old, new in moves):
        assert new.region == reweighted.region
        assert old.region != reweighted.region or new.rack == reweighted.rack
        assert old.rack != reweighted.rack or new.number == reweighted.number


def test_assignment_is_independent_of_layout_order(spark):
    assert not count_shard_moves(spark, LAYOUT, LAYOUT[::-1])


def test_slots_are_contiguous_for_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 30),
        *[(7, "copy"), (None, None)] * 90,
        (-1, "x" * 10**6),
    ]
    sharded_df = with_shards(
        with_clashing_columns(table(spark, rows)), LAYOUT, tie_cols=["text"]
    )
    actual = sharded_df.collect()
    slots_by_shard = defaultdict(list)
    for row in actual:
        slots_by_shard[row.shard].append(row.slot)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.doc_id, row.shard) for row in actual}) == len(dict(rows))
    assert has_clashing_columns_intact(actual)
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "SinglePartition" not in get_physical_plan(sharded_df)


def test_slots_are_independent_of_cell_count_and_partitioning(spark):
    docs_df = make_numbered_docs(spark, ["x"] * 300)
    coarse_df = with_shards(docs_df, LAYOUT, cells=1)
    fine_df = with_shards(docs_df.repartition(5), LAYOUT)
    assert values(coarse_df) == values(fine_df)


def test_empty_input_returns_no_rows(spark):
    assert with_shards(make_numbered_docs(spark, []), LAYOUT).collect() == []


@pytest.mark.parametrize(
    "layout",
    [[], LAYOUT[:1] * 2, [Shard(0, "a", "b", weight=0)], build_uniform_layout(1)[1:]],
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        with_shards(make_numbered_docs(spark, []), layout)
