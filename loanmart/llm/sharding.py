"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

Each key is routed down the tree. At every level, each child draws an exponential arrival time from
a hash of the key and the child's name, with its weight as the rate, and the earliest is selected.
Children therefore receive keys in proportion to their weight, and their draws are independent.
Adding, removing or reweighting a shard only moves keys into or out of the subtrees containing it.

A planned or failed shard can keep its position and weight while out of service. Its keys fall back
to their next-best shards, so enabling or disabling it does not move any other key.

Uses only built-in Spark functions.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_repeat,
    broadcast,
    coalesce,
    col,
    flatten,
    from_json,
    lit,
    ln,
    row_number,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from loanmart.frames import quoted_col
from loanmart.llm.columns import select_with_passthrough, restore_with_results

LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. Its weight counts towards its rack and region even when out of service."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    in_service: bool = True


def build_uniform_layout(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards 0 to `n_shards - 1`, filling racks and regions in order.

    The last region is padded with out-of-service shards, so increasing `n_shards` by one only
    moves keys into the new shard.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            n,
            f"region-{n // shards_per_region}",
            f"rack-{n // shards_per_rack}",
            in_service=n < n_shards,
        )
        for n in range(math.ceil(n_shards / shards_per_region) * shards_per_region)
    ]


def assign_shard(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Keys are hashed as strings, and null is a valid key."""
    if not any(shard.in_service for shard in layout):
        raise ValueError("a layout needs at least one shard in service")
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("no two shards may have the same number")
    if not all(0 < shard.weight < math.inf for shard in layout):
        raise ValueError("weights must be positive and finite")
    schema = "int"
    for _ in LEVELS:
        schema = f"array<struct<name: string, weight: double, below: {schema}>>"
    tree = from_json(lit(json.dumps(_build_subtrees(layout, LEVELS))), schema)
    return coalesce(
        _select_primary_shard(key.cast("string"), tree),
        _select_fallback_shard(key.cast("string"), tree),
    )


def _build_subtrees(
    shards: Sequence[Shard], levels: Sequence[str], path: str = ""
) -> list[dict] | int | None:
    if not levels:
        return shards[0].number if shards[0].in_service else None
    children = defaultdict(list)
    for shard in shards:
        children[f"{path}/{getattr(shard, levels[0])}"].append(shard)
    return [
        {
            "name": name,
            "weight": math.fsum(shard.weight for shard in child_shards),
            "below": _build_subtrees(child_shards, levels[1:], name),
        }
        for name, child_shards in children.items()
    ]


def _child_arrival_times(key: Column, children: Column) -> Column:
    """Return each child's arrival `time` and its subtree (`below`)."""

    def draw_arrival(child: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, child["name"]), 12) + 0.5) / 2.0**52
        return _arrival_struct(-ln(uniform) / child["weight"], child)

    return transform(children, draw_arrival)


def _arrival_struct(time: Column, node: Column) -> Column:
    return struct(time.alias("time"), node["below"].alias("below"))


def _select_primary_shard(key: Column, tree: Column) -> Column:
    """Return the shard reached via the earliest arrival at each level, or null if out of service."""
    for _ in LEVELS:
        tree = array_min(_child_arrival_times(key, tree))["below"]
    return tree


def _select_fallback_shard(key: Column, tree: Column) -> Column:
    """Return the in-service shard with the lowest total lag behind each level's earliest arrival.

    The exponential distribution is memoryless, so fallback selection is also proportional to weight.
    """

    def expand_children(node: Column) -> Column:
        arrivals = _child_arrival_times(key, node["below"])
        offsets = array_repeat(
            node["time"] - array_min(arrivals)["time"], size(node["below"])
        )
        return zip_with(
            arrivals,
            offsets,
            lambda child, offset: _arrival_struct(child["time"] + offset, child),
        )

    nodes = _child_arrival_times(key, tree)
    for _ in LEVELS[1:]:
        nodes = flatten(transform(nodes, expand_children))
    return array_min(F.filter(nodes, lambda leaf: leaf["below"].isNotNull()))["below"]


def with_shards(
    df: DataFrame,
    layout: Sequence[Shard],
    key_col: str = "doc_id",
    tie_cols: Sequence[str] = (),
    cells: int = 1 << 16,
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key and `tie_cols`, giving each shard a deterministic
    pseudorandom order. To avoid numbering a whole shard in one task, rows are bucketed by that hash
    into about `cells` cells in total, and only the per-cell row counts are broadcast.

    Rows with the same key, including null, share a shard and get distinct slots. `tie_cols` spread
    a hot key across cells; rows that also tie on these columns are ordered arbitrarily. Other
    columns pass through unchanged. Empty input produces empty output.
    """
    key = quoted_col(df, key_col)
    tiebreakers = [quoted_col(df, name) for name in tie_cols]
    sort_hash = xxhash64(key.cast("string"), *tiebreakers)
    cell_bits = max((cells // len(layout)).bit_length() - 1, 1) if layout else 1
    sharded_df = select_with_passthrough(
        df,
        shard=coalesce(assign_shard(key, layout), lit(0)),
        cell=shiftright(sort_hash, 64 - cell_bits),
        order=struct(sort_hash, key, *tiebreakers),
    )
    cell_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("cell")
    ) - col("count")
    cell_offsets_df = (
        sharded_df.groupBy("shard", "cell")
        .count()
        .select("shard", "cell", cell_offset.alias("first"))
    )
    index_in_cell = (
        row_number().over(Window.partitionBy("shard", "cell").orderBy("order")) - 1
    )
    numbered_df = sharded_df.withColumn("within", index_in_cell).join(
        broadcast(cell_offsets_df), ["shard", "cell"]
    )
    return restore_with_results(
        numbered_df, "shard", (col("first") + col("within")).alias("slot")
    )
