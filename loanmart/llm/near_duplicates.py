"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Two texts share an edge if their signatures match in a band and their probability Jaccard similarity
meets the threshold. Clusters are the connected components. Candidate pairs are never materialized:

1. Exact duplicates are collapsed into one text before banding.
2. A bucket's *hub* is its best-connected text. Buckets with the same hub form a *candidate group*,
   so texts that collide in many bands are compared in one place.
3. Each group is verified in a single task, which emits only the edges that merge two clusters.
4. Oversized groups are re-bucketed by their texts' rarest shingles, which separates texts that
   share only boilerplate. Each text is then verified against its hub, and only those that do not
   match are compared with the others, block by block. None of these steps reduces recall.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
)

from loanmart.frames import quoted_col
from loanmart.llm.batches import (
    SLICE_SIZE,
    sliced_udf,
    build_list_array,
    map_records,
    lengths_to_offsets,
    slice_bounds,
    slice_batches,
)
from loanmart.llm.columns import (
    select_with_passthrough,
    text_digest,
    clean_text_col,
    restore_with_results,
)
from loanmart.llm.prob_minhash import (
    Shingles,
    band_keys,
    probability_jaccard,
    extract_shingles,
    compute_signatures,
)
from loanmart.operators.linkage import connected_components
from loanmart.operators.skew import with_group_totals
from loanmart.sieve import BloomFilter
from loanmart.sources.scratch import materialize, materialized

# Fixed overhead added to each text's byte size, so that blocks of short texts are bounded too.
_TEXT_OVERHEAD = 1024
_ROUNDING_TOLERANCE = 1e-9
# Fixes the broadcast shingle counts at 16 MB, regardless of the number of shingles.
_NUM_SHINGLE_COUNTERS = 1 << 22
_TILE_KEY_COLUMNS = ("hub", "low", "high")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s^band_rows)^bands. With the
    defaults, this false negative rate is 5 in 100 million at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4

    def shingles(self, texts: pa.Array) -> list[Shingles]:
        chunks = (
            extract_shingles(texts[bounds], self.shingle_words)
            for bounds in slice_bounds(texts)
        )
        return [shingle_set for chunk in chunks for shingle_set in chunk]

    def buckets(self, texts: pa.Array) -> pa.ListArray:
        keys = band_keys(
            compute_signatures(self.shingles(texts), self.bands * self.band_rows),
            self.bands,
        )
        return build_list_array(keys.ravel(), np.arange(len(texts) + 1) * self.bands)

    def holds(self, left: Shingles, right: Shingles) -> bool:
        return probability_jaccard(left, right) >= self.threshold - _ROUNDING_TOLERANCE


def with_duplicate_clusters(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Add `class_id`, the cluster's minimum id, and `kept`, which flags the document with that id.

    Full texts are compared, ignoring case and whitespace type. A text shorter than one shingle
    matches only texts with the same words; null, empty and blank texts form one cluster. Null ids
    sort last, so `class_id` is null only if no member has an id. Ties on the minimum id are broken
    by digest. Rows with the same id and text get the same result. Empty input gives empty output.

    Each task verifies about twice `block_bytes` of text at a time. This does not affect the result.
    """
    ranked_df = _with_text_and_rank(docs, id_col, text_col)
    clusters_df = _cluster_duplicates(
        ranked_df.select("rank", "text"), likeness, block_bytes
    )
    clustered_df = ranked_df.drop("text").join(
        clusters_df, col("rank.digest") == col("digest"), "left"
    )
    representative = col("first")
    return restore_with_results(
        clustered_df,
        representative["doc_id"].alias("class_id"),
        (col("rank") == representative).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Return one row per cluster: the rows `with_duplicate_clusters` marks `kept`, deduplicated."""
    ranked_df = _with_text_and_rank(docs, id_col, text_col)
    clusters_df = _cluster_duplicates(
        ranked_df.select("rank", "text"), likeness, block_bytes
    )
    representatives_df = clusters_df.filter(
        col("digest") == col("first.digest")
    ).select("first")
    return restore_with_results(
        _select_representative_rows(representatives_df, ranked_df.drop("text"))
    )


def _with_text_and_rank(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Add `text` and `rank`, a sort key of id and digest that only duplicate rows share."""
    doc_id = quoted_col(docs, id_col)
    text = clean_text_col(docs, text_col)
    # Cast to the materialized type up front. A cast in a join would hide the partitioning key.
    [(_, id_type)] = docs.select(doc_id).dtypes
    stored_type = f"struct<nameless: boolean, doc_id: {id_type}, digest: binary>"
    rank = struct(doc_id.isNull(), doc_id, text_digest(text)).cast(stored_type)
    return select_with_passthrough(docs, rank=rank, text=text)


def _select_representative_rows(
    representatives_df: DataFrame, ranked_df: DataFrame
) -> DataFrame:
    """Select one row per `first` rank. The join and deduplication share a key, and so a shuffle."""
    return ranked_df.join(
        representatives_df.withColumnRenamed("first", "rank"), "rank"
    ).dropDuplicates(["rank"])


@materialized
def _cluster_duplicates(
    docs: DataFrame, likeness: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Map each distinct text's `digest` to `first`, the rank of its cluster's representative."""
    digest = col("rank.digest")
    size = octet_length("text") + _TEXT_OVERHEAD
    sketches_df = materialize(
        docs.withColumn("buckets", sliced_udf(likeness.buckets, "array<long>")("text"))
        .groupBy(digest.alias("digest"), size.alias("size"), "buckets")
        .agg(F.min("rank").alias("first"))
    )
    components_df = materialize(
        connected_components(
            _find_duplicate_edges(docs, sketches_df, likeness, block_bytes)
        )
        .withColumnRenamed("node", "digest")
        .join(sketches_df.select("digest", "first"), "digest")
    )
    linked_df = with_group_totals(
        components_df, ["component"], "digest", F.min("first").alias("least")
    )
    return sketches_df.join(
        linked_df.select("digest", "least"), "digest", "left"
    ).select("digest", coalesce("least", "first").alias("first"))


def _find_duplicate_edges(
    docs: DataFrame,
    sketches_df: DataFrame,
    likeness: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return enough verified edges `(a, b)` between digests to connect every cluster."""
    groups_df = _build_candidate_groups(
        sketches_df.select("digest", "size", explode("buckets").alias("bucket"))
    )
    totals = F.sum("size").alias("bytes"), count("*").alias("texts")
    groups_df = materialize(with_group_totals(groups_df, ["hub"], "digest", *totals))
    candidate_filter = BloomFilter(groups_df, "digest")
    representatives_df = candidate_filter.passed(sketches_df, "digest").join(
        groups_df, "digest", "left_semi"
    )
    candidates_df = candidate_filter.passed(docs, "rank.digest")
    texts_df = materialize(
        _select_representative_rows(representatives_df, candidates_df).drop("rank")
    )

    fits_in_task = (col("bytes") <= 2 * block_bytes) | (col("texts") <= 2)
    single_tile_cols = dict.fromkeys(["low", "high", "block"], lit(0)) | {
        "near_hub": lit(False)
    }
    assignments_df = (
        groups_df.filter(fits_in_task)
        .select("hub", "digest")
        .withColumns(single_tile_cols)
    )
    oversized_df = groups_df.filter(~fits_in_task)
    if oversized_df.isEmpty():
        return _verify_candidates(assignments_df, texts_df, likeness)
    oversized_texts_df = BloomFilter(oversized_df, "digest").passed(texts_df, "digest")
    regrouped_df = _build_candidate_groups(
        _bucket_by_rarest_shingles(
            oversized_texts_df.join(oversized_df, "digest", "left_semi"), likeness
        )
    )
    members_df = materialize(
        _with_near_hub_flag(regrouped_df, oversized_texts_df, likeness)
    )
    hub_edges_df = members_df.filter("near_hub").select("hub", "digest")
    return _verify_candidates(
        assignments_df.unionByName(_assign_tiles(members_df, block_bytes)),
        texts_df,
        likeness,
    ).union(hub_edges_df)


def _build_candidate_groups(members_df: DataFrame) -> DataFrame:
    """Return one row per text and `hub`, for each `bucket` that contains more than one text."""
    shared_buckets_df = materialize(
        members_df.groupBy("bucket").count().filter(col("count") > 1)
    )
    connectivity = F.sum("count").over(Window.partitionBy("digest"))
    candidates_df = BloomFilter(shared_buckets_df, "bucket").passed(
        members_df, "bucket"
    )
    members_df = materialize(
        candidates_df.join(shared_buckets_df, "bucket").withColumn(
            "company", connectivity
        )
    )
    hub = F.max(struct("company", "digest"))["digest"].alias("hub")
    with_hubs_df = with_group_totals(members_df, ["bucket"], "digest", hub)
    return with_hubs_df.select("hub", "digest", "size").distinct()


def _bucket_by_rarest_shingles(
    texts_df: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Assign each text to a `bucket` for each of its rarest shingles (prefix filtering).

    Similarity is at most the fraction of one text that also occurs in the other. So if all texts
    sort their shingles in one global order, a matching pair's first shared shingle is in both
    prefixes. Any global order is correct, and overestimated counts only make buckets larger.
    """
    broadcast_counts = texts_df.sparkSession.sparkContext.broadcast(
        _count_shingle_frequencies(texts_df, likeness)
    )

    def select_rarest_shingles(texts: pa.Array) -> pa.ListArray:
        bucket_keys = []
        for hashes, weights in likeness.shingles(texts):
            doc_freqs = broadcast_counts.value[hashes % _NUM_SHINGLE_COUNTERS]
            order = np.argsort(doc_freqs, kind="stable")
            suffix_weights = np.cumsum(weights[order][::-1])[::-1]
            prefix = order[
                suffix_weights >= likeness.threshold - 2 * _ROUNDING_TOLERANCE
            ]
            bucket_keys.append(hashes[prefix[doc_freqs[prefix] > 1]].view(np.int64))
        return pa.array(bucket_keys, pa.list_(pa.int64()))

    buckets = explode(sliced_udf(select_rarest_shingles, "array<long>")("text"))
    return materialize(texts_df.select("digest", "size", buckets.alias("bucket")))


def _count_shingle_frequencies(
    texts_df: DataFrame, likeness: SimilarityConfig
) -> np.ndarray:
    """Count shingle document frequencies in a fixed-size array, where shingles may collide."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 8 * SLICE_SIZE):
            hashes = np.concatenate(
                [shingles.hashes for shingles in likeness.shingles(batch["text"])]
            )
            counter_ids, doc_freqs = np.unique(
                (hashes % _NUM_SHINGLE_COUNTERS).astype(np.int32), return_counts=True
            )
            yield pa.record_batch({"counter": counter_ids, "holders": doc_freqs})

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_shingles, "counter int, holders long"
    )
    totals = (
        partial_counts_df.groupBy("counter")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    counters = np.zeros(_NUM_SHINGLE_COUNTERS, np.float32)
    counters[totals["counter"].to_numpy()] = totals["holders"].to_numpy()
    return counters


def _with_near_hub_flag(
    groups_df: DataFrame, texts_df: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Add `near_hub`, which is true if the text is a near duplicate of its group's hub."""

    @arrow_udf("boolean")
    def is_near_hub(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, hub_texts in batches:
            for bounds in slice_bounds(texts):
                encoded_hubs = hub_texts[bounds].dictionary_encode()
                hub_shingles = likeness.shingles(encoded_hubs.dictionary)
                pairs = zip(
                    likeness.shingles(texts[bounds]), encoded_hubs.indices.to_pylist()
                )
                yield pa.array(
                    [
                        likeness.holds(shingles, hub_shingles[hub_idx])
                        for shingles, hub_idx in pairs
                    ]
                )

    hubs_df = texts_df.select(col("digest").alias("hub"), col("text").alias("hub_text"))
    pairs_df = groups_df.join(texts_df.select("digest", "text"), "digest").join(
        hubs_df, "hub"
    )
    return pairs_df.select(
        *groups_df.columns, is_near_hub("text", "hub_text").alias("near_hub")
    )


def _assign_tiles(members_df: DataFrame, block_bytes: int) -> DataFrame:
    """Hash each group into blocks, with a tile per block pair unless both are near the hub."""
    near_hub = col("near_hub")
    far_blocks = col("far_blocks")
    near_blocks = col("near_blocks")

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, col("size")).otherwise(0)) / block_bytes
        ).cast("int")

    block_counts = count_blocks(~near_hub).alias("far_blocks"), count_blocks(
        near_hub
    ).alias("near_blocks")
    row_hash = F.hash("hub", "digest")
    block = when(near_hub, far_blocks + pmod(row_hash, near_blocks)).otherwise(
        pmod(row_hash, far_blocks)
    )
    partner_blocks = sequence(
        lit(0), far_blocks + when(near_hub, 0).otherwise(near_blocks) - 1
    )
    return (
        with_group_totals(members_df, ["hub"], "digest", *block_counts)
        .filter(far_blocks > 0)
        .select(
            "hub",
            "digest",
            near_hub,
            block.alias("block"),
            explode(partner_blocks).alias("partner"),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner")
    )


def _verify_candidates(
    assignments_df: DataFrame, texts_df: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    tiles_df = (
        assignments_df.join(texts_df, "digest")
        .repartition(*_TILE_KEY_COLUMNS)
        .sortWithinPartitions(*_TILE_KEY_COLUMNS, "digest")
    )
    return map_records(
        tiles_df, partial(_find_edges_in_tiles, likeness), "a binary, b binary"
    )


def _find_edges_in_tiles(
    likeness: SimilarityConfig, seated: Iterator[tuple]
) -> Iterator[tuple[bytes, bytes]]:
    for (_, low, high), tile in groupby(
        seated, lambda row: (row.hub, row.low, row.high)
    ):
        yield from _find_edges_in_tile(list(tile), likeness, across_blocks=low != high)


def _find_edges_in_tile(
    tile: Sequence[tuple], likeness: SimilarityConfig, across_blocks: bool
) -> Iterator[tuple[bytes, bytes]]:
    """Verify pairs that share a band, skipping those already connected or too dissimilar to match."""
    shingle_sets = likeness.shingles(pa.array([row.text for row in tile]))
    buckets = np.array([row.buckets for row in tile])
    blocks = np.array([row.block for row in tile])
    cluster_ids = np.where([row.near_hub for row in tile], -1, np.arange(len(tile)))
    odds = _unique_shingle_odds(shingle_sets)
    max_odds_sum = 1 / (likeness.threshold - 2 * _ROUNDING_TOLERANCE) - 1
    order = np.argsort(odds, kind="stable")
    candidate_ends = np.searchsorted(odds[order], max_odds_sum - odds[order], "right")
    for position, left in enumerate(order):
        candidates = order[position + 1 : candidate_ends[position]]
        candidates = candidates[cluster_ids[candidates] != cluster_ids[left]]
        if across_blocks:
            candidates = candidates[blocks[candidates] != blocks[left]]
        for right in candidates[(buckets[candidates] == buckets[left]).any(axis=1)]:
            if cluster_ids[left] != cluster_ids[right] and likeness.holds(
                shingle_sets[left], shingle_sets[right]
            ):
                cluster_ids[cluster_ids == cluster_ids[right]] = cluster_ids[left]
                yield tile[left].digest, tile[right].digest


def _unique_shingle_odds(shingle_sets: Sequence[Shingles]) -> np.ndarray:
    """Return each text's ratio of unique to shared shingle weight within `shingle_sets`.

    Two texts with odds p and q have a similarity of at most 1 / (1 + p + q).
    """
    hashes, weights = (np.concatenate(column) for column in zip(*shingle_sets))
    _, inverse, doc_freqs = np.unique(hashes, return_inverse=True, return_counts=True)
    starts = lengths_to_offsets([len(shingles.hashes) for shingles in shingle_sets])[
        :-1
    ]
    shared_weights = np.add.reduceat(weights * (doc_freqs[inverse] > 1), starts)
    return 1 / np.maximum(shared_weights, _ROUNDING_TOLERANCE) - 1
