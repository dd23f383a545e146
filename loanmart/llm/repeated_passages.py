"""Exact substring deduplication: remove every repeated passage in a corpus using suffix arrays.

A *window* is a fixed-length byte substring; one starts at every byte offset. Comparing all pairs
of shards would take quadratic time, so windows are partitioned into shards by content:

1. A window's *anchor* (its minimizer) is the quarter-length substring with the lowest hash, so
   equal windows have equal anchors. Adjacent windows usually share an anchor and are shuffled
   together as a *segment*. If an anchor is unique in the corpus, so are its windows.
2. Segments are partitioned by anchor. Each shard builds a suffix array, in which equal windows
   are adjacent, and its longest common prefix (LCP) array.
3. A hot anchor is salted across as many shards as its data requires. Each of these emits its
   distinct windows as a sorted run of 128-bit digests. The runs are range-partitioned and then
   merged within each range, both by binary search, to find duplicates across shards.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_set,
    inline,
    struct,
    when,
    xxhash64,
)

from loanmart.frames import quoted_col, with_column_evaluated_once
from loanmart.llm.batches import (
    chunk_by_weight,
    flatten_text_bytes,
    map_records,
    slice_bounds,
)
from loanmart.llm.columns import (
    utf8_bytes_col,
    get_passthrough_alias,
    get_passthrough_names,
    select_with_passthrough,
    restore_with_results,
)
from loanmart.llm.hashing import span_hashes
from loanmart.llm.suffix_arrays import (
    build_lcp_array,
    merge_runs,
    build_suffix_array,
    texts_to_symbols,
)
from loanmart.sources.scratch import materialize

WINDOW_SIZES = range(16, 1 << 14)
MAX_SHARD_BYTES = 1 << 19

# Documents are keyed by hashes of their id and text, so ids may be null or duplicated.
_DOC_KEY_COLUMNS = ["id_hash", "text_hash"]
_SPAN_SCHEMA = "id_hash long, text_hash long, start int, end int"
_SEGMENT_SCHEMA = f"{_SPAN_SCHEMA}, anchor long, sightings int"
_SEGMENT_DATA_SCHEMA = f"{_SPAN_SCHEMA}, anchor long, part int, parts int, data binary"
_SHARD_RESULT_SCHEMA = f"anchor long, part int, run binary, {_SPAN_SCHEMA}"
_RUN_DTYPE = np.dtype(
    [
        ("key", "S16"),
        ("repeated", "?"),
        ("id_hash", "<i8"),
        ("text_hash", "<i8"),
        ("start", "<i4"),
    ]
)
_STRIDE = 1 << 16
_POSITION_MASK = np.uint64(2 * _STRIDE - 1)


def with_repeats_removed(
    docs: DataFrame,
    window: int = 400,
    whole_characters: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Add `removed` (the `[start, end)` spans of repeated UTF-8 bytes) and `kept` (all other bytes).

    A byte is removed if it falls in a `window`-byte substring that also occurs elsewhere, in the
    same document or another. Repeats are detected on the original input, and all occurrences are
    removed, including overlapping ones. Spans are maximal and sorted. With `whole_characters`,
    spans are trimmed to character boundaries so that `kept` is valid UTF-8.

    Null text is treated as empty. Text shorter than the window is unchanged, and very long text is
    split across shards. Each row is a separate document regardless of its id, so duplicate rows
    count as repeated text. Empty input produces empty output.
    """
    if window not in WINDOW_SIZES or not 0 < shard_bytes <= MAX_SHARD_BYTES:
        raise ValueError(
            f"window must be in {WINDOW_SIZES}, shard_bytes up to {MAX_SHARD_BYTES}"
        )
    text_bytes = utf8_bytes_col(docs, text_col)
    key_exprs = {
        "id_hash": xxhash64(quoted_col(docs, id_col)),
        "text_hash": xxhash64(text_bytes),
    }
    keyed_df = select_with_passthrough(docs, **key_exprs, data=text_bytes).select(
        *_DOC_KEY_COLUMNS, "data"
    )
    segments = materialize(
        keyed_df.mapInArrow(partial(_extract_segments, window), _SEGMENT_SCHEMA)
    )

    partitioned_df = _repartition_by_document(
        select_with_passthrough(docs, **key_exprs)
    )
    text_alias = get_passthrough_alias(partitioned_df, text_col)
    texts_df = partitioned_df.select(
        *_DOC_KEY_COLUMNS, utf8_bytes_col(partitioned_df, text_alias).alias("data")
    )
    candidates_df = texts_df.join(
        _select_candidate_segments(segments, shard_bytes), _DOC_KEY_COLUMNS
    )
    segment_data_df = _repartition_by_anchor(
        map_records(candidates_df, _extract_segment_bytes, _SEGMENT_DATA_SCHEMA)
    )
    findings = map_records(
        segment_data_df,
        partial(_search_shards, window, shard_bytes),
        _SHARD_RESULT_SCHEMA,
    )
    spans_df = (
        map_records(
            _repartition_by_anchor(findings),
            partial(_merge_shards, window),
            _SPAN_SCHEMA,
        )
        .groupBy(*_DOC_KEY_COLUMNS)
        .agg(collect_set(array("start", "end")).alias("spans"))
    )

    @arrow_udf("removed array<struct<start: int, end: int>>, kept binary")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            for bounds in slice_bounds(texts):
                yield _remove_spans(texts[bounds], span_lists[bounds], whole_characters)

    # Only send text to the Python UDF when it has spans to remove.
    joined_df = partitioned_df.join(spans_df, _DOC_KEY_COLUMNS, "left")
    has_no_repeats = col("spans").isNull()
    udf_input = when(has_no_repeats, b"").otherwise(
        utf8_bytes_col(joined_df, text_alias)
    )
    result_df = with_column_evaluated_once(
        joined_df, "result", remove_spans_udf(udf_input, "spans")
    )
    kept_bytes = when(has_no_repeats, utf8_bytes_col(result_df, text_alias)).otherwise(
        col("result.kept")
    )
    return restore_with_results(result_df, "result.removed", kept_bytes.alias("kept"))


def _repartition_by_document(df: DataFrame) -> DataFrame:
    """Shuffle each row as one packed value so that different projections reuse the exchange."""
    row = struct(*(quoted_col(df, name) for name in get_passthrough_names(df)))
    packed_df = df.select(*_DOC_KEY_COLUMNS, array(row).alias("row"))
    return packed_df.repartition(*_DOC_KEY_COLUMNS).select(
        inline("row"), *_DOC_KEY_COLUMNS
    )


def _repartition_by_anchor(df: DataFrame) -> DataFrame:
    return df.repartition("anchor", "part").sortWithinPartitions("anchor", "part")


def _anchor_partition_key(record: tuple) -> tuple[int, int]:
    return record.anchor, record.part


def _extract_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield segments of consecutive windows that share an anchor, with its occurrence count."""
    for batch in batches:
        data, offsets = flatten_text_bytes(batch["data"])
        for chunk_start in range(0, len(data) - window + 1, _STRIDE):
            positions, hashes = _find_anchors(
                data[chunk_start : chunk_start + _STRIDE + window - 1], window
            )
            transitions = np.flatnonzero(positions[1:] != positions[:-1]) + 1
            # Periodic text can keep the same anchor indefinitely, so split those segments too.
            is_boundary = (
                hashes[positions[transitions]] != hashes[positions[transitions - 1]]
            )
            is_boundary |= np.diff(transitions // window, prepend=0) > 0
            bounds = np.concatenate(
                [
                    transitions[is_boundary],
                    offsets - chunk_start,
                    offsets - chunk_start - window + 1,
                ]
            )
            bounds = np.unique(np.clip(bounds, 0, len(positions)))
            doc_indices = (
                np.searchsorted(offsets, chunk_start + bounds[:-1], "right") - 1
            )
            valid_indices = np.flatnonzero(
                chunk_start + bounds[:-1] + window <= offsets[doc_indices + 1]
            )
            starts, ends, doc_indices = (
                bounds[valid_indices],
                bounds[valid_indices + 1],
                doc_indices[valid_indices],
            )
            occurrences = (
                np.searchsorted(transitions, ends)
                - np.searchsorted(transitions, starts, "right")
                + 1
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(doc_indices) for name in _DOC_KEY_COLUMNS
                    },
                    "start": (chunk_start + starts - offsets[doc_indices]).astype(
                        np.int32
                    ),
                    "end": (
                        chunk_start + ends - offsets[doc_indices] + window - 1
                    ).astype(np.int32),
                    "anchor": hashes[positions[starts]].view(np.int64),
                    "sightings": occurrences.astype(np.int32),
                }
            )


def _find_anchors(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor position (leftmost on ties) and all candidate anchor hashes."""
    anchor_size = window // 4
    hashes = span_hashes(
        data, slice(0, len(data) - anchor_size + 1), slice(anchor_size, None)
    )
    min_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    n_candidates = window - anchor_size + 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered += step
    return (min_keys & _POSITION_MASK).view(np.int64), hashes


def _select_candidate_segments(segments: DataFrame, shard_bytes: int) -> DataFrame:
    """Collect each document's segments whose anchor repeats, with its partition count (`parts`)."""
    n_parts = ceil(F.sum(col("end") - col("start")) / shard_bytes).cast("int")
    repeated_anchors_df = materialize(
        segments.groupBy("anchor")
        .agg(F.sum("sightings").alias("sightings"), n_parts.alias("parts"))
        .filter(col("sightings") > 1)
        .drop("sightings")
    )
    segment_set = collect_set(struct("start", "end", "anchor", "parts"))
    return (
        segments.join(repeated_anchors_df, "anchor")
        .groupBy(*_DOC_KEY_COLUMNS)
        .agg(segment_set.alias("segments"))
    )


def _extract_segment_bytes(docs: Iterator[tuple]) -> Iterator[tuple]:
    for doc in docs:
        for start, end, anchor, n_parts in map(dict.values, doc.segments):
            segment_key = (doc.id_hash, doc.text_hash, start)
            part = xxhash.xxh3_64_intdigest(repr(segment_key).encode()) % n_parts
            yield *segment_key, end, anchor, part, n_parts, doc.data[start:end]


def _search_shards(
    window: int, shard_bytes: int, segments: Iterator[tuple]
) -> Iterator[tuple]:
    groups = (
        list(_limit_to_two_copies(group))
        for _, group in groupby(segments, _anchor_partition_key)
    )
    for shard in chunk_by_weight(groups, shard_bytes, _estimate_segment_bytes):
        yield from _search_shard(list(chain.from_iterable(shard)), window)


def _estimate_segment_bytes(segments: list[tuple]) -> int:
    """Sum segment sizes, padding each because a suffix array holds a limited number of texts."""
    return sum(len(segment.data) + WINDOW_SIZES.start for segment in segments)


def _limit_to_two_copies(segments: Iterator[tuple]) -> Iterator[tuple]:
    """Yield at most two copies of each segment.

    Rows with the same id and text share their results, so two are enough to detect the repeat.
    """
    counts = {}
    for segment in segments:
        counts[segment] = counts.get(segment, 0) + 1
        if counts[segment] <= 2:
            yield segment


def _search_shard(segments: Sequence[tuple], window: int) -> Iterator[tuple]:
    """Yield spans repeated within the shard, then sorted runs for anchors split across shards."""
    symbols, offsets = texts_to_symbols([segment.data for segment in segments])
    suffix_array = build_suffix_array(symbols)
    matches_previous = build_lcp_array(symbols, suffix_array) >= window
    is_repeated, is_first = np.empty((2, len(suffix_array)), bool)
    is_repeated[suffix_array] = matches_previous | np.append(
        matches_previous[1:], False
    )
    is_first[suffix_array] = ~matches_previous

    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    segment_indices = np.searchsorted(offsets, starts, "right") - 1
    repeat_ranges = np.stack(
        [segment_indices, starts - offsets[segment_indices], ends - starts], axis=1
    )
    for segment_index, start, count in repeat_ranges.tolist():
        seg = segments[segment_index]
        span = seg.start + start, seg.start + start + count + window - 1
        yield seg.anchor, seg.part, None, seg.id_hash, seg.text_hash, *span

    salted_segments = (
        (seg, offset) for seg, offset in zip(segments, offsets) if seg.parts > 1
    )
    for (anchor, n_parts), group in groupby(
        salted_segments, lambda pair: (pair[0].anchor, pair[0].parts)
    ):
        window_records = [
            _build_window_records(seg, is_first[pos:], is_repeated[pos:], window)
            for seg, pos in group
        ]
        run = np.concatenate(window_records)
        for part, records in _range_partition_run(run[np.argsort(run["key"])], n_parts):
            yield anchor, part, records.tobytes(), None, None, None, None


def _build_window_records(
    segment: tuple, is_first: np.ndarray, is_repeated: np.ndarray, window: int
) -> np.ndarray:
    """Build records for the segment's windows that are first occurrences in the suffix array."""
    starts = np.flatnonzero(is_first[: len(segment.data) - window + 1])
    run = np.empty(len(starts), _RUN_DTYPE)
    run["key"] = [
        xxhash.xxh3_128_digest(segment.data[pos : pos + window])
        for pos in starts.tolist()
    ]
    run["id_hash"], run["text_hash"] = segment.id_hash, segment.text_hash
    run["repeated"], run["start"] = is_repeated[starts], segment.start + starts
    return run


def _range_partition_run(
    run: np.ndarray, n_parts: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Split a sorted run by dividing the digest key space into `n_parts` equal ranges."""
    key_prefixes = np.frombuffer(run["key"].astype("S4").tobytes(), ">u4")
    part_ids = key_prefixes.astype(np.int64) * n_parts >> 32
    for part in np.unique(part_ids).tolist():
        start, end = np.searchsorted(part_ids, [part, part + 1])
        yield part, run[start:end]


def _merge_shards(window: int, findings: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the spans found within shards, and merge runs to find duplicates across shards."""
    for _, group in groupby(findings, _anchor_partition_key):
        runs = []
        for finding in group:
            if finding.run is None:
                yield finding.id_hash, finding.text_hash, finding.start, finding.end
                continue
            runs.append(np.frombuffer(finding.run, _RUN_DTYPE))
            # Only merge runs of similar length, so each record is copied O(log n) times.
            while len(runs) > 1 and len(runs[-2]) <= 2 * len(runs[-1]):
                yield from _merge_last_two_runs(runs, window)
        while len(runs) > 1:
            yield from _merge_last_two_runs(runs, window)


def _merge_last_two_runs(runs: list[np.ndarray], window: int) -> list[tuple]:
    merged, duplicates = merge_runs(runs[-2], runs[-1])
    runs[-2:] = [merged]
    return [
        (*doc_key, start, start + window)
        for *doc_key, start in duplicates[[*_DOC_KEY_COLUMNS, "start"]].tolist()
    ]


def _remove_spans(
    texts: pa.Array, span_lists: pa.Array, whole_characters: bool
) -> pa.StructArray:
    removed_spans, kept_bytes = [], []
    for text, spans in zip(texts.to_pylist(), span_lists.to_pylist(), strict=True):
        spans = _merge_spans(spans or [])
        if whole_characters:
            spans = list(_trim_to_char_boundaries(text, spans))
        gaps = pairwise([(0, 0), *spans, (len(text), len(text))])
        removed_spans.append(spans)
        kept_bytes.append(b"".join(text[start:end] for (_, start), (end, _) in gaps))
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    columns = [
        pa.array(removed_spans, pa.list_(span_type)),
        pa.array(kept_bytes, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["removed", "kept"])


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    """Sort spans and merge any that overlap or are adjacent."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _trim_to_char_boundaries(
    text: bytes, spans: list[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    def is_continuation_byte(pos: int) -> bool:
        return pos < len(text) and text[pos] & 0xC0 == 0x80

    for start, end in spans:
        while start < end and is_continuation_byte(start):
            start += 1
        while start < end and is_continuation_byte(end):
            end -= 1
        if start < end:
            yield start, end
