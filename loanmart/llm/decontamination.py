"""Detect benchmark items in training text, including edited or reworded copies.

1. A first pass counts the benchmark's words in the corpus. An item's n-gram is a *seed* if its
   words are unlikely to co-occur by chance. The n-gram's own corpus frequency is ignored, since an
   item that leaked into many documents could otherwise go undetected.
2. A second pass extracts the passages around seeds, which are joined to items on the seed.
3. Word-level Smith-Waterman alignment scores each candidate pair.

Only passages are shuffled, never whole documents. The benchmark can be any size: only a fixed-size
Bloom filter is broadcast, and the join removes its false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    log2,
    percent_rank,
    posexplode,
    product,
    sequence,
    shiftright,
    size,
    struct,
    xxhash64,
)

from loanmart.frames import quoted_col
from loanmart.llm.alignment import MATCH, align
from loanmart.llm.batches import (
    sliced_udf,
    build_list_array,
    map_records,
    slice_batches,
)
from loanmart.llm.columns import (
    select_with_passthrough,
    text_digest,
    clean_text_col,
    restore_with_results,
)
from loanmart.llm.hashing import ngram_hashes, word_hashes
from loanmart.operators.skew import with_group_totals
from loanmart.sources.scratch import materialize, materialized

_BLOOM_INDEX_BITS = 24
_BLOOM_HASH_SHIFTS = (0, 20, 40)
# Smoothing term added to the corpus word count when estimating word frequencies. Without it, a
# small corpus would make every word look common.
_UNSEEN_WORDS = 1_000_000
# Alignment is O(m * n) in the two lengths, so long items are split into overlapping sections.
_SECTION_WORDS, _SECTION_OVERLAP = 512, 128
_PASSAGE_SCHEMA = (
    "digest binary, first_word long, passage array<long>, seeds array<long>"
)


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for flagging a passage as a copy of a benchmark item.

    An alignment scores 1 per matching word, minus 0.5 per substitution, insertion or deletion. The
    required score is `min_share` of the item's word count, clamped between `min_words` and
    `sure_words`. Items shorter than `min_words` must match in full.
    """

    min_share: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    seed_words: int = 3
    # Upper bound on a seed's probability at a given position, times the number of items containing
    # it. The rarest 25% of an item's n-grams are always seeds.
    max_seed_chance: float = 1e-7

    def words_needed(self, item_length: int) -> float:
        threshold = max(
            self.min_words, min(self.min_share * item_length, self.sure_words)
        )
        return min(item_length, threshold)


def with_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add `contaminated`, the number of matched items (`n_items`), and the best match if any.

    The best match consists of `item_id`, `score` (the alignment score normalized by item length,
    at most 1) and the matched word range `[first_word, end_word)` in the document. Ties go to the
    lowest item id. Words are case-insensitive runs of letters and digits. Items longer than 512
    words take the score of their best section of that length.

    Documents are searched in full. Null and empty texts are never flagged, and identical texts get
    the same result. Null items and items shorter than a seed never match. Items are deduplicated
    by text, keeping the lowest id. An empty benchmark flags no documents.
    """
    text = clean_text_col(docs_df, text_col)
    items = _prepare_benchmark_items(benchmark_df, rules, item_id_col, item_text_col)
    texts = docs_df.select(text_digest(text).alias("digest"), text.alias("text"))
    matches_df = _find_contaminated_texts(texts, items, rules)
    return restore_with_results(
        select_with_passthrough(docs_df, digest=text_digest(text)).join(
            matches_df, "digest", "left"
        ),
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        *(f"best.{name}" for name in ("item_id", "score", "first_word", "end_word")),
    )


@materialized
def _find_contaminated_texts(
    texts: DataFrame, items: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return the matched item count and the `best` match for each contaminated text `digest`."""
    sort_key = struct(-col("score"), "item_id", "score", "first_word", "end_word")
    return (
        _matches(texts, items, rules)
        .groupBy("digest", "item")
        .agg(F.min(sort_key).alias("best"))
        .groupBy("digest")
        .agg(count("*").alias("n_items"), F.min("best").alias("best"))
    )


def _prepare_benchmark_items(
    benchmark_df: DataFrame, rules: ContaminationRules, id_col: str, text_col: str
) -> DataFrame:
    """Return one row per `section` of each distinct `item`, with hashed `words` and `ngrams`."""

    def hash_texts(texts: pa.Array) -> pa.StructArray:
        words, offsets = word_hashes(texts, keep_punctuation=False)
        ngrams, ngram_offsets = ngram_hashes(words, offsets, rules.seed_words)
        columns = build_list_array(words.view(np.int64), offsets), build_list_array(
            ngrams.view(np.int64), ngram_offsets
        )
        return pa.StructArray.from_arrays(columns, ["words", "ngrams"])

    hashes = sliced_udf(hash_texts, "words array<long>, ngrams array<long>")("text")
    last_start = greatest(size("words") - _SECTION_OVERLAP, lit(1))
    section_starts = sequence(
        lit(1), last_start, lit(_SECTION_WORDS - _SECTION_OVERLAP)
    )
    return materialize(
        benchmark_df.select(
            quoted_col(benchmark_df, id_col).alias("item_id"),
            clean_text_col(benchmark_df, text_col).alias("text"),
        )
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .select(
            text_digest(col("text")).alias("item"), "item_id", inline(array(hashes))
        )
        .filter(size("words") >= rules.seed_words)
        .withColumn("start", explode(section_starts))
        .withColumn(
            "ngrams", F.slice("ngrams", "start", _SECTION_WORDS - rules.seed_words + 1)
        )
        .withColumn("words", F.slice("words", "start", _SECTION_WORDS))
        .select(
            "item",
            xxhash64("item", "words").alias("section"),
            "item_id",
            "words",
            "ngrams",
        )
        .distinct()
    )


def _matches(
    texts: DataFrame, items: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return all passage-item alignments that meet the score threshold."""
    seeds_df = materialize(_select_rare_seeds(texts, items, rules))
    bloom_filter = _build_bloom_filter(
        seeds_df.select(col("seed").alias("key"), "level")
    )
    passage_keys = ["digest", "first_word", "length"]
    passages_df = materialize(
        texts.mapInArrow(
            partial(_extract_candidate_passages, bloom_filter, rules.seed_words),
            _PASSAGE_SCHEMA,
        )
        .withColumn("length", size("passage"))
        .distinct()
    )
    candidates_df = (
        passages_df.select(*passage_keys, explode("seeds").alias("seed"))
        .join(seeds_df, "seed")
        .select(*passage_keys, "section")
        .distinct()
        .join(passages_df.drop("seeds"), passage_keys)
        .join(items.select("section", "words"), "section")
    )
    match_schema = (
        "digest binary, section long, score double, first_word long, end_word long"
    )
    matches_df = map_records(candidates_df, partial(_align_pairs, rules), match_schema)
    return matches_df.join(items.select("section", "item", "item_id"), "section")


def _select_rare_seeds(
    texts: DataFrame, items: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Select each section's seeds, with a `level` giving a search radius of 2^level words."""
    # A match could only extend beyond twice the section length through an alignment gap.
    level = ceil(log2(2 * size("words"))).alias("level")
    entries = posexplode(arrays_zip("words", "ngrams")).alias("position", "entry")
    words_df = items.select("section", level, entries).select(
        "section", "level", "position", col("entry.words").alias("word"), "entry.ngrams"
    )
    bloom_filter = _build_bloom_filter(
        words_df.select(col("word").alias("key"), "level")
    )
    word_counts_df = materialize(
        texts.select("text")
        .mapInArrow(partial(_count_words, bloom_filter), "word long, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    smoothed_total = (word_counts_df.agg(F.sum("uses")).first()[0] or 0) + _UNSEEN_WORDS
    frequency = (coalesce("uses", lit(0)) + 1) / smoothed_total
    ngram_window = (
        Window.partitionBy("section")
        .orderBy("position")
        .rowsBetween(0, rules.seed_words - 1)
    )
    ngrams_df = (
        words_df.join(word_counts_df, "word", "left")
        .withColumn("chance", product(frequency).over(ngram_window))
        .select("section", "level", col("ngrams").alias("seed"), "chance")
        .filter(col("seed").isNotNull())
        .distinct()
    )
    cost = col("chance") * col("holders")
    return (
        with_group_totals(ngrams_df, ["seed"], "section", count("*").alias("holders"))
        .withColumn(
            "rank", percent_rank().over(Window.partitionBy("section").orderBy(cost))
        )
        .filter((cost <= rules.max_seed_chance) | (col("rank") <= 0.25))
        .select("seed", "section", "level")
    )


def _build_bloom_filter(keys_df: DataFrame) -> Broadcast:
    """Broadcast a 16 MB Bloom filter storing the maximum `level` of the keys in each cell."""
    mask = (1 << _BLOOM_INDEX_BITS) - 1
    cells = array(
        *(shiftright("key", shift).bitwiseAND(mask) for shift in _BLOOM_HASH_SHIFTS)
    )
    cell_levels = (
        keys_df.select(explode(cells.cast("array<int>")).alias("cell"), "level")
        .groupBy("cell")
        .agg(F.max("level").cast("tinyint").alias("level"))
        .toArrow()
    )
    bloom_filter = np.zeros(1 << _BLOOM_INDEX_BITS, np.int8)
    bloom_filter[cell_levels["cell"].to_numpy()] = cell_levels["level"].to_numpy()
    return keys_df.sparkSession.sparkContext.broadcast(bloom_filter)


def _probe_bloom_filter(
    sieve: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of keys that may be in the filter, and upper bounds on their levels."""
    positions = np.arange(len(keys))
    levels = np.iinfo(np.int8).max
    for shift in _BLOOM_HASH_SHIFTS:
        levels = np.minimum(levels, sieve[keys[positions] >> shift & len(sieve) - 1])
        hits = np.flatnonzero(levels)
        positions, levels = positions[hits], levels[hits]
    return positions, levels


def _count_words(
    sieve: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each word that passes the Bloom filter, grouping all other words under a null key."""
    for batch in batches:
        partial_counts, other_count = [], 0
        for batch_slice in slice_batches([batch], "text"):
            words = word_hashes(batch_slice["text"], keep_punctuation=False)[0].view(
                np.int64
            )
            unique_words, counts = np.unique(words, return_counts=True)
            hits, _ = _probe_bloom_filter(sieve.value, unique_words)
            partial_counts.append(
                pa.table({"word": unique_words[hits], "uses": counts[hits]})
            )
            other_count += len(words) - int(counts[hits].sum())
        partial_counts.append(
            pa.table({"word": pa.nulls(1, pa.int64()), "uses": [other_count]})
        )
        by_word = pa.concat_tables(partial_counts).group_by("word", use_threads=False)
        totals = by_word.aggregate([("uses", "sum")])
        yield from totals.rename_columns(["word", "uses"]).to_batches()


def _extract_candidate_passages(
    sieve: Broadcast, seed_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a passage for each 2^level-word block with a seed hit, including adjacent blocks."""
    hash_list_type = pa.list_(pa.int64())
    passage_type = pa.struct(
        {
            "digest": pa.binary(),
            "first_word": pa.int64(),
            "passage": hash_list_type,
            "seeds": hash_list_type,
        }
    )
    for batch in slice_batches(batches, "text"):
        words, offsets = word_hashes(batch["text"], keep_punctuation=False)
        ngrams, ngram_offsets = ngram_hashes(words, offsets, seed_words)
        words = words.view(np.int64)
        ngrams = ngrams.view(np.int64)
        hits, levels = _probe_bloom_filter(sieve.value, ngrams)
        doc_indices = np.searchsorted(ngram_offsets, hits, "right") - 1
        hit_rows = np.stack(
            [
                doc_indices,
                levels,
                (hits - ngram_offsets[doc_indices]) >> levels,
                ngrams[hits],
            ],
            axis=1,
        )
        passages = []
        for (doc_index, level, block), block_hits in groupby(
            sorted(hit_rows.tolist()), lambda hit: hit[:3]
        ):
            start = max(block - 1, 0) << level
            end = (block + 2) << level
            passage = words[offsets[doc_index] : offsets[doc_index + 1]][start:end]
            seeds = sorted({hit[3] for hit in block_hits})
            passages.append((batch["digest"][doc_index].as_py(), start, passage, seeds))
        yield pa.RecordBatch.from_struct_array(pa.array(passages, passage_type))


def _align_pairs(rules: ContaminationRules, pairs: Iterator[tuple]) -> Iterator[tuple]:
    for pair in pairs:
        item = np.array(pair.words)
        passage = np.array(pair.passage)
        if alignment := align(item, passage, MATCH * rules.words_needed(len(item))):
            span = pair.first_word + alignment.start, pair.first_word + alignment.end
            yield pair.digest, pair.section, alignment.score / (
                MATCH * len(item)
            ), *span
