"""Quality rules that compare a text's character and common-word distributions with its language's.

A reference for each language is built from the corpus itself. A text is rejected if the
Jensen-Shannon distance of either histogram from the reference exceeds a length-adjusted threshold.
Two base rules apply first: a minimum word count and a maximum fraction of words in repeated phrases.

Only built-in Spark functions are used, and no text is shuffled if the references can be broadcast.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    concat,
    desc,
    explode,
    first,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    percentile,
    posexplode,
    regexp_count,
    regexp_replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from loanmart.frames import quoted_col, with_column_evaluated_once
from loanmart.llm.columns import (
    get_passthrough_names,
    select_with_passthrough,
    clean_text_col,
    restore_with_results,
)
from loanmart.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Regex character class contents for uppercase letters, digits, sentence punctuation and `SYMBOLS`.
# The other three classes are lowercase or caseless letters, whitespace, and everything else.
_COUNTED_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", ".,;:'\"()\\-", SYMBOLS)
_LETTERS_AND_SPACE = r"[a-z\x20\x09-\x0D\p{Ll}\p{Lm}\p{Lo}\p{M}]+"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PHRASE_WORDS = 3
# Frequencies are quantized to this many steps, which bounds the counters an exact median needs.
_SHARE_STEPS = 2000


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Distances range from 0 (identical histograms) to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.15
    max_word_distance: float = 0.22
    # Tolerance for sampling noise in short texts, as a multiple of the expected divergence.
    chance_allowance: float = 2.0
    # A language needs this many texts with at least `min_words` words to get a reference.
    min_reference_texts: int = 10
    # Maximum number of common words per reference. Like function words, they must be short.
    common_words: int = 12
    max_common_word_chars: int = 4


def build_language_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Compute the reference `common_words`, `character_shares` and `word_shares` for each `lang`.

    Uses all texts with at least `min_words` words. Common words are the short words with the highest
    document frequency, and must occur in over half of the texts. Shares are medians across texts, so
    junk or heavily duplicated text cannot skew a reference unless it makes up half of its language.
    """
    texts_df = _select_language_and_text(docs, text_col, lang_col).select(
        "lang", "text"
    )
    vocabulary_df = _find_common_words(texts_df, rules)
    histograms_df = _with_histograms(_with_words(texts_df.join(vocabulary_df, "lang")))
    return _aggregate_references(histograms_df, vocabulary_df, rules)


def with_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
    text_col: str = "text",
    lang_col: str = "lang",
    keep_text: bool = True,
) -> DataFrame:
    """Add quality metrics and flags for each full text. By default, build `references` from `docs`.

    - `n_words` and `word_chars`: words delimited by ASCII whitespace, and their total code points.
    - `n_symbols`: characters in `SYMBOLS`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in any three-word phrase that occurs more than once in the text.
    - `base_failed`: the text has too few words or too many repeated words.
    - `kept`: the base rules pass, and `character_distance` and `word_distance` are within limits.

    Null text is treated as empty, so it fails. Null and empty languages are treated as one language.
    If a text is shorter than `min_words` or its language has no reference, the distances are null
    and only the base rules apply. A text of n words takes O(n log n) time. Duplicate rows get the
    same result, and empty input gives empty output.

    Computing metrics costs far more than writing them, so they are materialized when references
    must be built. If `keep_text` is false, rows are materialized and returned without their text.
    """
    texts_df = _select_language_and_text(docs, text_col, lang_col)
    if not keep_text:
        texts_df = texts_df.drop(
            *(
                name
                for name, original_name in get_passthrough_names(texts_df).items()
                if original_name == text_col
            )
        )
    if references is None:
        vocabulary_df = _find_common_words(texts_df, rules)
        metrics_df = materialize(_compute_text_metrics(texts_df, vocabulary_df))
        references = _aggregate_references(metrics_df, vocabulary_df, rules)
    else:
        metrics_df = _compute_text_metrics(
            texts_df, references.select("lang", "common_words")
        )
    n_words = col("n_words")
    distances = {
        "character_distance": jensen_shannon_distance("characters", "character_shares"),
        "word_distance": jensen_shannon_distance("common", "word_shares"),
    }
    scored_df = metrics_df.join(references, "lang", "left").withColumns(
        {
            name: when(n_words >= rules.min_words, value)
            for name, value in distances.items()
        }
    )

    def exceeds_threshold(
        distance_col: str, threshold: float, histogram_col: str
    ) -> Column:
        # A sample of size n over k bins has an expected divergence of (k - 1) / (8 n ln 2).
        # Characters are sampled a word at a time, so n is the word count for them too.
        expected_divergence = try_divide(
            size(histogram_col) - 1, 8 * math.log(2) * n_words
        )
        return (
            col(distance_col) ** 2
            > threshold**2 + rules.chance_allowance * expected_divergence
        ).eqNullSafe(True)

    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    rejected = (
        base_failed
        | exceeds_threshold(
            "character_distance", rules.max_character_distance, "characters"
        )
        | exceeds_threshold("word_distance", rules.max_word_distance, "common")
    )
    flags = base_failed.alias("base_failed"), (~rejected).alias("kept")
    return restore_with_results(scored_df, *_COUNT_COLUMNS, *flags, *distances)


def jensen_shannon_distance(left: Column | str, right: Column | str) -> Column:
    """Return the base-2 Jensen-Shannon distance, or null if either histogram is null or empty."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(try_divide(2 * p, p + q)))

    terms = zip_with(
        _normalize_counts(left),
        _normalize_counts(right),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return sqrt(F.abs(_array_sum(terms)) / 2)


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _normalize_counts(counts: Column | str) -> Column:
    return zip_with(counts, array_repeat(_array_sum(counts), size(counts)), try_divide)


def _select_language_and_text(
    docs: DataFrame, text_col: str, lang_col: str
) -> DataFrame:
    return select_with_passthrough(
        docs, lang=clean_text_col(docs, lang_col), text=clean_text_col(docs, text_col)
    )


def _with_words(texts_df: DataFrame) -> DataFrame:
    """Add `words`, the `WORD_PATTERN` matches. A one-character split is much faster than a regex."""
    normalized_text = regexp_replace("text", r"[\x09-\x0D]", " ")
    return with_column_evaluated_once(
        texts_df, "words", array_remove(split(normalized_text, " "), "")
    )


def _find_common_words(texts_df: DataFrame, rules: QualityRules) -> DataFrame:
    # Append an empty-string sentinel to each text. It counts the texts and always ranks first.
    distinct_words = explode(array_append(array_distinct("words"), ""))
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    common_word = when(
        (col("word") != "") & (2 * col("count") > col("texts")), col("word")
    )
    return materialize(
        _with_words(texts_df)
        .filter(size("words") >= max(rules.min_words, 1))
        .select("lang", distinct_words.alias("word"))
        .filter(length("word") <= rules.max_common_word_chars)
        .groupBy("lang", "word")
        .count()
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= rules.common_words + 1)
        .withColumn("texts", first("count").over(frequency_window))
        .filter(col("texts") >= rules.min_reference_texts)
        .groupBy("lang")
        .agg(sort_array(collect_list(common_word)).alias("common_words"))
    )


def _aggregate_references(
    metrics_df: DataFrame, vocabulary_df: DataFrame, rules: QualityRules
) -> DataFrame:
    frequencies = concat(_normalize_counts("characters"), _normalize_counts("common"))
    medians_df = (
        metrics_df.filter(col("n_words") >= max(rules.min_words, 1))
        .select("lang", posexplode(frequencies).alias("bin", "share"))
        .groupBy("lang", "bin", F.round(col("share") * _SHARE_STEPS).alias("step"))
        .count()
        .groupBy("lang", "bin")
        .agg((percentile("step", 0.5, col("count")) / _SHARE_STEPS).alias("share"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("bin", "share")))["share"].alias("shares"))
    )
    n_word_bins = size("common_words") + 1
    return materialize(
        medians_df.join(vocabulary_df, "lang").select(
            "lang",
            "common_words",
            F.slice("shares", 1, size("shares") - n_word_bins).alias(
                "character_shares"
            ),
            F.slice("shares", -n_word_bins, n_word_bins).alias("word_shares"),
        )
    )


def _compute_text_metrics(texts_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Replace `text` with the `_COUNT_COLUMNS` and the character and common-word histograms."""
    tokenized_df = _with_words(
        texts_df.join(vocabulary_df, "lang", "left")
    ).withColumns(
        {
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
            "numbers": _sorted_phrase_keys(),
        }
    )
    n_dup_lines = size("lines") - size(array_distinct("lines"))
    return (
        _with_histograms(
            tokenized_df, n_dup_lines=n_dup_lines, phrases=_candidate_repeated_phrases()
        )
        .withColumn("n_symbols", col("classes")[_COUNTED_CLASSES.index(SYMBOLS)])
        .withColumn("n_repeat_words", _count_words_in_repeats(col("phrases")))
        .select(
            *(quoted_col(texts_df, name) for name in texts_df.drop("text").columns),
            *(col(name).cast("long") for name in _COUNT_COLUMNS),
            "characters",
            "common",
        )
    )


def _with_histograms(texts_df: DataFrame, **extra_metrics: Column) -> DataFrame:
    """Add counts and the character-class (`characters`) and common-word (`common`) histograms.

    The last bin of each histogram counts everything not covered by the other bins.
    """
    # Few characters remain after removing lowercase letters and whitespace, so later scans are cheap.
    prepared_df = texts_df.withColumns(
        {
            "marked": regexp_replace("text", _LETTERS_AND_SPACE, ""),
            "framed": _pad_with_spaces(array_join("words", "  ")),
        }
    )

    def count_occurrences(word: Column) -> Column:
        return regexp_count(
            "framed", _pad_with_spaces(regexp_replace(word, r"\p{Punct}", r"\\$0"))
        )

    n_words = col("n_words")
    n_marked = col("n_marked")
    word_chars = col("word_chars")
    class_counts = [
        length(regexp_replace("marked", f"[^{char_class}]+", ""))
        for char_class in _COUNTED_CLASSES
    ]
    metrics = {
        "n_chars": length("text"),
        "n_marked": length("marked"),
        "n_words": size("words"),
        "word_chars": length("framed") - 2 * greatest(size("words"), lit(1)),
        "classes": array(*class_counts),
        "uses": transform("common_words", count_occurrences),
        **extra_metrics,
    }
    # Emit the metrics through a generator so that later filters and lambdas do not recompute them.
    metrics_generator = inline(
        array(struct(*(value.alias(name) for name, value in metrics.items())))
    )

    def subtract_counts(total: Column, counts_col: str) -> Column:
        return aggregate(counts_col, total, lambda acc, count: acc - count)

    n_letters = word_chars - n_marked
    n_spaces = col("n_chars") - word_chars
    char_histogram = concat(
        "classes", array(n_letters, n_spaces, subtract_counts(n_marked, "classes"))
    )
    word_histogram = array_append("uses", subtract_counts(n_words, "uses"))
    return prepared_df.select("*", metrics_generator).withColumns(
        {"characters": char_histogram, "common": word_histogram}
    )


def _pad_with_spaces(text: Column) -> Column:
    return concat(lit(" "), text, lit(" "))


def _words_at(position: Column) -> list[Column]:
    return [get("words", position + n).alias(f"word_{n}") for n in range(_PHRASE_WORDS)]


def _sorted_phrase_keys() -> Column:
    """Return sorted word trigram keys, with the hash in the high bits and position in the low bits."""

    def encode_key(first_word: Column, position: Column) -> Column:
        return shiftleft(xxhash64(first_word, *_words_at(position)[1:]), 32).bitwiseOR(
            position
        )

    first_words = F.slice(
        "words", 1, greatest(size("words") - _PHRASE_WORDS + 1, lit(0))
    )
    return sort_array(transform(first_words, encode_key))


def _candidate_repeated_phrases() -> Column:
    """Return the trigrams whose keys in `numbers` share a hash, sorted so duplicates are adjacent.

    Integer keys sort much faster than strings and leave few trigrams to be sorted by their words.
    """

    def has_same_hash(pair: Column) -> Column:
        return shiftright(pair["numbers"].bitwiseXOR(pair["next"]), 32) == 0

    def decode_key(key: Column) -> Column:
        position = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(*_words_at(position), position.alias("position"))

    adjacent_pairs = arrays_zip(
        "numbers", F.slice("numbers", 2, size("numbers")).alias("next")
    )
    matching_pairs = F.filter(adjacent_pairs, has_same_hash)
    candidate_keys = flatten(
        transform(matching_pairs, lambda pair: array(pair["numbers"], pair["next"]))
    )
    return sort_array(transform(array_distinct(candidate_keys), decode_key))


def _count_words_in_repeats(phrases: Column) -> Column:
    def get_repeated_positions(phrase: Column, index: Column) -> Column:
        previous = get(phrases, index - 1)
        is_repeat = index > 0
        for n in reversed(range(_PHRASE_WORDS)):
            is_repeat &= phrase[f"word_{n}"] == previous[f"word_{n}"]
        positions = [
            occurrence["position"] + n
            for occurrence in (previous, phrase)
            for n in range(_PHRASE_WORDS)
        ]
        return when(is_repeat, array(*positions))

    return size(
        array_distinct(
            flatten(array_compact(transform(phrases, get_repeated_positions)))
        )
    )
