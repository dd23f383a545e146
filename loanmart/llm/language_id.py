"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) on hashed byte n-grams. The SVM for
two similar languages is trained on that pair alone, so its weights focus on the features that
distinguish them.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from loanmart.frames import quoted_col
from loanmart.llm.batches import (
    SLICE_SIZE,
    sliced_udf,
    flatten_text_bytes,
    slice_batches,
)
from loanmart.llm.columns import (
    select_with_passthrough,
    clean_text_col,
    restore_with_results,
)
from loanmart.sources.scratch import materialize

UNDETERMINED = "und"
OTHER_FAMILY = "other"
# ISO 639-1 codes by language family. Unlisted labels fall under `OTHER_FAMILY`.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_LETTER_PATTERN = r"\p{L}"
_FEATURE_BITS = 13
_MAX_NGRAM_LENGTH = 4
# Knuth's 32-bit multiplicative hash constant.
_HASH_MULTIPLIER = np.uint32(2654435761)
# Augment the training data with each example's prefix so the model also handles short texts.
_PREFIX_CHARS = 32
_PENALTY, _MAX_PASSES, _TOLERANCE = 10.0, 30, 0.05
# Sigmoid scale, chosen so that the SVM's target margin of 1 maps to a confidence of 0.95.
_STEEPNESS = 3.0
_FAMILY_CLASSIFIER_KEY = ""


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Sorted class labels and one weight row per pair. A positive margin favours the first."""

    contestants: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top-voted class index and that class's lowest pairwise confidence."""
        n_classes = len(self.contestants)
        first, second = np.triu_indices(n_classes, 1)
        confidence = np.ones((len(features), n_classes, n_classes))
        confidence[:, first, second] = (
            1 + np.tanh(_STEEPNESS / 2 * features @ self.weights.T)
        ) / 2
        confidence[:, second, first] = 1 - confidence[:, first, second]
        min_confidence = confidence.min(axis=2)
        predictions = np.argmax(
            np.count_nonzero(confidence > 0.5, axis=2) + min_confidence / 2, axis=1
        )
        return predictions, min_confidence[np.arange(len(features)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical model with a family classifier and one language classifier per family."""

    between: OneVsOneClassifier
    within: Mapping[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return `lang_pred` and `score` for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(pc.match_substring_regex(texts, _LETTER_PATTERN))
        if self.within and len(valid_indices):
            features = _extract_features(texts.take(valid_indices))
            families, family_scores = self.between.decide(features)
            for family in np.unique(families):
                mask = families == family
                classifier = self.within[self.between.contestants[family]]
                predictions, language_scores = classifier.decide(features[mask])
                labels[valid_indices[mask]] = np.array(classifier.contestants, object)[
                    predictions
                ]
                scores[valid_indices[mask]] = family_scores[mask] * language_scores
        columns = pa.array(labels, pa.string()), pa.array(scores)
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def with_language(
    docs_df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and its confidence `score` (0 to 1), based only on each row's full text.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has
    no languages. Ties go to the label that sorts first. No shuffle is needed, very long texts are
    processed in chunks, and every row is classified independently, including duplicates.
    """
    predict_udf = sliced_udf(model.predict, "lang_pred string, score double")
    return restore_with_results(
        select_with_passthrough(
            docs_df, result=predict_udf(clean_text_col(docs_df, text_col))
        ),
        "result.*",
    )


def train_language_model(
    docs_df: DataFrame,
    max_examples: int = 2000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit the pairwise SVMs, one task each, on at most `max_examples` distinct texts per language.

    Texts are sampled by hash, so the model does not depend on row order or partitioning. For the
    family classifier, `max_examples` is split evenly across each family's languages. Rows with no
    label or no letters are ignored, and empty input produces a model with no languages.
    """
    examples_df = materialize(
        _sample_per_language(docs_df, max_examples, text_col, lang_col)
    )
    family_by_lang = {
        lang: family for family, langs in families.items() for lang in langs
    }
    langs_by_family = defaultdict(list)
    for (lang,) in sorted(examples_df.select("lang").distinct().collect()):
        langs_by_family[family_by_lang.get(lang, OTHER_FAMILY)].append(lang)

    class_langs = {
        family: {lang: [lang] for lang in langs}
        for family, langs in langs_by_family.items()
    }
    class_langs[_FAMILY_CLASSIFIER_KEY] = dict(sorted(langs_by_family.items()))
    pairs = [
        (name, *pair)
        for name, classes in class_langs.items()
        for pair in combinations(classes, 2)
    ]
    assignments = [
        (
            pair_index,
            lang,
            sign,
            math.ceil(max_examples / len(class_langs[name][label])),
        )
        for pair_index, (name, first, second) in enumerate(pairs)
        for label, sign in ((first, 1), (second, -1))
        for lang in class_langs[name][label]
    ]
    assignment_schema = "duel int, lang string, sign int, quota int"
    assignments_df = docs_df.sparkSession.createDataFrame(
        assignments, assignment_schema
    )
    weights_df = (
        examples_df.join(assignments_df, "lang")
        .filter(col("rank") <= col("quota"))
        .groupBy("duel")
        .applyInArrow(_fit_pairwise_classifier, "duel int, weights binary")
    )
    weights = np.zeros((len(pairs), 1 << _FEATURE_BITS), np.float32)
    for pair_index, weight_bytes in weights_df.collect():
        weights[pair_index] = np.frombuffer(weight_bytes, np.float32)
    classifiers = {
        name: OneVsOneClassifier(
            tuple(classes), weights[[pair[0] == name for pair in pairs]]
        )
        for name, classes in class_langs.items()
    }
    return LanguageModel(classifiers.pop(_FAMILY_CLASSIFIER_KEY), classifiers)


def _sample_per_language(
    docs_df: DataFrame, sample_size: int, text_col: str, lang_col: str
) -> DataFrame:
    """Keep the `sample_size` lowest-hash texts per language, pre-filtering to reduce shuffle."""
    text = clean_text_col(docs_df, text_col)
    sample_key = shiftrightunsigned(xxhash64(text), 11) / 2.0**53
    labelled_df = docs_df.select(
        quoted_col(docs_df, lang_col).cast("string").alias("lang"),
        text.alias("text"),
        sample_key.alias("draw"),
    ).filter(col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN))
    distinct_count = approx_count_distinct("draw").alias("texts")
    counts_df = materialize(labelled_df.groupBy("lang").agg(distinct_count))
    return (
        labelled_df.join(counts_df, "lang")
        .filter(col("draw") * col("texts") <= 1.25 * sample_size + 50)
        .select("lang", "draw", "text")
        .distinct()
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("rank") <= sample_size)
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed n-gram relative frequencies."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    data, offsets = flatten_text_bytes(padded)
    n_bins = len(texts) << _FEATURE_BITS
    counts = np.zeros(n_bins, np.float32)
    for start in range(0, len(data), SLICE_SIZE):
        chunk = data[start : start + SLICE_SIZE + _MAX_NGRAM_LENGTH - 1]
        chunk_offsets = np.clip(offsets - start, 0, len(chunk))
        row_offsets = np.repeat(
            np.arange(len(texts)) << _FEATURE_BITS, np.diff(chunk_offsets)
        )
        hashes = np.ones(len(chunk) + 1, np.uint32)
        chunk_bins = []
        for shift in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + chunk[shift:]) * _HASH_MULTIPLIER
            bins = row_offsets[: len(hashes)] + (hashes >> 32 - _FEATURE_BITS)
            cross_boundary = (chunk_offsets[:, None] - 1 - np.arange(shift)).ravel()
            bins[
                cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(bins))]
            ] = n_bins
            chunk_bins.append(bins[:SLICE_SIZE])
        counts += np.bincount(np.concatenate(chunk_bins), minlength=n_bins)[:n_bins]
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _fit_pairwise_classifier(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in slice_batches(batches, "text"):
        keyed_labels = list(zip(batch["draw"].to_pylist(), batch["sign"].to_pylist()))
        for texts in (
            batch["text"],
            pc.utf8_slice_codeunits(batch["text"], 0, _PREFIX_CHARS),
        ):
            for keyed_label, features in zip(
                keyed_labels, _extract_features(texts), strict=True
            ):
                feature_indices = np.flatnonzero(features).astype(np.int16)
                examples.append(
                    (*keyed_label, feature_indices, features[feature_indices])
                )
    examples.sort(key=lambda example: example[:2])
    weights = _fit_linear_svm([example[1:] for example in examples])
    yield pa.record_batch({"duel": pa.array([key[0]]), "weights": [weights.tobytes()]})


def _fit_linear_svm(
    examples: Sequence[tuple[int, np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Fit weights minimizing L2-regularized hinge loss on sparse (sign, indices, values) examples.

    Uses dual coordinate descent (Hsieh et al., 2008) and assumes unit-norm feature vectors.
    """
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_PASSES):
        max_step = 0.0
        for index in rng.permutation(len(examples)):
            sign, feature_indices, values = examples[index]
            margin_violation = 1 - sign * float(weights[feature_indices] @ values)
            if (
                step := min(max(duals[index] + margin_violation, 0.0), _PENALTY)
                - duals[index]
            ):
                duals[index] += step
                weights[feature_indices] += step * sign * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights
