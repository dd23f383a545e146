"""URL filtering with allow/block rules and a gradient-boosted tree (GBT) classifier as fallback.

Features are derived from the URL string alone, so a page can be classified before it is fetched.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from loanmart.frames import quoted_col, union_by_name
from loanmart.llm.columns import (
    select_with_passthrough,
    clean_text_col,
    restore_with_results,
)
from loanmart.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Suffix types used for target and count encoding, each mapped to (source column, regex).
_SUFFIX_PATTERNS = {
    "top_level": ("host", r"\.([^.:]{1,63})(?::\d+)?\z"),
    "domain": ("host", r"(?:^|\.)([^.]{1,63}\.[^.:]{1,63})(?::\d+)?\z"),
    "extension": ("path", r"\.(\w{1,8})\z"),
}
# With fewer examples, a suffix's block rate would leak their labels into the features.
_MIN_SUFFIX_EXAMPLES = 10


@dataclass(frozen=True)
class UrlRule:
    """An allow/block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """The overall training block rate, statistics for frequent suffixes, and the GBT model."""

    block_rate: float
    suffixes: DataFrame
    trees: GBTClassificationModel | None


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 50_000,
    trees: int = 20,
    max_depth: int = 4,
    url_col: str = "url",
    label_col: str = "blocked",
) -> UrlModel:
    """Train a GBT classifier on up to `max_examples` distinct labelled URLs, sampled by hash.

    Rows with a null URL or label are ignored. A URL with both labels yields one example per label.
    If the sample has a single class, the model always predicts it; if the sample is empty, the
    model allows everything.
    """
    pairs = labelled_urls.select(
        quoted_col(labelled_urls, url_col).alias("url"),
        quoted_col(labelled_urls, label_col)
        .cast("boolean")
        .cast("double")
        .alias("label"),
    ).dropna()
    sample = (
        pairs.distinct().orderBy(xxhash64("url"), "url", "label").limit(max_examples)
    )
    examples = materialize(
        _with_url_parts(sample.withColumn("url", clean_text_col(sample, "url")))
    )
    block_rate = examples.agg(avg("label")).first()[0] or 0.0
    suffix_dfs = [
        examples.select(lit(kind).alias("kind"), col(kind).alias("suffix"), "label")
        for kind in _SUFFIX_PATTERNS
    ]
    suffix_stats = materialize(
        union_by_name(suffix_dfs)
        .groupBy("kind", "suffix")
        .agg(avg("label").alias("rate"), count("*").alias("examples"))
        .filter(col("examples") >= _MIN_SUFFIX_EXAMPLES)
    )
    if block_rate in (0, 1):
        return UrlModel(block_rate, suffix_stats, None)
    training_data = materialize(
        _with_features(examples, suffix_stats, block_rate).select("features", "label")
    )
    classifier = GBTClassifier(maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=0)
    return UrlModel(block_rate, suffix_stats, classifier.fit(training_data))


def with_url_verdicts(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the matching `rule`, the `verdict` and the model's `block_score`.

    The host runs from the first `://` up to `/`, `?` or `#`, with ASCII letters lowercased. The
    path follows it, up to `?` or `#`. Both are empty for a null URL or one without `://`, which is
    still scored by the model. The longest matching rule takes precedence, and block rules win
    ties. If no rule matches, the URL is blocked when its score exceeds `threshold`.

    Requires no shuffle. URLs are never truncated, rows are classified independently, and empty
    input produces empty output.
    """
    urls = _with_url_parts(
        select_with_passthrough(pages, url=clean_text_col(pages, url_col))
    )
    if model.trees is None:
        scored = urls.withColumn("block_score", lit(model.block_rate))
    else:
        scored = model.trees.transform(
            _with_features(urls, model.suffixes, model.block_rate)
        )
        scored = scored.withColumn(
            "block_score", vector_to_array(col("probability"))[1]
        )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rule_matches = [
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted_rules
    ]
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    decision = coalesce(*rule_matches, array(lit(None), model_verdict))
    decision_cols = decision[0].alias("rule"), decision[1].alias("verdict")
    return restore_with_results(scored, "host", "path", *decision_cols, "block_score")


def _with_url_parts(urls: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract("url", _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    suffixes = {
        kind: regexp_extract(*spec, 1) for kind, spec in _SUFFIX_PATTERNS.items()
    }
    return urls.withColumns({"host": host, "path": path}).withColumns(suffixes)


def _with_features(
    urls: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    features = [
        *(length(part) for part in (url, host, path, query)),
        _count_matches(host, "[^.]+"),
        _count_matches(path, "[^/]+"),
        _count_matches(query, "[^&]+"),
        _count_matches(host, "-"),
        *(
            _count_matches(part, r"\d") / greatest(length(part), lit(1))
            for part in (url, host)
        ),
        *(_entropy(part) for part in (url, host)),
    ]
    for kind in _SUFFIX_PATTERNS:
        lookup = suffix_stats.filter(col("kind") == kind).select(
            col("suffix").alias(kind), struct("rate", "examples").alias(f"{kind}_seen")
        )
        # Safe to broadcast: at most one suffix per ten examples, and the sample size is capped.
        urls = urls.join(broadcast(lookup), kind, "left")
        stats = col(f"{kind}_seen")
        features += [
            coalesce(stats["rate"], lit(block_rate)),
            zeroifnull(stats["examples"]),
        ]
    feature_array = array(*(feature.cast("double") for feature in features))
    return urls.withColumn("features", array_to_vector(feature_array))


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for an empty string."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - length(replace(text, char)) / length(text)
        return acc - probability * log2(probability)

    distinct_chars = array_remove(array_distinct(split(text, "")), "")
    return aggregate(distinct_chars, lit(0.0), add_entropy_term)
