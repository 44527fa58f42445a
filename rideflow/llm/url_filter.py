"""Classify URLs by allow/block rules, falling back to gradient-boosted trees on lexical features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from rideflow.functions.numbers import zero_if_null
from rideflow.llm.corpus import bounded_sample
from rideflow.operators.joins import broadcast_if_small, lookup_join
from rideflow.sources.scratch import checkpoint, stored

ALLOW, BLOCK = "allow", "block"

_SUFFIX_COLUMNS = ("host_suffix", "file_suffix")

# Pseudo-count of URLs used to smooth each suffix's block rate towards the global rate.
_PRIOR_URLS = 20


@dataclass(frozen=True)
class UrlModel:
    """Gradient-boosted trees and a lookup table of feature statistics for each suffix type.

    ``trees`` is None if the labels had only one class; every URL then scores ``block_rate``.
    """

    trees: GBTClassificationModel | None
    suffix_statistics: dict[str, DataFrame]
    block_rate: float


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``.

    A rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain by path
    prefix. The longest rule takes precedence; ties go to the longer host, then to a block verdict.
    Rule and verdict are null if no rule matches.

    A URL that is null or lacks ``://`` has an empty host and path. Rules containing a null and any
    extra columns are ignored. Duplicate page rows are preserved.
    """
    urls = _with_url_parts(pages.select("page_id", "url"))
    rules = rules.select(
        _lower_ascii(col("host")).alias("domain"),
        col("path").alias("prefix"),
        "verdict",
    )
    rules = broadcast_if_small(rules.dropna().distinct())
    (max_depth,) = rules.agg(F.max(_count_of(col("domain"), r"\.") + 1)).first()

    depths = sequence(
        lit(1), least(_count_of(col("host"), r"\.") + 1, lit(max_depth or 1))
    )
    domains = transform(
        depths, lambda depth: call_function("substring_index", "host", lit("."), -depth)
    )
    rule = concat("domain", "prefix")
    precedence = struct(length(rule), length("domain"), "verdict", rule.alias("rule"))
    best_matches = (
        lookup_join(
            urls.withColumn("domain", explode(domains)), rules, ["domain"], "inner"
        )
        .filter(startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
    )
    rule_results = lookup_join(urls, best_matches, ["host", "path"])
    return rule_results.select(
        "page_id", "url", "host", "path", "winner.rule", "winner.verdict"
    )


def fit_url_model(
    labelled: DataFrame,
    *,
    max_examples: int = 100_000,
    trees: int = 20,
    max_depth: int = 4,
) -> UrlModel:
    """Train on at most ``max_examples`` distinct URLs with a ``verdict``.

    Suffix statistics are computed over all labelled URLs. Rows with a null URL or verdict are
    dropped, and a URL with conflicting verdicts counts as blocked.
    """
    is_blocked = F.max((col("verdict") == BLOCK).cast("double")).alias("label")
    urls = stored(
        labelled.select("url", "verdict").dropna().groupBy("url").agg(is_blocked)
    )
    num_urls, block_rate = urls.agg(count("*"), zero_if_null(avg("label"))).first()
    suffix_statistics = {
        suffix: broadcast_if_small(
            _with_url_parts(urls)
            .groupBy(suffix)
            .agg(
                (count("*") / num_urls).alias(f"{suffix}_share"),
                (
                    (F.sum("label") + _PRIOR_URLS * block_rate)
                    / (count("*") + _PRIOR_URLS)
                ).alias(f"{suffix}_block_rate"),
            )
        )
        for suffix in _SUFFIX_COLUMNS
    }
    if block_rate in (0, 1):
        return UrlModel(None, suffix_statistics, block_rate)
    examples = _with_features(
        bounded_sample(urls, "url", max_examples), suffix_statistics, block_rate
    )
    classifier = GBTClassifier(maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=0)
    # Fix the row order so that training is deterministic regardless of input partitioning.
    ordered = (
        examples.repartition(1).sortWithinPartitions("url").select("features", "label")
    )
    return UrlModel(classifier.fit(checkpoint(ordered)), suffix_statistics, block_rate)


def classify_urls(
    rule_results: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add the model's ``block_score`` to the output of :func:`apply_rules` and fill null verdicts.

    A null URL is scored as an empty string. A score equal to the threshold is allowed.
    """
    if model.trees is None:
        scored = rule_results
        score = lit(model.block_rate)
    else:
        features = _with_features(
            rule_results, model.suffix_statistics, model.block_rate
        )
        scored = model.trees.transform(features)
        score = vector_to_array("probability")[1]
    verdict = coalesce("verdict", when(score > threshold, BLOCK).otherwise(ALLOW))
    classified = scored.withColumns({"verdict": verdict, "block_score": score})
    return classified.select(
        "page_id", "url", "host", "path", "rule", "verdict", "block_score"
    )


def lexical_features() -> dict[str, Column]:
    """Return the model features of ``url``, ``host`` and ``path``, excluding suffix statistics."""
    url = coalesce("url", lit(""))
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": _count_of(host, r"[^.]+"),
        "path_depth": _count_of(path, r"[^/]+"),
        "host_hyphens": _count_of(host, "-"),
        "digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": _count_of(query, r"[^&]+"),
        "escapes": _count_of(url, "%"),
    }


def _with_url_parts(urls: DataFrame) -> DataFrame:
    url, pattern = coalesce("url", lit("")), r"://([^/?#]*)([^?#]*)"
    host = _lower_ascii(regexp_extract(url, pattern, 1))
    path = regexp_extract(url, pattern, 2)
    return urls.withColumns({"host": host, "path": path}).withColumns(
        {
            "host_suffix": substring_index("host", ".", -1),
            "file_suffix": lower(regexp_extract("path", r"\.(\w{1,5})\z", 1)),
        }
    )


def _with_features(
    urls: DataFrame, suffix_statistics: dict[str, DataFrame], block_rate: float
) -> DataFrame:
    urls = _with_url_parts(urls)
    features = list(lexical_features().values())
    for suffix, table in suffix_statistics.items():
        urls = lookup_join(urls, table, [suffix])
        features.append(zero_if_null(f"{suffix}_share"))
        features.append(coalesce(f"{suffix}_block_rate", lit(block_rate)))
    return urls.withColumn("features", array_to_vector(array(*features)))


def _lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _count_of(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _digit_ratio(text: Column) -> Column:
    return _count_of(text, "[0-9]") / greatest(length(text), lit(1))


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character, lit(""))) / length(text)
        return acc - probability * log2(probability)

    characters = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    return aggregate(characters, lit(0.0), add_entropy_term)
