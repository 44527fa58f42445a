"""Queries that run each operator on a full dataset table with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    inline,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from rideflow.llm import licenses, mixing, secret_scan, toxicity, url_filter
from rideflow.llm.corpus import read_corpus
from rideflow.llm.decontamination import flag_contamination
from rideflow.llm.exact_dedup import find_exact_duplicates
from rideflow.llm.quotations import order_chats_by_reply
from rideflow.llm.sharding import assign_shards
from rideflow.llm.simhash import find_near_duplicates

NUM_SHARDS = 40
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
TOXICITY_THRESHOLD = 0.7

# Each rule is (verdict, host, path).
URL_RULES = (
    (url_filter.ALLOW, "com", "/"),
    (url_filter.BLOCK, "example.com", "/en/"),
    (url_filter.ALLOW, "www.example.com", "/en/"),
    (url_filter.BLOCK, "net", "/es/"),
    (url_filter.BLOCK, "net", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    return flag_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 40 shards of similar byte size, co-locating identical texts."""
    return shard_manifest(read_corpus(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized training mix."""
    return weighted_mix(read_corpus(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID in its near-duplicate group."""
    groups = find_near_duplicates(
        read_corpus(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of known-pattern matches."""
    documents = read_corpus(spark, data_dir)
    model = secret_scan.fit_randomness_model(
        secret_scan.build_training_samples(documents)
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    known_kinds = secret_scan.SECRET_PATTERNS
    return secret_scan.find_secret_spans(documents, model).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a tree model fit on rule-matched URLs."""
    rule_rows = (struct(*map(lit, rule)) for rule in URL_RULES)
    rules = spark.range(1).select(
        inline(array(*rule_rows)).alias("verdict", "host", "path")
    )
    rule_results = url_filter.apply_rules(read_corpus(spark, data_dir, "pages"), rules)
    return url_filter.classify_urls(
        rule_results, url_filter.fit_url_model(rule_results)
    ).drop("url")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the highest ID with the same text, ignoring ASCII case."""
    duplicates = find_exact_duplicates(
        read_corpus(spark, data_dir), fold_case=True, keep_largest=True
    )
    return duplicates.select(
        "doc_id",
        col("owner_id").alias("keep_id"),
        "group_size",
        col("doc_id").eqNullSafe(col("owner_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def chat_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversation messages in reply order, with quotes stripped and chat markup added."""
    return order_chats_by_reply(read_corpus(spark, data_dir, "conversations"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses; ``base`` covers exact matches of the four common ones."""
    common_phrases = [notice.phrase for notice in licenses.COMMON_NOTICES]
    base_notices = F.filter(
        "notices", lambda n: (n["edits"] == 0) & n["phrase"].isin(common_phrases)
    )
    similarities = transform("notices", lambda n: 1 - n["edits"] / length(n["phrase"]))

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["label"])), ",")

    return licenses.find_license_notices(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, top terms and nearest-neighbour similarity."""
    scores = toxicity.score_toxicity(
        read_corpus(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        array_join("terms", ",").alias("terms"),
        get("neighbours", 0)["similarity"].alias("nearest_similarity"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the dataset, holding out a third of the labels for evaluation."""
    train_labels = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity_model(read_corpus(spark, data_dir), train_labels)


def weighted_mix(documents: DataFrame) -> DataFrame:
    weights = mixing.cyclic_weights(documents, SOURCE_WEIGHTS)
    return mixing.mix_sources(documents, weights, max_epochs=MAX_EPOCHS)


def shard_manifest(documents: DataFrame) -> DataFrame:
    """Return the shard assignments, with the sharding strategy in ``law``.

    ``grown_shard`` is null: only key-based sharding can predict a row's shard after one is added.
    """
    return assign_shards(documents, shards=NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
