"""Build a sharded training mix from raw documents.

The pipeline filters out toxic documents, then near duplicates and documents that contain benchmark
items. The remaining documents are resampled by source weight and packed into shards.

Every stage is keyed on ``doc_id``. Rows with the same id, including null, are duplicates of one
document and get the same outcome. Null text is treated as empty, text is never truncated, extra
columns pass through regardless of name, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    col,
    count,
    explode,
    lit,
    struct,
)

from rideflow.llm import queries as production
from rideflow.llm.corpus import read_corpus
from rideflow.llm.decontamination import find_benchmark_leaks
from rideflow.llm.sharding import write_shards
from rideflow.llm.simhash import find_near_duplicates
from rideflow.llm.toxicity import score_toxicity
from rideflow.operators.joins import KeySet
from rideflow.session import start_session
from rideflow.sources.scratch import IterationState, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the dataset's toxicity model scores at or above the threshold."""
    scores = score_toxicity(docs, production.toxicity_model(spark, sf_dir))
    return _remove_rejected(
        docs, scores.filter(col("score") >= production.TOXICITY_THRESHOLD)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the document with the smallest id."""
    clusters = find_near_duplicates(
        docs, production.SHINGLE_WORDS, production.MAX_BIT_DISTANCE
    )
    is_first = bool_or(col("doc_id").eqNullSafe(col("component_id"))).alias("is_first")
    id_stats = clusters.groupBy("doc_id").agg(is_first, count("*").alias("rows"))
    duplicate_ids = stored(id_stats.filter("NOT is_first OR rows > 1"))
    canonical_copies = KeySet(duplicate_ids.filter("is_first"), "doc_id").keep(
        _wrap_rows(docs)
    )
    return _remove_rejected(docs, duplicate_ids).union(
        canonical_copies.dropDuplicates(["doc_id"]).select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the dataset's benchmark."""
    return _remove_rejected(
        docs, find_benchmark_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replicate each document according to its copy count in the weighted mix."""
    epochs = explode(array_repeat(lit(0), col("copies")))
    sampled_ids = production.weighted_mix(docs).select("doc_id", epochs)
    return _join_document_rows(sampled_ids, docs).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and slot. Manifest columns replace input columns of the same name."""
    manifest = production.shard_manifest(docs)
    passthrough_names = [
        name for name in docs.columns if name.lower() not in manifest.columns
    ]
    passthrough_cols = (col("row")[name].alias(name) for name in passthrough_names)
    return _join_document_rows(manifest, docs).select(
        *manifest.columns, *passthrough_cols
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on a dataset's documents, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    state = IterationState()
    for _, stage in STAGES:
        docs = state.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Write a dataset's documents as a sharded training mix."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run_pipeline(start_session("corpus pipeline"), args.data), args.output)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with a stage's columns."""
    return docs.select(col("doc_id").cast("long"), struct("*").alias("row"))


def _remove_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return KeySet(rejected, "doc_id").remove(_wrap_rows(docs)).select("row.*")


def _join_document_rows(plan: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each plan entry to its document's ``row``. A struct join key lets null ids match."""
    join_key = struct("doc_id").alias("key")
    unique_docs = _wrap_rows(docs).select(join_key, "row").dropDuplicates(["key"])
    return plan.select("*", join_key).join(unique_docs, "key")


if __name__ == "__main__":
    main()
