"""Turn raw documents into a sharded training mix.

Five stages, each a function of (session, documents, folder of tables): texts
without a recognisable language go, of near copies one stays, documents that
hold benchmark items go, the sources are mixed to their target weights, and the
mix is cut into shards. Each stage's result is written as Parquet and read by
the next. Documents are told apart by doc_id and text together, so null and
repeated ids do no harm; an empty table passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basket.llm.decontamination import find_benchmark_items
from basket.llm.joining import join_results, written
from basket.llm.languages import identify_languages, train_text_model
from basket.llm.mixing import mix_sources
from basket.llm.near_duplicates import group_near_duplicates
from basket.llm.queries import SHARD_BYTES
from basket.llm.sharding import assign_shards

#: A language counts as recognised from this posterior probability on.
LEAST_CONFIDENCE = 0.5
SOURCE_WEIGHTS = (3, 1, 2)

_KEY = "__document"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(_KEY, F.xxhash64("doc_id", "text"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without letters and those whose language stays open with all evidence."""
    evidence = _keyed(docs).select(
        F.col(_KEY).alias("id"), "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host")
    )
    found = identify_languages(evidence, train_text_model(docs))
    unknown = found.where(F.col("language").isNull() | (F.col("n_grams") == 0) | (F.col("confidence") < LEAST_CONFIDENCE))
    rejected = written(unknown.select(F.col("id").alias(_KEY)).distinct(), "unknown-languages")
    return join_results(_keyed(docs), rejected, [_KEY], "left_anti").drop(_KEY)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies, and one row of repeated rows."""
    keyed = _keyed(docs)
    groups = written(group_near_duplicates(keyed.select(F.col(_KEY).alias("doc_id"), "text")), "near-duplicates")
    components = groups.select(F.col("doc_id").alias(_KEY), "component_id").distinct()
    # Only groups of several documents matter; a missing doc_id comes after all others.
    shared = written(components.groupBy("component_id").count().where("count > 1").select("component_id"), "shared-groups")
    members = written(join_results(components, shared, ["component_id"]), "group-members")
    named = join_results(keyed.select(_KEY, "doc_id"), members, [_KEY])
    named = named.select("component_id", _KEY, F.struct(F.col("doc_id").isNull(), "doc_id", _KEY).alias("rank"))
    first = written(named.groupBy("component_id").agg(F.min("rank")[_KEY].alias(_KEY)), "kept-copies")
    copies = written(join_results(members, first.select(_KEY), [_KEY], "left_anti").select(_KEY), "near-copies")
    kept = join_results(keyed, copies, [_KEY], "left_anti")
    if not groups.groupBy("doc_id").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates([_KEY])
    return kept.drop(_KEY)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold four fifths of a benchmark item or more."""
    keyed = _keyed(docs)
    leaks = find_benchmark_items(keyed.select(F.col(_KEY).alias("doc_id"), "text"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    leaking = written(leaks.select(F.col("doc_id").alias(_KEY)).distinct(), "benchmark-leaks")
    return join_results(keyed, leaking, [_KEY], "left_anti").drop(_KEY)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each document as often as its source's target asks for; a document taken twice is there twice."""
    keyed = _keyed(docs)
    mix = mix_sources(keyed.select(F.col(_KEY).alias("doc_id"), "source", "text"), SOURCE_WEIGHTS, share=1.5, most=2)
    taken = written(mix.where("copies > 0").groupBy(F.col("doc_id").alias(_KEY)).agg(F.max("copies").alias("__copies")), "mix")
    repeated = join_results(keyed, taken, [_KEY]).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    return repeated.drop(_KEY, "__copies", "__copy")


def cut_into_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add the shard of each document."""
    return assign_shards(docs, SHARD_BYTES)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_to_weights),
    ("shards", cut_into_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over documents.parquet in a folder of tables."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
