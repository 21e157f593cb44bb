"""The corpus jobs over a folder of tables, each with its production parameters.

Every function takes a session and the folder that holds documents.parquet,
embeddings.parquet, pages.parquet and benchmark.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basket.llm import collocations, decontamination, filter_audit, languages, licenses, mixing, near_duplicates, pages, passages, sharding, substrings, token_files, vector_search
from basket.session import job_dir

SHARD_BYTES = 64 * 2**20


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _labels(matches: str) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """License wording in every document: how often the base phrases occur, where, and all labels found."""
    base = F.filter("matches", lambda m: m["label"].isin(list(licenses.PHRASES)))
    firsts = F.transform("base", lambda m: m["first"])
    return licenses.scan_licenses(_table(spark, tables, "documents")).withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(firsts).alias("first_word"),
        F.array_max(firsts).alias("last_word"),
        _labels("base").alias("base_labels"),
        _labels("matches").alias("labels"),
        "score",
    )


def tokenize_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token id files, read them back, and describe what the files hold for each document."""
    path = job_dir(spark, "token-files")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    token_files.write_token_files(_table(spark, tables, "documents"), path, tokenizer)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Words that every document gives to a mix whose sources weigh 3, 1, 2, 3, ..., half as large again as the corpus."""
    mix = mixing.mix_sources(_table(spark, tables, "documents"), weights=(3, 1, 2), share=1.5, most=2)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document, no shard above 64 MiB of text."""
    sharded = sharding.assign_shards(_table(spark, tables, "documents"), SHARD_BYTES)
    return sharded.select("doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "shard_bytes")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold at least four fifths of a benchmark item's five-word shingles."""
    return decontamination.find_benchmark_items(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def page_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every web page; the text model learns from labelled documents."""
    model = languages.train_text_model(_table(spark, tables, "documents"))
    found = languages.identify_languages(languages.page_evidence(_table(spark, tables, "pages")), model)
    return found.withColumnRenamed("id", "page_id")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """For every twentieth vector the 20 others with the largest inner products, components in steps of 1/64."""
    vectors = _table(spark, tables, "embeddings")
    return vector_search.search(vectors.where("vec_id % 20 = 0"), vectors, k=20, scale=64.0)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents linked by 85 % similarity of their three-word shingles, and the one of each that stays."""
    groups = near_duplicates.group_near_duplicates(_table(spark, tables, "documents"), percent=85, n=3)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _removed(ranges: str) -> Column:
    return F.aggregate(ranges, F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"]).alias("n_removed")


def repeated_substrings(spark: SparkSession, tables: str) -> DataFrame:
    """What each document loses if every 100-byte string stays only where it first occurs."""
    cleaned = substrings.remove_repeated_strings(_table(spark, tables, "documents"), length=100)
    spans = F.size("spans").cast("long").alias("n_spans")
    return cleaned.select("doc_id", "n_bytes", _removed("spans"), spans, F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What each document loses if passages of 50 words and more stay only in the first document that has them."""
    cleaned = passages.remove_repeated_passages(_table(spark, tables, "documents"), length=50)
    return cleaned.select("doc_id", "n_words", _removed("passages"), F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What each quality filter removes per language, at every step of every order of the filters."""
    return filter_audit.audit_filters(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language that stand together most unlike chance."""
    return collocations.find_collocations(_table(spark, tables, "documents"), least=100, absorbed_percent=100, most=2000)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page, without the template of its host."""
    return pages.extract_main_text(_table(spark, tables, "pages"))
