"""Cut a corpus into shards of bounded size by extendible hashing.

A directory tells for each prefix of a document's hash bits to which shard it
belongs. All shards begin with the same number of bits, as few as the size of
the corpus allows; only a shard above its byte limit is split on one more bit,
until every shard fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basket.llm.joining import join_results
from basket.session import shared_dir

#: Bits of a document's hash.
HASH_BITS = 60
#: Bits that one round of splitting can add.
ROUND_BITS = 8


def _prefix(column: str, bits: int, of: int = HASH_BITS) -> Column:
    """The first `bits` bits of a number of `of` bits."""
    return F.shiftright(F.col(column), of - bits)


def _split(sized: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """Directory of the shards below all prefixes of `depth` bits in a table of (hashed, bytes).

    One row per prefix: root, its shards (array of structs prefix, bits, bytes),
    and in `unfit` the prefixes of ROUND_BITS more bits that are still too large
    and can be split further.
    """
    deepest = min(HASH_BITS, depth + ROUND_BITS)
    sums = (
        sized.groupBy(_prefix("hashed", deepest).alias("prefix"))
        .agg(F.sum("bytes").alias("bytes"), F.min("hashed").alias("least"), F.max("hashed").alias("most"))
        .withColumn("root", _prefix("prefix", depth, deepest))
        .repartition("root")
    )
    levels = range(depth, deepest + 1)
    for bits in levels:
        below = Window.partitionBy("root", _prefix("prefix", bits, deepest))
        sums = sums.withColumn(f"bytes{bits}", F.sum("bytes").over(below))
    fits = [F.when(F.col(f"bytes{b}") <= max_bytes, F.struct(F.lit(b).alias("bits"), F.col(f"bytes{b}").alias("bytes"))) for b in levels]
    whole = F.when(F.col("least") == F.col("most"), F.struct(F.lit(deepest).alias("bits"), F.col("bytes")))
    shard = F.coalesce(*fits, whole)
    own = sums.select("root", "prefix", shard.alias("shard"))
    entry = F.struct(F.expr(f"shiftright(prefix, {deepest} - shard.bits)").alias("prefix"), "shard.bits", "shard.bytes")
    return own.groupBy("root").agg(
        F.collect_set(F.when(F.col("shard").isNotNull(), entry)).alias("shards"),
        F.collect_list(F.when(F.col("shard").isNull(), F.col("prefix"))).alias("unfit"),
    )


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Documents with the shard they belong to: shard, shard_bytes.

    `shard` is the string of hash bits that all its documents share, and
    `shard_bytes` the UTF-8 size of their texts, at most `max_bytes`. Only a
    document that alone exceeds the limit has a larger shard, of its own; rows
    that repeat a document go to the same shard as it and count as one with it
    there. A null text has no bytes, a null doc_id is a value like any other.
    Existing columns named shard or shard_bytes are replaced.
    """
    shared_dir(docs.sparkSession)
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    sized = docs.select(hashed.alias("hashed"), size.alias("bytes")).checkpoint()
    total = sized.agg(F.sum("bytes")).first()[0] or 0
    depth = max(0, (total // max_bytes).bit_length() - 1)
    result = docs.withColumn("__hashed", hashed)
    found = []
    while True:
        directory = _split(sized, depth, max_bytes).checkpoint()
        entries = directory.select(F.col("root").alias("__root"), F.col("shards").alias("__shards"))
        own = F.expr(f"get(filter(__shards, s -> shiftright(__hashed, {HASH_BITS} - s.bits) = s.prefix), 0)")
        found.append(f"__shard{depth}")
        result = join_results(result.withColumn("__root", _prefix("__hashed", depth)), entries, ["__root"], "left")
        result = result.withColumn(found[-1], own).drop("__shards")
        unfit = directory.select(F.explode("unfit").alias("prefix"))
        if unfit.isEmpty():
            break
        depth = min(HASH_BITS, depth + ROUND_BITS)
        sized = join_results(sized.withColumn("prefix", _prefix("hashed", depth)), unfit, ["prefix"], "left_semi").drop("prefix")
    binary = F.lpad(F.bin("__hashed"), HASH_BITS, "0")
    return result.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "shard_bytes")],
        F.concat(F.lit("s"), F.substring(binary, F.lit(1), F.coalesce(*[F.col(f"{c}.bits") for c in found], F.lit(0)))).alias("shard"),
        F.coalesce(*[F.col(f"{c}.bytes") for c in found], F.lit(0)).alias("shard_bytes"),
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int) -> None:
    """Write the documents as Parquet, one folder and file per shard."""
    assign_shards(docs, max_bytes).repartition("shard").write.partitionBy("shard").parquet(path)
