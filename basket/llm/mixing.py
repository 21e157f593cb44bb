"""Mix the sources of a corpus to target weights, to the word where lengths allow.

Every source gets a budget of words. Whole copies of the source use it up as far
as they go. The rest is a subset-sum problem over the histogram of document
lengths: lengths are taken in proportion to their share of the source, and a
bounded-knapsack dynamic program closes the gap that whole documents leave. Which
documents of a length are taken is decided by a seeded hash.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basket.session import shared_dir

#: The dynamic program covers at least so many words of a budget, and always several of the longest documents.
PROGRAM_WORDS = 100_000
WORDS = r"[^\x20\x09-\x0D]+"


def fit_budget(sizes: Sequence[int], counts: Sequence[int], budget: int) -> list[int]:
    """How many documents of each size to take, so that their words come as near to `budget` as they can.

    At most counts[i] documents of sizes[i] words are taken. Of two sums equally
    near, the smaller one counts.
    """
    left, taken = list(counts), [0] * len(sizes)
    order = sorted((i for i, s in enumerate(sizes) if s and counts[i]), key=lambda i: -sizes[i])
    total = sum(sizes[i] * left[i] for i in order)
    if not total or budget <= 0:
        return taken
    # In proportion: after each size, as much is taken as its part of the budget allows. The program gets
    # a gap of several long documents at least, so that it can choose among documents of all sizes.
    longest = sizes[order[0]]
    bulk = max(0, budget - max(PROGRAM_WORDS, 4 * longest))
    passed = used = 0
    for i in order:
        passed += sizes[i] * left[i]
        n = min(left[i], (bulk * passed // total - used) // sizes[i])
        taken[i], left[i], used = n, left[i] - n, used + n * sizes[i]
    gap = budget - used
    # step_of[w]: the step from which on w words can be had, -1 while they can't. A sum above the gap can be nearest, too.
    step_of = np.full(gap + min(gap, longest) + 1, -1, np.int32)
    step_of[0] = 0
    steps = [(0, 0)]
    for i in reversed(order):
        copies, rest = 1, min(left[i], (len(step_of) - 1) // sizes[i])
        while rest and step_of[gap] < 0:  # each size's copies come in powers of two
            copies = min(copies, rest)
            words = copies * sizes[i]
            step_of[words:][(step_of[:-words] >= 0) & (step_of[words:] < 0)] = len(steps)
            steps.append((i, copies))
            rest, copies = rest - copies, copies * 2
    reached = np.flatnonzero(step_of >= 0)
    words = int(reached[np.argmin(np.abs(reached - gap))])
    while words:
        i, copies = steps[step_of[words]]
        taken[i] += copies
        words -= copies * sizes[i]
    return taken


def _number_sources(sources: DataFrame) -> DataFrame:
    """Add each source's place in the order of code points, null last, without gathering all in one task."""
    order = F.col("source").asc_nulls_last()
    placed = (
        sources.repartitionByRange(order).sortWithinPartitions(order).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    )
    part = F.shiftright("place", 33)
    # One row per partition.
    before = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).selectExpr(
        "part", "coalesce(sum(n) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before"
    )
    within = F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("part", part).join(F.broadcast(before), "part").withColumn("place", F.col("before") + within).drop("part", "before")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add to a table of (source, source_size) each source's target in words.

    The targets add up to `share` times all sizes and follow the weights, which
    are dealt to the sources in the order of code points, again and again. No
    target is above `most` times its source; the excess goes to the others.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    weighed = _number_sources(sources).withColumn("weight", weight).checkpoint()
    cap = F.col("source_size") * F.lit(float(most))
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level = -1.0
    while True:  # each round finds more sources that are full, or ends
        full = cap <= F.col("weight") * level
        capped, open_weight = weighed.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        new = (total * share - (capped or 0.0)) / open_weight if open_weight else level
        if new <= level:
            break
        level = new
    return weighed.select("source", "source_size", F.least(cap, F.col("weight") * level).alias("target"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float], share: float = 1.0, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """How often each document enters the mix: doc_id, source, size, source_size, target, copies.

    `size` is the text's number of words (runs of characters other than ASCII
    white space), `target` the words its source should give. A document is
    taken at most `most` times (rounded up), and the same rows and seed give the
    same mix. Null and empty texts have size 0 and are taken as often as whole
    copies of their source; a null source is a source of its own, the last one.
    Repeated rows are separate documents, one row each. An empty table gives an
    empty result.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("drawn"),
    ).checkpoint()
    # Documents of one source and size are ranked in cells, so that no task ranks a hot group alone.
    cells = max(1, math.isqrt(sized.count()))
    sized = sized.withColumn("cell", F.pmod("drawn", F.lit(cells)))
    counts = sized.groupBy("source", "size", "cell").agg(F.count("*").alias("n"))
    by_size = counts.groupBy("source", "size").agg(F.sum("n").alias("n")).checkpoint()
    sources = by_size.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sources, weights, share, most).checkpoint()

    def fit(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values("size")
        size, target = int(histogram["source_size"].iloc[0]), float(histogram["target"].iloc[0])
        whole = int(target // size) if size else 0
        extra = fit_budget(histogram["size"].tolist(), histogram["n"].tolist(), round(target - whole * size))
        return histogram.assign(whole=whole, extra=extra)[["source", "size", "source_size", "target", "whole", "extra"]]

    same = by_size["source"].eqNullSafe(targets["source"])
    chosen = (
        by_size.join(targets, same).select(by_size["*"], "source_size", "target")
        .groupBy("source").applyInPandas(fit, "source string, size long, source_size long, target double, whole int, extra long")
        .checkpoint()
    )
    before = Window.partitionBy("source", "size").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    quotas = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    ranked = sized.withColumn("rank", F.row_number().over(Window.partitionBy("source", "size", "cell").orderBy("drawn", "doc_id")))
    a, b, c = ranked.alias("a"), quotas.alias("b"), chosen.alias("c")
    return (
        a.join(b, F.expr("a.source <=> b.source AND a.size = b.size AND a.cell = b.cell"))
        .join(c, F.expr("a.source <=> c.source AND a.size = c.size"))
        .selectExpr("a.doc_id", "a.source", "a.size", "source_size", "target", "whole + int(rank + before <= extra) AS copies")
    )
