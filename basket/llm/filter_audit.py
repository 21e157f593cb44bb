"""How quality filters interact: what each of them removes, at every step of every order.

A filter's effect depends on what ran before it. All documents are counted once
by the set of filters they fail; a part of the corpus (a language) then is a
table of 2 x 2 x ... counts with one axis a filter. The outcome of a step is a
contraction of that table: along the axes of earlier filters only "pass"
counts, along the step's own "fail" or "pass", along later ones both.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basket.llm.joining import written

#: The filters by letter, each with the documents that fail it.
FILTERS = {
    "A": "under 200 words",
    "B": "fewer distinct words than half of all words",
    "C": "more than 3 % of all characters are capitals A-Z",
    "D": "holds a character of markup or tables: # $ % & * |",
    "E": "same text as a document with a smaller doc_id",
}
STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)
_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)


def _text_failures(text: Column) -> dict[str, Column]:
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " "), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents (n), good and toxic ones, by part and by the filters they fail: columns part, A to E, n, good, toxic.

    `docs` has doc_id, text (null: empty) and lang, the part (null: empty). A
    document without doc_id is nobody's copy. `labels` has doc_id, quality and
    toxic; with several rows for a document, one that says 1 decides. Repeated
    rows of `docs` count each, and aren't copies of each other.
    """
    text = F.coalesce("text", F.lit(""))
    flags = [failed.alias(name) for name, failed in _text_failures(text).items()]
    judged = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), *flags)
    # Texts are read once; what follows moves some 50 bytes a document.
    judged = written(judged, "filter-failures")
    # First copies are told by digest and doc_id together, so that a text with very many copies doesn't meet in one task.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL").withColumn("first", F.lit(True))
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("is_good"), F.max(F.col("toxic") == 1).alias("is_toxic"))
    marked = judged.join(first, ["digest", "doc_id"], "left").join(known, "doc_id", "left")
    marked = marked.withColumn("E", F.col("first").isNull() & F.col("doc_id").isNotNull())
    return marked.groupBy("part", *FILTERS).agg(F.count("*").alias("n"), F.count_if("is_good").alias("good"), F.count_if("is_toxic").alias("toxic"))


def _contract(table: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Sums over the table, one per row of choices: what counts along each filter's axis. The last axis of the table stays."""
    axes = string.ascii_lowercase[: choices.shape[1]]
    chosen = [choices[:, i] for i in range(choices.shape[1])]
    return np.einsum(f"{axes}z,{','.join('y' + a for a in axes)}->yz", table, *chosen)


def order_outcomes(counts: pd.DataFrame, filters: Sequence[str]) -> pd.DataFrame:
    """One row per order of the filters and step, from one part's counts by failed filters."""
    k = len(filters)
    table = np.zeros((2,) * k + (3,), np.int64)
    np.add.at(table, tuple(counts[f].to_numpy(np.int64) for f in filters), counts[["n", "good", "toxic"]].to_numpy(np.int64))
    orders = list(itertools.permutations(range(k)))
    steps = [(order, step) for order in orders for step in range(k)]

    def choices(own: tuple[int, int], others: tuple[int, int] | None = None) -> np.ndarray:
        """Per step: `own` along its filter's axis, along the others `others` or, by order, pass before and all after."""
        rows = np.empty((len(steps), k, 2), np.int64)
        for row, (order, step) in zip(rows, steps, strict=True):
            for place, axis in enumerate(order):
                row[axis] = own if place == step else others or (_PASS if place < step else _ALL)
        return rows

    removed = _contract(table, choices(_FAIL))
    own = np.array([order[step] for order, step in steps])
    return pd.DataFrame(
        {
            "part": counts["part"].iloc[0],
            "filter_order": ["".join(filters[i] for i in order) for order, _ in steps],
            "step": np.array([step + 1 for _, step in steps], np.int32),
            "kept": _contract(table, choices(_PASS))[:, 0],
            "removed": removed[:, 0],
            "redundant": _contract(table, choices(_FAIL, _ALL))[:, 0] - removed[:, 0],
            "unique_fails": _contract(table, choices(_FAIL, _PASS))[:, 0],
            "good_lost": removed[:, 1],
            "toxic_lost": removed[:, 2],
            "shapley": np.array([removed[own == i, 0].sum() for i in range(k)])[own],
        }
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order of the five filters and step: documents kept, removed and lost.

    redundant counts those that fail the step's filter but went before;
    unique_fails those that fail no other filter; shapley sums what the filter
    removes over all orders. Columns as in `STEPS`. A part has at most 32 rows of
    counts, whatever its size. Without documents there are no rows.
    """
    filters = list(FILTERS)
    return count_failures(docs, labels).groupBy("part").applyInPandas(lambda counts: order_outcomes(counts, filters), STEPS)
