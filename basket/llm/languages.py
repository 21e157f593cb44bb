"""Tell the language of texts from the text itself and from where it was found.

Four pieces of evidence are fused by Bayes' rule: how likely the text's byte
trigrams are in each language, the language that the markup declares, and
priors of the host, which are smoothed towards those of its address suffix and
these towards the whole corpus. How far a declaration or a host can be trusted
is not given but counted, over all rows, from what their texts say. That a text
is in none of the languages is one more alternative, judged like the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basket.llm.joining import join_results
from basket.llm.rolling import text_buffers
from basket.session import shared_dir

GRAM_BITS = 16
#: A text weighs at most as much as so many independent trigrams.
MOST_GRAMS = 40
#: Rows that a smoothed distribution counts for the one above it.
PRIOR_ROWS = 5.0


def _grams(text: np.ndarray) -> np.ndarray:
    """A number below 2**GRAM_BITS for every three bytes of a text; only bytes of letters count."""
    table = np.zeros(256, np.uint32)
    table[97:123], table[65:91], table[128:] = range(1, 27), range(1, 27), range(27, 155)
    codes = table[text]
    grams = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - GRAM_BITS)
    return grams[(codes[:-2] > 0) | (codes[1:-1] > 0)]


@dataclass
class TextModel:
    """Log-likelihood of every trigram number (rows) in every language and, last, in text of no known language (columns)."""

    languages: list[str]
    table: np.ndarray

    def evidence(self, text: np.ndarray) -> tuple[int, np.ndarray]:
        """(number of trigrams, weighed log-likelihood of the text in each column)."""
        grams = _grams(text) if len(text) > 2 else np.empty(0, np.uint32)
        if not len(grams):
            return 0, np.zeros(self.table.shape[1])
        counts = np.bincount(grams, minlength=1 << GRAM_BITS) if len(grams) > 20_000 else None
        total = counts @ self.table if counts is not None else self.table[grams].sum(axis=0, dtype=np.float64)
        return len(grams), total / len(grams) * min(len(grams), MOST_GRAMS)


def _unknown_text(table: np.ndarray) -> np.ndarray:
    """Probability of every trigram number in text of no known language, from the smoothed counts of the known ones.

    Such text favours no trigram: it draws from those that the languages use, each
    alike, or from all there are. The former weighs half of what the language with
    the least training text gives to its own trigrams, so that little training
    text doesn't make known languages look unknown.
    """
    used = (table > 0.5).any(axis=1)
    weight = 0.5 * (1 - 0.5 * len(table) / table.sum(axis=0).min())
    return weight * used / max(1, used.sum()) + (1 - weight) / len(table)


def train_text_model(labelled: DataFrame, most_rows: int = 20_000) -> TextModel:
    """Count trigrams by language over about `most_rows` rows of each language in a table with columns text and lang.

    The rows are a pseudo-random sample by content. A language with fewer rows is
    used whole, and every language has one text at least.
    """
    labelled = labelled.where("text IS NOT NULL AND trim(lang) != ''").select(F.lower(F.trim("lang")).alias("lang"), "text")
    place = F.shiftrightunsigned(F.xxhash64("text"), 1)
    share = F.least(F.lit(1.0), most_rows / F.count("*"))
    bounds = labelled.groupBy("lang").agg(F.greatest(F.min(place), (share * float(1 << 63)).cast("long")).alias("bound"))
    sample = labelled.join(F.broadcast(bounds), "lang").where(place <= F.col("bound")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for lang, start, end in zip(batch.column(0).to_pylist(), offsets[:-1], offsets[1:], strict=True):
                counts = sums.setdefault(lang, np.zeros(1 << GRAM_BITS, np.int64))
                if end - start > 2:
                    counts += np.bincount(_grams(data[start:end]), minlength=1 << GRAM_BITS)
        for lang, counts in sums.items():
            grams = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.int64()), pa.array(counts[grams])], names=["lang", "gram", "n"])

    # At most 2**GRAM_BITS rows per language.
    counted = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    table = np.full((1 << GRAM_BITS, len(languages)), 0.5)
    for k, lang in enumerate(languages):
        own = counted[counted["lang"] == lang]
        table[own["gram"], k] += own["n"]
    if languages:
        table = np.column_stack([table / table.sum(axis=0), _unknown_text(table)])
    return TextModel(languages, np.log(table).astype(np.float32))


def identify_languages(rows: DataFrame, model: TextModel) -> DataFrame:
    """Language of every row of a table (id, text, declared, suffix, host): id, language, confidence, n_grams.

    `confidence` is the posterior probability of the language. The language is null
    where none of the model's is likeliest. Nulls and blank
    declarations are evidence of their own: missing values are counted like any
    other. A text without letters has n_grams 0 and is judged by the rest.
    Repeated rows are judged alike. With a model of no languages the language is null.
    """
    shared_dir(rows.sparkSession)
    names = [*model.languages, None]
    languages = range(len(names))
    if not model.languages:
        return rows.selectExpr("id", "CAST(NULL AS string) AS language", "0D AS confidence", "0L AS n_grams")
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            found = [shared.value.evidence(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            grams = pa.array([n for n, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *batch.columns[2:], grams, *[pa.array([e[k] for _, e in found], pa.float64()) for k in languages]],
                names=["id", "declared", "suffix", "host", "n_grams", *[f"text{k}" for k in languages]],
            )

    declared = F.nullif(F.substring(F.lower(F.trim("declared")), 1, 2), F.lit("")).alias("declared")
    scored = rows.select(F.col("id").cast("long"), F.col("text").cast("string"), declared, F.col("suffix").cast("string"), F.col("host").cast("string"))
    schema = "id long, declared string, suffix string, host string, n_grams long, " + ", ".join(f"text{k} double" for k in languages)
    scored = scored.mapInArrow(score, schema)
    highest = F.greatest(*[F.col(f"text{k}") for k in languages], F.lit(float("-inf")))
    powers = [F.exp(F.col(f"text{k}") - highest) for k in languages]
    scored = scored.select("*", *[(p / sum(powers)).alias(f"p{k}") for k, p in enumerate(powers)]).checkpoint()

    def sums(*keys: str) -> DataFrame:
        return scored.groupBy(*keys).agg(F.count("*").alias("rows"), *[F.sum(f"p{k}").alias(f"sum{k}") for k in languages])

    totals = sums().first()
    everywhere = [((totals[f"sum{k}"] or 0.0) + 1) / (totals["rows"] + len(names)) for k in languages]

    def smoothed(k: int, above) -> F.Column:
        return (F.col(f"sum{k}") + PRIOR_ROWS * above) / (F.col("rows") + PRIOR_ROWS)

    hosts = sums("suffix", "host").checkpoint()
    suffixes = hosts.groupBy("suffix").agg(*[F.sum(c).alias(c) for c in hosts.columns[2:]])
    suffixes = suffixes.select("suffix", *[smoothed(k, F.lit(everywhere[k])).alias(f"suffix{k}") for k in languages]).checkpoint()
    hosts = join_results(hosts, suffixes, ["suffix"]).select("suffix", "host", *[smoothed(k, F.col(f"suffix{k}")).alias(f"host{k}") for k in languages]).checkpoint()
    # How often each declaration stands above texts of a language.
    spoken = sums("declared").select(
        "declared",
        *[((F.col(f"sum{k}") + PRIOR_ROWS * F.col("rows") / max(1, totals["rows"])) / ((totals[f"sum{k}"] or 0.0) + PRIOR_ROWS)).alias(f"declared{k}") for k in languages],
    ).checkpoint()

    fused = join_results(join_results(scored, hosts, ["suffix", "host"]), spoken, ["declared"])
    joint = [F.col(f"p{k}") * F.col(f"host{k}") * F.col(f"declared{k}") + 1e-300 for k in languages]
    fused = fused.select("id", "n_grams", *[j.alias(f"joint{k}") for k, j in enumerate(joint)])
    ranked = [F.struct(F.col(f"joint{k}").alias("joint"), F.lit(lang).cast("string").alias("language")) for k, lang in enumerate(names)]
    best = F.array_max(F.array(*ranked))
    return fused.withColumn("best", best).select(
        "id", F.col("best.language").alias("language"), (F.col("best.joint") / sum(F.col(f"joint{k}") for k in languages)).alias("confidence"), "n_grams"
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """What identify_languages needs of web pages (page_id, url, html): visible text, declared language, suffix and host."""
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    host = F.nullif(F.lower(F.regexp_extract("url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    return pages.select(
        F.col("page_id").alias("id"),
        text.alias("text"),
        F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z-]+)", 1).alias("declared"),
        F.substring_index(host, ".", -1).alias("suffix"),
        host.alias("host"),
    )
