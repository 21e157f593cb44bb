"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from basket.llm import collocations
from tests.llm.made_up import DOCUMENTS, documents


def plain(rows, least, absorbed_percent, most):
    """{(lang, rank): (phrase, a, l, r, n, score)}."""
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {}
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in phrases.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i : i + k]] = max(a, longer[p[i : i + k]])
        kept = []
        for p, a in phrases.items():
            if not longer[p] or 100 * longer[p] < absorbed_percent * a:
                score, k = min((1000 * a * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:most], 1):
            found[lang, rank] = (phrase.decode(), -a, left, right, totals[lang], -score)
    return found


def mined(spark, rows, *limits):
    result = collocations.find_collocations(spark.createDataFrame(rows, DOCUMENTS), *limits).collect()
    return {(r.lang, r.rank): tuple(r[2:]) for r in result}


@pytest.mark.parametrize("limits", [(3, 100, 2000), (2, 80, 25)])
def test_every_phrase_counts(spark, limits):
    draw = random.Random(3)
    common = ["new york city hall", "New York", "of the city", "hall of the", "a\x00b c d", "und", "né À"]
    texts = ["".join(draw.choice(common) + draw.choice([" ", "  \t", ", ", ".", "\n", " "]) for _ in range(draw.randint(0, 60))) for _ in range(40)]
    rows = [(i, t, (None, "en", "und", "")[i % 4], None, None, i) for i, t in enumerate(texts)] + documents()
    rows += rows[:4]  # repeated rows count again
    expected = plain(rows, *limits)
    assert mined(spark, rows, *limits) == expected
    assert len(expected) > 40


def test_a_full_map_of_pairs_changes_nothing(spark, monkeypatch):
    rows = documents()
    expected = mined(spark, rows, 3)
    monkeypatch.setattr(collocations, "_frequent_pairs", lambda texts, least: np.full(4096, 255, np.uint8))
    assert mined(spark, rows, 3) == expected


def test_without_phrases(spark):
    assert mined(spark, [], 1) == {}
    assert mined(spark, [(1, None, "en", None, None, 1), (2, " .,\n", None, None, None, 1), (3, "word", "en", None, None, 1)], 1) == {}
