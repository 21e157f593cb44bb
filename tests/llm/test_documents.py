"""Document operators against plain versions that compare everything with everything."""

import os
import random
import re
import tempfile
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from basket.llm import decontamination, licenses, mixing, near_duplicates, passages, repeats, sharding, substrings, suffixes, token_files
from tests.llm.made_up import DOCUMENTS, ITEM, WORDS, documents


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCUMENTS)


def without_repeats(texts, length, earlier):
    """{doc_id: kept units} where units covered by a window that `earlier` finds go; texts: {doc_id: units}."""
    places = {}
    for doc_id, units in texts.items():
        for k in range(len(units) - length + 1):
            places.setdefault(tuple(units[k : k + length]), []).append((doc_id, k))
    gone = {(d, k + i) for found in places.values() for d, k in found if earlier(min(found), (d, k)) for i in range(length)}
    return {d: [u for k, u in enumerate(units) if (d, k) not in gone] for d, units in texts.items()}


def test_repeated_strings_go(docs, none, rows):
    texts = {d: (t or "").encode() for d, t, *_ in rows if len(t or "") < 20_000}
    expected = without_repeats(texts, 100, lambda first, place: first < place)
    found = substrings.remove_repeated_strings(docs.where("text IS NULL OR length(text) < 20000")).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == {d: bytes(kept) for d, kept in expected.items()}
    assert all(r.n_bytes == len(r.kept) + sum(s.end - s.start for s in r.spans) for r in found)
    assert substrings.remove_repeated_strings(none).count() == 0


def test_repeated_rows_keep_their_text(spark, rows):
    text = next(t for _, t, *_ in rows if len(t or "") > 300)
    for slices in (1, 2):  # the repeated rows in one batch, and in two
        twice = spark.createDataFrame(spark.sparkContext.parallelize([(1, text), (1, text)], slices), "doc_id long, text string")
        assert [bytes(r.kept).decode() for r in substrings.remove_repeated_strings(twice).collect()] == [text, text]


def test_repeated_passages_go(docs, none, rows):
    texts = {d: WORDS.findall(t or "") for d, t, *_ in rows}
    expected = without_repeats(texts, 50, lambda first, place: first[0] < place[0])
    found = passages.remove_repeated_passages(docs).collect()
    assert {r.doc_id: r.kept for r in found} == {d: " ".join(kept) for d, kept in expected.items()}
    assert passages.remove_repeated_passages(none).count() == 0


def test_a_common_line_does_not_gather_all_texts(spark, monkeypatch):
    draw = random.Random(5)

    def say(n):
        return " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))

    line, ending = say(30), say(40)
    texts = {i: f"{say(60)} {line} {ending if i % 3 == 0 else say(40)}" for i in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    monkeypatch.setattr(repeats, "SAMPLED", 1)
    monkeypatch.setattr(repeats, "MOST_DIFFERING", 50)

    def few(match):
        def checked(*stretches):
            assert len(stretches[-1]) <= 100, "one task got the surroundings of the line from all texts"
            return match(*stretches)

        return checked

    monkeypatch.setattr(substrings, "repeated_strings", few(substrings.repeated_strings))
    monkeypatch.setattr(passages, "extended_matches", few(passages.extended_matches))
    expected = without_repeats({d: t.encode() for d, t in texts.items()}, 100, lambda first, place: first < place)
    assert {r.doc_id: bytes(r.kept) for r in substrings.remove_repeated_strings(docs).collect()} == {d: bytes(kept) for d, kept in expected.items()}
    expected = without_repeats({d: t.split() for d, t in texts.items()}, 25, lambda first, place: first[0] < place[0])
    assert {r.doc_id: r.kept for r in passages.remove_repeated_passages(docs, 25).collect()} == {d: " ".join(kept) for d, kept in expected.items()}


def test_passages_grow_from_seeds_both_ways(spark, monkeypatch):
    """Texts agree around a common line as far as chance has it; only extending the line tells how far."""
    draw = random.Random(6)
    front, line, back = ([f"{part}{i}" for i in range(40)] for part in "abc")
    texts = {}
    for i in range(120):
        a, b = draw.randrange(41), draw.randrange(41)
        texts[i] = [*(f"x{i}.{k}" for k in range(30)), *front[40 - a :], *line[:15], *back[:b], *(f"y{i}.{k}" for k in range(30))]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id long, text string").repartition(3)
    extended, calls = passages.extended_matches, spark.sparkContext.accumulator(0)

    def counted(*stretches):
        flags = extended(*stretches)
        calls.add(int(flags.sum()))
        return flags

    monkeypatch.setattr(passages, "extended_matches", counted)
    expected = without_repeats(texts, 35, lambda first, place: first[0] < place[0])
    assert {r.doc_id: r.kept for r in passages.remove_repeated_passages(docs, 35).collect()} == {d: " ".join(kept) for d, kept in expected.items()}
    assert calls.value > 100


def test_suffix_array_orders_all_suffixes():
    draw = np.random.default_rng(1)
    for size in range(1, 60):
        text = draw.integers(1, 4, size).astype(np.uint8)
        assert suffixes.suffix_array(text, 64).tolist() == sorted(range(size), key=lambda i: text.tobytes()[i:])


def test_near_duplicates_match_all_pairs(docs, none, rows):
    def shingles(text):
        words = WORDS.findall((text or "").lower())
        return {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()

    sets = {d: shingles(t) for d, t, *_ in rows}
    component = {d: d for d in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = sorted((component[a], component[b]), reverse=True)
            component = {d: new if c == old else c for d, c in component.items()}
    found = near_duplicates.group_near_duplicates(docs.union(docs.limit(3)), percent=85, n=3).collect()
    assert len(found) == len(rows) + 3
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(sets[d]), component[d]) for d in sets}
    assert near_duplicates.group_near_duplicates(none).count() == 0


def test_benchmark_items_are_found_in_long_texts(spark, docs, none, rows):
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "too short"), (1, ITEM)], "item_id long, text string")
    found = decontamination.find_benchmark_items(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.containment) for r in found] == [(d, 1, 1.0) for d, t, *_ in rows if ITEM.upper() in (t or "")]
    assert decontamination.find_benchmark_items(none, items).count() == 0


def test_templates_end_with_their_own_words():
    for markup in ("a {{2}}", "a [[b {{1}}]]", "[[a]] {{1}} b", "a [[b"):
        with pytest.raises(ValueError):
            licenses.Template(markup)


def test_license_templates():
    template = licenses.Template("licensed under [[the]] {{2}} license")
    ends = {"licensed under the apache license": 5, "licensed under license": 3, "licensed under a b c license": None, "licensed by license": None}
    assert {text: template.end(text.encode().split(), 0) for text in ends} == ends


def plain_ends(markup, words):
    """{first word: end of the longest match} by trying every range of words with a regular expression."""
    pattern = ""
    for token in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|[0-9a-z]+", markup.lower()):
        wild = re.fullmatch(r"\{\{(\d+)\}\}", token)
        pattern += {"[[": "(?:", "]]": ")?"}.get(token) or (rf"(?:\S+ ){{0,{wild[1]}}}" if wild else token + " ")
    found = {}
    for first in range(len(words)):
        ends = [end for end in range(first + 1, len(words) + 1) if re.fullmatch(pattern, " ".join(words[first:end]) + " ")]
        if ends:
            found[first] = max(ends)
    return found


def test_templates_match_what_plain_expressions_match():
    draw = random.Random(8)
    for markup in ("a [[b]] c", "a {{2}} b [[a c]] b", "b [[a [[c]] b]] {{1}} c", "a b [[c]]", "c [[{{2}} a]] b"):
        template = licenses.Template(markup)
        for _ in range(60):
            words = draw.choices("abc", k=9)
            ends = {i: template.end([w.encode() for w in words], i) for i in range(9)}
            assert {i: end for i, end in ends.items() if end} == plain_ends(markup, words), (markup, words)


def test_whole_license_texts(spark):
    """Each license text is found with names filled in, and no more once any single mandatory word is changed."""
    draw, texts, changed = random.Random(2), {}, {}
    for label, markup in licenses.TEXTS.items():
        filled = re.sub(r"\{\{\d+\}\}", "Somebody", re.sub(r"\[\[.*?\]\]", "", markup, flags=re.S))
        texts[label] = f"Copyright 2020 Somebody. {filled} -- and more"
        words = filled.split()
        for place in draw.sample([i for i, w in enumerate(words) if w != "Somebody" and re.search("[A-Za-z]", w)], 5):
            changed[label, place] = " ".join([*words[:place], "otherwise-not", *words[place + 1 :]])
    keys = [*texts, *changed]
    docs = spark.createDataFrame(list(enumerate([*texts.values(), *changed.values()])), "doc_id long, text string")
    found = {keys[r.doc_id]: r for r in licenses.scan_licenses(docs).collect()}
    for label in texts:
        (whole,) = [m for m in found[label].matches if m.label == label]
        assert whole.first == 3 and whole.end == found[label].n_words - 2
        assert [m.label for m in found[label].matches if m.label in licenses.TEXTS] == [label]
    assert not [key for key in changed if key[0] in {m.label for m in found[key].matches}]


def test_license_scan_of_all_texts(docs, rows):
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert len(found) == len(rows)
    (notice,) = [found[d] for d, t, *_ in rows if (t or "").startswith("All rights")]
    assert {(m.label, m.first) for m in notice.matches} >= {("reserved", 0), ("cc-by", 5)} and notice.n_words == 10
    assert all(r.n_words == 0 and r.score == 0 for d, t, *_ in rows if not (t or "").strip() for r in [found[d]])


def test_token_files_round_trip(spark, docs, none, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, start = Tokenizer.from_file(path), 0
    with open(path, encoding="utf-8") as file:
        settings = file.read()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    token_files.write_token_files(docs, f"{folder}/ids", settings)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{folder}/ids").collect()}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[doc_id].start, np.frombuffer(found[doc_id].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    token_files.write_token_files(none, f"{folder}/none", settings)
    assert token_files.read_token_files(spark, f"{folder}/none").count() == 0


def test_mix_comes_near_its_targets(docs, none, rows):
    mix = mixing.mix_sources(docs, (3, 1, 2), share=1.5, most=2)
    found = mix.collect()
    assert sorted((r.doc_id, r["size"]) for r in found) == sorted((d, len(WORDS.findall(t or ""))) for d, t, *_ in rows)
    assert sorted(found, key=str) == sorted(mixing.mix_sources(docs, (3, 1, 2), share=1.5, most=2).collect(), key=str)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert own[0].target <= 2 * own[0].source_size and max(r.copies for r in own) <= 2
        # No mix can come nearer than half the longest document where that one outweighs all others.
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= max(60, max(r["size"] for r in own) / 2)
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(1.5 * sum(r["size"] for r in found))
    assert mixing.mix_sources(none, (1,)).count() == 0


def test_budget_is_met_nearly_to_the_word():
    sizes, counts = [1, 7, 30, 400, 5000], [3, 40, 40, 20, 4]
    for budget in (0, 1, 999, 12_345, 28_000):
        taken = mixing.fit_budget(sizes, counts, budget)
        assert abs(budget - sum(s * n for s, n in zip(sizes, taken))) < 7 and all(0 <= n <= m for n, m in zip(taken, counts))


def test_no_sum_is_nearer_to_the_budget():
    """All selections of short and of very long documents, against the one chosen."""
    draw = random.Random(6)
    cases = [([200_000, 300_000], [5, 5], 500_001), ([3, 250_000], [2, 3], 250_005), ([10], [2], 14), ([10], [2], 16), ([0, 5], [3, 0], 9)]
    for _ in range(60):
        sizes = draw.sample([*range(1, 30), *range(900, 910), 70_001, 150_000, 399_999], 4)
        counts = [draw.randint(0, 4) for _ in sizes]
        cases.append((sizes, counts, draw.randint(0, sum(s * n for s, n in zip(sizes, counts)) + 5)))
    for sizes, counts, budget in cases:
        taken = mixing.fit_budget(sizes, counts, budget)
        sums = [sum(s * n for s, n in zip(sizes, chosen)) for chosen in product(*(range(n + 1) for n in counts))]
        assert all(0 <= n <= m for n, m in zip(taken, counts))
        assert abs(sum(s * n for s, n in zip(sizes, taken)) - budget) == min(abs(s - budget) for s in sums), (sizes, counts, budget)


def test_shard_directory_has_one_entry_per_shard(spark):
    texts = spark.range(20_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"))
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - sharding.HASH_BITS).alias("hashed")
    directory = sharding._split(texts.select(hashed, F.length("text").alias("bytes")), 4, 10_000)
    names = sharding.assign_shards(texts, 10_000).select("shard").distinct().count()
    assert names > 64 and directory.select(F.explode("shards")).count() == names and directory.count() == 16


def test_shards_fit(docs, none, rows):
    found = sharding.assign_shards(docs, 8000).withColumn("bytes", F.coalesce(F.octet_length("text"), F.lit(0))).collect()
    assert len(found) == len(rows)
    names = {r.shard for r in found}
    assert len(names) > 3 and not any(a != b and b.startswith(a) for a in names for b in names)
    for name in names:
        own = [r.bytes for r in found if r.shard == name]
        assert sum(own) == next(r.shard_bytes for r in found if r.shard == name)
        assert sum(own) <= 8000 or sum(b > 0 for b in own) == 1
    assert sharding.assign_shards(none, 8000).count() == 0
