"""Vector search against a full comparison, languages against held-out texts, and the whole pipeline."""

import os
import random
import tempfile

import numpy as np

import corpus_pipeline
from basket.llm import languages, vector_search
from tests.llm.made_up import DOCUMENTS, ITEM, documents


def test_search_equals_full_comparison(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, v.tolist()) for i, v in enumerate(draw.normal(0, 0.2, (400, 40)))]
    vectors += [(i, vectors[7][1]) for i in range(400, 430)] + [(500, [0.5] * 3), (501, []), (7, vectors[7][1])]
    odd = [(600, None), (601, [None] * 40), (602, [float("nan")] * 40), (603, [float("inf")]), (None, [1.0])]
    table = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<double>")
    found = vector_search.search(table.where("vec_id % 20 = 0"), table, k=5, scale=64.0).collect()
    whole = {}
    for query, wanted in vectors:
        if query % 20 == 0:
            scores = [(-sum(int(np.floor(64 * a)) * int(np.floor(64 * b)) for a, b in zip(wanted, v)), i) for i, v in vectors if i != query]
            whole[query] = [(i, -s) for s, i in sorted(scores)[:5]]
    assert {q: [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] for q in whole} == whole
    assert vector_search.search(table.limit(0), table.limit(0), k=5).count() == 0


def test_languages_of_held_out_texts(spark):
    draw = random.Random(3)
    syllables = {"en": ["the", "ing", "th", "er", "wh"], "de": ["sch", "ung", "ei", "der", "ß"], "fr": ["eau", "é", "que", "ç", "oi"]}

    def say(lang: str, n: int) -> str:
        return " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(n))

    model = languages.train_text_model(spark.createDataFrame([(say(x, 60), x) for x in syllables for _ in range(20)] + [(None, "en"), ("a", None)], "text string, lang string"))
    held_out = [(i, x, say(x, 8)) for i, x in enumerate(list(syllables) * 20)]
    # The markup of every fifth page names the wrong language; two pages have no text.
    pages = [(i, f"https://{x}.example.org/{i}", f"<html lang='{'de' if i % 5 == 0 else x}'><p>{text}</p>") for i, x, text in held_out]
    pages += [(98, "https://fr.example.org/", "<html lang=fr><script>the the</script>"), (99, None, None)]
    found = languages.identify_languages(languages.page_evidence(spark.createDataFrame(pages, "page_id long, url string, html string")), model).collect()
    by_id = {r.id: r for r in found}
    assert len(found) == len(pages) and all(by_id[i].language == x for i, x, _ in held_out)
    assert by_id[98].language == "fr" and by_id[98].n_grams == 0 and by_id[99].confidence < 0.9


def test_rare_languages_stay_in_the_model(spark):
    rare = [f"x{i}" for i in range(8)]
    docs = spark.range(5000).selectExpr("concat('common text ', id) AS text", "'en' AS lang")
    docs = docs.union(spark.createDataFrame([(f"rare text {x}", x) for x in rare], "text string, lang string"))
    assert languages.train_text_model(docs, most_rows=50).languages == ["en", *rare]


def test_texts_in_no_known_language(spark):
    draw = random.Random(6)
    syllables = {"en": ["the", "ing", "th", "er", "wh"], "de": ["sch", "ung", "ei", "der", "ß"]}
    # Made up for the test: invented words, a sentence in an alphabet without training text, and random characters.
    known = [(i, " ".join("".join(draw.choices(syllables[x], k=3)) for _ in range(40)), x) for i, x in enumerate(["en", "de"] * 30)]
    odd = ["Все люди рождаются свободными и равными в своём достоинстве и правах", *("".join(draw.choices("abcdefghijklmnopqrstuvwxyzABCDEF0123456789+/", k=n)) for n in (40, 1000))]
    docs = spark.createDataFrame([*known, *[(100 + i, text, None) for i, text in enumerate(odd)]], "doc_id long, text string, lang string").selectExpr("*", "'a' AS source")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {i for i, *_ in known}
    pages = docs.selectExpr("doc_id AS page_id", "'https://example.org/' AS url", "concat('<html lang=en><p>', text) AS html")
    found = languages.identify_languages(languages.page_evidence(pages), languages.train_text_model(docs)).collect()
    assert {r.id: r.language for r in found} == {i: x for i, _, x in known} | {100 + i: None for i in range(len(odd))}


def test_near_copies_are_told_apart_without_unique_ids(spark):
    draw = random.Random(7)
    copied, clean, nameless, other = (" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(200)) for _ in range(4))
    rows = [(1, copied), (2, f"{copied} end"), (2, clean), (None, nameless), (None, f"{nameless} end"), (None, f"{other} end"), (9, other), (9, other)]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    named = [tuple(r) for r in kept if r.doc_id is not None]
    assert sorted(named) == [(1, copied), (2, clean), (9, other)]
    assert [r.text.removesuffix(" end") for r in kept if r.doc_id is None] == [nameless]


def test_pipeline(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = documents()
    spark.createDataFrame([*rows, rows[0]], DOCUMENTS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    found = corpus_pipeline.run(spark, folder).collect()
    texts = [r.text for r in found]
    assert found and all(t and t.strip() for t in texts) and not any(ITEM.upper() in t for t in texts)
    assert {r.doc_id for r in found} <= {r[0] for r in rows} and all(r.shard.startswith("s") for r in found)
