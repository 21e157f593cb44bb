"""The filter audit against filters applied one after the other, in every order."""

import itertools
import re

import pytest

from basket.llm.filter_audit import STEPS, audit_filters
from tests.llm.made_up import DOCUMENTS, WORDS, documents

LABELS = "doc_id long, quality int, toxic int, n int"


def failed(text, is_copy):
    words = WORDS.findall(text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": is_copy,
    }


def one_by_one(rows, labels):
    """{(part, order, step): counts}, by filtering the documents 120 times."""
    texts = [(doc_id, text or "", lang or "") for doc_id, text, lang, *_ in rows]
    smallest = {}
    for doc_id, text, _ in texts:
        if doc_id is not None:
            smallest[text] = min(doc_id, smallest.get(text, doc_id))
    good = {doc_id for doc_id, quality, *_ in labels if quality == 1}
    toxic = {doc_id for doc_id, _, is_toxic, *_ in labels if is_toxic == 1}
    found = {}
    for part in {lang for *_, lang in texts}:
        docs = [(d, failed(t, d is not None and d > smallest[t])) for d, t, lang in texts if lang == part]
        steps, by_filter = {}, dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if d[1][name]]
                left = [d for d in left if not d[1][name]]
                failing = [f for _, f in docs if f[name]]
                by_filter[name] += len(gone)
                lost = [sum(d is not None and d in labelled for d, _ in gone) for labelled in (good, toxic)]
                counts = [len(left), len(gone), len(failing) - len(gone), sum(sum(f.values()) == 1 for f in failing), *lost]
                steps[part, "".join(order), step] = counts
        found |= {key: (*counts, by_filter[key[1][key[2] - 1]]) for key, counts in steps.items()}
    return found


@pytest.mark.parametrize("odd", [False, True])
def test_every_order_and_step(spark, odd):
    rows = documents()
    labels = [(d, d % 4 // 2, int(d % 5 == 0), 1) for d, *_ in rows if d % 2] + [(9, None, None, 1), (9, 1, 0, 1), (None, 1, 1, 1), (-1, 1, 1, 1)]
    if odd:  # repeated rows, missing ids, a long text of capitals and signs
        rows += [*rows[:3], (None, rows[0][1], "en", None, None, 1), (None, None, None, None, None, None), (500, "A|B " * 30_000, "en", "a", None, 2)]
    result = audit_filters(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, LABELS))
    assert [name for name, _ in result.dtypes] == [column.split()[0] for column in STEPS.split(", ")]
    assert {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in result.collect()} == one_by_one(rows, labels)


def test_no_documents(spark):
    assert audit_filters(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS)).count() == 0
