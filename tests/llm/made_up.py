"""Small tables made up for the tests, with odd rows: nulls, empty and very long texts, copies and repeated rows."""

import random
import re

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ITEM = "the quick brown fox jumps over one lazy dog near the old river bank today"
DOCUMENTS = "doc_id long, text string, lang string, source string, shard string, n int"


def documents() -> list[tuple]:
    """Rows of documents with two columns (shard, n) whose names results use too."""
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(400)]

    def say(n: int) -> str:
        return " ".join(draw.choices(vocabulary, k=n))

    shared, original = say(70), say(200)
    texts = [say(draw.randint(1, 150)) for _ in range(25)]
    texts += [original] * 4 + [f"{original} {say(k)}" for k in (1, 5, 20, 90)] + [say(30) + "\n" + shared + "  " + say(9) for _ in range(4)]
    texts += [shared, "x" * 500, "ab " * 3000, "", " \t\n", None, None, "One", "Two words", say(20_000), "\x00\x1f   <|endoftext|> a  b \n c"]
    texts += [f"{say(40)}. {ITEM.upper()}! {say(2000)}", "All rights reserved. Licensed under CC BY-NC 4.0", ITEM[: len(ITEM) // 2]]
    rows = [(i * 3, text, ("en", "de", None, "")[i % 4], ("b", "a", None, "b", "é")[i % 5], "old", i) for i, text in enumerate(texts)]
    draw.shuffle(rows)
    return rows
