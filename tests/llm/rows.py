"""Small documents made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

WORDS = "the of and river stone walks seldom green lantern under quiet morning paper boat seven hills again".split()

#: Columns whose names the operators use inside.
EXTRA = "start long, length long, anchor long, spans string, digest string, class_id long, band long, kept boolean"


def prose(seed: int, words: int) -> str:
    """Random sentences."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "", str(pick.randrange(99)), ","]) for _ in range(words))


def documents(spark, texts):
    """A table of documents, each with all columns of the real one and some that could clash."""
    rows = [(i, text, "en" if i % 3 else None, "made-up", len(text or ""), *[None] * 8) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA}").repartition(3)


LONG = prose(1, 30_000)
ODD = [None, "", " ", "\n\n", "a", "é\0\t中文", "word " * 500, "x" * 50_000, LONG, LONG, prose(2, 60), prose(2, 60), "1.2.3.4 " * 9]
