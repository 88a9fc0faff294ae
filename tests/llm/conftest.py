from __future__ import annotations

import random

import pytest

WORDS = "river stone window market garden silver orange letter music winter paper cloud".split()


def prose(seed: int, n: int) -> str:
    """Made-up prose of n words."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly", "ing", str(rng.randrange(99))]) for _ in range(n))


@pytest.fixture(scope="session")
def documents(spark):
    """Small documents with copies, near copies, shared lines and odd rows, and a column named like results."""
    base, line = prose(1, 120), "This line is shared by several of the documents here."
    texts = {
        1: base,
        2: base,
        3: base + " one more",
        4: prose(2, 80) + "\n" + line + "\n" + line,
        5: prose(3, 80) + "\n  " + line.upper() + "\t\nshort",
        6: line,
        7: "",
        8: None,
        9: "\n\n",
        10: "$$$ %%% 123",
        11: "Ünïcode — ﬁ 한국어 \x1c\x00 " + prose(4, 60) + "\n" + prose(2, 80),
        12: prose(5, 9000),
        13: "one two",
        14: "One  two",
    }
    rows = [(k, text, "en" if k % 5 else None, "x") for k, text in texts.items()]
    rows += [rows[3], (None, line, None, None), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")
