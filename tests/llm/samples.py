"""Small document tables for the text operators' tests. All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of and sample river Stone light über café 42 x9 don't, end. (note) ALL tree moss".split()


def documents(spark, texts, start=0):
    rows = [(start + i, t, "en", "web", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed: int = 5) -> list[str | None]:
    """Random texts with nulls, blanks, repeats, near copies, shared lines and one very long text."""
    rnd = random.Random(seed)

    def line(n):
        return " ".join(rnd.choice(WORDS) + str(rnd.randrange(60)) for _ in range(n))

    shared = [line(12) for _ in range(3)]
    texts: list[str | None] = [None, "", " ", "\n\n", "one", "One\n one \nONE", "\tzwei drei\r\n"]
    for i in range(60):
        lines = [line(rnd.randrange(1, 25)) for _ in range(rnd.randrange(1, 8))]
        lines.insert(rnd.randrange(len(lines)), rnd.choice(shared))
        texts.append("\n".join(lines))
    texts += texts[10:14] * 3
    for t in texts[20:26]:
        words = t.split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts.append("\n".join(line(30) for _ in range(400)))
    return texts
