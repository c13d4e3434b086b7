"""Divergence reports equal those of a plain calculation with whole numbers."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tripmart.llm import divergence as D


def _expected(rows, least, top):
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lowered = re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    share = {}
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]
        whole = sum((own for (of, _), own in groups.items() if of == lang), Counter())
        for source, own in [(None, whole), *((s, own) for (of, s), own in groups.items() if of == lang)]:
            total = sum(own[t] for t in kept) + 5 * len(kept)
            share[lang, source] = {t: 1 + 10**9 * (own[t] + 5) // total for t in kept}
    out = set()
    for (lang, source), own in groups.items():
        p, q = share[lang, source], share[lang, None]
        found = {"term": [(p[t] - q[t], t) for t in p if own[t] and p[t] > q[t]]}
        found["pair"] = [(sum(abs(p[t] - other[t]) for t in p), s) for (of, s), other in share.items() if of == lang and s not in (None, source)]
        for part, items in found.items():
            items.sort(key=lambda x: (-x[0], x[1].encode()))
            for rank, (value, item) in enumerate(items[: top if part == "term" else None], 1):
                out.add((lang, source, part, item, value, rank))
    return out


def _rows():
    """Made-up texts with nulls, ties, repeats, a source without terms and a language that keeps no term."""
    rnd = random.Random(4)
    words = ["Tree", "über", "don't", "x9y", "日本", "éa", "of", "OF", "and", "Zebra", "moss", "a-b", "stone_", "😀", "ﬁ"]
    rows = [(rnd.choice(["en", "en", "de", None]), rnd.choice(["s1", "s1", "s2", "é", None]), " ".join(rnd.choices(words, range(15, 0, -1), k=rnd.randrange(60)))) for _ in range(300)]
    rows += rows[:20] + [("en", "blank", " 12 !"), ("en", "null", None), ("fr", "x", "mot"), ("fr", "y", ""), ("it", "alone", "sola")]
    return rows + [("en", "long", "Tree " * 50_000 + "moss")]


@pytest.mark.parametrize("least, top", [(30, 50), (5, 4), (1, 1)])
def test_report_equals_plain_calculation(spark, least, top):
    table = spark.createDataFrame(_rows(), "lang string, source string, text string").selectExpr("*", "1 AS n", "2 AS term", "3 AS total")
    got = [tuple(r) for r in D.divergence_report(table, least, top).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _expected(_rows(), least, top)


def test_blocks_of_terms_and_tiles_of_sources_give_the_same_distances(spark):
    table = spark.createDataFrame(_rows(), "lang string, source string, text string")
    kept, totals = D.kept_counts(D.term_counts(table), 2)
    whole, cut = (sorted(D.source_distances(kept, totals, *sizes).collect()) for sizes in ((4096, 256), (3, 2)))
    assert whole == cut and len(whole) > 20


def test_empty_table(spark):
    assert D.divergence_report(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
