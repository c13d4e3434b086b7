"""Groups of similar documents equal those of a full comparison of their shingle sets."""

import random

import pytest

from tests.llm.samples import documents, odd_texts
from tripmart.llm import jaccard as J


def _set(text, size=3):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ") if w]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _expected(texts, similarity=90):
    sets = [_set(t) for t in texts]
    low = list(range(len(texts)))
    links = [(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if a and b and 100 * len(a & b) >= similarity * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if low[i] != low[j]:
                low[i] = low[j] = min(low[i], low[j])
                changed = True
    return {i: (len(s), root) for i, (s, root) in enumerate(zip(sets, low))}


def _near_copies(seed):
    """Made-up texts around the threshold: groups with a few words changed, and texts that share one long passage."""
    rnd = random.Random(seed)

    def words(n):
        return [f"w{rnd.randrange(900)}" for _ in range(n)]

    passage, texts = words(60), []
    for size, copies in ((9, 12), (10, 6), (11, 6), (40, 25), (150, 60), (300, 12)):
        base = words(size)
        for _ in range(copies):
            own = list(base)
            for _ in range(rnd.randrange(1 + size // 30)):
                own[rnd.randrange(size)] = rnd.choice(["new", f"n{rnd.randrange(99)}"])
            texts.append(" ".join(own[rnd.randrange(2) :]))
    texts += [" ".join(words(20) + passage + words(rnd.randrange(5, 60))) for _ in range(40)]
    rnd.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed, similarity, sizes", [(1, 90, {}), (2, 90, {"paired_sets": 5, "part_shingles": 2000}), (3, 70, {"paired_sets": 12})])
def test_groups_equal_full_comparison(spark, seed, similarity, sizes):
    texts = odd_texts() + _near_copies(seed)
    got = J.similar_groups(documents(spark, texts), similarity=similarity, **sizes)
    expected = _expected(texts, similarity)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == expected
    assert 100 < len({root for _, root in expected.values()}) < len(texts) - 60


def test_repeated_rows_clashing_columns_and_empty_table(spark):
    docs = documents(spark, ["a b c d", "A b  c d", None, "x"]).selectExpr("*", "1 AS id", "2 AS digest", "3 AS shingles")
    got = J.similar_groups(docs.union(docs)).collect()
    assert sorted(map(tuple, got)) == sorted([(0, 2, 0), (1, 2, 0), (2, 0, 2), (3, 1, 3)] * 2)
    assert J.similar_groups(documents(spark, [])).count() == 0
