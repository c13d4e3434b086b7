"""Quality and toxicity scores on labelled documents: accuracy on held-out labels, and odd cases. All texts are made up for the tests."""

import random
import time
import zlib

import numpy as np
import pytest

from tests.llm.samples import documents
from tripmart.llm import quality_model, toxicity

LABELS = "doc_id long, quality int, toxic int"


def _held_out(i):
    return zlib.crc32(str(i).encode()) % 4 == 2


def _texts(rnd, n):
    syllables = "ta re mo lin ka su vel or in the".split()
    for i in range(n):
        words = ["".join(rnd.choices(syllables, k=rnd.randrange(1, 5))) for _ in range(rnd.randrange(20, 90))]
        good, toxic = rnd.random() < 0.7, rnd.random() < 0.3
        if not good:
            mark = rnd.choice(["###", " |", "!!"])
            words = [w + mark for w in words]
        for _ in range(3 if toxic else 0):
            words[rnd.randrange(len(words))] = rnd.choice(["grumblefish", "blockhead", "nitwit"])
        yield " ".join(words), int(good), int(toxic)


@pytest.fixture(scope="module")
def corpus(spark):
    rows = list(_texts(random.Random(8), 1200)) + [(None, 1, 0), ("", 0, 0)]
    labels = [(i, q, t) for i, (_, q, t) in enumerate(rows)] + [(10**6, 1, 1), (3, None, None)]
    return documents(spark, [r[0] for r in rows]), spark.createDataFrame(labels, LABELS), rows


@pytest.mark.parametrize("report, at, least", [(quality_model.quality_report, 1, 0.97), (toxicity.toxicity_report, 2, 0.97)])
def test_held_out_accuracy(corpus, report, at, least):
    docs, labels, rows = corpus
    got = report(docs, labels).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(rows)))
    assert all(0 <= r.score <= 1 and r.held_out == _held_out(r.doc_id) for r in got)
    held = [r.predicted == rows[r.doc_id][at] for r in got if r.held_out]
    assert sum(held) / len(held) > least


@pytest.mark.parametrize("report", [quality_model.quality_report, toxicity.toxicity_report])
def test_without_labels_or_documents(spark, report):
    none = spark.createDataFrame([], LABELS)
    assert {r.score for r in report(documents(spark, ["a b", None]), none).collect()} == {0.5}
    assert report(documents(spark, []), none).count() == 0


def test_only_accepted_documents_stay(corpus):
    docs, labels, rows = corpus
    kept = quality_model.accepted_documents(docs, labels)
    assert kept.columns == docs.columns
    good = [rows[r.doc_id][1] for r in kept.collect()]
    assert sum(good) / len(good) > 0.97 and len(good) > 0.6 * len(rows)


def test_automaton_finds_exactly_the_words_within_one_edit():
    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            above, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        return row[-1]

    rnd = random.Random(9)
    terms = ["abcab", "aabbcc", "cabba", "bac", "abcabc"]
    automaton = toxicity.LexiconAutomaton(terms)
    for _ in range(3000):
        word = list(rnd.choice(terms))
        for _ in range(rnd.randrange(3)):
            at = rnd.randrange(len(word) + 1)
            word[at : at + rnd.randrange(2)] = rnd.choice(["", "a", "b", "x"])
        word = "".join(word)
        near = [e for t in terms if (e := edits(word, t)) == 0 or (e == 1 and len(t) >= toxicity.FUZZY_LETTERS)]
        found = automaton.find(word)
        assert (found and found[0]) == (min(near) if near else None), word


def test_misspelled_terms_count_and_quoted_ones_count_less():
    model = toxicity.ToxicityModel(["blockhead", "nitwit"])
    plain = model.weight(b"you are a nitwit today")
    assert 0 < model.weight(b"you are a n1twit today") < plain
    assert 0 < model.weight('he wrote "you are a nitwit" to them'.encode()) < plain / 2
    assert model.weight(b"you nitwit, you BLOCKHEAD!") > 2 * plain
    assert model.weight(b"a clean text") == 0


def test_a_long_text_with_many_quoted_finds_scores_in_seconds():
    # Made-up terms; the same weights come from each part alone.
    model = toxicity.ToxicityModel(["grumbler", "noodlehead"])
    part = 'they said "you grumbler" and then a few more words came before the noodlehead left again for a walk. '
    started = time.monotonic()
    whole = model.weight((part * 10_000).encode())
    assert time.monotonic() - started < 30
    assert abs(whole - 5_000 * model.weight((part * 2).encode())) < 0.01 * whole


def test_solver_reaches_the_least_loss():
    rnd = np.random.default_rng(2)
    dense = rnd.normal(size=(60, 5)) * (rnd.random((60, 5)) < 0.6)
    signs = np.where(dense @ [1, -2, 0.5, 0, 1] + rnd.normal(size=60) * 0.5 > 0, 1.0, -1.0)
    rows = [(np.flatnonzero(x), x[np.flatnonzero(x)]) for x in np.where(np.abs(dense).sum(1, keepdims=True) == 0, 1.0, dense)]
    full = np.zeros((60, 5))
    for i, (at, values) in enumerate(rows):
        full[i, at] = values
    # Plain gradient descent on the same loss.
    plain = np.zeros(5)
    for _ in range(20_000):
        slack = np.maximum(0, 1 - signs * (full @ plain))
        plain -= 0.002 * (plain - 2 * (slack * signs) @ full)
    assert np.allclose(quality_model.hinge_weights(rows, signs, 5, rounds=500), plain, atol=1e-3)


def test_long_word_shapes_are_indicators_too():
    # Made-up words whose shapes do not shrink.
    long = b"a-0+" * 20
    names = {name for name, _ in quality_model.indicators(long + b" b")}
    assert len(names) == 3 and max(map(len, names)) < quality_model.LONG_NAME
    assert names != {name for name, _ in quality_model.indicators(b"0-a+" * 20 + b" b")}
