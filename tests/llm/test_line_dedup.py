"""Shared lines go, all others stay, as in a plain count; the perfect hash finds what was put in."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import documents, odd_texts
from tripmart.llm import line_dedup as L


def _key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


def _expected(texts, least, min_chars=1):
    lines = [(t or "").split("\n") for t in texts]
    held = Counter(k for own in lines for k in {_key(x) for x in own})
    for own in lines:
        kept = [x for x in own if len(_key(x)) < min_chars or held[_key(x)] < least]
        yield len(own), len(own) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_report_equals_plain_count(spark):
    texts = odd_texts() + [" One"] * 9
    got = {r[0]: tuple(r)[1:] for r in L.line_report(documents(spark, texts)).collect()}
    expected = dict(enumerate(_expected(texts, 10)))
    assert got == expected
    assert sum(x[1] for x in expected.values()) > 20


@pytest.mark.parametrize("min_chars", [1, 4])
def test_an_index_sent_in_parts_drops_the_same_lines(spark, min_chars, monkeypatch):
    texts = odd_texts()
    monkeypatch.setattr(L.build_index, "__defaults__", (7,))
    docs = documents(spark, texts)
    got = L.drop_shared_lines(docs, min_documents=3, min_chars=min_chars, pass_bytes=1000).orderBy("doc_id").collect()
    assert [(r.n_lines, r.n_dropped, hashlib.sha256(r.text.encode()).hexdigest()) for r in got] == list(_expected(texts, 3, min_chars))


def test_stage_keeps_columns_and_documents(spark):
    docs = documents(spark, ["same\nown %d" % i for i in range(12)] + [None])
    out = L.without_shared_lines(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.n_chars) for r in out.collect()) == [(i, "own %d" % i, len("own %d" % i)) for i in range(12)] + [(12, "", 0)]
    assert L.without_shared_lines(documents(spark, [])).count() == 0


def test_perfect_hash_is_minimal_and_tells_foreign_hashes_apart():
    rnd = np.random.default_rng(1)
    for size in (0, 1, 2, 1000, 50_000):
        hashes = np.unique(rnd.integers(0, 2**64, size, dtype=np.uint64))
        counts = rnd.integers(1, 9, len(hashes))
        shard = L.PerfectHashShard.from_bytes(L.PerfectHashShard(hashes, counts).to_bytes())
        assert sorted(shard.slots(hashes)) == list(range(len(hashes)))
        assert (shard.document_counts(hashes) == counts).all()
        assert not shard.document_counts(rnd.integers(0, 2**64, 10_000, dtype=np.uint64)).any()


def test_parts_of_the_index_leave_other_columns_alone(spark, monkeypatch):
    monkeypatch.setattr(L.build_index, "__defaults__", (1,))
    docs = documents(spark, [f"a\nb\nc\n{i}" for i in range(4)]).selectExpr("*", "1 AS lines_before", "2 AS dropped_before")
    got = L.drop_shared_lines(docs, min_documents=3, pass_bytes=1).collect()
    assert sorted((r.text, r.n_lines, r.n_dropped, r.lines_before, r.dropped_before) for r in got) == [(str(i), 4, 3, 1, 2) for i in range(4)]
