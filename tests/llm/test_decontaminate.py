"""Benchmark passages found by the word search equal those of a plain scan."""

import hashlib
import random
import re
import tracemalloc

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import documents, odd_texts
from tripmart.llm import decontaminate as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items, window=10):
    words = _words(text)
    hit, found = set(), set()
    for item, item_text in items:
        own = _words(item_text)
        size = min(window, len(own))
        for a in range(len(own) - size + 1 if size else 0):
            for b in range(len(words) - size + 1):
                if words[b : b + size] == own[a : a + size]:
                    hit.update(range(b, b + size))
                    found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def _benchmark(texts):
    rnd = random.Random(1)
    long_texts = [t for t in texts if t and len(t) > 300]
    items = [(i, " ".join(t.split()[3 : 3 + rnd.randrange(9, 20)])) for i, t in enumerate(long_texts[:12])]
    return items + [(20, None), (21, "..."), (22, "One"), (23, "zwei DREI"), (100, "never seen words at all " * 4), (9, items[0][1])]


def test_report_equals_plain_scan(spark):
    texts = odd_texts()
    items = _benchmark(texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r[0]: tuple(r)[1:] for r in D.contamination_report(documents(spark, texts), benchmark).collect()}
    assert got == {i: _expected(t, items) for i, t in enumerate(texts)}


def test_a_benchmark_sent_in_parts_gives_the_same_hits(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(_benchmark(texts), "item_id long, text string")
    whole = D.mark_benchmark_passages(docs, benchmark).orderBy("doc_id").collect()
    parts = D.mark_benchmark_passages(docs, benchmark, pass_bytes=400).orderBy("doc_id").select(*whole[0].asDict()).collect()
    assert parts == whole


def test_tasks_hold_the_tables_of_one_part_only(spark):
    texts = odd_texts()
    benchmark = spark.createDataFrame(_benchmark(texts), "item_id long, text string")
    marked = D.mark_benchmark_passages(documents(spark, texts), benchmark, pass_bytes=400)
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_tables_of_a_full_part_fit_a_python_worker():
    rnd = random.Random(2)
    words = ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=rnd.randrange(2, 10))) for _ in range(20_000)]
    text = " ".join(rnd.choices(words, k=20_000)).encode()
    tracemalloc.start()
    try:
        search = D.PassageSearch([("1", text)])
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert search.tables and held / len(text) * D.PASS_BYTES < 500e6


@pytest.mark.parametrize("broadcast_bytes", [D.BROADCAST_BYTES, -1])
def test_a_long_item_is_searched_in_pieces_with_all_its_windows(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(D, "BROADCAST_BYTES", broadcast_bytes)
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[i : i + 10]) for i in range(191)] + [" ".join(words[i : i + 9]) for i in range(192)] + [" ".join(words)] * 2
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, "w5 w6")], "item_id long, text string")
    assert max(sum(len(t) for _, t in p) for p in D._passes(benchmark, "item_id", "text", 10, 300)) < 400
    got = D.mark_benchmark_passages(documents(spark, texts), benchmark, pass_bytes=300).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.hit_spans] for r in got[:191]] == [[(0, 10)]] * 191
    assert {i for r in got[191:383] for i in r.hit_items} == {"2"}
    assert [([tuple(s) for s in r.hit_spans], r.hit_items) for r in got[383:]] == [([(0, 200)], ["1", "2"])] * 2


def test_only_clean_documents_stay_with_their_own_columns(spark):
    passage = "a b c d e f g h i j k"
    docs = documents(spark, ["x " + passage, "a b c d e f g h i", None]).withColumn("n_words", F.lit("own"))
    kept = D.drop_contaminated(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.n_words) for r in kept.collect()) == [(1, "own"), (2, "own")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert D.contamination_report(documents(spark, []), none).count() == 0
    assert [r.contaminated for r in D.contamination_report(documents(spark, ["a b"]), none).collect()] == [False]
