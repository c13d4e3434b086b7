"""Shards are near equal in bytes, numbered without gaps, and keep copies together."""

import zlib
from collections import defaultdict

from tests.llm.samples import documents, odd_texts
from tripmart.llm import sharding


def _shards(rows):
    out = defaultdict(list)
    for r in rows:
        out[r.shard].append(r)
    return out


def test_sizes_slots_and_copies(spark, monkeypatch):
    monkeypatch.setattr(sharding, "WINDOW_ROWS", 10)
    texts = [None, "", "é"] + [f"text {i} " + "words " * (i % 37) for i in range(3000)] + ["one text that a third of all rows hold, " * 3] * 1500
    rows = sharding.shard_report(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "bytes", None)
    shards = _shards(rows)
    assert sorted(shards) == list(range(24))
    sizes = [sum(r.size for r in own) for own in shards.values()]
    assert max(sizes) - min(sizes) < 0.03 * sum(sizes) / 24
    for own in shards.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))


def test_few_or_no_rows(spark):
    assert sharding.shard_report(documents(spark, [])).count() == 0
    rows = sharding.shard_report(documents(spark, odd_texts()[:5])).collect()
    assert len(rows) == 5 and all(0 <= r.shard < 24 for r in rows)


def test_repeated_rows_and_any_other_columns(spark):
    texts = [f"text {i}" for i in range(2000)] + ["the same row again and again, " * 2] * 2000
    rows = documents(spark, texts).selectExpr("IF(doc_id < 2000, doc_id, 2000) AS doc_id", "text", "length(text) AS size", "crc32(binary(text)) AS text_crc32")
    rows = rows.selectExpr("*", "1 AS low", "2 AS high", "3 AS step", "4 AS border", "5 AS half", "6 AS column", "7 AS tie", "8 AS `row`", "9 AS shard")
    placed = sharding.assign_shards(rows, ["size"])
    assert placed.columns == rows.columns
    got = placed.collect()
    assert {r[4:12] for r in got} == {tuple(range(1, 9))} and len(got) == 4000
    sizes = [sum(r["size"] for r in own) for own in _shards(got).values()]
    assert len(sizes) == 24 and max(sizes) - min(sizes) < 0.1 * sum(sizes) / 24
