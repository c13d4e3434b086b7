"""SimHash fingerprints and groups equal those of plain definitions."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tests.llm.samples import documents, odd_texts
from tripmart.llm import simhash as S


def _fingerprint(text):
    words = (text or "").encode().translate(S._LOWER).split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(values, radius=4):
    """Smallest position reachable from each one, by repeated full comparison."""
    low = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= radius and low[j] < low[i]:
                    low[i], changed = low[j], True
    return low


def _scattered(rnd, size):
    values = {rnd.getrandbits(64) for _ in range(max(1, size // 15))}
    while len(values) < size:
        x = rnd.choice(sorted(values)[:40])
        for _ in range(rnd.randrange(1, 7)):
            x ^= 1 << rnd.randrange(64)
        values.add(x)
    return sorted(values)


def test_report_equals_plain_definition(spark):
    texts = odd_texts()
    prints = [_fingerprint(t) for t in texts]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in S.group_report(documents(spark, texts)).collect()}
    assert got == {i: (f"{p:016x}", low) for i, (p, low) in enumerate(zip(prints, _groups(prints)))}
    assert len({low for _, low in got.values()}) < len(texts) - 12


def test_links_join_all_near_fingerprints_also_in_split_keys(spark):
    values = _scattered(random.Random(2), 300)
    table = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "fingerprint long")
    expected = _groups(values)
    for part_rows in (4096, 20):
        links = [(r[0] % 2**64, r[1] % 2**64) for r in S.fingerprint_links(table, part_rows=part_rows).collect()]
        assert all((a ^ b).bit_count() <= 4 for a, b in links)
        group = {v: v for v in values}
        for _ in values:
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
        assert len(set(zip(group.values(), expected))) == len(set(expected)) == len(set(group.values()))


def test_keys_are_never_broadcast(spark):
    table = spark.createDataFrame([(1,), (2,), (3,)], "fingerprint long")
    plan = S.fingerprint_links(table)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_bit_planes_find_exactly_the_near_fingerprints():
    values = np.array(_scattered(random.Random(3), 500), np.uint64)
    for radius in (0, 3, 4, 7):
        found = set(zip(*(x.tolist() for x in S.BitPlanes(values).within(values[:50], radius))))
        assert found == {(i, j) for i in range(50) for j in range(500) if (int(values[i]) ^ int(values[j])).bit_count() <= radius}


def test_stage_keeps_one_document_per_group_with_its_columns(spark):
    texts = [None, "", "a b c d e f", "A b c  d e f", "quite another text of words"]
    docs = documents(spark, texts).withColumn("fingerprint", F.lit("own"))
    kept = S.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4]
    assert S.one_per_group(documents(spark, [])).count() == 0
