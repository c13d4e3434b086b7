"""SimHash near-duplicate groups, with bit-sliced comparison of fingerprints.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it. Two fingerprints link when they differ in at most ``radius``
bits; linked fingerprints form groups.

Candidates: the 64 bits are cut into ``radius + KEY_BANDS`` bands. Two linked
fingerprints agree on at least ``KEY_BANDS`` whole bands, so they meet under
one of the keys made of that many bands. This loses no link.

Comparison: the fingerprints under one key are stored as vertical bit planes,
64 fingerprints to a machine word. One fingerprint is compared with all of them
plane by plane; the distances are kept in bit-sliced counters to which each
plane is added with a carry. A block of 64 is abandoned once all its distances
exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.components import component_roots
from tripmart.llm.frames import checkpointed, with_text_columns

SHINGLE_WORDS = 4
RADIUS = 4
KEY_BANDS = 3
# Fingerprints compared at once; larger key groups are split into pairs of parts.
PART_ROWS = 4096
# Fingerprints that one step compares with all after them.
STEP_ROWS = 256

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    return majority_bits(np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64))


def majority_bits(hashes: np.ndarray) -> int:
    """The value whose bits are those set in over half of the hashes."""
    counts = np.zeros(64, np.int64)
    for shift in range(8):
        # Bits shift, shift+8, ... of up to 255 hashes are added in the eight bytes of one word.
        lanes = (hashes >> np.uint64(shift)) & _LANES
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255))
        counts[shift::8] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * counts > len(hashes)).tolist())


def with_fingerprints(df: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS, name: str = "fingerprint") -> DataFrame:
    """``df`` with the SimHash of each whole text as a signed 64-bit number; 0 for null, empty or blank texts."""

    def make():
        def compute(texts):
            return (np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64),)

        return compute

    return with_text_columns(df, text_col, [(name, T.LongType())], make)


class BitPlanes:
    """Fingerprints stored vertically: word ``j`` of plane ``b`` holds bit ``b`` of fingerprints 64j to 64j+63."""

    PLANES_PER_CHECK = 8

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        padded = np.zeros(-(-self.size // 64) * 64, np.uint64)
        padded[: self.size] = values
        bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        self.planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)

    def within(self, values: np.ndarray, radius: int, start: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(index into ``values``, position) of all pairs that differ in at most ``radius`` bits.

        Blocks that end before position ``start`` are left out.
        """
        width = max(1, radius.bit_length())
        # One row for each pair of a value and a block of 64 fingerprints that is still in reach.
        query, block = (x.ravel() for x in np.indices((len(values), self.planes.shape[1] - start // 64)))
        block += start // 64
        counters = np.zeros((width, len(query)), np.uint64)
        over = np.zeros(len(query), np.uint64)
        for first in range(0, 64, self.PLANES_PER_CHECK):
            for plane in range(first, first + self.PLANES_PER_CHECK):
                flip = (np.uint64(0) - (values >> np.uint64(plane) & np.uint64(1)))[query]
                carry = self.planes[plane][block] ^ flip
                for i in range(width):
                    counters[i], carry = counters[i] ^ carry, counters[i] & carry
                over |= carry
            far = over | self._above(counters, radius)
            near = far != np.uint64(0xFFFFFFFFFFFFFFFF)
            if not near.all():
                query, block, over, far, counters = query[near], block[near], over[near], far[near], counters[:, near]
        hits = np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, bit = np.nonzero(hits)
        position = block[row] * 64 + bit
        real = position < self.size
        return query[row[real]], position[real]

    @staticmethod
    def _above(counters: np.ndarray, radius: int) -> np.ndarray:
        """Bits set where the bit-sliced counter is greater than the radius."""
        above = np.zeros_like(counters[0])
        equal = ~above
        for i in reversed(range(len(counters))):
            if radius >> i & 1:
                equal = equal & counters[i]
            else:
                above = above | (equal & counters[i])
                equal = equal & ~counters[i]
        return above


def spanning_links(values: np.ndarray, radius: int) -> np.ndarray:
    """Pairs of fingerprints that join the same groups as all pairs within the radius do.

    All pairs are compared, ``STEP_ROWS`` fingerprints at a time with those
    after them, but a pair is returned only if its sides weren't joined before.
    """
    planes = BitPlanes(values)
    group = np.arange(len(values))
    links = [np.empty((0, 2), np.int64)]
    for start in range(0, len(values), STEP_ROWS):
        sources, found = planes.within(values[start : start + STEP_ROWS], radius, start)
        sources += start
        later = found > sources
        sources, found = sources[later], found[later]
        while len(found):
            apart = group[sources] != group[found]
            sources, found = sources[apart], found[apart]
            # One pair for each found fingerprint; the others are looked at again once these are joined.
            _, first = np.unique(found, return_index=True)
            links.append(np.stack([sources[first], found[first]], axis=1))
            for a, b in links[-1].tolist():
                a, b = _root(group, a), _root(group, b)
                group[max(a, b)] = min(a, b)
            while (group != group[group]).any():
                group = group[group]
    return values[np.concatenate(links)]


def _root(group: np.ndarray, at: int) -> int:
    while group[at] != at:
        at = int(group[at])
    return at


def _bands(radius: int) -> list[np.ndarray]:
    """Masks of the bands that the 64 bits are cut into."""
    edges = np.linspace(0, 64, radius + KEY_BANDS + 1).round().astype(int)
    return [np.uint64(((1 << int(b)) - 1) ^ ((1 << int(a)) - 1)) for a, b in zip(edges, edges[1:])]


def _band_keys(values: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """For each choice of bands, a number that fingerprints which agree on these bands share."""
    for number, bands in enumerate(combinations(_bands(radius), KEY_BANDS)):
        key = (values & np.bitwise_or.reduce(np.array(bands))) + np.uint64((number + 1) * 0x9E3779B97F4A7C15 % 2**64)
        key = (key ^ (key >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        yield key ^ (key >> np.uint64(29))


def fingerprint_links(fingerprints: DataFrame, radius: int = RADIUS, part_rows: int = PART_ROWS) -> DataFrame:
    """(left, right) links that join distinct fingerprints into the same groups as all links within the radius.

    ``fingerprints`` has one long column of distinct values. Keys that only one
    fingerprint has are dropped before anything is compared. A key that more
    than ``part_rows`` share is split: each pair of its parts is compared on its
    own, so no task ever holds a whole large group.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key in _band_keys(batch.column(0).to_numpy().view(np.uint64), radius):
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column(0)], names=["key", "fingerprint"])

    keys = fingerprints.toDF("fingerprint").mapInArrow(keyed, "key long, fingerprint long")
    parts = F.ceil(F.col("n") / F.lit(part_rows)).cast("int").alias("parts")
    sizes = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key", parts)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    # Each fingerprint gives many keys, which Spark's size estimate leaves out: never broadcast them.
    work = keys.join(sizes.hint("merge"), "key").select(F.explode(meetings).alias("meeting"), "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, ends in _runs(batches):
            starts = np.concatenate(([0], ends[:-1]))
            pairs = starts[ends - starts == 2]
            near = np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= radius
            links = [np.stack([values[pairs[near]], values[pairs[near] + 1]], axis=1)]
            links += [spanning_links(values[a:b], radius) for a, b in zip(starts, ends) if b - a > 2]
            sides = np.concatenate(links).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(sides[:, 0]), pa.array(sides[:, 1])], names=["left", "right"])

    met = work.repartition("meeting").sortWithinPartitions("meeting")
    return met.mapInArrow(compare, "left long, right long").distinct()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fingerprints of whole meetings, with the end of each meeting, from rows sorted by meeting."""
    keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
        ends = np.flatnonzero(np.diff(keys)) + 1
        if len(ends):
            yield values[: ends[-1]], ends
            keys, values = keys[ends[-1] :], values[ends[-1] :]
    if len(keys):
        yield values, np.array([len(keys)])


def near_duplicate_groups(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Per document: its id, ``fingerprint`` (a signed long) and ``component_id``, the smallest id of its group.

    Documents whose fingerprints differ in at most ``radius`` bits are linked,
    and a group is everything linked by any path. Texts without words (null,
    empty, blank) have the fingerprint zero and are linked like any other.
    Repeated rows each give a row. An empty table gives an empty table.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = checkpointed(with_fingerprints(texts, "text", shingle_words).select("id", "fingerprint"))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    roots = component_roots(fingerprint_links(distinct.select("fingerprint"), radius))
    stars = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    linked = distinct.join(stars.withColumnRenamed("node", "fingerprint"), "fingerprint")
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = linked.join(lowest, "root").select("fingerprint", "component_id")
    grouped = distinct.join(labels, "fingerprint", "left").where("component_id IS NOT NULL OR copies > 1")
    # Stored first, so that the last join is a plain one: adaptive execution then splits a fingerprint that very many documents have.
    grouped = checkpointed(grouped.select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")))
    return prints.join(grouped, "fingerprint", "left").select(
        F.col("id").alias(id_col), "fingerprint", F.coalesce("component_id", "id").alias("component_id")
    )


def group_report(documents: DataFrame) -> DataFrame:
    """Near-duplicate groups with fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_groups(documents)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def one_per_group(documents: DataFrame) -> DataFrame:
    """Documents with only the smallest ``doc_id`` of each near-duplicate group left.

    Ids are taken to be distinct; rows that repeat a kept id all stay.
    """
    groups = near_duplicate_groups(documents)
    return documents.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*documents.columns)
