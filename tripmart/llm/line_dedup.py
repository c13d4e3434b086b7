"""Dropping lines that many documents share, looked up in a sharded minimal perfect hash.

A line's key is the line without surrounding ASCII white space, A-Z
lower-cased. The number of documents that hold each key is counted once over
the whole corpus. The hashes of the keys that enough documents share are split
into shards; each shard places its hashes in a minimal perfect hash and keeps
two arrays in its order: a fingerprint that tells foreign lines apart, and the
document count. Documents probe these arrays; no line is ever joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.frames import Shared, checkpointed, keep_rows, with_text_columns

MIN_DOCUMENTS = 10
MIN_KEY_CHARS = 1
SHARD_KEYS = 1 << 18
# Index bytes sent to the tasks in one pass over the documents; a larger index takes more passes.
PASS_BYTES = 64 << 20

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def line_keys(text: bytes) -> list[bytes]:
    """Keys of a text's lines, in order; an empty text has one empty line."""
    return [line.strip() for line in text.translate(_LOWER).split(b"\n")]


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (min_chars <= 1 or len(key.decode("utf-8", "replace")) >= min_chars)


def _hash(key: bytes) -> int:
    return xxhash.xxh3_64_intdigest(key)


def _mixed(hashes: np.ndarray, level: int) -> np.ndarray:
    """Another well-spread value of each hash for every level."""
    x = hashes ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class PerfectHashShard:
    """Minimal perfect hash over distinct 64-bit hashes, with a fingerprint and a count per slot.

    Each level is a bit array twice as long as the hashes that reach it. A hash
    that is alone in its place stays there; the others go on to the next level.
    A hash's slot is the number of bits set before its own.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        self.levels: list[np.ndarray] = []
        left = hashes
        while len(left):
            size = np.uint64(max(64, 2 * len(left)))
            place = _mixed(left, len(self.levels)) % size
            taken = np.bincount(place.astype(np.int64), minlength=int(size))
            self.levels.append(taken == 1)
            left = left[taken[place.astype(np.int64)] > 1]
        self._count_ranks()
        slots = self.slots(hashes)
        self.fingerprints = np.empty(len(hashes), np.uint64)
        self.counts = np.empty(len(hashes), np.uint32)
        self.fingerprints[slots] = hashes
        self.counts[slots] = np.minimum(counts, 0xFFFFFFFF)

    def _count_ranks(self) -> None:
        self.ranks, before = [], 0
        for bits in self.levels:
            self.ranks.append(before + np.cumsum(bits, dtype=np.int64).astype(np.uint32) - bits)
            before += int(bits.sum())

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Slot of each hash; -1 if it reaches no slot."""
        out = np.full(len(hashes), -1, np.int64)
        open_ = np.arange(len(hashes))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            place = (_mixed(hashes[open_], level) % np.uint64(len(bits))).astype(np.int64)
            here = bits[place]
            out[open_[here]] = ranks[place[here]]
            open_ = open_[~here]
        return out

    def document_counts(self, hashes: np.ndarray) -> np.ndarray:
        """Documents that hold each hashed line; 0 for lines that are not indexed."""
        if not len(self.fingerprints):
            return np.zeros(len(hashes), np.uint32)
        slots = self.slots(hashes)
        known = (slots >= 0) & (self.fingerprints[slots] == hashes)
        return np.where(known, self.counts[slots], 0)

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.fingerprints), *map(len, self.levels)], np.int64)
        head = np.array([len(sizes)], np.int64).tobytes() + sizes.tobytes()
        return head + b"".join([self.fingerprints.tobytes(), self.counts.tobytes(), *(np.packbits(b).tobytes() for b in self.levels)])

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHashShard:
        self = cls.__new__(cls)
        n = int(np.frombuffer(data, np.int64, 1)[0])
        keys, *sizes = map(int, np.frombuffer(data, np.int64, n, 8))
        at = 8 * (n + 1)
        self.fingerprints = np.frombuffer(data, np.uint64, keys, at)
        self.counts = np.frombuffer(data, np.uint32, keys, at + 8 * keys)
        at += 12 * keys
        self.levels = []
        for size in sizes:
            self.levels.append(np.unpackbits(np.frombuffer(data, np.uint8, -(-size // 8), at), count=size).astype(bool))
            at += -(-size // 8)
        self._count_ranks()
        return self


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def shared_line_counts(documents: DataFrame, text_col: str, min_documents: int, min_chars: int) -> DataFrame:
    """(hash, documents) of every line key that at least ``min_documents`` documents hold."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = []
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                seen += [_hash(k) for k in set(line_keys(text or b"")) if _long_enough(k, min_chars)]
            values, counts = np.unique(np.array(seen, np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["line_hash", "n"])

    lines = documents.select(text_col).mapInArrow(hashes, "line_hash long, n long")
    return lines.groupBy("line_hash").agg(F.sum("n").alias("documents")).where(F.col("documents") >= min_documents)


def build_index(counts: DataFrame, shard_keys: int = SHARD_KEYS) -> tuple[DataFrame, int]:
    """Perfect-hash shards (shard, data) over line hashes, and how many shards there are."""
    counts = checkpointed(counts)
    shards = counts.count() // shard_keys + 1

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own = _shard_of(b.column("line_hash").to_numpy().view(np.uint64), shards)
            yield pa.RecordBatch.from_arrays([pa.array(own), *b.columns], names=["shard", "line_hash", "documents"])

    def build(table: pa.Table) -> pa.Table:
        hashes = table.column("line_hash").to_numpy().view(np.uint64)
        shard = PerfectHashShard(hashes, table.column("documents").to_numpy())
        return pa.table({"shard": [table.column("shard")[0].as_py()], "data": [shard.to_bytes()]})

    split = counts.mapInArrow(numbered, "shard long, line_hash long, documents long")
    return split.groupBy("shard").applyInArrow(build, "shard long, data binary"), shards


class _Probe:
    """Some shards of the index, opened when a task first asks."""

    def __init__(self, data: dict[int, bytes], shards: int):
        self.data, self.shards, self.opened = data, shards, {}

    def shared(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hashed line is in these shards."""
        own = _shard_of(hashes, self.shards)
        out = np.zeros(len(hashes), bool)
        for shard in np.unique(own).tolist():
            if shard in self.data:
                if shard not in self.opened:
                    self.opened[shard] = PerfectHashShard.from_bytes(self.data[shard])
                at = own == shard
                out[at] = self.opened[shard].document_counts(hashes[at]) > 0
        return out

    def __reduce__(self):
        return _Probe, (self.data, self.shards)


def _index_passes(index: DataFrame, pass_bytes: int) -> Iterator[dict[int, bytes]]:
    part, size = {}, 0
    for shard, data in index.toLocalIterator():
        part[shard] = bytes(data)
        size += len(data)
        if size >= pass_bytes:
            yield part
            part, size = {}, 0
    if part:
        yield part


def _drop_marked(df: DataFrame, text_col: str, probe, min_chars: int) -> DataFrame:
    """One pass: lines found in the probe's shards leave the text, and are counted."""

    def make():
        index = probe.value if probe else None

        def compute(texts):
            keys = [line_keys(t) for t in texts]
            sizes = [len(k) for k in keys]
            flat = [k for own in keys for k in own]
            gone = np.zeros(len(flat), bool)
            if index:
                gone = index.shared(np.fromiter(map(_hash, flat), np.uint64, len(flat)))
                gone &= np.fromiter((_long_enough(k, min_chars) for k in flat), bool, len(flat))
            kept, dropped, at = [], [], 0
            for text, n in zip(texts, sizes):
                own = gone[at : at + n]
                at += n
                lost = int(own.sum())
                dropped.append(lost)
                if lost:
                    text = b"\n".join([x for x, g in zip(text.split(b"\n"), own.tolist()) if not g])
                kept.append(text.decode("utf-8", "replace"))
            return kept, sizes, dropped, [d == n for d, n in zip(dropped, sizes)]

        return compute

    return with_text_columns(
        df,
        text_col,
        [(text_col, T.StringType()), ("n_lines", T.LongType()), ("n_dropped", T.LongType()), ("all_dropped", T.BooleanType())],
        make,
    )


def drop_shared_lines(
    documents: DataFrame,
    text_col: str = "text",
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = MIN_KEY_CHARS,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Documents without the lines that at least ``min_documents`` documents hold.

    A line counts once per document, however often it repeats there; repeated
    document rows count as documents. Lines whose key has fewer than
    ``min_chars`` characters always stay. The text column holds the other
    lines, joined by line breaks; ``n_lines`` (before), ``n_dropped`` and
    ``all_dropped`` (no line left) are added and replace columns of these names.
    A null or empty text is one empty line. An empty table gives an empty table.

    The index reaches the tasks in parts of about ``pass_bytes``. Each further
    part adds one pass over the documents, whose result is stored before the next
    one starts, so the index may have any size.
    """
    spark = documents.sparkSession
    index, shards = build_index(shared_line_counts(documents, text_col, min_documents, min_chars))
    out = None
    for data in _index_passes(index, pass_bytes):
        probe = Shared(spark, _Probe(data, shards))
        if out is None:
            out = _drop_marked(documents, text_col, probe, min_chars)
            continue
        # Stored first, so that a task holds one part of the index at a time.
        counts = {"n_lines": "n_lines before", "n_dropped": "n_dropped before", "all_dropped": "all_dropped before"}
        before = checkpointed(out).withColumnsRenamed(counts)
        again = _drop_marked(before, text_col, probe, min_chars)
        lines, dropped, emptied = (F.col(c) for c in counts.values())
        out = again.withColumns({
            "n_lines": lines,
            "n_dropped": F.when(emptied, dropped).otherwise(dropped + F.col("n_dropped")),
            "all_dropped": emptied | F.col("all_dropped"),
        }).drop(*counts.values())
    return _drop_marked(documents, text_col, None, min_chars) if out is None else out


def line_report(documents: DataFrame) -> DataFrame:
    """Per document: its lines, how many of them were dropped, and a digest of what stays."""
    kept = drop_shared_lines(documents.select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def without_shared_lines(documents: DataFrame) -> DataFrame:
    """Documents with shared lines gone from their text; their number of characters follows the new text.

    Every document stays, also one that is left without text.
    """
    out = keep_rows(documents, "text", lambda df, text: drop_shared_lines(df, text_col=text), F.lit(True))
    return out.withColumn("n_chars", F.char_length("text").cast("long"))
