"""Finding benchmark passages in documents with Wu-Manber multi-pattern search over words.

A text's words are its runs of ASCII letters, digits and non-ASCII characters,
with A-Z lower-cased. Every run of ``window`` consecutive words of a benchmark
item is a pattern; an item with fewer words is one pattern.

The search keeps one table set per pattern length. The last two words of a
search position pick a shift: how far the position can move before any pattern
could end there. Only where the shift is zero does the search look into the
bucket of patterns that end with these two words, and compares them in full.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.frames import Shared, checkpointed, keep_rows, with_text_columns

WINDOW_WORDS = 10
# Benchmark text searched for in one pass; a larger benchmark is searched in several passes.
# The tables of 2 MB of English-like text take about 240 MB in each Python worker, and 370 MB where they are built.
PASS_BYTES = 2 << 20
# Hits of earlier passes up to this size are sent to all tasks; beyond it, documents are shuffled to meet them.
BROADCAST_BYTES = 16 << 20

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_WORD_TABLE = bytes(ord(chr(b).lower()) if 65 <= b <= 90 else b if b in _KEPT else 32 for b in range(256))

SPANS = T.ArrayType(T.StructType([T.StructField("first_word", T.IntegerType()), T.StructField("end_word", T.IntegerType())]))


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text."""
    return text.translate(_WORD_TABLE).split()


class PassageSearch:
    """Shift tables and suffix buckets for the word windows of benchmark items."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW_WORDS):
        patterns: dict[int, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = words_of(text)
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                patterns[size][tuple(words[i : i + size])].add(item)
        self.tables = []
        for size, found in sorted(patterns.items()):
            block = min(2, size)
            shifts: dict[tuple, int] = {}
            buckets: dict[tuple, dict[tuple, tuple]] = defaultdict(dict)
            for pattern, owners in found.items():
                for end in range(block, size + 1):
                    key = pattern[end - block : end]
                    shifts[key] = min(shifts.get(key, size), size - end)
                buckets[pattern[size - block :]][pattern] = tuple(owners)
            self.tables.append((size, block, shifts, dict(buckets)))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int, tuple]]:
        """(first word, end word, items) of every pattern occurrence."""
        n = len(words)
        for size, block, shifts, buckets in self.tables:
            furthest = size - block + 1
            shift_of = shifts.get
            end = size
            while end <= n:
                key = tuple(words[end - block : end])
                shift = shift_of(key, furthest)
                if shift:
                    end += shift
                    continue
                owners = buckets[key].get(tuple(words[end - size : end]))
                if owners:
                    yield end - size, end, owners
                end += 1


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching word ranges joined."""
    out: list[list[int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return [tuple(x) for x in out]


def _pieces(text: bytes, window: int, pass_bytes: int) -> Iterator[bytes]:
    """A text in pieces of about ``pass_bytes`` at most, which together have the same word windows."""
    if len(text) <= pass_bytes:
        yield text
        return
    words = words_of(text)
    step = max(1, len(words) * pass_bytes // len(text))
    for i in range(0, max(1, len(words) - window + 1), step):
        yield b" ".join(words[i : i + step + window - 1])


def _passes(benchmark: DataFrame, id_col: str, text_col: str, window: int, pass_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary")).where(F.col(text_col).isNotNull())
    part, size = [], 0
    for item, text in rows.toLocalIterator():
        for piece in _pieces(bytes(text), window, pass_bytes):
            if part and size + len(piece) > pass_bytes:
                yield part
                part, size = [], 0
            part.append((item or "", piece))
            size += len(piece)
    if part:
        yield part


def mark_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Documents with the benchmark passages they contain.

    Adds ``n_words`` (words of the text), ``hit_spans`` (merged word ranges
    covered by any occurrence) and ``hit_items`` (ids, as strings, of the items
    with an occurring window, sorted). A null or empty text has no words and no
    hits, and so has every text when the benchmark is empty. Repeated documents
    are each marked. Columns with these names are replaced.

    The benchmark is sent to the tasks in parts of about ``pass_bytes``; each
    part adds one pass over the documents. The hits of a pass are written to the
    checkpoint folder before the next one starts, so that tasks hold the tables
    of one part only, however large the benchmark is.
    """
    spark = documents.sparkSession
    parts = _passes(benchmark, item_col, item_text_col, window, pass_bytes)
    part = next(parts, [])
    earlier = []
    for following in parts:
        earlier.append(_stored_hits(documents, text_col, Shared(spark, PassageSearch(part, window))))
        part = following
    last = Shared(spark, PassageSearch(part, window))
    return _with_earlier_hits(documents, text_col, last, reduce(DataFrame.union, earlier)) if earlier else _one_pass(documents, text_col, last)


def _one_pass(df: DataFrame, text_col: str, search: Shared) -> DataFrame:
    def make():
        table = search.value

        def compute(texts):
            counts, spans, items = [], [], []
            for text in texts:
                words = words_of(text)
                counts.append(len(words))
                found = list(table.occurrences(words))
                spans.append([{"first_word": a, "end_word": b} for a, b in merged([f[:2] for f in found])])
                items.append(sorted({i for f in found for i in f[2]}))
            return counts, spans, items

        return compute

    outputs = [("n_words", T.LongType()), ("hit_spans", SPANS), ("hit_items", T.ArrayType(T.StringType()))]
    return with_text_columns(df, text_col, outputs, make)


def _text_key(text_col: str):
    return F.sha2(F.col(text_col).cast("binary"), 256)


def _stored_hits(documents: DataFrame, text_col: str, search: Shared) -> DataFrame:
    """(text_key, spans, items) of every distinct text with a hit, written to the checkpoint folder."""
    marked = _one_pass(documents.select(F.col(text_col).alias("text")), "text", search).where(F.size("hit_spans") > 0)
    hits = marked.select(_text_key("text").alias("text_key"), F.col("hit_spans").alias("spans"), F.col("hit_items").alias("items"))
    return checkpointed(hits.dropDuplicates(["text_key"]))


def _with_earlier_hits(documents: DataFrame, text_col: str, search: Shared, hits: DataFrame) -> DataFrame:
    """Documents with the hits of one more pass and of those stored before."""
    # Neutral names, so that no column of the documents clashes with those of the hits.
    keyed = documents.select(*[F.col(f"`{c}`").alias(f"document_{i}") for i, c in enumerate(documents.columns)], _text_key(text_col).alias("text_key"))
    marked = _one_pass(keyed, f"document_{documents.columns.index(text_col)}", search)
    size = hits.agg(F.sum(100 + 8 * F.size("spans") + F.octet_length(F.array_join("items", " ")))).first()[0] or 0
    by_text = hits.groupBy("text_key").agg(F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"))
    both = marked.join(F.broadcast(by_text) if size <= BROADCAST_BYTES else by_text, "text_key", "left")
    new = {
        "n_words": F.col("n_words"),
        "hit_spans": F.when(F.col("spans").isNull(), F.col("hit_spans")).otherwise(_merged_spans(F.concat("hit_spans", "spans"))),
        "hit_items": F.when(F.col("items").isNull(), F.col("hit_items")).otherwise(F.array_sort(F.array_union("hit_items", "items"))),
    }
    own = [F.col(f"document_{i}").alias(c) for i, c in enumerate(documents.columns) if c not in new]
    return both.select(*own, *[column.alias(name) for name, column in new.items()])


def _merged_spans(spans):
    """Ranges merged in order of their first word."""
    ordered = F.array_sort(spans)

    def add(done, span):
        last = F.element_at(done, -1)
        grown = F.struct(last["first_word"].alias("first_word"), F.greatest(last["end_word"], span["end_word"]).alias("end_word"))
        overlaps = (F.size(done) > 0) & (span["first_word"] <= F.try_element_at(done, F.lit(-1))["end_word"])
        return F.when(overlaps, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(grown))).otherwise(
            F.concat(done, F.array(span))
        )

    return F.aggregate(ordered, F.slice(ordered, 1, 0), add)


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, the words inside benchmark passages, and the items they come from."""
    marked = mark_benchmark_passages(documents.select("doc_id", "text"), benchmark)
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return marked.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without any benchmark passage, with their own columns."""
    return keep_rows(
        documents, "text", lambda df, text: mark_benchmark_passages(df, benchmark, text_col=text), F.size("hit_spans") == 0
    )
