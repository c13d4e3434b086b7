"""How far each source of documents departs from the vocabulary of its language, found by ranking count cells.

A term is a run of letters and non-ASCII characters, with A-Z lower-cased. Each
language keeps the terms that enough of its documents hold. A source's share of
a term, and the language's, are smoothed counts scaled to whole numbers.

Terms that a source uses more than its language does are ranked without sorting
the vocabulary. Terms with the same count in the source and the same count in
the language form a cell and differ by the same value, so each cell is
evaluated once. Cells of equal value are merged and ranked by the number of
terms before them. Only the cells that reach the asked ranks are expanded into
terms again, in UTF-8 order.

Sources are compared with each other by the summed difference of their shares,
block by block of the vocabulary.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.frames import SLICE_ROWS, checkpointed

MIN_DOCUMENTS = 30
TOP_RANKS = 50
# Added to every count before shares are taken.
SMOOTHING = 5
SCALE = 1_000_000_000
# Counts held in a task before they are passed on.
HELD_COUNTS = 500_000
# Terms and sources that one task compares at once are about this many and twice this many.
BLOCK_TERMS = 4096
TILE_SOURCES = 256

_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Lower-cased terms of a UTF-8 text."""
    return text.translate(_TERM_BYTES).split()


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): occurrences of every term, and documents that hold it.

    Each group also has one row with a null term and the count 0, so that
    groups without terms are there.
    """

    def rows(held) -> pa.RecordBatch:
        flat = [(*group, term, n, own[1][term]) for group, own in held.items() for term, n in own[0].items()]
        flat += [(*group, None, 0, 0) for group in held]
        kinds = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
        columns = [pa.array(values, kind) for values, kind in zip(zip(*flat), kinds)]
        return pa.RecordBatch.from_arrays([*columns[:2], columns[2].cast(pa.string()), *columns[3:]], names=["lang", "source", "term", "n", "documents"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(lambda: (Counter(), Counter()))
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE_ROWS):
                langs, sources, texts = (c.to_pylist() for c in whole.slice(start, SLICE_ROWS).columns)
                for lang, source, text in zip(langs, sources, texts):
                    terms, (occurrences, holders) = terms_of(text or b""), held[lang, source]
                    occurrences.update(terms)
                    holders.update(set(terms))
                if sum(len(own[0]) for own in held.values()) > HELD_COUNTS:
                    yield rows(held)
                    held.clear()
        if held:
            yield rows(held)

    texts = documents.select(F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit("")), F.col("text").cast("binary"))
    counted = texts.mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(count: str, total: str) -> Column:
    """The smoothed count's share of the total in billionths, rounded down, plus 1; exact for all long counts."""
    scaled = f"CAST({SCALE} AS DECIMAL(10,0)) * CAST({count} + {SMOOTHING} AS DECIMAL(19,0))"
    return F.expr(f"1 + {scaled} div CAST({total} AS DECIMAL(19,0))")


def kept_counts(counts: DataFrame, min_documents: int = MIN_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """Counts of the terms that their language keeps, and the totals that shares refer to.

    The first has (lang, source, term, n, lang_n). The second has one row for
    each source of a language: (lang, source, vocabulary, total, lang_total),
    where the totals are smoothed.
    """
    counts = checkpointed(counts)
    by_lang = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("held"))
    vocabulary = by_lang.where(F.col("held") >= min_documents).drop("held")
    kept = checkpointed(counts.drop("documents").join(vocabulary, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"))
    sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("lang_n").alias("lang_total"))
    own = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    totals = counts.where("term IS NULL").select("lang", "source").join(sizes, "lang", "left").join(own, ["lang", "source"], "left").na.fill(0)
    smoothed = [(F.col(c) + SMOOTHING * F.col("vocabulary")).alias(c) for c in ("total", "lang_total")]
    return kept, checkpointed(totals.select("lang", "source", "vocabulary", *smoothed))


def overused_terms(kept: DataFrame, totals: DataFrame, top: int = TOP_RANKS) -> DataFrame:
    """(lang, source, item, value, rank): terms whose share in a source exceeds that in its language, most first."""
    group = ["lang", "source"]
    cells = kept.groupBy(*group, "n", "lang_n").agg(F.count("*").alias("terms")).join(totals, group)
    cells = cells.withColumn("value", _share("n", "total") - _share("lang_n", "lang_total")).where("value > 0")
    merged = cells.groupBy(*group, "value").agg(F.sum("terms").alias("terms"))
    falling = Window.partitionBy(*group).orderBy(F.desc("value"))
    # Every value stands for a term at least, so the values after the first ``top`` can't matter.
    ahead = F.sum("terms").over(falling.rowsBetween(Window.unboundedPreceding, 0)) - F.col("terms")
    reached = merged.withColumn("place", F.row_number().over(falling)).where(F.col("place") <= top).withColumn("ahead", ahead).where(F.col("ahead") < top)
    chosen = cells.join(reached.select(*group, "value"), [*group, "value"]).select(*group, "n", "lang_n", "value")
    terms = kept.join(chosen, [*group, "n", "lang_n"]).select(*group, F.col("term").alias("item"), "value")
    return terms.withColumn("rank", F.row_number().over(falling.orderBy(F.desc("value"), "item"))).where(F.col("rank") <= top)


def source_distances(kept: DataFrame, totals: DataFrame, block_terms: int = BLOCK_TERMS, tile_sources: int = TILE_SOURCES) -> DataFrame:
    """(lang, source, item, value, rank): the other sources of the language, those with the most different shares first.

    A task compares the sources of two tiles over one block of terms, so its
    memory is bounded for any number of terms and sources.
    """
    sources = totals.groupBy("lang").agg(F.count("*").alias("sources"))
    grid = totals.join(sources, "lang").selectExpr(
        "lang", "source", "total", f"1 + vocabulary div {block_terms} AS blocks", f"1 + sources div {tile_sources} AS tiles"
    )
    shares = kept.join(grid, ["lang", "source"]).withColumn("block", F.expr("pmod(xxhash64(term), blocks)")).withColumn("share", _share("n", "total"))
    # What a source has of terms that it never uses; also tells each task which sources there are.
    unused = grid.withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))).withColumn("term", F.lit(None).cast("string"))
    unused = unused.withColumn("share", F.when(F.col("total") > 0, _share("0", "total")).otherwise(0))
    columns = ["lang", "source", "term", "share", "block", "tiles"]
    tile = "pmod(xxhash64(source), tiles)"
    met = shares.select(*columns).union(unused.select(*columns)).withColumn("tile", F.expr(tile))
    met = met.withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1)")))
    met = met.select("lang", "block", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "source", "term", "share")

    def compare(table: pa.Table) -> pa.Table:
        used = table.column("term").is_valid().to_numpy()
        names, tiles = (table.column(c).filter(pa.array(~used)) for c in ("source", "tile"))
        order = {name: i for i, name in enumerate(names.to_pylist())}
        share, tiles = table.column("share").to_numpy(), tiles.to_numpy()
        words = table.column("term").filter(pa.array(used)).combine_chunks().dictionary_encode()
        shares = np.repeat(share[~used][:, None], len(words.dictionary), axis=1)
        rows = [order[s] for s in table.column("source").filter(pa.array(used)).to_pylist()]
        shares[rows, words.indices.to_numpy()] = share[used]
        across = table.column("low")[0] != table.column("high")[0]
        found = []
        for i in range(len(shares)):
            others = np.flatnonzero(tiles != tiles[i] if across else np.arange(len(shares)) != i)
            found.append((np.full(len(others), i), others, np.abs(shares[others] - shares[i]).sum(axis=1)))
        left, right, value = map(np.concatenate, zip(*found))
        lang = pa.repeat(table.column("lang")[0], len(left))
        return pa.table({"lang": lang, "source": names.take(pa.array(left)), "item": names.take(pa.array(right)), "value": value})

    parts = met.groupBy("lang", "block", "low", "high").applyInArrow(compare, "lang string, source string, item string, value long")
    distances = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return distances.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))


def divergence_report(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_RANKS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``term`` ranks the terms that the source overuses, ``top`` at most;
    part ``pair`` ranks all other sources of the language by their distance.
    Ties go by item in UTF-8 order. ``documents`` has the text columns ``lang``,
    ``source`` and ``text``; others are ignored. Nulls count as empty texts.
    Each row is a document, also a repeated one. A source without terms is
    compared like any other; a language with one source has no pairs. An empty
    table gives an empty table.
    """
    kept, totals = kept_counts(term_counts(documents), min_documents)
    parts = [("term", overused_terms(kept, totals, top)), ("pair", source_distances(kept, totals))]
    terms, pairs = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in parts)
    return terms.union(pairs)
