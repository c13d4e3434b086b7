"""Groups of documents whose sets of word shingles are similar, joined exactly by filters under several token orders.

Two documents link when the Jaccard similarity of their sets reaches a
threshold. A set of n shingles can then miss at most ``spare(n)`` of them in a
partner. So under any fixed order of all shingles, the starts of two linked sets
must share some of them. Each order gives such a filter of its own, and whole
sets are only compared if they pass all of them:

1. By hash: sets whose start shares too little with all other starts are dropped
   before any pair is formed. Most documents end here.
2. By rarity: two sets become candidates if they share enough of the rarest
   shingles of their starts, so long passages that many documents hold bring no
   candidates together.
3. By other hashes: the starts of both sets of a candidate pair must meet.

Equal sets are joined beforehand. Where very many sets share a rare shingle, as
near copies of one text do, no pairs are formed: these sets are dealt into parts,
and each two parts are compared within a task.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.components import component_roots
from tripmart.llm.frames import checkpointed, with_text_columns

SHINGLE_WORDS = 3
# Percent of their union that the intersection of linked sets has at least.
SIMILARITY = 90
# Each odd factor permutes the 64-bit hashes of shingles and so gives an order of its own.
ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# Sets that may be paired because they share a rare shingle; more are compared in parts.
PAIRED_SETS = 50
# Shingles of the sets in one part.
PART_SHINGLES = 500_000
# Ids up to this number are sent to all tasks to fetch their texts; beyond it, texts are shuffled to meet them.
BROADCAST_IDS = 2_000_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def shingle_set(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles; a text with fewer words is one shingle."""
    words = text.translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    return np.unique(np.fromiter((xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in spans), np.uint64))


def spare(size: int, similarity: int) -> int:
    """Shingles that a set of this size can have beyond those of a linked set."""
    return size * (100 - similarity) // 100


def _spare(size: str, similarity: int) -> str:
    return f"({size}) * {100 - similarity} div 100"


def _described(texts: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """(id, n_shingles, digest, start): size and digest of each set, and its first shingles. The digest of an empty set is null."""

    def make():
        def compute(texts):
            sets = [shingle_set(t, shingle_words) for t in texts]
            digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            return [len(s) for s in sets], digests, [s[: 2 * spare(len(s), similarity) + 1].view(np.int64) for s in sets]

        return compute

    outputs = [("n_shingles", T.LongType()), ("digest", T.BinaryType()), ("start", T.ArrayType(T.LongType()))]
    return with_text_columns(texts, "text", outputs, make, drop=["text"])


def _least_shared(similarity: int) -> str:
    """Shingles that the start of a set shares with that of any linked set, which may be smaller."""
    return f"({_spare(f'(n_shingles * {similarity} + 99) div 100', similarity)} + 1)"


def _with_company(described: DataFrame, distinct: DataFrame, similarity: int) -> DataFrame:
    """Ids of distinct sets that share enough of their start with others to have a partner.

    A start holds up to 2 * spare + 1 shingles. Of two linked sets, the one whose
    start ends earlier finds all but ``spare`` of these in the other's start.
    """
    starts = described.join(distinct, "id", "left_semi").select("id", F.explode("start").alias("shingle"))
    holders = starts.groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id"))
    alone = holders.where("n = 1").groupBy("id").agg(F.count("*").alias("alone"))
    sizes = described.select("id", "n_shingles", F.size("start").alias("length")).join(distinct, "id", "left_semi")
    return sizes.join(alone, "id", "left").where(f"length - coalesce(alone, 0) >= {_least_shared(similarity)}").select("id")


def _sets(texts: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """(id, n_shingles, shingles, start, starts): whole sets, with their starts under the first and the further orders."""

    def make():
        def compute(texts):
            sets = [shingle_set(t, shingle_words) for t in texts]
            spares = [spare(len(s), similarity) for s in sets]
            further = [[np.sort(s * np.uint64(odd))[: n + 1].view(np.int64) for odd in ORDERS] for s, n in zip(sets, spares)]
            return [len(s) for s in sets], [s.view(np.int64) for s in sets], [s[: 2 * n + 1].view(np.int64) for s, n in zip(sets, spares)], further

        return compute

    longs = T.ArrayType(T.LongType())
    outputs = [("n_shingles", T.LongType()), ("shingles", longs), ("start", longs), ("starts", T.ArrayType(longs))]
    return with_text_columns(texts, "text", outputs, make, drop=["text"])


def _rare_shingles(sets: DataFrame, similarity: int) -> DataFrame:
    """(shingle, holders, id, n_shingles, shared): the rarest shingles of each start that other starts hold as well.

    Two linked sets have at least the smaller ``shared`` of these in common.
    """
    held = sets.select("id", "n_shingles", F.size("start").alias("length"), F.explode("start").alias("shingle"))
    holders = held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    rarest = Window.partitionBy("id").orderBy(F.coalesce("holders", F.lit(1)), "shingle")
    ranked = held.join(holders, "shingle", "left").withColumn("place", F.row_number().over(rarest))
    ranked = ranked.withColumn("shared", F.expr(f"1 + {_least_shared(similarity)} div 4"))
    chosen = ranked.where(f"holders IS NOT NULL AND place <= length - {_least_shared(similarity)} + shared")
    return chosen.select("shingle", "holders", "id", "n_shingles", "shared")


def _candidate_pairs(rare: DataFrame, similarity: int) -> DataFrame:
    """(left, right): sets of similar size that share enough rare shingles. Each shingle has few holders."""
    left, right = (rare.select("shingle", *(F.col(c).alias(f"{side}_{c}") for c in ("id", "n_shingles", "shared"))) for side in ("left", "right"))
    alike = F.least("left_n_shingles", "right_n_shingles") * 100 >= F.greatest("left_n_shingles", "right_n_shingles") * similarity
    met = left.join(right, "shingle").where((F.col("left_id") < F.col("right_id")) & alike)
    common = met.groupBy(F.col("left_id").alias("left"), F.col("right_id").alias("right"))
    counted = common.agg(F.count("*").alias("n"), F.min(F.least("left_shared", "right_shared")).alias("shared"))
    return counted.where("n >= shared").select("left", "right")


def linking_pairs(sets: list[np.ndarray], parts: np.ndarray, similarity: int) -> list[tuple[int, int]]:
    """Pairs of positions that join the same groups as all linked pairs of sets do; with two parts, only pairs across them."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, number, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(number, kind="stable")
    holders, first = owner[order], np.concatenate(([0], np.cumsum(held)))
    sizes, starts = np.bincount(owner, minlength=len(sets)), np.concatenate(([0], np.cumsum([len(s) for s in sets])))
    across, group, links = len(np.unique(parts)) > 1, np.arange(len(sets)), []
    for i in range(len(sets)):
        # How often each set is among the holders of this set's shingles.
        own = number[starts[i] : starts[i + 1]]
        ends = np.cumsum(held[own])
        met = holders[np.arange(ends[-1]) + np.repeat(first[own] - ends + held[own], held[own])]
        common = np.bincount(met, minlength=len(sets))
        linked = (common * 100 >= (sizes[i] + sizes - common) * similarity) & (group != group[i])
        if across:
            linked &= parts != parts[i]
        for j in np.flatnonzero(linked).tolist():
            if group[i] != group[j]:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def _links_in_parts(crowded: DataFrame, sets: DataFrame, similarity: int, part_shingles: int) -> DataFrame:
    """(left, right) links among sets that share a rare shingle with very many others.

    Sets that are joined by such shingles form a crowd, and each crowd is dealt
    into parts of bounded size. A task compares two parts.
    """
    joined = crowded.join(crowded.groupBy("shingle").agg(F.min("id").alias("first")), "shingle")
    roots = component_roots(joined.select(F.col("id").alias("left"), F.col("first").alias("right")))
    crowd = roots.union(roots.select("root", "root")).distinct().toDF("id", "crowd")
    members = checkpointed(crowd.join(sets.select("id", "n_shingles"), "id"))
    sizes = members.groupBy("crowd").agg(F.ceil(F.sum("n_shingles") / part_shingles).alias("parts"))
    dealt = members.join(sizes, "crowd").withColumn("part", F.expr("pmod(xxhash64(id), parts)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
    key = [F.col("crowd"), F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")]
    meetings = dealt.select("id", "part", *key).join(sets.select("id", "shingles"), "id")

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        sets = [s.values.to_numpy() for s in table.column("shingles")]
        links = np.array(linking_pairs(sets, table.column("part").to_numpy(), similarity), np.int64).reshape(-1, 2)
        return pa.table({"left": ids[links[:, 0]], "right": ids[links[:, 1]]})

    return meetings.groupBy("crowd", "low", "high").applyInArrow(compare, "left long, right long")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs that are similar enough: starts must meet under every order before whole sets are compared."""

    def with_both(pairs: DataFrame, column: str) -> DataFrame:
        for side in ("left", "right"):
            pairs = pairs.join(sets.select(F.col("id").alias(side), F.col(column).alias(f"{side}_{column}")), side)
        return pairs

    meet = [F.arrays_overlap(F.col("left_starts")[i], F.col("right_starts")[i]) for i in range(len(ORDERS))]
    near = with_both(with_both(pairs, "starts").where(reduce(and_, meet)).select("left", "right"), "shingles")
    common = F.size(F.array_intersect("left_shingles", "right_shingles"))
    union = F.size("left_shingles") + F.size("right_shingles") - common
    return near.where(common * 100 >= union * similarity).select("left", "right")


def similar_groups(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity: int = SIMILARITY,
    paired_sets: int = PAIRED_SETS,
    part_shingles: int = PART_SHINGLES,
) -> DataFrame:
    """Per document: its id, ``n_shingles`` (size of its set) and ``component_id``, the smallest id of its group.

    Documents link when their intersection has at least ``similarity`` percent
    (over 50) of their union; a group is everything linked by any path. Sets are
    compared by 64-bit hashes of their shingles. A text with fewer words than a
    shingle is one shingle. Texts without words (null, empty, blank) have an
    empty set and are linked with nothing. Ids are taken to be distinct;
    repeated rows each give a row. An empty table gives an empty table.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = checkpointed(_described(texts, shingle_words, similarity))
    equal = described.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    equal = checkpointed(equal)
    company = checkpointed(_with_company(described, equal.select("id"), similarity))
    expected = company.count()
    company = F.broadcast(company) if expected <= BROADCAST_IDS else company
    sets = checkpointed(_sets(texts.join(company, "id", "left_semi"), shingle_words, similarity))
    sets = sets if sets.count() == expected else sets.dropDuplicates(["id"])
    rare = checkpointed(_rare_shingles(sets, similarity))
    few = F.col("holders") <= paired_sets
    links = _verified(_candidate_pairs(rare.where(few), similarity), sets, similarity)
    links = links.union(_links_in_parts(rare.where(~few), sets, similarity, part_shingles))
    roots = component_roots(links).withColumnRenamed("node", "id")
    # Stored first, so that the last join is a plain one, whose hot keys adaptive execution splits.
    joined = equal.join(roots, "id", "left").where("copies > 1 OR root IS NOT NULL").select("digest", F.coalesce("root", "id").alias("component_id"))
    joined = checkpointed(joined)
    return described.join(joined, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
