"""Sharding by a k-d tree over document metadata, into shards of near equal size in bytes.

A node of the tree holds some documents and the number of shards they will
fill. It is split along the metadata column in which its documents spread the
widest, at the weighted median: the place below which lie as many bytes as the
lower half of its shards needs. Documents that are alike in this column are
told apart by their text's checksum, then by their id and at last, if whole rows
are repeated, by their place in the table. So a group of copies is split only if
a border between shards falls into it.

All nodes of a level are split at once. The medians come from byte counts over
``BINS`` equal steps of each node's range, taken again inside the step that
holds the median until no more than ``TOLERANCE`` of a shard lies in it.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.frames import checkpointed

SHARDS = 24
BINS = 4096
TOLERANCE = 0.0005
ROW_BYTES = 8
# Documents numbered in one window; larger shards are numbered in several.
WINDOW_ROWS = 100_000

# A sort key holds a metadata value, a text checksum and an id hash of so many bits. The last bits of the id hash tell repeated rows apart.
VALUE_BITS, TEXT_BITS, ID_BITS = 19, 24, 19
COPY_BITS = 11


@dataclass
class _Node:
    """A set of documents, the shards they fill, and where it is cut."""

    first_shard: int
    shards: int
    column: str = ""
    low: int = 0
    high: int = 1
    step: int = 1
    below: int = 0
    wanted: float = 0.0
    slack: float = 0.0
    border: int | None = None


def _with_nodes(rows: DataFrame, nodes: list[_Node], columns: list[str]) -> DataFrame:
    """Rows of these nodes with the node's numbers and their own sort key in the node's column."""
    table = rows.sparkSession.createDataFrame(
        [(n.first_shard, columns.index(n.column), n.low, n.high, n.step, n.border, n.shards // 2) for n in nodes],
        "shard int, column int, low long, high long, step long, border long, half int",
    )
    value = F.get(F.array(*columns), F.col("column"))
    # The table has one row for each of at most as many nodes as there are shards.
    return rows.join(F.broadcast(table), "shard", "left").withColumn("key", F.shiftleft(value, TEXT_BITS + ID_BITS) + F.col("tie"))


def _choose_columns(rows: DataFrame, nodes: list[_Node], columns: list[str]) -> None:
    """Sets the widest column, its range and the bytes wanted below the border, for each node."""
    ends = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("low", F.min), ("high", F.max))]
    found = {r["shard"]: r for r in rows.groupBy("shard").agg(F.sum("size").alias("bytes"), *ends).collect()}
    for n in nodes:
        r = found.get(n.first_shard)
        if r is None:
            n.column, n.border = columns[0], 0
            continue
        n.column = max(columns, key=lambda c: r[f"high_{c}"] - r[f"low_{c}"])
        n.low, n.high = r[f"low_{n.column}"] << (TEXT_BITS + ID_BITS), (r[f"high_{n.column}"] + 1) << (TEXT_BITS + ID_BITS)
        n.wanted = r["bytes"] * (n.shards // 2) / n.shards
        n.slack = r["bytes"] / n.shards * TOLERANCE


def _find_borders(rows: DataFrame, nodes: list[_Node], columns: list[str]) -> None:
    """Narrows each node's range down to its weighted median."""
    while open_ := [n for n in nodes if n.border is None]:
        for n in open_:
            n.step = -(-(n.high - n.low) // BINS)
        inside = _with_nodes(rows, open_, columns).where("key >= low AND key < high")
        counted = inside.groupBy("shard", F.expr("(key - low) div step").alias("bin")).agg(F.sum("size").alias("bytes"))
        bins = defaultdict(dict)
        for r in counted.collect():  # at most BINS rows for each node
            bins[r.shard][r.bin] = r.bytes
        for n in open_:
            step, own = n.step, bins[n.first_shard]
            inside = n.below
            for b in sorted(own):
                if inside + own[b] >= n.wanted:
                    break
                inside += own[b]
            if own[b] <= n.slack or step == 1:
                nearer_end = inside + own[b] - n.wanted < n.wanted - inside
                n.border = n.low + step * (b + nearer_end)
            else:
                n.low, n.high, n.below = n.low + step * b, min(n.low + step * (b + 1), n.high), inside


def assign_shards(documents: DataFrame, columns: list[str], shards: int = SHARDS) -> DataFrame:
    """``documents`` with ``shard``, from 0 to ``shards`` - 1, so that the shards' summed ``size`` is near equal.

    ``documents`` needs ``doc_id``, ``size`` (bytes), ``text_crc32`` and the
    numeric metadata ``columns``, where null counts as the lowest value. Other
    columns may have any names and stay as they are, but for one named ``shard``,
    which is replaced. Repeated rows each get a place and may be split over
    shards. Only a document larger than the tolerance can leave shards further
    apart. An empty table gives an empty table.
    """
    copy = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << COPY_BITS))
    own_id = F.shiftleft(F.pmod(F.xxhash64("doc_id"), F.lit(1 << (ID_BITS - COPY_BITS))), COPY_BITS)
    tie = F.shiftleft(F.shiftright("text_crc32", 32 - TEXT_BITS), ID_BITS) + own_id + copy
    # The given row travels as one value, so that its columns clash with none of those added here.
    given = [c for c in documents.columns if c.lower() != "shard"]
    documents = checkpointed(documents.select(F.struct(*given).alias("row"), "size", tie.alias("tie"), *[F.col(c).alias(f"metadata_{i}") for i, c in enumerate(columns)]))
    columns = [f"metadata_{i}" for i in range(len(columns))]
    ends = documents.agg(*[f(F.col(c).cast("double")).alias(f"{n}_{c}") for c in columns for n, f in (("low", F.min), ("high", F.max))]).first()

    def scaled(c: str) -> Column:
        low, high = ends[f"low_{c}"] or 0.0, ends[f"high_{c}"] or 0.0
        share = (F.coalesce(F.col(c).cast("double"), F.lit(low)) - low) / ((high - low) or 1.0)
        return F.floor(share * ((1 << VALUE_BITS) - 1)).cast("long")

    rows = documents.select("row", "size", "tie", *[scaled(c).alias(c) for c in columns], F.lit(0).alias("shard"))
    nodes = [_Node(0, shards)]
    while nodes := [n for n in nodes if n.shards > 1]:
        _choose_columns(rows, nodes, columns)
        _find_borders(rows, nodes, columns)
        # Rows at or above the border move on to the upper half of the node's shards.
        placed = _with_nodes(rows, nodes, columns)
        move = F.when(F.col("key") >= F.col("border"), F.col("half")).otherwise(0)
        # Written once a level, which the next one reads several times.
        rows = checkpointed(placed.withColumn("shard", F.col("shard") + move).select(*rows.columns))
        nodes = [_Node(n.first_shard + k, s) for n in nodes for k, s in ((0, n.shards // 2), (n.shards // 2, n.shards - n.shards // 2))]
    return rows.select("row.*", "shard")


def with_slots(rows: DataFrame) -> DataFrame:
    """``rows`` with ``slot``: their number within the shard, from 0 without gaps.

    A shard is numbered in parts of about ``WINDOW_ROWS`` rows, each of which
    starts after the rows of the parts before it.
    """
    parts = rows.count() // (WINDOW_ROWS * SHARDS) + 1
    split = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = split.groupBy("shard", "part").agg(F.count("*").alias("n")).select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")) - 1
    return split.withColumn("own", own).join(starts, ["shard", "part"]).withColumn("slot", F.col("start") + F.col("own")).drop("part", "own", "start")


def shard_report(documents: DataFrame) -> DataFrame:
    """Shard and place of every document, in shards of near equal bytes.

    The size of a document is its text's UTF-8 bytes (null: none) plus
    ``ROW_BYTES``. The tree splits by language, size and text checksum.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    narrow = documents.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.crc32(F.col("lang").cast("binary")).alias("language")
    )
    placed = with_slots(assign_shards(narrow, ["language", "size", "text_crc32"]))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard")
    )
