"""Monthly trip archives: zip files of CSVs, parsed on the executors.

Archives are read with the ``binaryFile`` source (one unsplittable file per
task) and each task streams the members of its archive through Python's
``zipfile`` and ``csv`` modules, emitting Arrow batches of text rows. A zip
cannot be split, so the rows are rebalanced afterwards for the typed load.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import TRIP_TEXT_COLUMNS, TRIP_TEXT_ROWS

BATCH_ROWS = 50_000

# The parsing functions below run on executors; ship them by value so that
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _is_skipped(name: str) -> bool:
    return name.startswith("__MACOSX/") or "/__MACOSX/" in name or name.endswith("/")


def _csv_rows(data: io.TextIOBase) -> Iterator[tuple[int, dict]]:
    """Records of one CSV member as dicts; an unquoted empty field is null, ``""`` stays empty."""
    reader = csv.reader(data, quoting=csv.QUOTE_NOTNULL, strict=False)
    header = next(reader, None)
    if header is None:
        return
    names = [h.strip() if h is not None else "" for h in header]
    for number, record in enumerate(reader, start=2):
        yield number, dict(zip(names, record))


def _members(archive: zipfile.ZipFile, prefix: str = "") -> Iterator[tuple[str, zipfile.ZipFile, zipfile.ZipInfo]]:
    """CSV members of an archive, opening one level of nested zips; metadata members skipped."""
    for info in archive.infolist():
        name = prefix + info.filename
        if _is_skipped(info.filename) or _is_skipped(name):
            continue
        lower = info.filename.lower()
        if lower.endswith(".zip") and not prefix:
            with archive.open(info) as raw:
                inner = zipfile.ZipFile(io.BytesIO(raw.read()))
            yield from _members(inner, prefix=name + "/")
        elif lower.endswith(".csv"):
            yield name, archive, info


def _archive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = TRIP_TEXT_ROWS.fieldNames()
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        for path, content in zip(paths, contents):
            archive_name = path.rsplit("/", 1)[-1]
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for member, owner, info in _members(archive):
                    cols = {n: [] for n in names}
                    with owner.open(info) as raw:
                        text = io.TextIOWrapper(raw, encoding="utf-8", newline="")
                        for line_no, rec in _csv_rows(text):
                            cols["member_path"].append(member)
                            cols["archive_name"].append(archive_name)
                            cols["line_no"].append(line_no)
                            for c in TRIP_TEXT_COLUMNS:
                                cols[c].append(rec.get(c))
                            if len(cols["line_no"]) >= BATCH_ROWS:
                                yield pa.RecordBatch.from_pydict(cols)
                                cols = {n: [] for n in names}
                    if cols["line_no"]:
                        yield pa.RecordBatch.from_pydict(cols)


def read_trip_archives(spark: SparkSession, path: str | list[str], glob: str = "*.zip") -> DataFrame:
    """Text rows of every CSV inside the zip archives under ``path``, a folder or a list of files.

    Columns follow the parsed-lines layout: ``member_path``, ``archive_name``,
    ``line_no`` and the 13 trip fields as text, matched to the header by name
    (a file with reordered columns is read correctly).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(_archive_batches, TRIP_TEXT_ROWS).repartition(
        spark.sparkContext.defaultParallelism
    )
