"""Helpers shared by the text operators: Arrow column functions and reliable checkpoints."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Rows handled at once inside a task, so that long texts do not pile up as Python objects.
SLICE_ROWS = 500


class Shared:
    """A broadcast object that each Python worker opens once and keeps, with all it has remembered, for later tasks."""

    def __init__(self, spark: SparkSession, value):
        self.data = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @property
    def value(self):
        if not hasattr(self.data, "opened"):
            self.data.opened = cloudpickle.loads(self.data.value)
        return self.data.opened


def with_text_columns(
    df: DataFrame,
    text_col: str,
    outputs: Sequence[tuple[str, T.DataType]],
    make: Callable[[], Callable[[list[bytes]], Sequence[list]]],
    drop: Sequence[str] = (),
) -> DataFrame:
    """``df`` with columns computed from the UTF-8 bytes of its text column.

    ``make`` runs once per task and returns the function that turns a list of
    texts into one list per output column. A null text arrives as empty bytes.
    Outputs replace input columns of the same name; columns in ``drop`` are
    read but not returned.
    """
    new = {name for name, _ in outputs}
    if len({c.lower() for c in df.columns}) != len(df.columns):
        raise ValueError("column names must be distinct")
    kept = [f for f in df.schema.fields if f.name not in new and f.name not in drop]
    schema = T.StructType(kept + [T.StructField(n, t) for n, t in outputs])
    kept_names = [f.name for f in kept]
    arrow_types = [to_arrow_type(t) for _, t in outputs]
    names = kept_names + [n for n, _ in outputs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(start, SLICE_ROWS)
                texts = batch.column(text_col).cast(pa.binary()).fill_null(b"").to_pylist()
                # No text function builds cycles, and collector passes over its word tables are slow.
                gc.disable()
                try:
                    values = [pa.array(v, type=t) for v, t in zip(compute(texts), arrow_types)]
                finally:
                    gc.enable()
                yield pa.RecordBatch.from_arrays([batch.column(n) for n in kept_names] + values, names=names)

    return df.mapInArrow(run, schema)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps reread it after a lost executor.

    The folder is the session's ``spark.checkpoint.dir`` unless one was set already.
    """
    spark: SparkSession = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder)
    return df.checkpoint()


def keep_rows(df: DataFrame, text_col: str, mark: Callable[[DataFrame, str], DataFrame], condition) -> DataFrame:
    """Rows of ``df`` that meet ``condition`` on columns which ``mark(df, text_col)`` adds.

    The columns carry neutral names meanwhile, so none clashes with an added one.
    """
    columns = df.columns
    neutral = [f"kept_column_{i}" for i in range(len(columns))]
    marked = mark(df.toDF(*neutral), neutral[columns.index(text_col)])
    return marked.where(condition).select(*neutral).toDF(*columns)
