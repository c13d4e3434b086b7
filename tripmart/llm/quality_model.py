"""Document quality from a linear classifier over naive-Bayes-scaled n-gram indicators.

The n-grams are runs of one to three word shapes: a word with its letters and
digits reduced to their kind, so ``Ab-12,`` becomes ``Aa-0,``, and a repeat of
the word before it to ``=``. An indicator says that an n-gram makes up at least
a given share of a text, which holds alike for short and very long texts.

Each indicator is scaled by the log of how much likelier it is in good than in
bad documents. A linear model with hinge loss is then fitted on the scaled
indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.frames import SLICE_ROWS, Shared, keep_rows, with_text_columns
from tripmart.llm.labelled import SAMPLE_DOCUMENTS, chance, is_held_out, labelled_sample, logistic_scale

# Shares of a text from which on an n-gram counts as present.
SHARES = (0.0, 0.05, 0.2, 0.5)
LONGEST = 3
# Sample documents that must hold an n-gram before it becomes an indicator.
MIN_DOCUMENTS = 5
# Bytes from which on an n-gram goes by its digest.
LONG_NAME = 40
ACCEPT = 0.7

_KINDS = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256))


def shapes(text: bytes) -> list[bytes]:
    """Shape of each word of a text."""
    words = text.split()
    kinds = text.translate(_KINDS)
    for kind in (b"a", b"A", b"0"):
        while kind * 2 in kinds:
            kinds = kinds.replace(kind * 2, kind)
    out = kinds.split()
    if any(map(eq, words, words[1:])):
        out[1:] = [b"=" if a == b else s for a, b, s in zip(words, words[1:], out[1:])]
    return out


def indicators(text: bytes) -> Iterator[tuple[bytes, int]]:
    """(n-gram, level) for each share in ``SHARES`` that the n-gram reaches."""
    own = shapes(text)
    for size in range(1, LONGEST + 1):
        grams = own if size == 1 else zip(*(own[i:] for i in range(size)))
        total = len(own) - size + 1
        for gram, n in Counter(grams).items():
            name = gram if size == 1 else b" ".join(gram)
            if len(name) >= LONG_NAME:
                name = blake2b(name, digest_size=16).digest()
            for level, share in enumerate(SHARES):
                if n < share * total:
                    break
                yield name, level


def hinge_weights(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int, cost: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Weights of a linear model with squared hinge loss, by dual coordinate descent over sparse rows."""
    weights, alpha = np.zeros(size), np.zeros(len(rows))
    diagonal = np.array([v @ v for _, v in rows]) + 0.5 / cost
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            gradient = signs[i] * (weights[at] @ values) - 1 + alpha[i] * 0.5 / cost
            new = max(0.0, alpha[i] - gradient / diagonal[i])
            if new != alpha[i]:
                weights[at] += (new - alpha[i]) * signs[i] * values
                alpha[i] = new
    return weights


class QualityModel:
    """Weights by n-gram and level, and the scale that turns their sum into a chance."""

    def __init__(self, weights: dict[bytes, np.ndarray], bias: float, scale: tuple[float, float]):
        self.weights, self.bias, self.scale = weights, bias, scale

    def margin(self, text: bytes) -> float:
        known = self.weights
        return self.bias + sum(known[g][level] for g, level in indicators(text) if g in known)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return chance(np.array([self.margin(t) for t in texts]), self.scale)


def _sampled_indicators(sample: DataFrame) -> list[tuple[int, list[bytes]]]:
    """(label, indicator names) of each sampled document; a level is the last byte of a name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (whole.slice(i, SLICE_ROWS) for whole in batches for i in range(0, whole.num_rows, SLICE_ROWS)):
            texts = b.column(0).cast(pa.binary()).fill_null(b"").to_pylist()
            names = [[g + bytes([level]) for g, level in indicators(t)] for t in texts]
            yield pa.RecordBatch.from_arrays([b.column(1), pa.array(names, pa.list_(pa.binary()))], names=["label", "names"])

    return [(r.label, list(map(bytes, r.names))) for r in sample.mapInArrow(run, "label int, names array<binary>").toLocalIterator()]


def fit_quality(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """A model learned from up to ``sample_documents`` labelled documents.

    Four fifths of them set the weights, the others the scale of the scores.
    Without labels, every score is one half.
    """
    sample = _sampled_indicators(labelled_sample(documents, labels, "quality", sample_documents))
    held = Counter(n for _, names in sample for n in names)
    index = {n: i for i, n in enumerate(sorted(n for n, docs in held.items() if docs >= MIN_DOCUMENTS))}
    rows = [np.array(sorted(index[n] for n in names if n in index), np.int64) for _, names in sample]
    good = np.array([label for label, _ in sample], np.int64)
    fitted = np.arange(len(rows)) % 5 != 4
    seen = np.ones((2, len(index)))
    for row, label, use in zip(rows, good, fitted):
        if use:
            seen[label, row] += 1
    ratio = np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())
    ratio = np.append(ratio, 1.0)  # the last feature is always there: the bias
    scaled = [(at, ratio[at]) for at in (np.append(r, len(index)) for r in rows)]
    train, check = np.flatnonzero(fitted), np.flatnonzero(~fitted)
    weights = hinge_weights([scaled[i] for i in train], 2.0 * good[train] - 1, len(ratio)) * ratio
    by_gram: dict[bytes, np.ndarray] = defaultdict(lambda: np.zeros(len(SHARES)))
    for name, i in index.items():
        by_gram[name[:-1]][name[-1]] = weights[i]
    margins = np.array([weights[scaled[i][0]].sum() for i in check])
    return QualityModel(dict(by_gram), float(weights[-1]), logistic_scale(margins, good[check]))


def with_quality_scores(df: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``df`` with ``score``, the chance that a whole text is of good quality. Null and empty texts score as texts without words."""
    shared = Shared(df.sparkSession, model)
    return with_text_columns(df, text_col, [("score", T.DoubleType())], lambda: lambda texts: (shared.value.scores(texts),))


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether its label was held out, its quality score, and whether it is accepted."""
    scored = with_quality_scores(documents.select("doc_id", "text"), fit_quality(documents, labels))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def accepted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents whose quality score reaches ``ACCEPT``, with their own columns."""
    model = fit_quality(documents, labels)
    return keep_rows(documents, "text", lambda df, text: with_quality_scores(df, model, text), F.col("score") >= ACCEPT)
