"""Quality rules as a short-circuit cascade, ordered by what each rejects for its cost.

Rules look at measurements of a text. A measurement is taken when a rule first
asks for it and then kept, so cheap rules that reject much spare the dear ones.
The order is set on a sample of documents: the next rule is always the one
that rejects the most of the documents still left for each second it takes.
The verdict does not depend on the order; only the time does.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.frames import Shared, with_text_columns

# Documents on which cost and selectivity are estimated.
SAMPLE_DOCUMENTS = 400
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOLS = b"#*$%&|<>"


class Measures:
    """Measurements of one text, each taken at most once. Words are runs without ASCII white space."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(b"".join(self.words).decode("utf-8", "replace"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, _SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.text.split(b"\n") if line and not line.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that the text holds more than once."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        often = {w for w, n in Counter(windows).items() if n > 1}
        total, done = 0, 0
        for i, window in enumerate(windows):
            if window in often:
                total += i + 3 - max(i, done)
                done = i + 3
        return total

    @cached_property
    def n_capital_letters(self) -> int:
        return len(self.text) - len(self.text.translate(None, bytes(range(65, 91))))


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Measures], bool]


# Texts without words pass these rules; the minimum length is a rule of its own.
RULES = (
    Rule("too_few_words", lambda m: m.n_words < MIN_WORDS),
    Rule("repeated_passages", lambda m: 100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words),
    Rule("symbols_for_words", lambda m: 10 * m.n_symbols > 3 * m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > len(m.lines)),
    Rule("odd_word_length", lambda m: m.n_words > 0 and not 2 * m.n_words <= m.word_chars <= 20 * m.n_words),
    Rule("mostly_capitals", lambda m: 2 * m.n_capital_letters > m.word_chars),
)


def cascade_order(texts: list[bytes], rules: tuple[Rule, ...] = RULES) -> list[str]:
    """Names of the rules, most rejections per second first, each judged on what those before it let pass."""
    left, open_, order = [Measures(t) for t in texts], list(rules), []
    while open_:
        worth = []
        for rule in open_:
            # Fresh copies that already hold what earlier rules have measured.
            copies = [Measures(m.text) for m in left]
            for copy, m in zip(copies, left):
                copy.__dict__.update(m.__dict__)
            began = time.perf_counter()
            rejected = sum(map(rule.rejects, copies))
            worth.append((rejected / (time.perf_counter() - began + 1e-9), rule))
        best = max(worth, key=lambda x: x[0])[1]
        open_.remove(best)
        order.append(best.name)
        left = [m for m in left if not best.rejects(m)]
    return order


def first_rejection(measures: Measures, rules: list[Rule]) -> str | None:
    """Name of the first rule that rejects the text; later rules are not looked at."""
    return next((r.name for r in rules if r.rejects(measures)), None)


MEASURED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def apply_rules(df: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES, measured: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with ``rejected_by``, the first rule of the cascade that rejects the whole text, or null if none does.

    ``measured`` names measurements to return as columns; they are taken of
    every text. A null text is an empty one. Columns of these names are replaced.
    """
    some = df.select(F.col(text_col).cast("binary")).limit(SAMPLE_DOCUMENTS).collect()
    by_name = {r.name: r for r in rules}
    shared = Shared(df.sparkSession, [by_name[n] for n in cascade_order([bytes(r[0] or b"") for r in some], rules)])

    def make():
        def compute(texts):
            own = [Measures(t) for t in texts]
            verdicts = []
            columns: list[list[int]] = [[] for _ in measured]
            for m in own:
                verdicts.append(first_rejection(m, shared.value))
                for column, name in zip(columns, measured):
                    column.append(getattr(m, name))
                m.__dict__.clear()
            return [verdicts, *columns]

        return compute

    return with_text_columns(df, text_col, [("rejected_by", T.StringType()), *((n, T.LongType()) for n in measured)], make)


def rule_report(documents: DataFrame) -> DataFrame:
    """Per document: its measurements, whether it fails the two basic rules, and whether it passes them all."""
    judged = apply_rules(documents.select("doc_id", "text"), measured=MEASURED)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return judged.select(
        "doc_id", *MEASURED, failed.alias("base_failed"), (~failed & F.col("rejected_by").isNull()).alias("kept"), "rejected_by"
    )
