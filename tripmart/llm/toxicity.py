"""Toxicity from misspelling-tolerant term search and the words around each find.

The lexicon is learned: words that labelled toxic documents hold far more often
than others. Levenshtein automata of all its terms run at once over the lexicon
trie. A state is the set of trie nodes that the letters read so far can stand
for, with the edits spent; states and their transitions are worked out when a
word first needs them.

Each find weighs more in exact spelling, less inside quotation marks, and more
next to other finds. A text's score is the chance, learned from labels, that
its summed weight means label 1.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.frames import SLICE_ROWS, Shared, with_text_columns
from tripmart.llm.labelled import SAMPLE_DOCUMENTS, chance, is_held_out, labelled_sample, logistic_scale

TOXIC = 0.3
# A term must be this many times likelier in toxic documents, by a likelihood ratio of at least EVIDENCE.
TIMES_LIKELIER = 20.0
EVIDENCE = 18.0
# Letters from which on a term is also found with one edit.
FUZZY_LETTERS = 5
WINDOW_WORDS = 8
MISSPELLED, QUOTED, CROWDED = 0.8, 0.2, 1.5

# Punctuation that ends or encloses words; marks that people put for letters stay in the word.
_ENDS = bytes(32 if chr(b) in ".,;:!?\"()[]{}<>|#%&/\\~`=+_-" else b for b in range(256))
_MARKS = "*$@'"
_PIECES = re.compile(r"[\"“”„«»]|[^\s.,;:!?\"()\[\]{}<>|#%&/\\~`=+_\-“”„«»]+")
_OPENS, _CLOSES = '"“„«', '"”“»'


def words_of(text: bytes) -> list[str]:
    return text.translate(_ENDS).decode("utf-8", "replace").lower().split()


class _State(dict):
    """Trie nodes in reach with the fewest edits spent on each, and the states that follow."""

    def __init__(self, automaton: LexiconAutomaton, reach: dict[int, int]):
        super().__init__()
        self.automaton = automaton
        self.reach = reach
        ends = [(edits, automaton.terms[n]) for n, edits in reach.items() if n in automaton.terms]
        self.find = min((e for e in ends if e[0] == 0 or len(e[1]) >= FUZZY_LETTERS), default=None)

    def __missing__(self, letter: str) -> _State | None:
        state = self[letter] = self.automaton.follow(self.reach, letter)
        return state


class LexiconAutomaton:
    """Levenshtein automata of all terms, run together over the trie that the terms form."""

    def __init__(self, terms: list[str], edits: int = 1):
        self.edits = edits
        self.children: list[dict[str, int]] = [{}]
        self.terms: dict[int, str] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.terms[node] = term
        self.states: dict[frozenset, _State] = {}
        self.start = self._state({0: 0})

    def _state(self, reach: dict[int, int]) -> _State | None:
        # A letter left out moves on in the trie without reading one.
        todo = list(reach)
        for node in todo:
            if reach[node] < self.edits:
                for child in self.children[node].values():
                    if reach.get(child, self.edits + 1) > reach[node] + 1:
                        reach[child] = reach[node] + 1
                        todo.append(child)
        if not reach:
            return None
        key = frozenset(reach.items())
        if key not in self.states:
            self.states[key] = _State(self, reach)
        return self.states[key]

    def follow(self, reach: dict[int, int], letter: str) -> _State | None:
        after: dict[int, int] = {}
        for node, spent in reach.items():
            steps = [(child, spent + (own != letter)) for own, child in self.children[node].items()]
            for new, edits in [*steps, (node, spent + 1)]:
                if edits <= self.edits and edits < after.get(new, self.edits + 1):
                    after[new] = edits
        return self._state(after)

    def find(self, word: str) -> tuple[int, str] | None:
        """(edits, term) of the nearest term that the word may stand for."""
        state = self.start
        for letter in word:
            state = state[letter]
            if state is None:
                return None
        return state.find

    def __reduce__(self):
        return LexiconAutomaton, (list(self.terms.values()), self.edits)


class ToxicityModel:
    """Lexicon, words that only look like a misspelled term, and the scale of the scores."""

    def __init__(self, terms: list[str], innocent: frozenset[str] = frozenset(), scale: tuple[float, float] = (1.0, 0.0)):
        self.automaton, self.innocent, self.scale = LexiconAutomaton(terms), innocent, scale

    def finds(self, words: list[str]) -> dict[str, tuple[int, str]]:
        """Words that stand for a term."""
        out, start = {}, self.automaton.start
        for word in set(words):
            state = start
            for letter in word:
                state = state[letter]
                if state is None:
                    break
            else:
                if state.find and word not in self.innocent:
                    out[word] = state.find
        for word in words:
            if word[0] in _MARKS or word[-1] in _MARKS:
                bare = word.strip(_MARKS)
                found = self.automaton.find(bare)
                if found and bare not in self.innocent:
                    out[bare] = found
        return out

    def weight(self, text: bytes) -> float:
        """Summed weight of a text's finds, each judged by the words around it."""
        finds = self.finds(words_of(text))
        if not finds:
            return 0.0
        pieces = _PIECES.findall(text.decode("utf-8", "replace").lower())
        # Straight quotation marks before each piece.
        marks = [0, *accumulate(p == '"' for p in pieces)]
        at = [i for i, p in enumerate(pieces) if p in finds or p.strip(_MARKS) in finds]
        total = 0.0
        for number, i in enumerate(at):
            edits = (finds.get(pieces[i]) or finds[pieces[i].strip(_MARKS)])[0]
            own = MISSPELLED if edits else 1.0
            before, after = pieces[max(0, i - WINDOW_WORDS) : i], pieces[i + 1 : i + 1 + WINDOW_WORDS]
            opened = next((p for p in reversed(before) if p in _OPENS or p in _CLOSES), "")
            if opened and opened in _OPENS and marks[i] % 2 == (opened == '"') and any(p in _CLOSES for p in after):
                own *= QUOTED
            near = [j for j in at[max(0, number - 1) : number + 2] if j != i and abs(j - i) <= WINDOW_WORDS]
            total += own * (CROWDED if near else 1.0)
        return total

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return chance(np.log1p(np.array([self.weight(t) for t in texts], float)), self.scale)


def learn_terms(sample: DataFrame) -> list[str]:
    """Words far likelier in the toxic documents of a labelled sample than in the others.

    A toxic document counts only if the word follows another word there than in
    those counted before, so that copies of one text are no evidence of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (whole.slice(i, SLICE_ROWS) for whole in batches for i in range(0, whole.num_rows, SLICE_ROWS)):
            found: dict[str, list] = {"label": [], "word": [], "before": []}
            for text, label in zip(b.column(0).cast(pa.binary()).fill_null(b"").to_pylist(), b.column(1).to_pylist()):
                words = words_of(text)
                before = {w: v for w, v in zip(reversed(words), reversed(["", *words[:-1]])) if w.isalpha() and len(w) > 2}
                found["label"] += [label] * len(before)
                found["word"] += before
                found["before"] += before.values()
            yield pa.RecordBatch.from_pydict(found, schema=pa.schema({"label": pa.int32(), "word": pa.string(), "before": pa.string()}))

    totals = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not other:
        return []
    held = sample.mapInArrow(run, "label int, word string, before string")
    places = held.groupBy("word", F.when(F.col("label") == 1, F.col("before")).alias("before")).agg(F.count("*").alias("n"))
    is_toxic = F.col("before").isNotNull()
    counts = places.groupBy("word").agg(F.sum(is_toxic.cast("int")).alias("a"), F.sum(F.when(~is_toxic, F.col("n")).otherwise(0)).alias("b"))
    a, b, n = F.col("a"), F.col("b"), F.col("a") + F.col("b")
    share = toxic / (toxic + other)
    likelier = (a / toxic) / ((b + 0.5) / other)
    evidence = 2 * (a * F.log(a / (n * share)) + F.when(b > 0, b * F.log(b / (n * (1 - share)))).otherwise(0))
    found = counts.where((a >= 3) & (likelier >= TIMES_LIKELIER) & (evidence >= EVIDENCE)).select("word")
    return sorted(r.word for r in found.collect())


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """A model learned from up to ``sample_documents`` labelled documents; the lexicon is bounded by their words.

    A misspelled find that documents of label 0 hold as often as toxic ones is a
    word of its own and is left alone from then on.
    """
    sample = labelled_sample(documents, labels, "toxic", sample_documents)
    terms = learn_terms(sample)
    first = Shared(documents.sparkSession, ToxicityModel(terms))

    def misspelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(0).cast(pa.binary()).fill_null(b"").to_pylist()
            words = [[w for w, (edits, _) in first.value.finds(words_of(t)).items() if edits] for t in texts]
            yield pa.RecordBatch.from_arrays([b.column(1), pa.array(words, pa.list_(pa.string()))], names=["label", "words"])

    alike = sample.mapInArrow(misspelled, "label int, words array<string>").select("label", F.explode("words").alias("word"))
    innocent = alike.groupBy("word").agg(F.avg("label").alias("toxic")).where("toxic <= 0.5")
    second = Shared(documents.sparkSession, ToxicityModel(terms, frozenset(r.word for r in innocent.collect())))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(0).cast(pa.binary()).fill_null(b"").to_pylist()
            weights = pa.array([second.value.weight(t) for t in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([weights, b.column(1)], names=["weight", "label"])

    rows = np.array(sample.mapInArrow(weighed, "weight double, label int").collect(), float).reshape(-1, 2)
    return ToxicityModel(terms, second.value.innocent, logistic_scale(np.log1p(rows[:, 0]), rows[:, 1]))


def with_toxicity_scores(df: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``df`` with ``score``, the chance that a whole text is toxic. Null and empty texts score as texts without any find."""
    shared = Shared(df.sparkSession, model)
    return with_text_columns(df, text_col, [("score", T.DoubleType())], lambda: lambda texts: (shared.value.scores(texts),))


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether its label was held out, its toxicity score, and whether it counts as toxic."""
    scored = with_toxicity_scores(documents.select("doc_id", "text"), fit_toxicity(documents, labels))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
