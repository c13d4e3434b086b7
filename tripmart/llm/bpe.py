"""Byte-pair encoding with a deterministic token automaton, and decoding from its arc labels.

The automaton has one state per token: the token read last. Its arcs are the
tokens that may follow. It starts with the single symbols, any of which may
follow any other, and grows by one gadget per merge, in order. The gadget of
the merge (left, right) takes the arc ``right`` away from the state ``left``
and adds the joined token, which is entered where ``left`` is entered and left
as ``right`` is left. Exactly one path through the finished automaton spells
a given word, and its arc labels are the word's tokens.

Whether an arc exists follows from the merge order alone, so arcs are worked
out when a word first needs them and then kept in the transition table.
"""

from __future__ import annotations

import json
import os
import unicodedata
from hashlib import sha256
from pathlib import Path

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.frames import Shared, with_text_columns

# What a Python worker remembers before it starts anew: words of bounded length (some 100 MB) and arcs.
REMEMBERED_WORDS = 200_000
LONGEST_REMEMBERED = 40
REMEMBERED_ARCS = 500_000

NEVER = 1 << 60


def byte_letters() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(shifted)) for b in range(256)]


class Remembered(dict):
    """A dict that works out a missing value once."""

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, key):
        value = self[key] = self.find(key)
        return value


class RememberedWords(Remembered):
    """Does not keep long keys, and is emptied when it is full."""

    def __missing__(self, key):
        value = self.find(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[key] = value
        return value


class TokenAutomaton:
    """Transitions between tokens, compiled from an ordered merge list."""

    def __init__(self, merges: list[tuple[str, str]], symbols: list[str], end: str):
        self.end = end
        self.born: dict[str, int] = {s: -1 for s in symbols}
        self.parts: dict[str, tuple[str, str]] = {}
        self.merged_at: dict[tuple[str, str], int] = {}
        for rank, (left, right) in enumerate(merges):
            self._add_gadget(rank, left, right)
        # Transition table: whether a token may follow a state, worked out once for each pair asked for.
        self.arcs = Remembered(lambda state: Remembered(lambda token: self._is_open(state, token)))
        self.arcs_known = 0
        # Tokens by their letters, without and with the end mark. A beginning that is no token itself maps to None.
        self.inner: dict[str, str | None] = {}
        self.final: dict[str, str] = {}
        for token in self.born:
            ends = token.endswith(end)
            letters = token[: -len(end)] if ends else token
            for i in range(1, len(letters)):
                self.inner.setdefault(letters[:i], None)
            if ends:
                self.final[letters] = token
                self.inner.setdefault(letters, None)
            else:
                self.inner[letters] = token

    def _add_gadget(self, rank: int, left: str, right: str) -> None:
        if left in self.born and right in self.born and self._closed_at(left, right) == NEVER:
            self.merged_at[left, right] = rank
            self.born[left + right] = rank
            self.parts[left + right] = (left, right)

    def _closed_at(self, state: str, token: str) -> int:
        """Merge that took the arc ``token`` away from ``state``; NEVER if it is open."""
        born_state, born_token = self.born[state], self.born[token]
        if born_token >= born_state and born_token >= 0:
            # The joined token is entered where its left part is entered once the merge is done.
            if self._closed_at(state, self.parts[token][0]) <= born_token:
                return born_token
        elif born_state > born_token:
            # The state is left as its right part was left before the merge.
            if self._closed_at(self.parts[state][1], token) < born_state:
                return born_state
        return self.merged_at.get((state, token), NEVER)

    def _is_open(self, state: str, token: str) -> bool:
        self.arcs_known += 1
        if self.arcs_known > REMEMBERED_ARCS:
            self.arcs.clear()
            self.arcs_known = 0
        return self._closed_at(state, token) == NEVER

    def tokens(self, letters: str) -> list[str]:
        """Labels of the one path that spells a word, given as byte letters without the end mark.

        At most one path reaches each position, so trying the longest label
        first and stepping back from dead ends visits no position twice.
        """
        size, inner, arcs = len(letters), self.inner, self.arcs
        path: list[str] = []
        untried: list[list] = []
        start = 0
        while True:
            options = []
            for stop in range(start + 1, size):
                token = inner.get(letters[start:stop], "")
                if token:
                    options.append((token, stop))
                elif token is not None:
                    break
            else:
                token = self.final.get(letters[start:])
                if token:
                    options.append((token, size))
            while True:
                if not options:
                    options = untried.pop()
                    path.pop()
                    continue
                token, start = options.pop()
                if not path or arcs[path[-1]][token]:
                    break
            path.append(token)
            if start == size:
                return path
            untried.append(options)


class WordTokenizer:
    """Encodes and decodes texts with a word-end BPE vocabulary in the ``tokenizers`` JSON layout.

    Texts are brought to NFC, lower-cased and split into contractions, runs of
    letters, single digits and runs of other characters; white space is lost.
    The vocabulary's special tokens are recognised in the text.
    """

    SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+")

    def __init__(self, definition: str):
        self.definition = definition
        layout = json.loads(definition)
        model = layout["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.special = {t["content"]: t["id"] for t in layout["added_tokens"]}
        self.labels = {i: t for t, i in (self.ids | self.special).items()}
        self.id_text = {t: str(i) for t, i in self.ids.items()}
        self.label_of_text = {str(i): t for i, t in self.labels.items()}
        end = model["end_of_word_suffix"]
        self.letters = byte_letters()
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.automaton = TokenAutomaton(merges, self.letters + [c + end for c in self.letters], end)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.chunk_ids = RememberedWords(self._encode_chunk)
        self.chunk_text = RememberedWords(lambda ids: " ".join(map(self.label_of_text.__getitem__, ids.split(" "))))

    def __reduce__(self):
        return WordTokenizer, (self.definition,)

    def _encode_chunk(self, chunk: str) -> str:
        if not chunk.isalpha():
            return " ".join([self.chunk_ids[w] if w.isalpha() else self._encode_word(w) for w in self.SPLIT.findall(chunk)])
        return self._encode_word(chunk)

    def _encode_word(self, word: str) -> str:
        # Visible ASCII characters stand for themselves.
        letters = word if word.isascii() and word.isprintable() else "".join([self.letters[b] for b in word.encode()])
        return " ".join([self.id_text[t] for t in self.automaton.tokens(letters)])

    def _plain_chunks(self, text: str) -> list[str]:
        if not text.isascii():
            if not unicodedata.is_normalized("NFC", text):
                text = unicodedata.normalize("NFC", text)
            # Letters are lower-cased one by one: no special form of sigma at a word's end.
            text = text.replace("Σ", "σ")
        text = text.lower()
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to str.split, but not to Unicode
            return [c for c in regex.split(r"\p{White_Space}+", text) if c]
        return text.split()

    def encode_chunks(self, text: str) -> list[str]:
        """Ids of the text, as strings of decimal ids joined by spaces, one for each run without white space."""
        if not any(s in text for s in self.special):
            return list(map(self.chunk_ids.__getitem__, self._plain_chunks(text)))
        out = []
        for piece in self.special_split.split(text):
            if piece in self.special:
                out.append(str(self.special[piece]))
            else:
                out += map(self.chunk_ids.__getitem__, self._plain_chunks(piece))
        return out

    def encode(self, text: str) -> list[int]:
        return [int(i) for chunk in self.encode_chunks(text) for i in chunk.split(" ")]

    def decode(self, ids: list[int]) -> str:
        """Token labels joined by spaces; the vocabulary defines no other decoding."""
        return " ".join([self.labels[i] for i in ids])

    def decode_chunks(self, chunks: list[str]) -> str:
        """``decode`` for ids as ``encode_chunks`` gives them."""
        return " ".join(map(self.chunk_text.__getitem__, chunks))


def read_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's JSON definition from a local folder of tokenizers, by default ``$TOKENIZER_DIR``."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def encode_documents(df: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """``df`` with ``token_ids``, the BPE ids of each whole text. A null or empty text has none."""
    shared = Shared(df.sparkSession, WordTokenizer(definition))

    def make():
        tokenizer = shared.value
        return lambda texts: ([tokenizer.encode(t.decode()) for t in texts],)

    return with_text_columns(df, text_col, [("token_ids", T.ArrayType(T.IntegerType()))], make)


def decode_documents(df: DataFrame, definition: str, ids_col: str = "token_ids") -> DataFrame:
    """``df`` with ``decoded_text``, the text that its token ids stand for; null ids give an empty text."""
    labels = Shared(df.sparkSession, WordTokenizer(definition))

    @F.pandas_udf(T.StringType())
    def decoded(ids):
        return ids.map(lambda x: "" if x is None else labels.value.decode(list(x)))

    return df.withColumn("decoded_text", decoded(ids_col))


def round_trip_digests(df: DataFrame, definition: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them.

    Ids and decoded texts are digested where they are made, so neither is moved.
    """
    shared = Shared(df.sparkSession, WordTokenizer(definition))

    def make():
        tokenizer = shared.value

        def compute(texts):
            counts, ids, decoded = [], [], []
            for text in texts:
                chunks = tokenizer.encode_chunks(text.decode())
                joined = " ".join(chunks)
                counts.append(joined.count(" ") + 1 if joined else 0)
                ids.append(sha256(joined.encode()).hexdigest())
                decoded.append(sha256(tokenizer.decode_chunks(chunks).encode()).hexdigest())
            return counts, ids, decoded

        return compute

    outputs = [("n_tokens", T.LongType()), ("ids_sha256", T.StringType()), ("decoded_sha256", T.StringType())]
    return with_text_columns(df.select("doc_id", "text"), "text", outputs, make, drop=["text"])
