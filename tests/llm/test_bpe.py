"""Encoding and decoding agree with the tokenizers library on the public word-end vocabulary."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from tests.llm.samples import documents, odd_texts
from tripmart.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def definition():
    return bpe.read_definition()


def _ids(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


def test_random_texts_and_joined_tokens(definition):
    own, reference = bpe.WordTokenizer(definition), Tokenizer.from_file(PATH)
    rnd = random.Random(4)
    letters = "aaabbthein gor's'll ΣσİßéÉ́ \x1c\x85123½²ⅷ中文字😀!!!?$$|\n\tI'M"
    pieces = [t.replace("</w>", "") for t in sorted(own.ids)]
    for _ in range(4000):
        text = "".join(rnd.choice(letters) for _ in range(rnd.randrange(25))) + " " + "".join(rnd.choices(pieces, k=3))
        if rnd.random() < 0.1:
            text += "<|endoftext|>Then <|startoftext|>"
        ids = _ids(reference, text)
        assert own.encode(text) == ids, text
        assert own.decode(ids) == reference.decode(ids, skip_special_tokens=False)


def test_digests_of_whole_documents(spark, definition):
    reference, texts = Tokenizer.from_file(PATH), odd_texts()
    got = {r[0]: tuple(r)[1:] for r in bpe.round_trip_digests(documents(spark, texts), definition).collect()}
    for i, text in enumerate(texts):
        ids = _ids(reference, text)
        decoded = reference.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), decoded)]
        assert got[i] == (len(ids), *digests)


def test_encode_then_decode_columns(spark, definition):
    docs = documents(spark, [None, "", "Two words, here"])
    out = bpe.decode_documents(bpe.encode_documents(docs, definition), definition).orderBy("doc_id").collect()
    assert [r.decoded_text for r in out] == ["", "", "two</w> words</w> ,</w> here</w>"]
    assert bpe.encode_documents(documents(spark, []), definition).count() == 0


def test_memory_is_bounded_and_ids_stay_right(definition, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 50)
    monkeypatch.setattr(bpe, "REMEMBERED_ARCS", 300)
    own, reference = bpe.WordTokenizer(definition), Tokenizer.from_file(PATH)
    rnd = random.Random(11)
    for _ in range(300):
        text = " ".join("".join(rnd.choices("abcdefgh12-", k=rnd.choice([3, 8, 60, 400]))) for _ in range(4))
        assert own.encode(text) == _ids(reference, text)
        assert own.decode_chunks(own.encode_chunks(text)) == own.decode(own.encode(text))
        assert len(own.chunk_ids) <= 50 and len(own.chunk_text) <= 50
        assert sum(map(len, own.automaton.arcs.values())) <= 301
    assert max(map(len, own.chunk_ids)) <= bpe.LONGEST_REMEMBERED
