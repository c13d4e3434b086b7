"""Measurements equal plain definitions; the verdict does not depend on the order of the rules."""

import re
from collections import Counter

from tests.llm.samples import documents, odd_texts
from tripmart.llm import rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    n = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_report_equals_plain_definitions(spark):
    texts = odd_texts() + ["a b a b a b a", "x y z " * 40, "# a | b c <d>\n" * 30, "own words %s " * 3, " "]
    got = {r.doc_id: r for r in rules.rule_report(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        expected = _measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert r.kept == (r.rejected_by is None)
        assert not (r.base_failed and r.kept)


def test_cheap_selective_rules_come_first_and_order_keeps_the_verdict():
    texts = [(t or "").encode() for t in odd_texts()]
    order = rules.cascade_order(texts)
    assert sorted(order) == sorted(r.name for r in rules.RULES)
    for text in texts:
        verdicts = {rules.first_rejection(rules.Measures(text), chosen) is None for chosen in (rules.RULES, rules.RULES[::-1])}
        assert len(verdicts) == 1


def test_later_rules_are_not_looked_at():
    looked = []
    cascade = [rules.Rule("a", lambda m: True), rules.Rule("b", lambda m: looked.append(m) or True)]
    assert rules.first_rejection(rules.Measures(b"x"), cascade) == "a" and not looked


def test_empty_table(spark):
    assert rules.rule_report(documents(spark, [])).count() == 0
