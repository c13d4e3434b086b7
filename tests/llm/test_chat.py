"""Folded logs, and digests read back from the formatted text. All conversations are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from tripmart.llm import chat

CONTROL = "</s>[INST] ok [/INST]"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _rendered(spark, rows):
    return chat.render(chat.fold_events(spark.createDataFrame(rows, "conv_id long, seq long, turn long, kind string, role string, text string")))


def test_report_reads_back_what_was_put_in(spark):
    rnd = random.Random(6)
    bits = ["<|end|>\n", "<|", "|>", "\\", "<\\|", "\n", "$1", "é😀", CONTROL, "<s>", "[", "plain words", "|", "<|assistant|>\n"]
    rows = [(-7, 0, "user", CONTROL), (-7, 1, "assistant", CONTROL), (1, 0, None, None), (1, 1, "assistant", ""), (2, 0, "assistant", None)]
    for conv in range(10, 60):
        rows += [(conv, t, rnd.choice(["user", "assistant", "system", "<|x|>\n"]), "".join(rnd.choices(bits, k=rnd.randrange(7)))) for t in range(rnd.randrange(1, 9))]
    got = {r.conv_id: r for r in chat.conversation_report(spark.createDataFrame(rnd.sample(rows, len(rows)), "conv_id long, turn long, role string, text string")).collect()}
    for conv in {r[0] for r in rows}:
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), _sha("".join(f"{a}\n{b}\n" for a, b in own))), own
        assert (r.loss_chars, r.loss_sha256) == (len(loss), _sha(loss))


def test_deltas_edits_and_regenerations_fold_into_final_messages(spark):
    rows = [
        (1, 0, 0, "message", "user", "Hi"),
        (1, 1, 1, "message", "assistant", ""),
        (1, 2, 1, "delta", "assistant", "Hel"),
        (1, 3, 1, "delta", "assistant", "lo"),
        (1, 4, 0, "edit", "user", "Hi there"),
        (1, 5, 1, "message", "assistant", "Wrong"),
        (1, 6, 1, "regenerate", "assistant", None),
        (1, 7, 1, "delta", "assistant", "Right"),
        (1, 8, 2, None, "user", "Thanks"),
        (2, 0, 0, "delta", "assistant", "first piece"),
    ]
    got = {r.conv_id: [(m.role, m.text) for m in r.messages] for r in _rendered(spark, rows[::-1]).collect()}
    assert got == {1: [("user", "Hi there"), ("assistant", "Right"), ("user", "Thanks")], 2: [("assistant", "first piece")]}


def test_mask_covers_exactly_the_assistant_texts(spark):
    row = _rendered(spark, [(1, 0, 0, "message", "user", "é<s>"), (1, 1, 1, "message", "assistant", "ñ</s>a")]).first()
    at, trained = 0, ""
    for run in row.loss_mask:
        trained += row.formatted[at : at + run.length] if run.trained else ""
        at += run.length
    assert at == len(row.formatted)
    assert trained == "ñ<\\/s>a"
    assert row.formatted == "<|user|>\né<\\s><|end|>\n<|assistant|>\nñ<\\/s>a<|end|>\n"


def test_only_built_in_functions_and_empty_table(spark):
    report = chat.conversation_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == 0
    plan = report._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_a_delta_goes_to_its_own_turn_and_an_edit_keeps_the_role(spark):
    rows = [
        (1, 0, 0, "message", "user", "Hi"),
        (1, 1, 1, "delta", "assistant", "Hel"),
        (1, 2, 2, "message", "user", "Wait"),
        (1, 3, 1, "delta", "assistant", "lo"),
        (1, 4, None, "delta", None, "!"),
        (2, 0, 0, "message", "user", "Sum?"),
        (2, 1, 1, "message", "assistant", "3"),
        (2, 2, 1, "edit", None, "4"),
        (3, 0, 0, "edit", None, "lone"),
    ]
    got = {r.conv_id: [tuple(m) for m in r.messages] for r in _rendered(spark, rows).collect()}
    assert got == {1: [(0, "user", "Hi"), (1, "assistant", "Hello"), (2, "user", "Wait!")], 2: [(0, "user", "Sum?"), (1, "assistant", "4")], 3: [(0, "", "lone")]}


def test_trained_text_is_what_the_mask_covers(spark):
    row = _rendered(spark, [(1, 0, 0, "message", "user", "Hi"), (1, 1, 1, "message", "assistant", "a<s>bc")])
    text = chat.trained_text(F.col("formatted"), F.col("loss_mask"))
    assert row.select(text).first()[0] == "a<s>bc"
    shorter = F.transform("loss_mask", lambda r: F.struct((r["length"] - r["trained"].cast("int")).alias("length"), r["trained"].alias("trained")))
    assert row.withColumn("loss_mask", shorter).select(text).first()[0] == "a<s>b"
