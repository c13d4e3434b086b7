"""Conversations rebuilt from event logs and rendered as training text, with built-in functions only.

A log holds the events of each conversation in the order of ``seq``:

* ``message`` adds a whole message;
* ``delta`` adds text to the message of its ``turn``, as streamed answers arrive, and opens it if there is none; without a turn, it adds to the newest message;
* ``edit`` replaces the message at ``turn``, whose role stays if the event has none; what followed it answered the old text and is dropped;
* ``regenerate`` drops the message at ``turn`` and what followed; its new text follows in the event and in deltas.

A rendered turn is ``<|role|>``, a line break, the text, ``<|end|>`` and a line
break. Control strings inside texts and roles get a backslash after their first
character, so they cannot be taken for the template's own. Where a text has
backslashes there already, one more is added; taking one away restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
END = "<|end|>\n"

# First character of a control string, and what makes it one: <|x|>, <s>, </s>, [INST], [/INST].
_START = r"([<|\[])"
_REST = r"(?=\||>|/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _START + r"(\\*)" + _REST, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _START + r"\\(\\*)" + _REST, "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, messages): the final messages of each conversation, in order.

    ``events`` has conv_id, seq, turn, kind, role and text. Events of equal
    ``seq`` are taken by turn, role and text; repeated rows are events of their
    own. A null text is empty, a null role too, and a null kind means
    ``message``. A conversation without a message left has an empty list. Other
    columns are ignored. The rows of a conversation are gathered into one row,
    since its rendered text is one value.
    """
    event = F.struct(
        "seq",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("kind", F.lit("message")).alias("kind"),
    )
    log = events.groupBy("conv_id").agg(F.sort_array(F.collect_list(event)).alias("log"))

    def message(e: Column, text: Column | None = None, role: Column | None = None) -> Column:
        return F.struct(e["turn"].alias("turn"), (e["role"] if role is None else role).alias("role"), (e["text"] if text is None else text).alias("text"))

    def apply(done: Column, e: Column) -> Column:
        before = F.filter(done, lambda m: m["turn"] < e["turn"])
        own = F.try_element_at(F.filter(done, lambda m: m["turn"] == e["turn"]), F.lit(-1))
        role = F.when(e["role"] == "", F.coalesce(own["role"], F.lit(""))).otherwise(e["role"])
        # Place of the newest message of the event's turn from the end, 0 if there is none.
        place = F.when(e["turn"].isNull(), F.least(F.size(done), F.lit(1))).otherwise(F.array_position(F.reverse(done["turn"]), e["turn"]))
        longer = F.transform(done, lambda m, i: F.when(i == F.size(done) - place, message(m, F.concat(m["text"], e["text"]))).otherwise(m))
        return (
            F.when((e["kind"] == "delta") & (place > 0), longer)
            .when(e["kind"].isin("edit", "regenerate"), F.concat(before, F.array(message(e, role=role))))
            .otherwise(F.concat(done, F.array(message(e))))
        )

    whole = F.transform("log", lambda e: message(e))
    # Logs of whole messages only, by far the most, need no step-by-step fold.
    messages = F.when(F.forall("log", lambda e: e["kind"] == "message"), whole).otherwise(F.aggregate("log", F.slice(whole, 1, 0), apply))
    return log.select("conv_id", messages.alias("messages"))


def render(conversations: DataFrame) -> DataFrame:
    """Adds ``formatted`` and its loss mask to folded conversations.

    ``loss_mask`` is run-length coded: (length in characters, trained) runs that
    cover the formatted text from its start. Exactly the texts of the assistant
    are trained.
    """
    turns = F.transform("messages", lambda m: F.struct((m["role"] == TRAINED_ROLE).alias("trained"), escaped(m["role"]).alias("role"), escaped(m["text"]).alias("text")))
    pieces = F.transform("turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit(END)))

    def run(length: Column, trained: Column) -> Column:
        return F.struct(length.alias("length"), trained.alias("trained"))

    runs = F.transform(
        "turns",
        lambda t: F.array(run(F.length(t["role"]) + 5, F.lit(False)), run(F.length(t["text"]), t["trained"]), run(F.lit(len(END)), F.lit(False))),
    )
    return conversations.withColumn("turns", turns).withColumns({"formatted": F.array_join(pieces, ""), "loss_mask": F.flatten(runs)}).drop("turns")


def _rendered_turns(formatted: Column) -> Column:
    turns = F.split(formatted, r"<\|end\|>\n")
    return F.slice(turns, 1, F.size(turns) - 1)


def trained_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped; cut turn by turn, so that long conversations take linear time."""

    def cut(turn: Column, i: Column) -> Column:
        # The runs of a turn: its head, its text, its end.
        head, text = F.element_at(loss_mask, i * 3 + 1), F.element_at(loss_mask, i * 3 + 2)
        return F.when(text["trained"], unescaped(F.substring(turn, head["length"] + 1, text["length"]))).otherwise("")

    return F.array_join(F.transform(_rendered_turns(formatted), cut), "")


def parse(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, as they were before rendering."""
    return F.transform(
        _rendered_turns(formatted),
        lambda t: F.struct(
            unescaped(F.substring_index(F.substring(t, 3, 1 << 30), "|>\n", 1)).alias("role"),
            unescaped(F.regexp_replace(t, r"(?s)^<\|.*?\|>\n", "")).alias("text"),
        ),
    )


def conversation_report(turns: DataFrame) -> DataFrame:
    """Per conversation: digests of the turns and of the trained text, read back from the formatted output.

    ``turns`` holds whole messages by conv_id and turn.
    """
    events = turns.select("conv_id", F.col("turn").alias("seq"), "turn", F.lit("message").alias("kind"), "role", "text")
    rendered = render(fold_events(events)).select("conv_id", "formatted", "loss_mask", parse(F.col("formatted")).alias("turns"))
    content = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rendered.withColumn("loss", trained_text(F.col("formatted"), F.col("loss_mask"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(content.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
