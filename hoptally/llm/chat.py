"""Chat conversations as training examples with one trainable reply each.

Every assistant turn becomes an example of its own: all turns before it are
context, and only that reply is trained on. Turns are marked with control
strings. Where a text holds such a string itself, or one of another common
chat template, a backslash keeps it from acting as one; reading an example
back removes it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# What follows the opening bracket in the control strings that texts may not use:
# <|...|>, <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>.
CONTROL_TAIL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """``text`` with one more backslash after the bracket that opens a control string."""
    return F.regexp_replace(text, r"([<\[]\\*)" + CONTROL_TAIL, r"$1\\")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + CONTROL_TAIL, "$1")


def reply_examples(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """``conversation, example, text, loss_start, loss_chars``: one row for each assistant turn.

    ``text`` marks up all turns up to the reply; the reply is its
    ``loss_chars`` code points from ``loss_start`` (counted from 0). Turns
    after the last reply, or of a conversation without any, would be lost:
    they make a closing example without a trainable part.

    Turns are ordered by ``turn``, nulls first, ties by role and text. A null
    role or text counts as empty; repeated turns are all kept.
    """
    name, said = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    head = F.concat(F.lit(BEGIN), escape(name), F.lit(MIDDLE))
    body = escape(said)
    marked = turns.select(
        F.col(conversation).alias("conversation"),
        F.struct(
            F.col(turn).alias("turn"),
            name.alias("role"),
            said.alias("said"),
            F.concat(head, body, F.lit(END)).alias("marked"),
            F.char_length(body).alias("chars"),
        ).alias("one"),
    )
    whole = marked.groupBy("conversation").agg(F.array_sort(F.collect_list("one")).alias("turns"))
    numbered = whole.select(
        "conversation", "turns", F.explode(F.sequence(F.lit(1), F.size("turns"))).alias("upto")
    )
    last = F.element_at("turns", F.col("upto"))
    replied = last["role"] == "assistant"
    context = F.array_join(F.slice("turns", 1, F.col("upto"))["marked"], "")
    return (
        numbered.where(replied | (F.col("upto") == F.size("turns")))
        .select(
            F.col("conversation").alias(conversation),
            F.col("upto").alias("example"),
            context.alias("text"),
            F.when(replied, last["chars"]).otherwise(0).alias("loss_chars"),
        )
        .withColumn(
            "loss_start", F.char_length("text") - len(END) - F.col("loss_chars")
        )
    )


def read_turns(text: Column) -> Column:
    """The turns of an example, as an array of structs with ``role`` and ``text``."""
    turns = F.split(text, r"<\|im_end\|>")
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda t: F.struct(
            unescape(F.substring_index(F.substr(t, F.lit(len(BEGIN) + 1)), MIDDLE, 1)).alias("role"),
            unescape(F.substring_index(t, MIDDLE, -1)).alias("text"),
        ),
    )


def read_loss(text: Column, start: Column, chars: Column) -> Column:
    """The trainable text of an example."""
    return unescape(F.substr(text, start + 1, chars))


def conversation_digests(examples: DataFrame, conversation: str) -> DataFrame:
    """What the examples of each conversation hold, read back from them.

    ``n_turns`` and ``turns_sha256`` cover role and text of every turn, each
    followed by a line feed; ``loss_chars`` and ``loss_sha256`` all trainable
    text, in order; ``formatted_chars`` is the total length of the examples.
    """
    read = examples.select(
        F.col(conversation).alias("conversation"),
        "example",
        F.char_length("text").alias("chars"),
        read_loss(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("loss"),
        "text",
    )
    gathered = read.groupBy("conversation").agg(
        F.max_by("text", "example").alias("longest"),
        F.array_sort(F.collect_list(F.struct("example", "loss"))).alias("losses"),
        F.sum("chars").alias("formatted_chars"),
    )
    turns = gathered.select(
        "*", read_turns(F.col("longest")).alias("turns"), F.array_join(F.col("losses")["loss"], "").alias("loss")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        F.col("conversation").alias(conversation),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
