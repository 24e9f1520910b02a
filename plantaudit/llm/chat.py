"""Format conversations for training with Spark expressions, and read formatted text back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Put one more backslash between a ``<`` and the ``|`` after it, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*\|)", "<$1")


def format_chats(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row a conversation: conv_id, segments, formatted.

    ``turns`` has conv_id, turn, role, text. Turns are sorted by turn, and by role and text where
    turn repeats or is null; repeated rows stay. Neighbouring turns of one role become one message,
    its texts parted by a separator mark. ``segments`` are the pieces of ``formatted`` in order, each
    with ``loss``: true for the texts of role ``learn``, which a trainer learns to write. Null text
    and null role are empty; line breaks in a role become spaces. Rows without conv_id form one
    conversation of their own. Other columns are left out.
    """
    turn = F.struct("turn", F.regexp_replace(F.coalesce("role", F.lit("")), r"[\r\n]", " ").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    chats = (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
             .withColumn("starts", F.expr("filter(sequence(0, size(turns) - 1), "
                                          "i -> i = 0 or turns[i].role <> turns[i - 1].role)"))
             .withColumn("messages", F.expr(
                 "transform(starts, (s, k) -> struct(turns[s].role as role, transform(slice(turns, s + 1, "
                 "coalesce(get(starts, k + 1), size(turns)) - s), t -> t.text) as texts))")))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def message(m: Column) -> Column:
        texts = F.transform(m.texts, lambda text, i: F.array(
            piece(F.when(i == 0, "").otherwise(SEPARATOR), F.lit(False)),
            piece(escape(text), m.role == learn)))
        return F.concat(F.array(piece(F.concat(F.lit(START), escape(m.role), F.lit("\n")), F.lit(False))),
                        F.flatten(texts), F.array(piece(F.lit(END + "\n"), F.lit(False))))

    return (chats.select("conv_id", F.filter(F.flatten(F.transform("messages", message)), lambda p: p.text != "")
                         .alias("segments"))
            .withColumn("formatted", F.array_join("segments.text", "")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of structs role, text."""
    messages = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda m: m != "")

    def turns(m: Column) -> Column:
        role = F.substring_index(F.substring(m, len(START) + 1, 1 << 30), "\n", 1)
        texts = F.split(F.substring(m, F.lit(len(START) + 2) + F.length(role), F.lit(1 << 30)), r"<\|im_sep\|>")
        return F.transform(texts, lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(messages, turns))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda p: p.loss), lambda p: unescape(p.text)), "")
