"""Chat formatting by prefix-target expansion: every assistant turn becomes an example of its own.

An example's context is everything said before the turn, and only the reply
itself is trained on. The examples of a conversation are growing prefixes of
one text, so that text is rendered once and each example is two positions
in it: writing every context out would take room with the square of the
number of turns.

The template, turn by turn: `<|role|>`, a line feed, the text, `</s>`, a line
feed. Inside texts and roles the signs `&`, `<`, `>` and `[` are written as
character references, so no control string of this template or another
(`</s>`, `[INST]`, `<|user|>`) survives in them, and reading the references
gives the text back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</s>\n"
#: Written in this order and read in the opposite one.
REFERENCES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("[", "&#91;"))


def escape(text: Column) -> Column:
    return reduce(lambda t, r: F.replace(t, F.lit(r[0]), F.lit(r[1])), REFERENCES, text)


def unescape(text: Column) -> Column:
    return reduce(lambda t, r: F.replace(t, F.lit(r[1]), F.lit(r[0])), reversed(REFERENCES), text)


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, examples) for every conversation of (conv_id, turn, role, text).

    `examples` holds for each assistant turn the reply's `start` and `stop`
    (characters before it, and to its end): the context is
    formatted[0:start], the trained part formatted[start:stop]. Turns stand
    by number, null last; equal numbers by role, then text, null last.
    Null texts and roles read as empty. Repeated rows are turns of their
    own. Turns without conv_id form one conversation. A conversation without
    an assistant turn has no examples; an empty table gives no rows.
    """
    order = F.struct(
        F.col("turn").isNull().alias("no_turn"), "turn", F.col("role").isNull().alias("no_role"), "role",
        F.col("text").isNull().alias("no_text"), "text",
    )
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit("<|"), escape(role), F.lit("|>\n"))
    rendered = turns.select("conv_id", order.alias("place"), head.alias("head"), escape(text).alias("body"), (role == "assistant").alias("trained"))
    # positions run along the turns: each row ends where those up to it end
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.length("head") + F.length("body") + len(TURN_END)).over(so_far).cast("int")
    stop = F.col("end") - len(TURN_END)
    span = F.when(F.col("trained"), F.struct((stop - F.length("body")).alias("start"), stop.alias("stop")))
    part = F.struct("end", F.concat("head", "body", F.lit(TURN_END)).alias("said"), span.alias("span"))
    parts = rendered.withColumn("end", end).groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    formatted = F.array_join(F.transform("parts", lambda p: p["said"]), "")
    examples = F.filter(F.transform("parts", lambda p: p["span"]), lambda span: span.isNotNull())
    return parts.select("conv_id", formatted.alias("formatted"), examples.alias("examples"))


def training_examples(conversations: DataFrame, every_conversation: bool = False) -> DataFrame:
    """(conv_id, number, context, reply, formatted) written out, one row per assistant turn of formatted conversations.

    With `every_conversation` one without an assistant turn has a row too,
    whose number, context and reply are null.
    """
    explode = F.posexplode_outer if every_conversation else F.posexplode
    rows = conversations.select("conv_id", "formatted", explode("examples").alias("number", "span"))
    reply = F.substring("formatted", F.col("span.start") + 1, F.col("span.stop") - F.col("span.start"))
    context = F.substring("formatted", F.lit(1), F.col("span.start"))
    return rows.select("conv_id", "number", context.alias("context"), reply.alias("reply"), "formatted")


def _turns(formatted: str) -> Column:
    """The original (role, text) of every turn."""

    def turn(part: Column) -> Column:
        role = F.substring_index(F.substring(part, 3, 1 << 30), "|>\n", 1)
        text = F.substring(part, F.length(role) + 6, F.length(part))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.filter(F.split(formatted, TURN_END), lambda part: part != ""), turn)


def read_back(conversations: DataFrame) -> DataFrame:
    """(conv_id, formatted, turns, replies): what formatted conversations alone tell.

    `turns` are the original (role, text) in order; `replies` are the texts
    under the loss masks, one for each example.
    """

    def reply(span: Column) -> Column:
        return unescape(F.substring("formatted", span["start"] + 1, span["stop"] - span["start"]))

    return conversations.select("conv_id", "formatted", _turns("formatted").alias("turns"), F.transform("examples", reply).alias("replies"))


def digest(conversations: DataFrame) -> DataFrame:
    """One row per formatted conversation that tells whether two releases hold the same turns and train on the same text."""
    replies = F.sort_array(F.collect_list(F.struct("number", "reply")))
    trained = F.array_join(F.transform(replies, lambda example: unescape(example["reply"])), "")
    # the examples stand where their conversation does, so they come together without a shuffle
    whole = training_examples(conversations, every_conversation=True).groupBy("conv_id").agg(F.first("formatted").alias("formatted"), trained.alias("trained"))
    said = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return whole.withColumn("turns", _turns("formatted")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
