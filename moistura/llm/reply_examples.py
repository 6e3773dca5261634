"""Turn conversations into training examples, one for every assistant turn.

An example holds all turns before the reply as context and the reply as the
only trainable part. Turns are written with control strings around role and
text; whatever looks like one inside a text is escaped, so no text can end its
turn or open another, and reading an example back gives the exact texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A turn reads <s>[INST]role[/INST]text</s>.
OPEN, HEADER_END, CLOSE = "<s>[INST]", "[/INST]", "</s>"


def escape(text: Column) -> Column:
    """Double all backslashes and put one inside whatever reads as a control string."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), r"([<\[])(?=/?(?:s>|INST\]))", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape`` exactly."""
    return F.replace(F.regexp_replace(text, r"([<\[])\\(?=/?(?:s>|INST\]))", "$1"), F.lit("\\\\"), F.lit("\\"))


def reply_examples(turns: DataFrame) -> DataFrame:
    """Return (conv_id, example, context, reply), one row per assistant turn of ``turns``.

    ``example`` numbers the turns of a conversation from 0 by their position,
    ``context`` is everything before the reply's text and ``reply`` the text
    with its closing mark; joined, they are the example, and only ``reply`` is
    trained on. If a conversation ends with another role, one more row holds it
    whole with a null reply, so that nothing is lost.

    Turns are ordered by turn, role and text, nulls first; null roles and texts
    count as empty and repeated rows as turns of their own. Other columns are
    ignored. A conversation is gathered in one task and its examples grow with
    the square of its turns, as each repeats the turns before it.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    head = F.concat(F.lit(OPEN), escape(role), F.lit(HEADER_END))
    body = F.concat(escape(text), F.lit(CLOSE))
    written = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), head.alias("head"), body.alias("body"))
    placed = written.select(
        "conv_id", "role", "head", "body", (F.row_number().over(order) - 1).alias("example"),
        F.lead("role").over(order).isNull().alias("last"),
        F.collect_list(F.concat("head", "body")).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    trained = F.col("role") == "assistant"
    return placed.where(trained | F.col("last")).select(
        "conv_id", "example",
        F.concat(F.array_join("before", ""), "head", F.when(trained, "").otherwise(F.col("body"))).alias("context"),
        F.when(trained, F.col("body")).alias("reply"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text) structs."""
    parts = F.filter(F.split(formatted, CLOSE), lambda part: part != "")
    cut = lambda part: F.split(F.substr(part, F.lit(len(OPEN) + 1)), r"\[/INST\]")
    return F.transform(parts, lambda part: F.struct(unescape(cut(part)[0]).alias("role"), unescape(cut(part)[1]).alias("text")))


def summarize_examples(examples: DataFrame) -> DataFrame:
    """Read the examples back and return per conversation what they hold.

    ``turns_sha256`` digests role, line end, text, line end of every turn;
    ``loss_sha256`` all trainable text in order; ``formatted_chars`` is the
    length of all examples of the conversation together.
    """
    whole = F.concat("context", F.coalesce("reply", F.lit("")))
    reply = unescape(F.regexp_replace("reply", "</s>$", ""))
    read = examples.select("conv_id", "example", F.char_length(whole).alias("chars"), reply.alias("reply"), whole.alias("whole")) \
        .groupBy("conv_id").agg(F.max_by("whole", "example").alias("whole"), F.sum("chars").alias("formatted_chars"),
                                F.array_sort(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply")))).alias("replies")) \
        .select("conv_id", "formatted_chars", read_turns(F.col("whole")).alias("turns"),
                F.array_join(F.col("replies.reply"), "").alias("loss"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars")
