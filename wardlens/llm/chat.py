"""Formatting reply trees as training conversations.

Messages name the message they answer.  Every path from a root to a leaf is
a conversation of its own.  Paths are listed by repeated self-joins that
double their reach each time, so a thread of a thousand messages takes ten
joins up and ten down, and only ids are shuffled until the paths are known.
The paths of a tree are ranked by the sum of their messages' scores, and
each chosen path becomes one text with a loss mask over the assistant's
words.

The template marks each turn as ``<|im_start|>role<|im_sep|>text<|im_end|>``
and a line break.  Control strings inside a text get a backslash after
their first sign (one more where there are some already), which
``unescape`` takes away again.

Defined cases: a null text or role counts as empty; a message whose parent
does not exist starts a tree; of several messages with one id the smallest
row is used; messages that answer each other in a circle, and
all below them, have no root and are left out; equal scores are ranked by the leaf's id; messages whose conv_id
is null belong to one conversation, which keeps the null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.sources.sinks import write_table
from wardlens.sources.workspace import work_dir

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: What follows the first sign of a control string, in this template and in others that models know.
CONTROL_REST = r"(\|im_(?:start|sep|end)\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """``text`` without any control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_REST, "$1$2$3")


def threads(turns: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as reply trees in which each message answers the one before.

    Turns with one number follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message_id"))
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return numbered.withColumn("parent_id", parent).withColumn("score", F.lit(0.0))


def paths(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path of (conv_id, message_id, parent_id), as (conv_id, leaf_id, message_id, height).

    ``height`` counts from the leaf, which has 0.
    """
    spark, folder = messages.sparkSession, work_dir(messages.sparkSession, "reply_paths")
    nodes = messages.select("conv_id", "message_id")
    known = nodes.withColumnRenamed("message_id", "parent_id").withColumn("known", F.lit(True))
    links = messages.join(known, ["conv_id", "parent_id"], "left").select(
        "conv_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("above")
    )
    level = write_table(links, f"{folder}/above-0")  # above: the ancestor 2**k steps up
    levels, total = [level], level.count()
    while 2 ** (len(levels) - 1) < total and not level.where("above IS NOT NULL").isEmpty():
        further = level.select("conv_id", F.col("message_id").alias("above"), F.col("above").alias("next"))
        doubled = level.where("above IS NOT NULL").join(further, ["conv_id", "above"])
        doubled = doubled.select("conv_id", "message_id", F.col("next").alias("above")).where("above IS NOT NULL")
        level = write_table(doubled, f"{folder}/above-{len(levels)}")
        levels.append(level)
    answered = levels[0].select("conv_id", F.col("above").alias("message_id")).where("message_id IS NOT NULL")
    # Whoever still has an ancestor as many steps up as there are messages is in a circle or below one.
    circling = level.where("above IS NOT NULL").select("conv_id", "message_id") if 2 ** (len(levels) - 1) >= total else None
    leaves = levels[0].join(answered, ["conv_id", "message_id"], "left_anti")
    if circling is not None:
        leaves = leaves.join(circling, ["conv_id", "message_id"], "left_anti")
    found = leaves.select(
        "conv_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("height")
    )
    for k in reversed(range(len(levels))):
        up = levels[k].where("above IS NOT NULL")
        higher = found.join(up, ["conv_id", "message_id"]).select(
            "conv_id", "leaf_id", F.col("above").alias("message_id"), (F.col("height") + 2**k).alias("height")
        )
        found = write_table(found.unionByName(higher), f"{folder}/paths-{k}")
    return found


def format_conversations(messages: DataFrame, best: int | None = None, trained_role: str = "assistant") -> DataFrame:
    """One row per path: conv_id, leaf_id, rank, score, text and the ``loss`` spans (start, length) in characters.

    ``messages`` has conv_id, message_id, parent_id, role, text and score; ``best`` keeps that many paths of each tree.
    A conversation becomes one string, so its own length is the only thing that has to fit one task.
    """
    messages = messages.withColumn("conv_id", F.struct("conv_id"))  # joins match a null inside a struct
    rest = F.struct("parent_id", "role", "text", "score")
    single = messages.groupBy("conv_id", "message_id").agg(F.min(rest).alias("m"))
    single = single.select("conv_id", "message_id", "m.*")
    found = paths(single.select("conv_id", "message_id", "parent_id"))
    role, text = escape(F.coalesce("role", F.lit(""))), escape(F.coalesce("text", F.lit("")))
    pieces = single.select(
        "conv_id",
        "message_id",
        F.coalesce("score", F.lit(0.0)).alias("score"),
        F.concat(F.lit(START), role, F.lit(SEPARATOR)).alias("head"),
        text.alias("body"),
        (F.coalesce("role", F.lit("")) == trained_role).alias("trained"),
    )
    turns = found.join(pieces, ["conv_id", "message_id"])
    size = F.length("head") + F.length("body") + len(END)
    before = F.sum(size).over(Window.partitionBy("conv_id", "leaf_id").orderBy(F.desc("height")))
    placed = turns.withColumn("start", before - F.length("body") - len(END))
    turn = F.struct((-F.col("height")).alias("at"), F.concat("head", "body", F.lit(END)).alias("piece"))
    span = F.when(F.col("trained"), F.struct("start", F.length("body").cast("long").alias("length")))
    texts = placed.groupBy("conv_id", "leaf_id").agg(
        F.sum("score").alias("score"),
        F.array_join(F.transform(F.array_sort(F.collect_list(turn)), lambda t: t.piece), "").alias("text"),
        F.array_sort(F.collect_list(span)).alias("loss"),
    )
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf_id"))
    ranked = texts.select("conv_id.conv_id", "leaf_id", rank.alias("rank"), "score", "text", "loss")
    return ranked if best is None else ranked.where(F.col("rank") <= best)


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation, unescaped."""
    parts = F.split(text, F.lit(END.replace("|", r"\|")))
    return F.transform(
        F.filter(parts, lambda p: p != ""),
        lambda p: F.struct(
            unescape(F.substring_index(F.replace(p, F.lit(START), F.lit("")), SEPARATOR, 1)).alias("role"),
            unescape(F.substring_index(p, SEPARATOR, -1)).alias("text"),
        ),
    )


def read_loss(text: Column, loss: Column) -> Column:
    """The text under the loss mask, unescaped span by span."""
    spans = F.transform(loss, lambda s: unescape(F.substring(text, s.start.cast("int") + 1, s.length.cast("int"))))
    return F.array_join(spans, "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations and describe what can be read back from the output.

    Per conversation: number of turns, SHA-256 over role and text of each, length and SHA-256 of the text to be
    trained on, and the length of the formatted text.
    """
    line = lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    back = format_conversations(threads(turns)).select(
        "conv_id",
        read_turns(F.col("text")).alias("turns"),
        read_loss(F.col("text"), F.col("loss")).alias("trained"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
