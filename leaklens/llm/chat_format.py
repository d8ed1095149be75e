"""Chat conversations formatted as training examples, one for each assistant reply.

Every assistant turn becomes its own example: the turns before it are context, and only its text is
trained on.  Turns are marked with control strings.  Where a text holds such a string, or one that
common tokenizers treat specially, a backslash goes behind its first character, so a user can't forge a
turn; backslashes are doubled, which makes the escape reversible.

Defined results: turns are in the order of their number, equal numbers in that of role and text, so rows
that repeat are turns of their own; a null role or text is empty; turns behind the last reply end up in a
last example without a trained part, so nothing is lost; rows with a null conversation id form one
conversation.  The last example holds the whole conversation, so a conversation must fit in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: Strings that are escaped in texts.
CONTROL = (START, END, "<s>", "</s>", "[INST]", "[/INST]")


def _quoted(text: str) -> str:
    return "".join(c if c.isalnum() or c in "_<>" else "\\" + c for c in text)


#: A backslash, or the first character of a control string.
_ESCAPED = r"\\|" + "|".join(f"{_quoted(c[0])}(?={_quoted(c[1:])})" for c in CONTROL)

#: A formatted turn: its role up to the first line break that isn't escaped, and its text.
_TURN = rf"(?s){_quoted(START)}([^\\\n]*+(?:\\.[^\\\n]*+)*+)\n(.*?){_quoted(END)}\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_examples(
    rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per example: ``conv_id``, ``example`` (from 1), the formatted ``text``, and ``loss_start`` and
    ``loss_end``, the characters that are trained on (from 0, the end excluded).

    ``complete`` marks the example that holds every turn of its conversation.
    """
    order, who, said = F.col(f"`{turn}`"), F.coalesce(F.col(f"`{role}`"), F.lit("")), F.coalesce(F.col(f"`{text}`"), F.lit(""))
    turns = rows.groupBy(F.col(f"`{conv_id}`").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct(order.alias("turn"), who.alias("role"), said.alias("text")))).alias("turns")
    )
    marked = turns.select(
        "conv_id",
        F.transform("turns", lambda t: t["role"] == "assistant").alias("replies"),
        F.transform("turns", lambda t: escape(t["text"])).alias("texts"),
        F.transform("turns", lambda t: F.concat(F.lit(START), F.regexp_replace(escape(t["role"]), r"\n", "\\\\\n"), F.lit("\n"))).alias("heads"),
    ).withColumn("turns", F.size("texts"))
    ends = F.filter(F.sequence(F.lit(1), F.col("turns")), lambda i: F.get("replies", i - 1) | (i == F.col("turns")))
    body = F.zip_with("heads", "texts", lambda head, said: F.concat(head, said, F.lit(END + "\n")))
    upto = F.col("upto")
    return (
        marked.withColumn("body", body)
        .select("*", F.posexplode(ends).alias("place", "upto"))
        .withColumn("whole", F.array_join(F.slice("body", 1, upto), ""))
        .withColumn("last", F.length("whole") - len(END) - 1)
        .select(
            "conv_id",
            (F.col("place") + 1).alias("example"),
            F.col("whole").alias("text"),
            (F.col("last") - F.when(F.get("replies", upto - 1), F.length(F.get("texts", upto - 1))).otherwise(0)).alias("loss_start"),
            F.col("last").alias("loss_end"),
            (upto == F.col("turns")).alias("complete"),
        )
    )


def read_back(examples: DataFrame) -> DataFrame:
    """What formatted examples say of each conversation, read from their text alone.

    Returns ``conv_id``; ``n_turns`` and ``turns_sha256``, the digest of each turn's role, a line break, its
    text and another; ``loss_chars`` and ``loss_sha256`` of all trained text in order; and ``formatted_chars``
    over all examples.
    """
    whole = F.when(F.col("complete"), F.col("text"))
    roles, texts = (F.regexp_extract_all(whole, F.lit(_TURN), F.lit(group)) for group in (1, 2))
    turns = F.zip_with(roles, texts, lambda who, said: F.concat(unescape(who), F.lit("\n"), unescape(said), F.lit("\n")))
    trained = unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    read = examples.select(
        "conv_id",
        F.struct("example", trained.alias("text")).alias("trained"),
        F.size(roles).alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("text").alias("chars"),
        "complete",
    )
    loss = F.array_join(F.transform(F.sort_array(F.collect_list("trained")), lambda t: t["text"]), "")
    return (
        read.groupBy("conv_id")
        .agg(
            F.max(F.when(F.col("complete"), F.col("n_turns"))).cast("bigint").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            loss.alias("loss"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
    )
