"""Chat formatting: conversations as one training text each, with marked turns
and a loss mask over the assistant's words, and the parser that reads it back.

A turn is written ``<|im_start|>role\\ntext<|im_end|>\\n``. Text that would read
as something else is escaped, and only that text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape_text(text: Column) -> Column:
    """``<|`` gets a backslash inside, and ``<\\|`` one more, so no marker is
    left and every text has its own escaped form."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape_role(role: Column) -> Column:
    return _replaced(role, [("\\", "\\s"), ("\n", "\\n"), ("|", "\\p")])


def unescape_role(role: Column) -> Column:
    return _replaced(role, [("\\n", "\n"), ("\\p", "|"), ("\\s", "\\")])


def _rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of (``role``, ``text``).

    Deterministic: every start marker opens a turn, the role ends at the first
    newline and the text at the first end marker after it.
    """
    pieces = F.split(formatted, r"<\|im_start\|>", -1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        rest = F.substr(piece, F.length(role) + F.lit(2))
        return F.struct(
            unescape_role(role).alias("role"), unescape_text(F.substring_index(rest, END, 1)).alias("text")
        )

    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: (``conv_id``, ``formatted``, ``segments``, ``n_escaped``).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Every turn is
    first written as it is and parsed again; if the parser recovers anything
    else than the source, the turn's role and text are escaped, after which
    they always come back identical. ``segments`` cuts the formatted text into
    an array of (``text``, ``trained``): the loss mask, true over each
    assistant text and nothing else. ``n_escaped`` counts the escaped turns.

    Turns are ordered by turn number, then role and text (nulls first), and rows
    that repeat a turn are all kept. A null role or text counts as empty. No
    rows give no rows. A conversation is one text and so is put together in one
    task, whatever its length. Other columns are not read.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    source = F.array(F.struct("role", "text"))
    rows = rows.withColumn("clash", parse_turns(_rendered(F.col("role"), F.col("text"))) != source)
    written_role = F.when(F.col("clash"), escape_role(F.col("role"))).otherwise(F.col("role"))
    written_text = F.when(F.col("clash"), escape_text(F.col("text"))).otherwise(F.col("text"))
    rows = rows.withColumns({"written_role": written_role, "written_text": written_text})

    def segments(t: Column) -> Column:
        part = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
        return F.array(
            part(F.concat(F.lit(START), t["written_role"], F.lit("\n")), F.lit(False)),
            part(t["written_text"], t["role"] == F.lit(TRAINED_ROLE)),
            part(F.lit(END + "\n"), F.lit(False)),
        )

    in_order = F.sort_array(
        F.collect_list(F.struct("turn", "role", "text", "written_role", "written_text", "clash"))
    )
    return (
        rows.groupBy("conv_id")
        .agg(in_order.alias("turns"))
        .select(
            "conv_id",
            F.flatten(F.transform("turns", segments)).alias("segments"),
            F.size(F.filter("turns", lambda t: t["clash"])).cast("long").alias("n_escaped"),
        )
        .select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments", "n_escaped")
    )
