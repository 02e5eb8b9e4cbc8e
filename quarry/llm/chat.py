"""Chat formatting: conversations to one training string with a loss mask, and back.

A template says in which order roles may speak, what stands around a turn and
which roles are trained on.  Everything here is built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, roles under the loss, and the machine of allowed role orders.

    ``follows`` maps a state (``start`` or the last role) to the roles that may
    come next.  ``begin`` and ``end`` must start with ``<|``, which no escaped
    text contains.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


CHATML = ChatTemplate()


def escape(text: Column) -> Column:
    """Put a backslash more between ``<`` and ``|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role on one line: backslashes doubled, line breaks as ``\\n``."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    """Undo ``escape_role``."""
    parts = F.split(unescape(role), r"\\\\")
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def format_chats(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per conversation: conv_id, in_order, and segments (text, loss).

    ``turns`` has conv_id, turn, role and text.  Rows are ordered by turn, equal
    turns by role and text; a null role or text is an empty one and repeated rows
    are turns of their own.  ``in_order`` says whether the roles follow the
    template's machine; conversations that break it are formatted all the same.
    The segments in order are the training string; only trained roles' texts
    carry loss.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    moves = F.array(*[F.lit(f"{a}\n{b}") for a, to in template.follows.items() for b in to])
    state = F.aggregate("turns", F.lit("start"), lambda state, turn: F.when(
        F.array_contains(moves, F.concat(state, F.lit("\n"), turn["role"])), turn["role"]))

    def segments(turn: Column) -> Column:
        header = F.concat(F.lit(template.begin), escape_role(turn["role"]), F.lit("\n"))
        return F.array(F.struct(header.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(turn["text"]).alias("text"), turn["role"].isin(*template.trained).alias("loss")),
                       F.struct(F.lit(template.end + "\n").alias("text"), F.lit(False).alias("loss")))

    return chats.select("conv_id", state.isNotNull().alias("in_order"),
                        F.flatten(F.transform("turns", segments)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The whole training string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    trained = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(trained, lambda s: unescape(s["text"])), "")


def parse_chat(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The turns (role, text) of a training string."""
    turns = F.split(formatted, f"\\Q{template.end}\\E\n")

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        return F.struct(unescape_role(F.substr(head, F.lit(len(template.begin) + 1))).alias("role"),
                        unescape(F.substr(part, F.length(head) + 2)).alias("text"))

    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), turn)


def chat_digest(chats: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Per conversation of ``format_chats``: its turns and its loss text as read back from the string."""
    said = chats.select("conv_id", "in_order", formatted_text(F.col("segments")).alias("formatted"),
                        loss_text(F.col("segments")).alias("loss"))
    turns = said.withColumn("turns", parse_chat(F.col("formatted"), template))
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"), "in_order")
