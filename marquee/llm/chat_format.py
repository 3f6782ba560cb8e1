"""Chat conversations as training text, with typed content parts and a loss mask.

A message is a list of parts: text, image, audio or document. Text stands as it is, other parts as a
placeholder in the same order; where a placeholder stands for an attachment, the record says which one
and how many tokens it will expand to. Turns are marked by control strings. The same strings inside a
text are escaped, reversibly, so a message can't end its own turn or begin another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: The measures of an attachment: pixels of an image, seconds of a sound, pages of a document.
PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"


def escaped(text: Column) -> Column:
    r"""No ``<|`` is left: each gets a backslash between its characters, one more than it had."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _escaped_role(role: Column) -> Column:
    """Roles end at the line's end, so line ends are written as codes, like control strings."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def _role(written: Column) -> Column:
    return F.replace(F.replace(F.replace(written, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def expanded_tokens(part: Column, patch: int = 28, per_second: int = 25, per_page: int = 1024) -> Column:
    """Tokens an attachment takes: one per image patch, a rate per second of sound, a size per page.
    Unknown measures count as the smallest attachment."""
    known = lambda name: F.greatest(F.coalesce(part[name], F.lit(1)), F.lit(1))
    return (
        F.when(part["type"] == "image", F.ceil(known("width") / patch) * F.ceil(known("height") / patch))
        .when(part["type"] == "audio", F.ceil(F.greatest(F.coalesce(part["seconds"], F.lit(0.0)), F.lit(0.04)) * per_second))
        .when(part["type"] == "document", known("pages") * per_page)
        .otherwise(F.lit(0))
        .cast("long")
    )


ATTACHED = ("image", "audio", "document")


def attachment(part: Column) -> Column:
    """What the record says about a part's attachment; NULL for text."""
    return F.when(part["type"].isin(*ATTACHED), F.struct(part["type"].alias("type"), part["uri"].alias("uri"), expanded_tokens(part).alias("tokens")))


def message_text(parts: Column) -> Column:
    """A message from its parts: text, escaped, with a placeholder for every other part.

    A part of another type, or of none, is taken as text. Texts that follow each other are escaped as one, so a
    control string can't be smuggled in through several parts.
    """

    def visit(state: Column, part: Column) -> Column:
        attached = part["type"].isin(*ATTACHED)
        return F.when(attached, F.struct(
            F.concat(state["written"], escaped(state["open"]), F.lit("<|"), part["type"], F.lit("|>")).alias("written"), F.lit("").alias("open")
        )).otherwise(F.struct(state["written"].alias("written"), F.concat(state["open"], F.coalesce(part["text"], F.lit(""))).alias("open")))

    start = F.struct(F.lit("").alias("written"), F.lit("").alias("open"))
    return F.aggregate(parts, start, visit, lambda state: F.concat(state["written"], escaped(state["open"])))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` (text, whether it is trained on) that joined
    are the formatted conversation, and ``attachments`` in the order of their placeholders.

    ``messages`` has conv_id, turn, role and ``parts`` (an array of PART). Turns are ordered by number,
    those without one first, then by role and content; repeated rows are repeated turns. A missing role,
    text or list of parts is empty. What assistants say is trained on. A conversation is one row, as the
    format demands, so its length is bounded by a row's.
    """
    # Each message is put together before rows meet, so that only finished text is gathered.
    parts = F.coalesce("parts", F.expr(f"cast(array() as array<{PART}>)"))
    turns = messages.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), message_text(parts).alias("content"),
        F.array_compact(F.transform(parts, attachment)).alias("attachments"),
    ).alias("message"))
    together = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("message")).alias("messages"))
    segment = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    return together.select(
        "conv_id",
        F.flatten(F.transform("messages", lambda m: F.array(
            segment(F.concat(F.lit(START), _escaped_role(m["role"]), F.lit("\n")), F.lit(False)),
            segment(m["content"], m["role"] == "assistant"),
            segment(F.lit(END + "\n"), F.lit(False)),
        ))).alias("segments"),
        F.flatten("messages.attachments").alias("attachments"),
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def trained_text(segments: Column) -> Column:
    """The text under the loss mask, as it was written."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescaped(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation; placeholders stay in the text."""
    written = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda turn: turn != "")

    def turn(text: Column) -> Column:
        line = F.locate("\n", text)
        return F.struct(
            _role(F.substring(text, F.lit(len(START) + 1), line - (len(START) + 1))).alias("role"),
            unescaped(F.substring(text, line + 1, F.length(text))).alias("text"),
        )

    return F.transform(written, turn)


def text_messages(rows: DataFrame) -> DataFrame:
    """Messages of one text part each, from rows with conv_id, turn, role and text."""
    part = F.struct(
        F.lit("text").alias("type"), F.coalesce("text", F.lit("")).alias("text"), F.lit(None).cast("string").alias("uri"),
        F.lit(None).cast("int").alias("width"), F.lit(None).cast("int").alias("height"),
        F.lit(None).cast("double").alias("seconds"), F.lit(None).cast("int").alias("pages"),
    )
    return rows.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and read them back: number and digest of the turns, length and digest of
    the text under the loss mask, length of the whole."""
    done = format_conversations(text_messages(rows)).select("conv_id", "segments", formatted_text(F.col("segments")).alias("formatted"))
    read = done.select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("trained"),
    )
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(every, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars",
    )
