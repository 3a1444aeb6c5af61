r"""Chat formatting: conversations of typed content parts as one training text each.

A visitor takes the parts of a message in order. Text is escaped and copied. An image, an
audio clip or a document becomes a placeholder numbered by its place in the message, and its
reference is recorded together with the number of tokens that the placeholder expands to.

Template, per turn: ``<|turn|>role<|says|>content<|end|>``. ``<|`` occurs in markers alone:
inside roles and texts, a backslash follows every ``<`` that comes before ``|``, a backslash or
the end of the piece. Taking out one backslash after each ``<`` restores any text exactly.

Messages are ordered by turn, then by role and content; null turns come first. A null role,
text or list of parts counts as empty. Repeated rows stay repeated. Rows with a null
conversation id form one conversation. A part of an unknown kind is an attachment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"

PART_TYPE = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"

#: What attachments expand to: a token per square of an image, tokens per second and per page.
IMAGE_SQUARE = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 512


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def text_part(text: Column) -> Column:
    """The parts of a message that is plain text."""
    others = [F.lit(None).alias(n) for n in ("uri", "width", "height", "seconds", "pages")]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *others)).cast(f"array<{PART_TYPE}>")


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _expanded(part: Column) -> Column:
    """Tokens that an attachment stands for: at least one, also where its measures are missing."""
    squares = F.ceil(part["width"] / IMAGE_SQUARE) * F.ceil(part["height"] / IMAGE_SQUARE)
    tokens = (F.when(part["kind"] == "image", squares)
              .when(part["kind"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND))
              .when(part["kind"] == "document", part["pages"].cast("bigint") * DOCUMENT_TOKENS_PER_PAGE))
    return F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)).cast("bigint")


def _visited(part: Column, place: Column) -> Column:
    marker = F.concat(F.lit("<|"), escape(part["kind"]), F.lit(":"), (place + 1).cast("string"), F.lit("|>"))
    return F.when(_is_text(part), escape(part["text"])).otherwise(marker)


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation from ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_TYPE``).

    * ``segments``: the formatted conversation in pieces of ``text``; ``loss`` marks what is learned,
      the content of assistants' turns
    * ``attachments``: ``turn``, ``place``, ``kind``, ``uri`` and ``tokens`` of every placeholder, in order
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART_TYPE}>"))
    found = F.filter(F.transform(parts, lambda p, i: F.struct(
        (i + 1).alias("place"), p["kind"].alias("kind"), p["uri"].alias("uri"), _expanded(p).alias("tokens"),
        _is_text(p).alias("is_text"))), lambda a: ~a["is_text"])
    visited = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(parts, _visited), "").alias("content"), found.alias("found"))
    turns = visited.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "content", "found"))).alias("turns"))
    segment = lambda loss, text: F.struct(loss.alias("loss"), text.alias("text"))
    return turns.select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: F.array(
            segment(F.lit(False), F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS))),
            segment(t["role"] == "assistant", t["content"]),
            segment(F.lit(False), F.lit(END))))).alias("segments"),
        F.flatten(F.transform("turns", lambda t: F.transform(t["found"], lambda a: F.struct(
            t["turn"].alias("turn"), a["place"].alias("place"), a["kind"].alias("kind"), a["uri"].alias("uri"),
            a["tokens"].alias("tokens"))))).alias("attachments"))


def formatted_text(segments: Column) -> Column:
    """The whole conversation as one text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between its pieces."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """``role`` and ``text`` of every turn, read back from a formatted conversation."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, SAYS, 1)
        text = F.substring(piece, F.length(head) + len(SAYS) + 1, F.length(piece))
        return F.struct(unescape(F.substring(head, F.lit(len(TURN) + 1), F.length(head))).alias("role"),
                        unescape(text).alias("text"))
    return F.transform(pieces, turn)


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format ``conv_id``, ``turn``, ``role``, ``text`` and sum up what reads back from the result.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn in order;
    ``loss_sha256`` covers the learned text alone.
    """
    formatted = format_conversations(messages.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    texts = formatted.select("conv_id", formatted_text(F.col("segments")).alias("formatted"),
                             learned_text(F.col("segments")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return texts.withColumn("turns", read_turns(F.col("formatted"))).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
