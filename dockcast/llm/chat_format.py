"""Conversations as one training text each, with typed content parts and a loss mask.

A turn is ``<|im_start|>role``, a line feed, its content and ``<|im_end|>``. The content is flattened
from parts of four kinds, in order: text is escaped, and an image, audio or document part becomes a
placeholder that stands for the tokens its model expands it into; its reference is recorded.

Control strings inside texts and roles get a backslash after their first character, and backslashes
are doubled, so no text can end its turn, and the texts read back exactly.

Everything runs on built-in column functions, with one shuffle that brings a conversation together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "\n"
LOSS_ROLE = "assistant"
#: What a text must not hold as it is: the signs of this template and those of other common ones.
_CONTROL = r"(<|\[)(?=\|[A-Za-z0-9_]+\|>|/?s>|/?INST\])"
#: Pixels along the side of an image patch, audio tokens per second and tokens per document page.
PATCH, AUDIO_RATE, PAGE_TOKENS = 28, 25, 1024
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_part(text: Column) -> Column:
    """A text as the only part of its turn."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *(F.lit(None).cast(t).alias(n) for n, t in (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int")))))


def expanded_tokens(part: Column) -> Column:
    """How many tokens the placeholder of a part stands for; none for text."""
    patches = F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)
    sizes = F.when(part["kind"] == "image", patches).when(part["kind"] == "audio", F.ceil(part["seconds"] * AUDIO_RATE)).when(part["kind"] == "document", part["pages"] * PAGE_TOKENS)
    return F.coalesce(sizes, F.lit(0)).cast("long")


def flattened(parts: Column) -> Column:
    """The content of a turn: escaped texts and placeholders, in order. Neighbouring texts are joined
    first, so that no control string arises where they meet. A null part, or one without a kind, is
    taken for an empty text."""

    def add(found: Column, part: Column) -> Column:
        placeholder = F.concat(found["done"], escape(found["texts"]), F.lit("<|"), part["kind"], F.lit("|>"))
        texts = F.concat(found["texts"], F.coalesce(part["text"], F.lit("")))
        other = part["kind"].isin("image", "audio", "document")
        return F.when(other, F.struct(placeholder.alias("done"), F.lit("").alias("texts"))).otherwise(F.struct(found["done"].alias("done"), texts.alias("texts")))

    none = F.struct(F.lit("").alias("done"), F.lit("").alias("texts"))
    return F.aggregate(F.coalesce(parts, F.array().cast(f"array<{PART}>")), none, add, lambda found: F.concat(found["done"], escape(found["texts"])))


def attachments(parts: Column) -> Column:
    """(kind, ref, tokens) of the parts that are not text, in the order of their placeholders."""
    others = F.filter(F.coalesce(parts, F.array().cast(f"array<{PART}>")), lambda p: p["kind"].isin("image", "audio", "document"))
    return F.transform(others, lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), expanded_tokens(p).alias("tokens")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, parts): ``formatted``,
    ``loss_spans`` (start, from 0, and length in code points of the assistant's contents),
    ``attachments`` and ``expanded_tokens``.

    Rows are ordered by turn, then role and content, so repeated turns are all kept and the order
    is always the same. A null role is empty; rows without a conversation id form one conversation.
    """
    role = F.coalesce("role", F.lit(""))
    content = flattened(F.col("parts"))
    rows = turns.select("conv_id", "turn", role.alias("role"), content.alias("content"), attachments(F.col("parts")).alias("attachments"))
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit(BREAK), F.lit("\\" + BREAK)), F.lit(BREAK))
    said = rows.select("*", head.alias("head"), F.concat("head", "content", F.lit(END)).alias("said"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    before = F.coalesce(F.sum(F.char_length("said")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = said.select("conv_id", F.row_number().over(order).alias("n"), "said", "attachments", F.when(F.col("role") == LOSS_ROLE, F.struct((before + F.char_length("head")).alias("start"), F.char_length("content").cast("long").alias("length"))).alias("span"))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("n", "said", "span", "attachments"))).alias("turns"))
    files = F.flatten("turns.attachments")
    return whole.select(
        "conv_id",
        F.array_join("turns.said", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        files.alias("attachments"),
        F.aggregate(files, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("expanded_tokens"),
    )


def read_back(formatted: Column) -> Column:
    """The (role, text) of every turn of a formatted conversation."""
    parts = F.filter(F.split(formatted, r"\Q" + END + r"\E"), lambda x: x != "")
    pattern = r"(?s)^\Q" + START + r"\E((?:[^\\\n]|\\.)*+)\n(.*)$"
    return F.transform(parts, lambda x: F.struct(unescape(F.regexp_extract(x, pattern, 1)).alias("role"), unescape(F.regexp_extract(x, pattern, 2)).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), "")


def digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations read back as, in short: digests of their turns and of the text
    under the loss mask, and the lengths."""
    read = formatted.select("conv_id", read_back(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), F.char_length("formatted").cast("long").alias("formatted_chars"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
