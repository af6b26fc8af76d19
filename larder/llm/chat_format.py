"""Formatting chats with typed content parts for training, and reading them back.

A turn's content is a list of parts: text, image, audio or document. A visitor
turns each part into text or into a placeholder, in order; the i-th placeholder
of a conversation belongs to the i-th entry of its ``attachments``, which holds
the reference and how many tokens the placeholder will expand to.

A formatted turn is ``<|turn|>role<|text|>content<|end|>``. Strings in a text
that a tokenizer could take for control strings get a backslash after their
first character, and one more if they have some already, so that a text can't
forge a turn and every text can be read back exactly.

Only DataFrame functions run here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"

#: What a backslash must break up inside texts: <|...|>, <s>, </s>, [INST], [/INST].
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"

IMAGE_PATCH = 28  #: pixels along each side of the square that becomes one token
AUDIO_TOKENS_A_SECOND = 25
TOKENS_A_PAGE = 768


def escape(text: Column) -> Column:
    """Break up every control string in a text; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _patches(side: Column) -> Column:
    return F.ceil(F.coalesce(side, F.lit(1)) / F.lit(IMAGE_PATCH))


#: For each type of attachment, the tokens that its placeholder expands to (at least one).
ATTACHMENTS: dict[str, Callable[[Column], Column]] = {
    "image": lambda part: _patches(part["width"]) * _patches(part["height"]),
    "audio": lambda part: F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * AUDIO_TOKENS_A_SECOND),
    "document": lambda part: F.coalesce(part["pages"], F.lit(1)) * TOKENS_A_PAGE,
}


def _visit(part: Column) -> Column:
    """A part's formatted text, and its attachment or null."""
    shown, tokens = escape(part["text"]), F.lit(None).cast("long")
    for kind, size in ATTACHMENTS.items():
        shown = F.when(part["type"] == kind, F.lit(f"<|{kind}|>")).otherwise(shown)
        tokens = F.when(part["type"] == kind, F.greatest(F.lit(1), size(part)).cast("long")).otherwise(tokens)
    return F.struct(shown.alias("shown"), part["type"].alias("type"), part["ref"].alias("ref"), tokens.alias("tokens"))


def _join_texts(parts: Column) -> Column:
    """The parts with neighbouring texts as one, so that no control string can come together from several."""

    def is_text(part: Column) -> Column:
        return ~F.coalesce(part["type"], F.lit("text")).isin(*ATTACHMENTS)

    def add(done: Column, part: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        whole = last.withField("text", F.concat(F.coalesce(last["text"], F.lit("")), F.coalesce(part["text"], F.lit(""))))
        joined = F.concat(F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))), F.array(whole))
        return F.when((F.size(done) > 0) & is_text(last) & is_text(part), joined).otherwise(F.concat(done, F.array(part)))

    none = F.array().cast(f"array<{PART}>")
    return F.when(F.size(parts) > 1, F.aggregate(parts, none, add)).otherwise(parts)


def text_part(text: str = "text") -> Column:
    """The content of a turn that is only text."""
    return F.array(F.struct(F.lit("text").alias("type"), F.col(text).alias("text"), *(F.lit(None).cast(t).alias(c) for c, t in (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int")))))


def format_chats(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, parts).

    Returns conv_id, n_turns, formatted, segments (the formatted text in pieces,
    with ``loss`` true on what the role ``learn_from`` said), attachments and
    expanded_tokens. Turns go by number, null first, and equal numbers by
    content. A null role or text is empty, a part of an unknown type shows its
    text, and a turn without parts is an empty one. No turns give no rows.
    """
    seen = F.transform(_join_texts(F.coalesce(F.col("parts"), F.array()).cast(f"array<{PART}>")), _visit)
    visited = turns.select("conv_id", F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), seen.alias("parts")).alias("turn"))
    said = visited.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def pieces(turn: Column) -> Column:
        def piece(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        head = F.concat(F.lit("<|turn|>"), escape(turn["role"]), F.lit("<|text|>"))
        content = F.array_join(F.transform(turn["parts"], lambda p: p["shown"]), "")
        return F.array(piece(head, F.lit(False)), piece(content, turn["role"] == learn_from), piece(F.lit("<|end|>"), F.lit(False)))

    parts = F.flatten(F.transform("turns", lambda t: t["parts"]))
    attached = F.transform(F.filter(parts, lambda p: p["tokens"].isNotNull()), lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), p["tokens"].alias("tokens")))
    rows = said.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.flatten(F.transform("turns", pieces)).alias("segments"), attached.alias("attachments"))
    return rows.select(
        "*",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        F.aggregate("attachments", F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("expanded_tokens"),
    )


def read_turns(formatted: str = "formatted") -> Column:
    """The roles and texts of a formatted conversation, as an array of (role, text)."""

    def turn(text: Column) -> Column:
        fields = F.split(text, r"<\|(?:turn|text)\|>", -1)
        return F.struct(unescape(fields[1]).alias("role"), unescape(fields[2]).alias("text"))

    ended = F.split(F.col(formatted), r"<\|end\|>", -1)
    return F.transform(F.slice(ended, F.lit(1), F.size(ended) - 1), turn)


def read_learned(segments: str = "segments") -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format rows of (conv_id, turn, role, text) and return digests of what can be read back."""
    chats = format_chats(conversations.select("conv_id", "turn", "role", text_part().alias("parts")))
    turns = F.array_join(F.transform(read_turns(), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = chats.select("*", turns.alias("said"), F.size(read_turns()).cast("long").alias("n_read"), read_learned().alias("learned"))
    return learned.select(
        "conv_id",
        F.col("n_read").alias("n_turns"),
        F.sha2("said", 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "expanded_tokens",
    )
