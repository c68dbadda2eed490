"""Chat formatting: conversations of typed content parts become one training string each.

Every message is a list of parts.  Text parts are kept as text; image, audio
and document parts become placeholders in reading order, and each placeholder
has an entry, in the same order, in the conversation's list of attachments.
Control sequences inside texts are escaped reversibly, so a user can quote
the template without ending a turn.

A conversation is one string and one row of the result, so its turns meet in
one task; conversations are spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"

PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"

# What tokenizers of common chat templates may read as control sequences: the
# opening of this template's own marks, sentence marks and instruction marks.
# An escape is one backslash after the first character.
_PLAIN = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def text_parts(text: Column) -> Column:
    """A message that is only text, as a list of parts; null text is empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"))).cast(
        "array<struct<kind:string,text:string>>"
    )


def expanded_tokens(part: Column, patch: int = 28, audio_rate: float = 12.5, page_tokens: int = 1024) -> Column:
    """Tokens that a model puts in the place of a placeholder: image patches, audio frames or document pages."""
    image = F.ceil(part["width"] / patch) * F.ceil(part["height"] / patch)
    tokens = (
        F.when(part["kind"] == "image", image)
        .when(part["kind"] == "audio", F.ceil(part["seconds"] * audio_rate))
        .otherwise(part["pages"] * page_tokens)
    )
    return F.coalesce(tokens.cast("long"), F.lit(1).cast("long"))


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["kind"].isin("image", "audio", "document"), F.lit(False))


def _visible(parts: Column) -> Column:
    """The text of a message: escaped texts, and a placeholder for every attachment.

    Neighbouring texts are joined before they are escaped, as a control
    sequence may be spread over them.
    """

    def state(done: Column, text: Column) -> Column:
        return F.struct(done.alias("done"), text.alias("text"))

    def visit(seen: Column, part: Column) -> Column:
        placeholder = F.concat(F.lit("<|"), part["kind"], F.lit("|>"))
        more = state(seen["done"], F.concat(seen["text"], F.coalesce(part["text"], F.lit(""))))
        return F.when(_is_attachment(part), state(F.concat(seen["done"], escape(seen["text"]), placeholder), F.lit(""))).otherwise(more)

    return F.aggregate(parts, state(F.lit(""), F.lit("")), visit, lambda seen: F.concat(seen["done"], escape(seen["text"])))


def format_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from ``conv_id``, ``turn``, ``role`` and ``parts`` (see :data:`PART`).

    ``parts`` may lack the attachment fields when it holds only text.  Other
    columns are ignored.  Returns

    * ``conv_id``, ``n_turns``;
    * ``formatted``: the training string;
    * ``pieces``: the same string in consecutive pieces, each with ``trained``,
      the loss mask: true for the texts of ``trained_role`` and false for all
      roles, marks and other texts;
    * ``attachments``: ``turn``, ``kind``, ``uri`` and ``tokens`` of every
      placeholder, in order; ``attachment_tokens`` is their sum.

    Null roles, parts and texts count as empty, unknown kinds of part as text.
    Turns are ordered by number, then role and text; repeated rows stay.  Rows
    without a conversation id form one conversation.
    """
    fields = messages.schema["parts"].dataType.elementType.names
    if "uri" in fields:
        attachments = F.transform(
            F.filter("parts", _is_attachment),
            lambda p: F.struct(F.col("turn").alias("turn"), p["kind"].alias("kind"), p["uri"].alias("uri"), expanded_tokens(p).alias("tokens")),
        )
    else:
        attachments = F.array().cast("array<struct<turn:bigint,kind:string,uri:string,tokens:bigint>>")
    turns = messages.select(
        "conv_id",
        F.struct(
            F.col("turn"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce(_visible(F.col("parts")), F.lit("")).alias("text"),
            F.coalesce(attachments, F.array()).alias("attachments"),
        ).alias("message"),
    )
    piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    pieces = F.flatten(
        F.transform(
            "messages",
            lambda m: F.array(
                piece(F.concat(F.lit(TURN), escape(m["role"]), F.lit(BODY)), F.lit(False)),
                piece(m["text"], m["role"] == trained_role),
                piece(F.lit(END), F.lit(False)),
            ),
        )
    )
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("message")).alias("messages"))
        .select(
            "conv_id",
            F.size("messages").cast("long").alias("n_turns"),
            pieces.alias("pieces"),
            F.flatten(F.transform("messages", lambda m: m["attachments"])).alias("attachments"),
        )
        .select(
            "conv_id",
            "n_turns",
            F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
            "pieces",
            "attachments",
            F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a training string as an array of ``role`` and ``text``, unescaped."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda _, i: i > 0)
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.substring_index(t, BODY, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(t, BODY, -1), END, 1)).alias("text"),
        ),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what training strings hold, read back from them, to compare corpora without their texts.

    ``turns_sha256`` covers role and text of every turn, each followed by a
    line feed; ``loss_sha256`` and ``loss_chars`` the unescaped text under the
    loss mask.  Lengths are in code points.
    """
    said = F.array_join(
        F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    learned = F.array_join(F.transform(F.filter("pieces", lambda p: p["trained"]), lambda p: unescape(p["text"])), "")
    return formatted.select(
        "conv_id", "n_turns", said.alias("said"), learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars")
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("said", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
