"""Chat formatting with typed content parts.

A turn's content is a list of parts: text, or an image, audio clip or document
that is attached by reference.  Formatting visits the parts in order.  Text is
escaped; every attachment becomes a placeholder, and its reference and the
number of tokens it expands to are recorded in the placeholders' order.

    ⟦turn⟧assistant⟦says⟧Here it is: ⟦image⟧⟦end⟧

Control strings start with ⟦, which escaped text never contains, so texts may
hold anything, control strings included, and the format can be read back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "⟦turn⟧", "⟦says⟧", "⟦end⟧"
# Escapes work character by character, so escaped texts can be joined safely.
ESCAPES = (("⟬", "⟬e"), ("⟦", "⟬o"))

PART_TYPE = "struct<kind:string,text:string,ref:string,units:bigint>"
# Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}
TRAINED_ROLES = ("assistant",)


def escape(text: Column) -> Column:
    """`text` without the opening character of control strings; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """The inverse of `escape`."""
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def text_parts(text: Column) -> Column:
    """A plain text as the only part of its turn."""
    nothing = F.lit(None)
    part = F.struct(F.lit("text").alias("kind"), text.alias("text"), nothing.alias("ref"), nothing.alias("units"))
    return F.array(part.cast(PART_TYPE))


def _visit(part: Column, kinds: Sequence[str]) -> Column:
    """The formatted form of one part."""
    placeholder = F.concat(F.lit("⟦"), F.when(part["kind"].isin(*kinds), part["kind"]).otherwise("file"), F.lit("⟧"))
    return F.when(_is_text(part), escape(part["text"])).otherwise(placeholder)


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def format_conversations(
    turns: DataFrame,
    tokens_per_unit: Mapping[str, int] = TOKENS_PER_UNIT,
    trained_roles: Sequence[str] = TRAINED_ROLES,
) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, parts array of PART_TYPE).

    Returns conv_id, formatted (string), loss_mask (array of start and length in
    characters, the spans a model is trained on: the contents of turns by
    `trained_roles`) and attachments (array of turn, kind, ref, tokens, in the
    order of their placeholders).

    A null role, text or list of parts counts as empty, and a part without a kind as
    text.  Attachments of a kind not in `tokens_per_unit` get the placeholder
    ⟦file⟧ and 0 tokens; without units, one unit is assumed.  Turns go by number,
    those without one first; turns with the same number go by role and content, and
    repeated rows are kept.  Rows without a conv_id form one conversation, as in any
    grouping.  Other columns are ignored.  A conversation is one output row, so it
    has to fit into one.
    """
    kinds = list(tokens_per_unit)
    costs = F.create_map(*[F.lit(x) for pair in tokens_per_unit.items() for x in pair])
    parts = F.filter(F.coalesce(F.col("parts"), F.array().cast(f"array<{PART_TYPE}>")), lambda p: p.isNotNull())
    pieces = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts")).select(
        "conv_id",
        "turn",
        "role",
        F.array_join(F.transform("parts", lambda p: _visit(p, kinds)), "").alias("body"),
        F.transform(
            F.filter("parts", lambda p: ~_is_text(p)),
            lambda p: F.struct(
                F.col("turn").alias("turn"),
                p["kind"].alias("kind"),
                p["ref"].alias("ref"),
                (F.coalesce(p["units"], F.lit(1)) * F.coalesce(F.get(F.map_values(F.map_filter(costs, lambda k, _: k == p["kind"])), F.lit(0)), F.lit(0))).cast("long").alias("tokens"),
            ),
        ).alias("attachments"),
    )
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    pieces = pieces.select(
        "*",
        F.concat(head, "body", F.lit(END)).alias("piece"),
        F.length(head).alias("head_length"),
        F.length("body").cast("long").alias("body_length"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    before = F.coalesce(F.sum(F.length("piece").cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = pieces.select("*", F.row_number().over(in_order).alias("n"), (before + F.col("head_length")).alias("start"))
    grouped = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("n", "piece", "role", "start", "body_length", "attachments"))).alias("t")
    )
    return grouped.select(
        "conv_id",
        F.array_join(F.transform("t", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(
            F.filter("t", lambda t: t["role"].isin(*trained_roles)),
            lambda t: F.struct(t["start"].alias("start"), t["body_length"].alias("length")),
        ).alias("loss_mask"),
        F.flatten(F.transform("t", lambda t: t["attachments"])).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text); attachments stay as placeholders."""
    pieces = F.split(formatted, F.lit(END))  # the last one is what follows the last turn: nothing
    pieces = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    return F.transform(
        pieces,
        lambda piece: F.struct(
            unescape(F.substring_index(F.substr(piece, F.lit(len(TURN) + 1)), SAYS, 1)).alias("role"),
            unescape(F.substring_index(piece, SAYS, -1)).alias("text"),
        ),
    )


def trained_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    spans = F.transform(loss_mask, lambda s: F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))
    return unescape(F.array_join(spans, ""))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain-text `turns` (conv_id, turn, role, text) and digest what reads back.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for
    each turn), loss_chars and loss_sha256 (of the text under the loss mask) and
    formatted_chars.  Comparing them with digests of the source shows that nothing
    was lost or altered.
    """
    formatted = format_conversations(turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    read = formatted.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        trained_text(F.col("formatted"), F.col("loss_mask")).alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
