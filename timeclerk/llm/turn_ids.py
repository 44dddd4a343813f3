"""Conversations as sequences of fixed-width turn ids.

A turn's id is big-endian: 16 bytes of a SHA-256 digest of its role and text, then
the number of UTF-8 bytes in its text as four bytes.  Equal turns have equal ids,
so sequences of turns compare and share prefixes like byte strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_BYTES = 20


def hex_id(role: Column, text: Column) -> Column:
    """The id of a turn as hexadecimal digits; a null role or text counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    both = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.substring(F.sha2(both, 256), 1, 32), F.lpad(F.hex(F.octet_length(text)), 8, "0"))


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text): conv_id, key (binary, its turn ids in a row).

    Turns go by number, those without one first; equal numbers go by role, then by id.
    Repeated rows are repeated turns.  Rows without a conv_id are left out.  Every
    conv_id of `conversations` gets a row too, with an empty key if it has no turns.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), hex_id(F.col("role"), F.col("text")).alias("id"))
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(conv_id, turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conv_id), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.unhex(F.array_join("t.id", "")).alias("key"))
