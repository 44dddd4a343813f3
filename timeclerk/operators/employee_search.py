"""A stored index for finding employees by any part of their card, account, name or class.

Every identity has one row for each distinct run of three characters in its search text, and
for the shorter ends of that text.  The rows are stored in the order of these pieces, so a
search reads the pages of one piece: the rarest of those in the term.  Shorter terms are
beginnings of pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeclerk.operators.punches import IDENTITY

PIECE_LENGTH = 3


def search_text() -> Column:
    """What a search looks at: an identity's columns in lower case, joined by spaces, without nulls."""
    return F.lower(F.concat_ws(" ", *[F.col(c) for c in IDENTITY]))


def employee_index(identities: DataFrame) -> DataFrame:
    """The index of all distinct `identities`: their columns, piece, and place (0 on one row of each identity)."""
    starts = F.sequence(F.lit(1), F.greatest(F.length("_text"), F.lit(1)))
    pieces = F.array_distinct(F.transform(starts, lambda at: F.substring(F.col("_text"), at, F.lit(PIECE_LENGTH))))
    rows = identities.select(*IDENTITY).distinct().withColumn("_text", search_text())
    # The account splits pieces that nearly everyone has.
    return rows.select(*IDENTITY, F.posexplode(pieces).alias("place", "piece")).repartitionByRange("piece", "account_id").sortWithinPartitions("piece")


def find_employees(index: DataFrame, term: str) -> DataFrame:
    """The identities in a stored `employee_index` whose search text contains `term`, ignoring case; all for an empty term."""
    term = term.lower()
    if not term:
        found = index.where("place = 0")
    elif len(term) < PIECE_LENGTH:
        found = index.where(F.col("piece").startswith(term)).dropDuplicates(IDENTITY)
    else:
        pieces = {term[at : at + PIECE_LENGTH] for at in range(len(term) - PIECE_LENGTH + 1)}
        rows = index.where(F.col("piece").isin(sorted(pieces))).groupBy("piece").count().orderBy("count", "piece").collect()
        if len(rows) < len(pieces):
            return index.select(*IDENTITY).limit(0)
        found = index.where(F.col("piece") == rows[0]["piece"]).where(search_text().contains(term))
    return found.select(*IDENTITY)
