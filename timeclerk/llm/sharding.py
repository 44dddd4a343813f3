"""Consistent placement of rows on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized
table.  The shards take turns, each claiming the next slot of its order that is
still free, until the table is full.  A row's key hashes to a slot, and the slot
names its shard.  Slots are shared out evenly, and adding or removing a shard
moves little more than that shard's own rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclerk.llm.storage import replace_columns

# A prime. With up to 650 shards, the shares differ by at most one hundredth.
TABLE_SLOTS = 65_537


def claimed_slots(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[int]:
    """For each slot, the position in `shards` of the shard that claimed it.

    The table's size is a setting, so this runs in the driver in a bounded time.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct names, at least one")
    if slots <= len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime above the number of shards")
    following, steps = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        following.append(int.from_bytes(digest[:8], "big") % slots)
        steps.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owner = [-1] * slots
    free = slots
    while True:
        for shard, step in enumerate(steps):
            slot = following[shard]
            while owner[slot] >= 0:
                slot = (slot + step) % slots
            owner[slot] = shard
            following[shard] = (slot + step) % slots
            free -= 1
            if not free:
                return owner


def lookup_table(spark: SparkSession, shards: Sequence[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """The filled table as rows (slot, shard_no, shard)."""
    owners = F.split(F.lit(",".join(map(str, claimed_slots(shards, slots)))), ",")
    names = F.array(*[F.lit(name) for name in shards])
    return (
        spark.range(1)
        .select(F.posexplode(owners).alias("slot", "owner"))
        .select("slot", F.col("owner").cast("int").alias("shard_no"))
        .select("slot", "shard_no", F.get(names, F.col("shard_no")).alias("shard"))
    )


def place(rows: DataFrame, key: Column, shards: Sequence[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """`rows` with the columns shard_no (int) and shard (string).

    Rows with equal keys share a shard, however often they repeat.  Only the
    lookup table, whose size is the setting `slots`, is broadcast; the rows are
    not shuffled.  Columns already named shard_no or shard are replaced.  A key
    that is null throughout hashes like any other value, so callers who expect
    many null ids pass a key with further columns.
    """
    table = lookup_table(rows.sparkSession, shards, slots)
    table = table.select(F.col("slot").alias("_slot"), F.struct("shard_no", "shard").alias("_claim"))
    placed = replace_columns(rows, {"_slot": F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")})
    placed = placed.join(F.broadcast(table), "_slot").drop("_slot")
    return replace_columns(placed, {"shard_no": F.col("_claim.shard_no"), "shard": F.col("_claim.shard")}).drop("_claim")


def document_key(documents: DataFrame) -> Column:
    """The document id; for rows without one, a hash of their small columns, which spreads them."""
    return F.coalesce(documents["doc_id"], F.xxhash64(documents["source"], documents["lang"], documents["n_chars"]))
