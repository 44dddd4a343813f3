"""Mix sources to target weights in fixed-length blocks of words.

1. Every source has a weight; its target is its share of all words, held to at
   most `max_repeats` times what the source has.
2. The documents of a source, in a pseudorandom order, are packed end to end
   into blocks of `block_words` words.
3. Each source receives as many slots of the mix as its target fills blocks.  All
   slots are dealt over the output shards by a pseudorandom permutation, so the
   source counts of a shard are a multinomial draw that is conditioned on exact
   totals: no source drifts from its target.
4. A slot's number within its source goes through a pseudorandom permutation of
   the source's blocks, one for each pass over them, and slots and blocks are
   joined by block number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeclerk.functions.joins import checked_broadcast
from timeclerk.llm.storage import staged, word_count

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 64
SHARD_SLOTS = 16_384
# Slots are made from one row per source; longer runs of slots are first cut into stretches of this length.
STRETCH = 16_384
SHUFFLE_ROUNDS = 12
# Packing sorts each source in this many parts. The order, and with it the result, doesn't depend on their number.
PACKING_PARTS = 4_096


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source of `sizes` (source, size): source_size, source_no and target (double), in words.

    Sources in code point order, null last, take `weights` in turn and share the
    sum of all sizes.  A target stops at `max_repeats` times its source's size and
    the excess goes to the other sources by weight, until none is above.  As every
    source below its limit then has the same target per weight, sorting by limit
    per weight shows at once which sources are limited.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights)).cast("int"))
    limit = F.col("source_size") * float(max_repeats)
    ranked = totals.withColumn("source_no", F.row_number().over(by_name) - 1).withColumns({"weight": weight, "limit": limit})

    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / F.sum("weight").over(onward))
    limited = F.col("limit") <= F.col("level") * F.col("weight")
    level = level.withColumn("common", F.first(F.when(~limited, F.col("level")), ignorenulls=True).over(everything))
    target = F.when(limited, F.col("limit")).otherwise(F.col("common") * F.col("weight"))
    return level.select("source", "source_no", "source_size", target.alias("target"))


def shuffled(index: Column, size: Column, seed: Column) -> Column:
    """Image of `index` under a pseudorandom permutation of 0 .. size-1 that `seed` selects.

    Each round pairs the numbers up by reflection in a random point and swaps a pair,
    or not, by a hash of the pair.  That is a permutation for any size.
    """

    def swap(at: Column, turn: Column) -> Column:
        other = F.pmod(F.xxhash64(seed, turn) - at, size)
        swaps = F.xxhash64(seed, turn, F.greatest(at, other)) % 2 == 0
        return F.when(swaps, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), swap)


def packed(sizes: DataFrame) -> DataFrame:
    """`sizes` (with source_no and size) plus `start`, each row's first word in its source's packed order."""
    order = F.xxhash64("doc_id", "size")
    parts = sizes.withColumns({"_order": order, "_part": F.shiftright(order, 64 - PACKING_PARTS.bit_length() + 1)})
    in_part = Window.partitionBy("source_no", "_part").orderBy("_order", "doc_id", "size")
    ends = parts.withColumn("_end", F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    by_part = Window.partitionBy("source_no").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.groupBy("source_no", "_part").agg(F.sum("size").alias("_words"))
    bases = bases.select("source_no", "_part", F.coalesce(F.sum("_words").over(by_part), F.lit(0)).alias("_base"))
    start = F.col("_base") + F.col("_end") - F.col("size")
    # Both sides grow with the documents, and `ends` already lies as this join needs it.
    return ends.join(bases.hint("merge"), ["source_no", "_part"]).withColumn("start", start).drop("_order", "_part", "_end", "_base")


def drawn_slots(
    targets: DataFrame,
    block_words: int = BLOCK_WORDS,
    max_repeats: int = MAX_REPEATS,
    shard_slots: int = SHARD_SLOTS,
    seed: int = 0,
) -> DataFrame:
    """Slots of the mix: source_no, turn (pass over the source), block, shard and slot."""
    blocks = F.ceil(F.col("source_size") / block_words)
    wanted = F.round(F.col("target") * blocks / F.col("source_size")).cast("long")
    quotas = targets.where("source_size > 0").select(
        "source_no", blocks.alias("blocks"), F.least(wanted, blocks * max_repeats).alias("slots")
    )
    by_source = Window.orderBy("source_no")
    quotas = quotas.withColumns(
        {
            "first": F.coalesce(F.sum("slots").over(by_source.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
            "all_slots": F.sum("slots").over(by_source.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        }
    ).where("slots > 0")
    stretches = quotas.withColumn("stretch", F.explode(F.sequence(F.lit(0), F.expr(f"(slots - 1) div {STRETCH}"))))
    begin = F.col("stretch") * STRETCH
    number = F.explode(F.sequence(begin, F.least(begin + STRETCH, F.col("slots")) - 1))
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = stretches.repartition(tasks, "source_no", "stretch").withColumn("number", number)
    place = shuffled(F.col("first") + F.col("number"), F.col("all_slots"), F.lit(seed))
    turn = F.expr("number div blocks")
    block = shuffled(F.col("number") % F.col("blocks"), F.col("blocks"), F.xxhash64(F.lit(seed), "source_no", turn))
    return numbered.select("source_no", turn.alias("turn"), block.alias("block"), place.alias("place")).select(
        "source_no",
        "turn",
        "block",
        F.expr(f"place div {shard_slots}").alias("shard"),
        (F.col("place") % shard_slots).alias("slot"),
    )


def block_pieces(documents: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Packed documents (with start and size) cut at block borders: adds block, first_word (within the document) and words."""
    last = F.expr(f"(start + size - 1) div {block_words}")
    pieces = documents.where("size > 0").withColumn("block", F.explode(F.sequence(F.expr(f"start div {block_words}"), last)))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    return pieces.withColumns({"first_word": begin - F.col("start"), "words": end - begin})


def sized(documents: DataFrame) -> DataFrame:
    """doc_id, source and size in words of every document, written once since several steps read it."""
    return staged(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document_sizes")


def numbered_sizes(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """`sizes` with the columns of their source's row of `targets`."""
    named = checked_broadcast(targets.withColumnRenamed("source", "_source"))
    return sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mix_shares(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> DataFrame:
    """What the mix takes of every row of `documents` (doc_id, source, text).

    Returns doc_id, size, source_size, target (of its source) and taken, all in
    words; taken counts repeats and is at most `max_repeats` times size.  A null text
    has no words, and null is a source of its own.  Repeated rows are packed and drawn
    one by one.  Reruns over the same rows take the same words.
    """
    sizes = sized(documents)
    targets = staged(source_targets(sizes, weights, max_repeats), "source_targets")
    placed = packed(numbered_sizes(sizes.where("size > 0"), targets))
    times = drawn_slots(targets, block_words, max_repeats, seed=seed).groupBy("source_no", "block").agg(F.count("*").alias("times"))
    row = ["source_no", "start", "doc_id", "size", "source_size", "target"]  # no two rows with words share a start
    taken = (
        block_pieces(placed.select(row), block_words)
        .join(times.hint("merge"), ["source_no", "block"], "left")  # made from a tiny table, but not small itself
        .groupBy(row)
        .agg(F.coalesce(F.sum(F.col("words") * F.col("times")), F.lit(0)).alias("taken"))
    )
    columns = ["doc_id", "size", "source_size", "target", "taken"]
    empty = numbered_sizes(sizes.where("size = 0"), targets).withColumn("taken", F.lit(0).cast("long"))
    return taken.select(columns).unionByName(empty.select(columns))


def mixed_blocks(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_slots: int = SHARD_SLOTS,
    seed: int = 0,
) -> DataFrame:
    """The mix laid out by output shard: one row per slot, with shard, slot, source, n_words and text.

    Every shard but the last has `shard_slots` slots, numbered from 0, and its own draw of
    source counts, so each shard is a small copy of the whole mix.  A text holds the words of
    one block, joined by single spaces; only the last block of a source can be shorter than
    `block_words`.  Null is a source of its own, null and empty texts give no words, and
    repeated rows are packed one by one.
    """
    rows = documents.select("doc_id", "source", "text", F.monotonically_increasing_id().alias("row_id"), word_count(F.col("text")).alias("size"))
    rows = staged(rows.where("size > 0"), "mix_input")
    sizes = rows.drop("text")
    targets = staged(source_targets(sizes, weights, max_repeats), "source_targets")
    placed = packed(numbered_sizes(sizes, targets)).select("source_no", "start", "size", "row_id")
    slots = drawn_slots(targets, block_words, max_repeats, shard_slots, seed).groupBy("source_no", "block")
    slots = slots.agg(F.collect_list(F.struct("shard", "slot")).alias("slots"))  # one for each pass over the source
    pieces = block_pieces(placed, block_words).join(slots.hint("merge"), ["source_no", "block"]).groupBy("row_id", "source_no")
    pieces = pieces.agg(F.collect_list(F.struct("block", "slots", "start", "first_word", "words")).alias("pieces"))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def cut(w: Column, p: Column) -> Column:
        text = F.array_join(F.slice(w, (p["first_word"] + 1).cast("int"), p["words"].cast("int")), " ")
        return F.struct(p["block"].alias("block"), p["slots"].alias("slots"), p["start"].alias("start"), p["words"].alias("words"), text.alias("piece"))

    # As below, the outer transform has every text split once.
    texts = F.flatten(F.transform(F.array(words), lambda w: F.transform("pieces", lambda p: cut(w, p))))
    blocks = rows.join(pieces, "row_id").select("source_no", "source", F.inline(texts)).groupBy("source_no", "source", "block")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("start", "piece"))), lambda p: p["piece"])
    blocks = blocks.agg(F.first("slots").alias("slots"), F.sum("words").alias("n_words"), F.array_join(in_order, " ").alias("text"))
    return blocks.select("source", "n_words", "text", F.inline("slots")).select("shard", "slot", "source", "n_words", "text")


def mixed_documents(documents: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix as documents, in the columns of `documents`.

    A document comes back once for each pass over its source that draws any of its
    blocks, holding the words of the drawn blocks in their order.  A pass that draws
    the whole document returns its text unchanged; in any other the words are joined
    by single spaces.  Documents without words have nothing to mix and stay as they
    are.  Other columns are repeated unchanged, but n_chars follows the text.
    """
    columns = documents.columns
    rows = staged(
        documents.select(F.struct(*[documents[f"`{c}`"] for c in columns]).alias("row")).select(
            "row", F.monotonically_increasing_id().alias("row_id"), word_count(F.col("row.text")).alias("size")
        ),
        "mix_input",
    )
    sizes = rows.select("row_id", F.col("row.doc_id").alias("doc_id"), F.col("row.source").alias("source"), "size")
    targets = staged(source_targets(sizes), "source_targets")
    placed = packed(numbered_sizes(sizes.where("size > 0"), targets)).select("source_no", "start", "size", "row_id")
    slots = drawn_slots(targets, block_words, seed=seed).select("source_no", "turn", "block")
    drawn = (
        block_pieces(placed, block_words)
        .join(slots.hint("merge"), ["source_no", "block"])
        .groupBy("row_id", "turn")
        .agg(F.sum("words").alias("drawn_words"), F.array_sort(F.collect_list(F.struct("first_word", "words"))).alias("pieces"))
    )
    words = F.filter(F.split(F.col("row.text"), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    # Bound to a name by the outer transform, so that a text is split once and not for every piece.
    cut = F.get(
        F.transform(
            F.array(words),
            lambda w: F.array_join(
                F.flatten(F.transform("pieces", lambda p: F.slice(w, (p["first_word"] + 1).cast("int"), p["words"].cast("int")))), " "
            ),
        ),
        0,
    )
    text = F.when(F.col("drawn_words") == F.col("size"), F.col("row.text")).otherwise(cut)
    mixed = rows.where("size > 0").join(drawn, "row_id").select(F.col("row").alias("row"), text.alias("mixed_text"))
    empty = rows.where("size = 0").select("row", F.col("row.text").alias("mixed_text"))
    changed = {"text": F.col("mixed_text")}
    if "n_chars" in columns:
        changed["n_chars"] = F.when(F.col("row.n_chars").isNotNull(), F.length("mixed_text").cast(documents.schema["n_chars"].dataType))
    return mixed.unionByName(empty).select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in columns])
