"""Packing of tokenized documents into sequences of equal length with little padding.

Documents are tokenized once and cut only where they are longer than a sequence.  How
many pieces there are of each length is all that planning needs: column generation finds
patterns of lengths that fill a sequence, and how often to use each.  Ordered by length,
every piece has a rank.  A pattern's place stands for a run of ranks, so each piece finds
its sequence and offset from its own rank and the plan, without another shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeclerk.functions.joins import checked_broadcast
from timeclerk.llm.cutting_stock import cutting_plan
from timeclerk.llm.storage import staged
from timeclerk.llm.token_ids import ID_TYPE, WordTokenizer

# Lengths are planned in steps of this many tokens, so a piece may leave up to 15 unused.
GRAIN = 16
# A sequence padded by more than this share is cut into sequences whose lengths are powers of two, which need no padding.
MOST_PADDING = 1 / 32
# Task output is handed on in batches of about this many bytes of ids.
BATCH_BYTES = 8 << 20

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, place long"
PACKED = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, room: int = 4096) -> DataFrame:
    """The pieces of `documents` (doc_id, text) in sequences of at most `room` tokens, a power of two.

    `tokenizer` is the path of a tokenizer's JSON file, for a tokenizer that drops white space.
    A document's tokens are those of its text, then `end_id`.  Returns one row per piece: doc_id,
    start (its document's tokens before it), length, doc_tokens, ids (little-endian 32-bit numbers),
    sequence_id, and offset within the sequence.  Offsets leave no gaps.

    A null or empty text has only the end token.  Repeated rows are packed as often as they occur,
    and rows without a doc_id too.  Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = texts.mapInArrow(lambda batches: _pieces(batches, definition, end_id, room), PIECES)
    pieces = staged(pieces.withColumn("part", F.spark_partition_id()), "packing")

    counts = staged(pieces.groupBy("length", "part").count(), "packing")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    lengths = np.zeros(room + 1, np.int64)
    for length, count in counts.groupBy("length").agg(F.sum("count")).collect():  # at most `room` rows
        lengths[length] = count
    plan = PackingPlan.for_lengths(lengths)
    ranked = pieces.join(checked_broadcast(before), ["length", "part"]).withColumn("place", F.col("place") + F.col("before"))
    return ranked.select(*[field.split()[0] for field in PIECES.split(", ")]).mapInArrow(lambda batches: _packed(batches, plan), PACKED)


def _pieces(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, room: int) -> Iterator[pa.RecordBatch]:
    """Tokenized pieces; `place` numbers those of equal length within the task."""
    tokenizer, end = WordTokenizer(definition), np.array([end_id], ID_TYPE).tobytes()
    places = np.zeros(room + 1, np.int64)
    step = room * ID_TYPE.itemsize
    rows, size = [], 0
    for batch in batches:
        for start in range(0, len(batch), 200):
            part = batch.slice(start, 200)
            for doc_id, ids in zip(part["doc_id"].to_pylist(), tokenizer.encode(part["text"].to_pylist())):
                ids += end
                for at in range(0, len(ids), step):
                    piece = ids[at : at + step]
                    length = len(piece) // ID_TYPE.itemsize
                    rows.append((doc_id, at // ID_TYPE.itemsize, length, len(ids) // ID_TYPE.itemsize, piece, places[length]))
                    places[length] += 1
                    size += len(piece) + 50
                    if size > BATCH_BYTES:
                        yield _batch(rows, PIECES)
                        rows, size = [], 0
    yield _batch(rows, PIECES)


@dataclass
class PackingPlan:
    """Where the pieces of every rank go.

    Pieces are ranked by length.  Place i of the plan takes the ranks from firsts[i] on, one for
    each of its pattern's sequences.  `patterns` gives each place's pattern, `begins` the first
    place of each pattern (and their number at the end), and `sequences` its first sequence id.
    """

    ends: np.ndarray  # ends[n]: how many pieces have at most n tokens
    order: np.ndarray  # the places by their first rank
    firsts: np.ndarray
    patterns: np.ndarray
    begins: np.ndarray
    sequences: np.ndarray

    @classmethod
    def for_lengths(cls, counts: np.ndarray) -> PackingPlan:
        """`counts` says how many pieces there are of each length."""
        room = len(counts) - 1
        grain = min(GRAIN, room)
        ends = np.cumsum(counts)
        classes = np.bincount((np.arange(room + 1) + grain - 1) // grain, counts).astype(np.int64)
        sizes = np.flatnonzero(classes)
        following = np.concatenate([[0], np.cumsum(classes[sizes])])[:-1]  # the next free rank of each size
        firsts, patterns, begins, sequences, next_id = [], [], [0], [], 0
        for number, (pattern, times) in enumerate(cutting_plan(sizes, classes[sizes], room // grain)):
            for size in np.flatnonzero(pattern):
                for _ in range(pattern[size]):
                    firsts.append(following[size])
                    patterns.append(number)
                    following[size] += times
            begins.append(len(firsts))
            sequences.append(next_id)
            next_id += times * room.bit_length()  # a sequence may be cut into as many as its length has binary digits
        firsts = np.array(firsts, np.int64)
        return cls(ends, np.argsort(firsts), firsts, np.array(patterns, np.int64), np.array(begins), np.array(sequences, np.int64))

    def place(self, length: int, place: int) -> Iterator[tuple[int, int, int]]:
        """Where the piece goes that is number `place` among those of its length: (sequence_id, offset, tokens) for each part of it."""
        room = len(self.ends) - 1
        rank = self.ends[length - 1] + place
        at = self.order[np.searchsorted(self.firsts, rank, "right", sorter=self.order) - 1]
        pattern, turn = self.patterns[at], rank - self.firsts[at]
        begin, end = self.begins[pattern], self.begins[pattern + 1]
        lengths = np.searchsorted(self.ends, self.firsts[begin:end] + turn, "right")
        offset, total = int(lengths[: at - begin].sum()), int(lengths.sum())
        sequence_id = int(self.sequences[pattern] + turn * room.bit_length())
        if total >= room * (1 - MOST_PADDING) or total & (total - 1) == 0:
            yield sequence_id, offset, length
            return
        block = 0  # where the current power of two begins
        for digit in range(total.bit_length() - 1, -1, -1):
            size = total & (1 << digit)
            first, last = max(offset, block), min(offset + length, block + size)
            if first < last:
                yield sequence_id + digit, first - block, last - first
            block += size


def _packed(batches: Iterator[pa.RecordBatch], plan: PackingPlan) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, start, length, doc_tokens, ids, place in zip(*(column.to_pylist() for column in batch.columns)):
            done = 0
            for sequence_id, offset, tokens in plan.place(length, place):
                part = ids[done * ID_TYPE.itemsize : (done + tokens) * ID_TYPE.itemsize]
                rows.append((doc_id, start + done, tokens, doc_tokens, part, sequence_id, offset))
                done += tokens
        yield _batch(rows, PACKED)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows in the order of the columns of `schema`, whose types are long and binary."""
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    arrays = [pa.array(list(column), pa.int64() if kind == "long" else pa.binary()) for column, (_, kind) in zip(columns, fields)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def packed_pieces(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """`documents` packed with the vocabulary `word_bpe_49k.json` of `folder`, which defaults to TOKENIZER_DIR.

    Returns doc_id, start, length, ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens, sequence_id and offset.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(documents, path, end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
