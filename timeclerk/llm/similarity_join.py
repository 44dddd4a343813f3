"""Join documents whose word n-grams are similar, with MinHash signatures.

Every text gets `trees` signatures, each the hash of several MinHash values.  Texts with
an equal signature meet in a group, and the signatures are as long as they can be while
a pair at the wanted similarity still meets in some group with the wanted recall.

All pairs of a group are compared on their whole shingle sets.  A large group is dealt
into blocks, and every pair of blocks is a cell of its own, so no task holds the group.
A cell passes on a count and a connection for each text, not a row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeclerk.functions.joins import checked_broadcast
from timeclerk.llm.components import connected_components
from timeclerk.llm.storage import staged
from timeclerk.llm.words import ALPHANUMERIC, BASE, SLICE_BYTES, TextSlice, grams, mixed, text_slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.995
TREES = 16
DEPTH = 8
# A cell compares the texts of at most two blocks of about this size.
BLOCK_TEXTS = 256
# Entries of the matrix of texts and shingles that are filled at a time.
ENTRIES_AT_ONCE = 1 << 22


def prefix_lengths(similarity: float = SIMILARITY, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> list[int]:
    """How many of `depth` MinHash values can make up a signature: all, then the most that reach `recall`.

    Two texts share the first k values in one tree with probability similarity^k.
    """
    for length in range(depth, 0, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return [depth, length] if length < depth else [depth]
    raise ValueError("this recall needs more trees")


def shingles(texts: TextSlice, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `words` words, lower-cased, and the text each belongs to, in text order.

    A text with fewer words, but not none, has one shingle: all of them.
    """
    begins, ends = texts.spans(ALPHANUMERIC)
    hashes = texts.hashes(begins, ends, lower=True)
    firsts = texts.first_of(begins)
    values, places = grams(hashes, firsts, words)
    owners = np.searchsorted(firsts, places, "right") - 1
    n_words = np.diff(firsts)
    short = np.flatnonzero((n_words > 0) & (n_words < words))
    if len(short):
        whole = n_words[short].astype(np.uint64)
        for n in range(words - 1):
            more = n < n_words[short]
            whole[more] = whole[more] * np.uint64(BASE) + hashes[firsts[short[more]] + n]
        values, owners = np.concatenate([values, mixed(whole)]), np.concatenate([owners, short])
        order = np.argsort(owners, kind="stable")
        values, owners = values[order], owners[order]
    return values, owners


def _signer(trees: int, length: int):
    """A task function that replaces texts by their `trees` signatures, each made of `length` MinHash values."""
    factors = mixed(np.arange(1, trees * length + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                values, owners = shingles(texts)
                rest = [batch.column(c).slice(texts.first_row, len(texts)) for c in ("doc_id", "text_key")]
                heads = np.flatnonzero(np.diff(owners, prepend=-1))
                labels = np.zeros((len(heads), trees), np.uint64)
                small = (values >> np.uint64(32)).astype(np.uint32)
                for tree in range(trees if len(heads) else 0):
                    signature = np.full(len(heads), tree + 1, np.uint64)
                    for n in range(length):
                        least = np.minimum.reduceat(small * factors[tree * length + n], heads)
                        signature = mixed(signature * np.uint64(BASE) + least)
                    labels[:, tree] = signature
                sizes = np.zeros(len(texts), np.int64)
                sizes[owners[heads]] = trees
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(labels.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays([*rest, lists], ["doc_id", "text_key", "labels"])

    return sign


def similarities(values: np.ndarray, owners: np.ndarray, count: int) -> np.ndarray:
    """Jaccard similarity of all pairs among `count` shingle sets, values[i] being in the set owners[i]."""
    _, columns = np.unique(values, return_inverse=True)
    columns, owners = np.divmod(np.unique(columns * count + owners), count)
    sizes = np.bincount(owners, minlength=count)
    common = np.bincount(columns)[columns] > 1
    columns, owners = columns[common], owners[common]
    columns = np.cumsum(np.diff(columns, prepend=-1) > 0) - 1
    n_columns = columns[-1] + 1 if len(columns) else 0
    shared = np.zeros((count, count))
    width = max(1, ENTRIES_AT_ONCE // count)
    for begin in range(0, n_columns, width):
        low, high = np.searchsorted(columns, [begin, begin + width])
        held = np.zeros((count, min(width, n_columns - begin)), np.float32)
        held[owners[low:high], columns[low:high] - begin] = 1
        shared += held @ held.T
    return shared / np.maximum(sizes[:, None] + sizes - shared, 1)


def _connected(near: np.ndarray) -> np.ndarray:
    """For each text, the first one that it is connected with; near[i, j] tells whether i and j are linked, and near[i, i] is true."""
    first = np.arange(len(near))
    while True:
        following = np.where(near, first, len(near)).min(axis=1)
        following = following[following]
        if (following == first).all():
            return first
        first = following


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows, sorted by cell, in parts of about SLICE_BYTES that hold whole cells, and where the cells of a part begin and end."""

    def parts(rows: pa.Table, borders: np.ndarray) -> Iterator[tuple[pa.Table, np.ndarray]]:
        sizes = np.concatenate([[0], np.cumsum(pc.binary_length(rows["text"]).to_numpy(), dtype=np.int64)])[borders]
        cell = 0
        while cell < len(borders) - 1:
            end = max(cell + 1, int(np.searchsorted(sizes, sizes[cell] + SLICE_BYTES, "right")) - 1)
            yield rows.slice(borders[cell], borders[end] - borders[cell]), borders[cell : end + 1] - borders[cell]
            cell = end

    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = (rows if rest is None else pa.concat_tables([rest, rows])).combine_chunks()
        label, cell = rows["label"].to_numpy(), rows["cell"].to_numpy()
        borders = np.flatnonzero(np.concatenate([[True], (label[1:] != label[:-1]) | (cell[1:] != cell[:-1])]))
        yield from parts(rows, borders)  # up to the last cell, which may go on in the next batch
        rest = rows.slice(borders[-1])
    if rest is not None:
        yield from parts(rest, np.array([0, rest.num_rows]))


def _comparer(similarity: float, trees: int):
    """A task function that compares the texts of each cell.

    For every text with a similar one it returns a text that links connect it with, and the
    number of its links.  A pair that meets in several groups is counted in the first one.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, borders in _whole_cells(batches):
            values, owners = shingles(_whole(rows["text"]))
            places = np.searchsorted(owners, borders)
            nodes, blocks, label = (rows[c].to_numpy() for c in ("node", "block", "label"))
            labels = rows["labels"].combine_chunks().flatten().to_numpy().reshape(-1, trees)
            found = []
            for begin, end, low, high in zip(borders[:-1], borders[1:], places[:-1], places[1:], strict=True):
                near = similarities(values[low:high], owners[low:high] - begin, end - begin) >= similarity
                np.fill_diagonal(near, True)
                linked = np.flatnonzero(near.sum(axis=1) > 1)
                if not len(linked):
                    continue
                near, own, block = near[np.ix_(linked, linked)], labels[begin:end][linked], blocks[begin:end][linked]
                tree = np.flatnonzero(labels[begin] == label[begin])[0]
                counted = near & ~(own[:, None, :tree] == own[None, :, :tree]).any(axis=2)
                if (blocks[begin:end] != blocks[begin]).any():
                    counted &= block[:, None] != block
                np.fill_diagonal(counted, False)
                node = nodes[begin:end][linked]
                found.append((node, node[_connected(near)], counted.sum(axis=1)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found, strict=True)], ["a", "b", "n_links"])

    return compare


def _whole(texts: pa.ChunkedArray) -> TextSlice:
    """All `texts` as one slice."""
    parts = list(text_slices(texts))
    data = np.concatenate([p.data for p in parts])
    sizes = np.concatenate([np.diff(p.offsets) for p in parts])
    return TextSlice(0, data, np.concatenate([[0], np.cumsum(sizes)]))


def _cells(texts: DataFrame) -> DataFrame:
    """The cells in which each text is compared: node, label, cell, and the text's block within the group of that label."""
    met = texts.select("node", F.explode("labels").alias("label"))
    groups = met.groupBy("label").agg(F.count("*").alias("size")).where("size > 1")
    groups = groups.select("label", F.ceil(F.col("size") / BLOCK_TEXTS).alias("blocks"))
    dealt = met.join(groups, "label").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return dealt.select("node", "label", (F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")).alias("cell"), "block")


def similar_documents(
    documents: DataFrame,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    trees: int = TREES,
    depth: int = DEPTH,
) -> DataFrame:
    """Groups of rows of `documents` (doc_id, text) linked by the similarity of their five-word shingles.

    Returns doc_id, class_id and n_links for every row.  Documents share a class when links
    of at least `similarity` (Jaccard) connect them; class_id is the smallest doc_id in it.
    n_links counts the other rows with the same text, plus the different texts that are at
    least that similar to this one.  A pair of texts at the limit is found with a probability
    of `recall` or more, and a closer pair more surely.

    Words are runs of letters and digits, lower-cased.  Texts without a word, null included,
    are linked with nothing and have their own doc_id as class.  Rows without a doc_id take
    part; a class in which no row has one gets null.
    """
    length = prefix_lengths(similarity, recall, trees, depth)[-1]
    id_type = documents.schema["doc_id"].dataType.simpleString()
    keyed = documents.select("doc_id", "text", F.md5("text").alias("text_key"))
    signed = keyed.mapInArrow(_signer(trees, length), f"doc_id {id_type}, text_key string, labels array<bigint>")
    signed = staged(signed, "signatures")
    distinct = signed.where("size(labels) > 0").groupBy("text_key")
    distinct = distinct.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("labels").alias("labels"))
    texts = staged(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct_texts")

    cells = staged(_cells(texts), "cells")
    involved = cells.select("node").distinct().join(texts.drop("copies"), "node")
    same_row = [keyed["text_key"] == involved["text_key"], keyed["doc_id"].eqNullSafe(involved["doc_id"])]
    whole = keyed.join(involved, same_row).select("node", "labels", "text").dropDuplicates(["node"])
    compared = cells.join(whole, "node").repartition("label", "cell").sortWithinPartitions("label", "cell")
    links = staged(compared.mapInArrow(_comparer(similarity, trees), "a bigint, b bigint, n_links bigint"), "links")
    components = connected_components(links.where("a != b"))

    degrees = links.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("degree"))
    grouped = texts.drop("labels").join(components, "node", "left").join(degrees, "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node")).where("copies > 1 OR degree > 0")
    classes = grouped.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    found = grouped.join(classes, "component").select(
        "text_key", "class_id", (F.col("copies") - 1 + F.coalesce("degree", F.lit(0))).alias("n_links"), F.lit(True).alias("grouped")
    )
    return signed.drop("labels").join(found, "text_key", "left").select(
        "doc_id",
        F.when(F.col("grouped"), F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def one_of_each_class(documents: DataFrame) -> DataFrame:
    """The rows of `documents` (doc_id, text, ...) without all but one of each class of similar texts.

    The row with the smallest doc_id stays, null coming first.  Texts that are linked with
    nothing all stay, as do texts without a word.
    """
    text_hash = F.xxhash64("text")
    keyed = documents.select(F.struct("doc_id", text_hash.alias("text_hash")).alias("doc_id"), "text")
    linked = staged(similar_documents(keyed).where("n_links > 0"), "linked_documents")
    marks = linked.groupBy("doc_id").agg((F.first("class_id") == F.first("doc_id")).alias("_stays"), F.count("*").alias("_rows"))
    marks = marks.where("NOT _stays OR _rows > 1").select(F.col("doc_id.doc_id").alias("_id"), F.col("doc_id.text_hash").alias("_hash"), "_stays")

    def same(listed: DataFrame) -> Column:
        return documents["doc_id"].eqNullSafe(listed["_id"]) & (F.xxhash64(documents["text"]) == listed["_hash"])

    # Marks are two numbers each. While they are few, no text is shuffled; repeated rows are rare at any size.
    repeats, marks = checked_broadcast(marks.where("_stays")), checked_broadcast(marks)
    alone = documents.join(marks, same(marks), "left_anti")
    repeated = documents.join(repeats, same(repeats), "left_semi").dropDuplicates(["doc_id", "text"])
    return alone.unionByName(repeated)
