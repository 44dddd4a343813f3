"""Find benchmark passages in a corpus with a distributed positional inverted index.

The index is a Parquet table.  Each row is a segment: some documents with the
places of every word in them, as one list of places per term.  Places count on from
document to document with a gap between two, so no phrase matches across a border.

A phrase is looked up from its rarest term.  The places of that term, less its
offset in the phrase, are the places where the phrase could start; the lists of the
other terms, from rare to common, are intersected with them in turn.  A proximity
match lets every other word stand a few places off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeclerk.llm.storage import staged
from timeclerk.llm.words import ALPHANUMERIC, text_slices

WINDOW_WORDS = 10
NEAR_PLACES = 2
# Test texts are searched for in blocks of about this many bytes. A block is sent to every task, in some five times its size.
BLOCK_BYTES = 16 << 20
# So many windows are put in order of rarity at a time.
ORDERED_WINDOWS = 1 << 16

SEGMENT_SCHEMA = "segment string, documents array<struct<doc_id:{id_type},n_words:bigint>>, terms binary, counts binary, places binary"
MATCH_SCHEMA = "segment string, document int, item_id string, exact boolean, first bigint, last bigint"


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One segment for every slice of texts."""
    part, number = TaskContext.get().partitionId(), 0
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            begins, ends = texts.spans(ALPHANUMERIC)
            n_words = np.diff(texts.first_of(begins))
            places = np.arange(len(begins)) + np.repeat(np.arange(len(texts)), n_words)
            terms = texts.hashes(begins, ends, lower=True)
            order = np.argsort(terms, kind="stable")
            terms, counts = np.unique(terms[order], return_counts=True)
            ids = batch.column("doc_id").slice(texts.first_row, len(texts))
            documents = pa.StructArray.from_arrays([ids, pa.array(n_words, pa.int64())], ["doc_id", "n_words"])
            steps = np.diff(places[order], prepend=0).astype(np.int32)  # small numbers, which compress well
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([f"{part}-{number}"]),
                    pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), documents),
                    *[pa.array([x.tobytes()], pa.binary()) for x in (terms, counts.astype(np.int32), steps)],
                ],
                ["segment", "documents", "terms", "counts", "places"],
            )
            number += 1


def build_index(documents: DataFrame) -> DataFrame:
    """Index every word of `documents` (doc_id, text), lower-casing A-Z; a null text has no words.

    The index is written once to the shared folder, and serves any number of searches.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return staged(documents.select("doc_id", "text").mapInArrow(_index, SEGMENT_SCHEMA.format(id_type=id_type)), "phrase_index")


@dataclass
class Phrases:
    """The windows of a block of test texts.

    `terms` are the sorted term hashes, and `words` the words of all texts in a row, as
    positions in `terms`.  Window i begins at `begin[i]` there, and row i of `offsets` lists
    the places of its words in it, from the rarest.  Where a text is shorter than a window,
    its rarest word is repeated.
    """

    terms: np.ndarray
    words: np.ndarray
    items: list[str]
    item: np.ndarray
    begin: np.ndarray
    length: np.ndarray
    offsets: np.ndarray

    def numbers(self, windows: np.ndarray | slice, n: int) -> np.ndarray:
        """The n-th rarest word of each of `windows`, as its position in `terms`."""
        return self.words[self.begin[windows] + self.offsets[windows, n]]


def _windows(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Term hashes of all texts, and text, begin and length of each window."""
    terms, text, begin, length, before = [], [], [], [], 0
    for part in text_slices(texts):
        begins, ends = part.spans(ALPHANUMERIC)
        firsts = part.first_of(begins)
        n_words = np.diff(firsts)
        count = np.where(n_words > 0, np.maximum(n_words - size, 0) + 1, 0)
        rows = np.repeat(np.arange(len(part)), count)
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        terms.append(part.hashes(begins, ends, lower=True))
        text.append(rows + part.first_row)
        begin.append(firsts[rows] + within + before)
        length.append(np.minimum(n_words[rows], size))
        before += len(begins)
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (terms, text, begin, length))


def _places_of(row: dict, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the sorted `terms`: how often each is in a segment, and the places of all, term by term, with their term's position."""
    own = np.frombuffer(row["terms"], np.uint64)
    counts = np.frombuffer(row["counts"], np.int32).astype(np.int64)
    at = np.minimum(np.searchsorted(own, terms), max(len(own) - 1, 0))
    found = own[at] == terms if len(own) else np.zeros(len(terms), bool)
    number = np.where(found, counts[at], 0) if len(own) else np.zeros(len(terms), np.int64)
    if "places" not in row or not number.any():
        return number, np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = np.cumsum(np.frombuffer(row["places"], np.int32), dtype=np.int64)
    start = (np.cumsum(counts) - counts)[at]
    which = np.repeat(np.arange(len(terms)), number)
    within = np.arange(len(which)) - np.repeat(np.cumsum(number) - number, number)
    return number, places[start[which] + within], which


def _term_counts(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How often each of `terms` occurs in the whole index."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                total += _places_of(row, terms)[0]
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "n"])

    counts = index.select("terms", "counts").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    total = np.zeros(len(terms), np.int64)
    for row in counts.toLocalIterator():
        total[row["term"]] = row["n"]
    return total


def _phrases(index: DataFrame, items: pa.Table, size: int) -> Phrases:
    """The windows of test texts, with their words ordered from the rarest in `index`."""
    hashes, text, begin, length = _windows(items.column("text"), size)
    terms, words = np.unique(hashes, return_inverse=True)
    rarity = _term_counts(index, terms)
    offsets = np.zeros((len(begin), size), np.min_scalar_type(size))
    for first in range(0, len(begin), ORDERED_WINDOWS):
        rows = slice(first, first + ORDERED_WINDOWS)
        inside = np.arange(size) < length[rows, None]
        counts = rarity[words[begin[rows, None] + np.where(inside, np.arange(size), 0)]]
        order = np.argsort(np.where(inside, counts, np.iinfo(np.int64).max), axis=1, kind="stable")
        offsets[rows] = np.where(inside, order, order[:, :1])  # the words inside come first
    text, begin, length, words = (x.astype(np.int32) for x in (text, begin, length, words))
    return Phrases(terms, words, items.column("item_id").to_pylist(), text, begin, length, offsets)


def _occurrences(segment: dict, phrases: Phrases, near: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows and the places where they start in a segment; up to `near` places off for all but their rarest word."""
    count, places, which = _places_of(segment, phrases.terms)
    if not len(places):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    size = phrases.offsets.shape[1]
    word_at = np.full(places.max() + 2 * (size + near) + 1, -1, np.int32)  # the lists of all terms, laid out by place
    word_at[places + size + near] = which
    rarest = phrases.numbers(slice(None), 0)
    window = np.repeat(np.arange(len(rarest)), count[rarest])
    within = np.arange(len(window)) - np.repeat(np.cumsum(count[rarest]) - count[rarest], count[rarest])
    start = places[(np.cumsum(count) - count)[rarest[window]] + within] - phrases.offsets[window, 0]
    for n in range(1, size):
        place = start + phrases.offsets[window, n] + size + near
        word = phrases.numbers(window, n)
        same = word_at[place] == word
        for off in range(1, near + 1):
            same |= (word_at[place - off] == word) | (word_at[np.minimum(place + off, len(word_at) - 1)] == word)
        window, start = window[same], start[same]
    return window, start


def _united(key: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans of each key with those that touch or overlap made one."""
    order = np.lexsort((first, key))
    key, first, last = key[order], first[order], last[order]
    reach = np.int64(last.max() + 2)
    furthest = np.maximum.accumulate(key * reach + last) - key * reach
    opens = np.concatenate([[True], (key[1:] != key[:-1]) | (first[1:] > furthest[:-1] + 1)])
    heads = np.flatnonzero(opens)
    return key[heads], first[heads], np.maximum.reduceat(last, heads)


def _search_block(index: DataFrame, items: pa.Table, size: int, near: int) -> DataFrame:
    phrases = _phrases(index, items, size)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_pylist():
                n_words = np.array([d["n_words"] for d in segment.pop("documents")], np.int64)
                starts = np.cumsum(n_words + 1) - n_words - 1
                for exact, off in ((True, 0), (False, near)) if near else ((True, 0),):
                    window, start = _occurrences(segment, phrases, off)
                    if not len(window):
                        continue
                    rarest = start + phrases.offsets[window, 0]
                    document = np.searchsorted(starts, rarest, "right") - 1
                    first = np.maximum(start - starts[document], 0)
                    last = np.minimum(start - starts[document] + phrases.length[window], n_words[document]) - 1
                    key, first, last = _united(document * len(phrases.items) + phrases.item[window], first, last)
                    document, item = np.divmod(key, len(phrases.items))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([segment["segment"]] * len(key), pa.string()),
                            pa.array(document, pa.int32()),
                            pa.array([phrases.items[i] for i in item], pa.string()),
                            pa.array([exact] * len(key), pa.bool_()),
                            pa.array(first),
                            pa.array(last),
                        ],
                        ["segment", "document", "item_id", "exact", "first", "last"],
                    )

    return index.mapInArrow(search, MATCH_SCHEMA)


def find_passages(index: DataFrame, tests: DataFrame, window_words: int = WINDOW_WORDS, near: int = NEAR_PLACES) -> DataFrame:
    """Where windows of `window_words` consecutive words of `tests` (item_id, text) occur in `index`.

    A text with fewer words is one window; one without words has none.  Returns segment,
    document (its position in the segment), item_id (string; null as empty), exact, and
    first and last (positions of words in the document), one row for each united span.
    Rows that aren't exact are proximity matches, with words up to `near` places off their
    place in the phrase; they cover the exact ones as well.  near=0 leaves them out.

    `tests` is searched for in blocks of bounded size, so it may be large.
    """
    tests = tests.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = tests.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = total // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        items = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        matches = _search_block(index, items, window_words, near)
        found = matches if found is None else found.unionByName(matches)
    return found


def contamination(documents: DataFrame, tests: DataFrame, window_words: int = WINDOW_WORDS, near: int = NEAR_PLACES) -> DataFrame:
    """How far every row of `documents` (doc_id, text) contains passages of `tests` (item_id, text).

    Returns doc_id; n_words; n_hit (words inside exact occurrences of windows); n_items (test
    items with exact occurrences); items_sha256 (of their ids, sorted as strings and joined by
    commas); contaminated (n_hit above 0); n_near_items (items with proximity matches).
    Repeated rows are reported one by one, items with equal ids count once, and other
    columns are ignored.
    """
    index = build_index(documents)
    matches = staged(find_passages(index, tests, window_words, near), "passages")
    in_document = Window.partitionBy("segment", "document").orderBy("first", "last")
    covered = F.coalesce(F.max("last").over(in_document.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    new_words = F.greatest(F.col("last") - F.greatest(F.col("first") - 1, covered), F.lit(0))
    hits = matches.where("exact").withColumn("new_words", new_words).groupBy("segment", "document")
    hits = hits.agg(F.sum("new_words").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    close = matches.where("NOT exact").groupBy("segment", "document").agg(F.count_distinct("item_id").alias("n_near_items"))
    rows = index.select("segment", F.posexplode("documents").alias("document", "row")).select("segment", "document", "row.*")
    joined = rows.join(hits, ["segment", "document"], "left").join(close, ["segment", "document"], "left")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"),
    )


def without_contaminated(documents: DataFrame, tests: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The rows of `documents` in which no window of `tests` occurs, with all their columns.

    Rows with the same id and text share a verdict, so that pair identifies them, and the
    index needs no copy of the texts.
    """
    text_hash = F.xxhash64("text")
    keyed = documents.select(F.struct("doc_id", text_hash.alias("text_hash")).alias("doc_id"), "text")
    hit = contamination(keyed, tests, window_words, near=0).where("contaminated")
    hit = hit.select(F.col("doc_id.doc_id").alias("_hit_id"), F.col("doc_id.text_hash").alias("_hit_hash")).distinct()
    same = documents["doc_id"].eqNullSafe(hit["_hit_id"]) & (F.xxhash64(documents["text"]) == hit["_hit_hash"])
    return documents.join(hit, same, "left_anti")
