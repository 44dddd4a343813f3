"""Quality rules on repetition within a text, from a suffix array over its words.

Prefix doubling sorts the suffixes of all texts of a slice at once.  The longest
common prefix of neighbours in that order gives, for every word, the longest run
starting there that the text holds more than once.  Together these runs are the
maximal repeated substrings; their union is what the text repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclerk.llm.words import NOT_SPACE, TextSlice, byte_set, mixed, text_slices

SYMBOLS = byte_set(*[(ord(c), ord(c)) for c in "#*$%&|<>"])

MIN_TEXT_WORDS = 50
WINDOW_WORDS = 3
MAX_WINDOW_SHARE = 0.5
# Runs of ten words hardly ever recur by chance, so they count as repetition whatever the language.
MIN_REPEAT_WORDS = 10
MAX_REPEAT_SHARE = 0.3
MAX_LONGEST_REPEAT = 200

FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeated_words", "longest_repeat")


def longest_repeats(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run from there that its text holds elsewhere too.

    `words` are word hashes, and text i is words[firsts[i]:firsts[i + 1]].  The two
    places of a repeat may overlap.
    """
    n = len(words)
    if n < 2:
        return np.zeros(n, np.int64)
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    text_end = firsts[1:][text]
    keys = words ^ mixed(text.astype(np.uint64) + np.uint64(1))  # equal words of different texts differ
    # A group of suffixes that are equal so far has the position of its first member as rank.
    order = np.argsort(keys)
    ordered = keys[order]
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    sizes = np.diff(np.concatenate([heads, [n]]))
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(heads, sizes)
    active = order[np.repeat(sizes, sizes) > 1]
    levels = []
    step = 1
    while len(active):
        levels.append(rank.copy())
        after = active + step
        inside = after < text_end[active]
        following = np.where(inside, rank[np.minimum(after, n - 1)], -1)
        keys = rank[active] * (n + 1) + following + 1
        by_key = np.argsort(keys)
        active, keys = active[by_key], keys[by_key]
        old = rank[active]
        position = np.arange(len(active))
        old_heads = np.concatenate([[True], old[1:] != old[:-1]])
        heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.concatenate([heads, [len(active)]]))
        group_start = np.maximum.accumulate(np.where(old_heads, position, 0))
        rank[active] = old + np.repeat(heads, sizes) - group_start
        active = active[np.repeat(sizes, sizes) > 1]
        step *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    here, there = suffixes[:-1], suffixes[1:]
    if not levels:
        return np.zeros(n, np.int64)
    near = np.flatnonzero(levels[0][here] == levels[0][there])
    here, there = here[near], there[near]
    common = np.zeros(len(near), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = here + common, there + common
        same = (a < n) & (b < n)
        same[same] = levels[level][a[same]] == levels[level][b[same]]
        common += same.astype(np.int64) << level
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, here, common)
    np.maximum.at(longest, there, common)
    return longest


def _covered(longest: np.ndarray, firsts: np.ndarray, least: int) -> np.ndarray:
    """Words of each text that lie in repeats of at least `least` words."""
    begins = np.flatnonzero(longest >= least)
    change = np.zeros(len(longest) + 1, np.int64)
    np.add.at(change, begins, 1)
    np.add.at(change, begins + longest[begins], -1)
    totals = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    return totals[firsts[1:]] - totals[firsts[:-1]]


def _repeated_lines(texts: TextSlice, word_begins: np.ndarray) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    begins = np.union1d(texts.offsets[:-1], breaks + 1)
    begins = begins[begins < len(texts.data)]
    text = np.searchsorted(texts.offsets, begins, "right") - 1
    ends = np.concatenate([begins[1:], [len(texts.data)]]) if len(begins) else begins
    ends = ends - ((ends > begins) & (texts.data[np.maximum(ends - 1, 0)] == 0x0A))
    worded = np.searchsorted(word_begins, begins) < np.searchsorted(word_begins, ends)
    begins, ends, text = begins[worded], ends[worded], text[worded]
    values = texts.hashes(begins, ends) ^ mixed(text.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(values, return_index=True)
    return np.bincount(text, minlength=len(texts)) - np.bincount(text[first], minlength=len(texts))


def text_figures(texts: TextSlice) -> dict[str, np.ndarray]:
    """FIGURES of each text."""
    begins, ends = texts.spans()
    firsts = texts.first_of(begins)
    longest = longest_repeats(texts.hashes(begins, ends), firsts)
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, np.repeat(np.arange(len(texts)), np.diff(firsts)), longest)
    first_bytes = (texts.data & 0xC0) != 0x80  # one for each character
    return {
        "n_words": np.diff(firsts),
        "word_chars": texts.counts(first_bytes & NOT_SPACE[texts.data]),
        "n_symbols": texts.counts(SYMBOLS[texts.data]),
        "n_dup_lines": _repeated_lines(texts, begins),
        "n_repeat_words": _covered(longest, firsts, WINDOW_WORDS),
        "repeated_words": _covered(longest, firsts, MIN_REPEAT_WORDS),
        "longest_repeat": most,
    }


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            figures = text_figures(texts)
            ids = batch.column("doc_id").slice(texts.first_row, len(texts))
            yield pa.RecordBatch.from_arrays([ids, *[pa.array(figures[f], pa.int64()) for f in FIGURES]], ["doc_id", *FIGURES])


def repetition_verdicts(
    documents: DataFrame, max_share: float = MAX_REPEAT_SHARE, max_longest: int = MAX_LONGEST_REPEAT
) -> DataFrame:
    """Repetition figures of every row of `documents` (doc_id, text) and whether to keep it.

    Returns doc_id and, as longs: n_words; word_chars (characters in words); n_symbols;
    n_dup_lines (lines with a word that equal an earlier line); n_repeat_words (words in
    three-word windows that occur more than once); repeated_words (words in repeats of ten
    words or more); longest_repeat (in words).  base_failed marks texts of under 50 words
    or with over half their words in repeated windows.  kept is false for those, and for
    texts in which repeats cover more than `max_share` of the words or one repeat is longer
    than `max_longest` words.

    A null text counts as empty.  Rows are judged one by one, so repeated rows get equal
    verdicts, and other columns are ignored.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    figures = documents.select("doc_id", "text").mapInArrow(
        _measure, f"doc_id {id_type}, " + ", ".join(f"{f} bigint" for f in FIGURES)
    )
    failed = (F.col("n_words") < MIN_TEXT_WORDS) | (F.col("n_repeat_words") > MAX_WINDOW_SHARE * F.col("n_words"))
    fine = (F.col("repeated_words") <= max_share * F.col("n_words")) & (F.col("longest_repeat") <= max_longest)
    return figures.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & fine)
