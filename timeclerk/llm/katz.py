"""Score texts with a Katz backoff language model over word pairs.

The probability of a word after another is its discounted pair count over the count of the
first word.  Pairs never seen back off to the word alone, times the first word's backoff
weight, and words never seen to the mass of unknown words:

    P(w | h) = c*(h, w) / c(h)     if the pair was seen
             = weight(h) * P(w)    otherwise
    P(w)     = (1 - u) * c(w) / N  if the word was seen, else u

Counts up to five are discounted by Good and Turing's estimate, larger ones by a tenth of
an occurrence, so every weight is positive, and weights are exactly what makes the
probabilities after each word sum to one.

Every token of the corpus needs a pair count, so pairs and counts have to meet.  Tokens are
grouped by pair within slices of the corpus and sent to the partition of the pair's rarer
kind of word, in a compact form.  There all counts of a word and its pairs are summed, and
every token is evaluated on the spot.  The thousand most frequent words make up much of any
text.  Their counts, and those of pairs among them, are found beforehand and sent to all
tasks, so no frequent word or pair gathers in one partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeclerk.llm.storage import staged
from timeclerk.llm.words import TextSlice, mixed, text_slices

HELD_OUT_FOLDS = 10
# Words whose pairs with each other are counted beforehand: every word that is a thousandth of all tokens or more is among them.
FREQUENT_WORDS = 1_000
MAX_DISCOUNTED = 5
LARGE_DISCOUNT = 0.1
# Pairs are counted in partitions that stand for about this much text each; a task needs some 30 times as much memory.
PARTITION_BYTES = 8 << 20
SLICE_BYTES = 1 << 20
SLICE_TEXTS = 32_767  # text numbers and the held-out flag share 16 bits

START, END = (int(x) for x in mixed(np.array([1, 2], np.uint64)))

REPEATS = [f"n{r}" for r in range(1, MAX_DISCOUNTED + 1)]
SUMS = ["n_known", *REPEATS, "base", "logs"]
SUM_TYPES = {name: "double" if name in ("base", "logs") else "bigint" for name in SUMS}
CONTEXT_SUMS = [*REPEATS, "n_more", "total", "lower"]


def fold(doc_id: Column) -> Column:
    """The fold of a document, from its id as text; fold 0 is held out, and a null id counts as an empty one."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % HELD_OUT_FOLDS


@dataclass
class Tokens:
    """The tokens of a slice: word and the one before it (hashes), text number, and each text's token count."""

    words: np.ndarray
    before: np.ndarray
    text: np.ndarray
    counts: np.ndarray


def _tokens(texts: TextSlice) -> Tokens:
    begins, ends = texts.spans()
    counts = np.diff(texts.first_of(begins)) + 1
    text = np.repeat(np.arange(len(texts)), counts)
    last = np.cumsum(counts) - 1
    words = np.empty(len(text), np.uint64)
    is_word = np.ones(len(text), bool)
    is_word[last] = False
    words[is_word] = texts.hashes(begins, ends, lower=True)
    words[last] = END
    before = np.concatenate([[np.uint64(START)], words[:-1]]).astype(np.uint64)
    before[last[:-1] + 1] = START
    return Tokens(words, before, text, counts)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Tokens, np.ndarray, pa.Array]]:
    """Tokens, held-out flags and ids of every slice."""
    for batch in batches:
        for texts in text_slices(batch.column("text"), SLICE_BYTES, SLICE_TEXTS):
            rows = slice(texts.first_row, texts.first_row + len(texts))
            held_out = batch.column("held_out").to_numpy(zero_copy_only=False)[rows]
            yield _tokens(texts), held_out, batch.column("doc_id").slice(texts.first_row, len(texts))
        pa.default_memory_pool().release_unused()  # else workers keep it while other tasks need it


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, inverse = np.unique(keys, return_inverse=True)
    return found, np.bincount(inverse, counts, len(found)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the training words of a partition."""
    found, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for tokens, held_out, _ in _slices(batches):
        more, n = np.unique(tokens.words[~held_out[tokens.text]], return_counts=True)
        found, counts = _summed(np.concatenate([found, more]), np.concatenate([counts, n]))
    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["word", "n"])


@dataclass
class Frequent:
    """Counts known to every task: of all training tokens, of the frequent words, and of the pairs among them.

    `hashes` is sorted.  In `pairs`, rows are first words and columns second ones; the last
    row is the start of a text and the last column its end.
    """

    n_tokens: int
    unknown: float
    hashes: np.ndarray
    counts: np.ndarray
    pairs: np.ndarray

    def places(self, words: np.ndarray, border: int) -> np.ndarray:
        """Positions in `hashes`, its length for the border token, or -1."""
        if not len(self.hashes):
            return np.where(words == np.uint64(border), 0, -1)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, at, np.where(words == np.uint64(border), len(self.hashes), -1))

    def log_lower(self, counts: np.ndarray) -> np.ndarray:
        """log10 P(w) of words with these counts."""
        known = np.log10(np.maximum(counts, 1) * ((1 - self.unknown) / max(self.n_tokens, 1)))
        return np.where(counts > 0, known, np.log10(self.unknown))


def _pair_counter(frequent: Frequent):
    size = len(frequent.hashes) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for tokens, held_out, _ in _slices(batches):
            first, second = frequent.places(tokens.before, START), frequent.places(tokens.words, END)
            both = (first >= 0) & (second >= 0) & ~held_out[tokens.text]
            total += np.bincount(first[both] * size + second[both], minlength=size * size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pair", "n"])

    return count


def _evaluated(frequent: Frequent, n_word: np.ndarray, n_pair: np.ndarray, is_end: np.ndarray, smoothing: float) -> dict[str, np.ndarray]:
    """What each token adds to its text's SUMS, given the training counts of its word and its pair.

    A seen pair adds the logarithm of its count and, for small ones, one to the number of
    such pairs, as their discount isn't known yet.  A word also divides what follows it by
    its own count.  Where the pair that follows is unseen, `_backoff` takes that back.
    """
    seen = n_pair > 0
    large = np.where(n_pair > MAX_DISCOUNTED, n_pair - LARGE_DISCOUNT, n_pair)
    logs = np.where(seen, np.log10(np.maximum(large, 1e-9)), frequent.log_lower(n_word))
    logs -= np.where(is_end | (n_word == 0), 0, np.log10(np.maximum(n_word, 1)))
    values = {"n_known": n_word > 0, "base": np.log10(n_word + smoothing), "logs": logs}
    return values | {f"n{r}": n_pair == r for r in range(1, MAX_DISCOUNTED + 1)}


def _sum_by(values: dict[str, np.ndarray], keys: np.ndarray, size: int) -> dict[str, np.ndarray]:
    sums = {name: np.bincount(keys, value, size) for name, value in values.items()}
    return {name: total if SUM_TYPES[name] == "double" else total.astype(np.int64) for name, total in sums.items()}


PACKED = ["keys", "by_second", "n_pairs", "places", "others", "n_tokens", "texts"]
RARE = np.uint16(0xFFFF)
TEXT = "text int, doc_id {id_type}, n_tokens bigint, " + ", ".join(f"{name} {kind}" for name, kind in SUM_TYPES.items())
CONTEXT = "context bigint, " + ", ".join(f"{name} bigint" for name in CONTEXT_SUMS)
RUN_SCHEMA = "part bigint, slice string, documents array<struct<" + TEXT + ">>, " + ", ".join(f"{name} binary" for name in PACKED)
EVALUATED_SCHEMA = (
    "slice string, documents array<struct<" + TEXT + ">>, contexts array<struct<" + CONTEXT + ">>, "
    "unseen array<struct<context:bigint,text:int>>, pair_counts array<bigint>"
)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins in sorted columns."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    changes = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(np.concatenate([[True], changes]))


def _packer(frequent: Frequent, parts: int, smoothing: float, id_type: pa.DataType):
    """A task function that sends the tokens of a slice to the partitions of their pairs.

    Pairs of two frequent words are evaluated here.  Any other pair goes by its second word
    or, if that one is frequent, by its first.  Each such key is followed by its pairs: the
    other word (its place if frequent, else its hash) and the texts that hold the pair.
    """
    schema = _schema(RUN_SCHEMA, id_type)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for tokens, held_out, ids in _slices(batches):
            name = f"{task}-{number}"
            number += 1
            first, second = frequent.places(tokens.before, START), frequent.places(tokens.words, END)
            n_pair = np.where((first >= 0) & (second >= 0), frequent.pairs[first, second], 0)
            here = np.flatnonzero(n_pair)
            n_word = frequent.counts[second[here]]
            values = _evaluated(frequent, n_word, n_pair[here], second[here] == len(frequent.hashes), smoothing)
            sums = _sum_by(values, tokens.text[here], len(ids))
            columns = {"text": np.arange(len(ids)), "doc_id": ids, "n_tokens": tokens.counts, **sums}
            yield _batch(schema, {"part": -1 - task, "slice": name, "documents": columns})

            rest = np.flatnonzero(n_pair == 0)
            by_second = second[rest] < 0
            key = np.where(by_second, tokens.words[rest], tokens.before[rest])
            other = np.where(by_second, tokens.before[rest], tokens.words[rest])
            order = np.lexsort((other, by_second, key))
            key, by_second, other, rest = key[order], by_second[order], other[order], rest[order]
            text = (tokens.text[rest] * 2 + held_out[tokens.text[rest]]).astype(np.uint16)
            place = np.where(by_second, first[rest], second[rest])
            part = ((key >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            borders = np.searchsorted(part, np.arange(parts + 1).astype(np.uint64))
            for p in np.flatnonzero(np.diff(borders)):
                cut = slice(borders[p], borders[p + 1])
                pairs = _starts(key[cut], by_second[cut], other[cut])
                keys = _starts(key[cut][pairs], by_second[cut][pairs])
                places = place[cut][pairs]
                packed = [
                    key[cut][pairs][keys],
                    by_second[cut][pairs][keys],
                    np.diff(keys, append=len(pairs)).astype(np.uint32),
                    np.where(places < 0, RARE, places).astype(np.uint16),
                    other[cut][pairs][places < 0],
                    np.diff(pairs, append=borders[p + 1] - borders[p]).astype(np.uint32),
                    text[cut],
                ]
                yield _batch(schema, {"part": int(p), "slice": name, **{c: v.tobytes() for c, v in zip(PACKED, packed)}})

    return pack


def _schema(text: str, id_type: pa.DataType) -> pa.Schema:
    """The Arrow form of a schema above."""
    longs = {"text": pa.int32(), "doc_id": id_type, "n_tokens": pa.int64()}
    longs |= {name: pa.float64() if kind == "double" else pa.int64() for name, kind in SUM_TYPES.items()}
    documents = ("documents", pa.list_(pa.struct(longs)))
    if text == RUN_SCHEMA:
        return pa.schema([("part", pa.int64()), ("slice", pa.string()), documents, *[(name, pa.binary()) for name in PACKED]])
    contexts = pa.list_(pa.struct([(name, pa.int64()) for name in ("context", *CONTEXT_SUMS)]))
    unseen = pa.list_(pa.struct([("context", pa.int64()), ("text", pa.int32())]))
    return pa.schema([("slice", pa.string()), documents, ("contexts", contexts), ("unseen", unseen), ("pair_counts", pa.list_(pa.int64()))])


def _batch(schema: pa.Schema, row: dict) -> pa.RecordBatch:
    """One row; a dict of columns becomes a list of structs, and what is missing is null."""
    arrays = []
    for field in schema:
        value = row.get(field.name)
        if isinstance(value, dict):
            columns = [
                value[f.name].cast(f.type) if isinstance(value.get(f.name), pa.Array)
                else pa.array(value[f.name]).cast(f.type) if f.name in value
                else pa.nulls(len(next(iter(value.values()))), f.type)
                for f in field.type.value_type
            ]
            structs = pa.StructArray.from_arrays(columns, fields=list(field.type.value_type))
            arrays.append(pa.ListArray.from_arrays(pa.array([0, len(structs)], pa.int32()), structs).cast(field.type))
        else:
            arrays.append(pa.array([value], field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _context_sums(contexts: np.ndarray, n_pair: np.ndarray, n_word: np.ndarray) -> dict[str, np.ndarray]:
    """CONTEXT_SUMS over pair types: how many follow a word 1 to 5 times and more often, all counts, and the followers' own counts."""
    found, at = np.unique(contexts, return_inverse=True)
    kinds = {f"n{r}": n_pair == r for r in range(1, MAX_DISCOUNTED + 1)}
    values = kinds | {"n_more": n_pair > MAX_DISCOUNTED, "total": n_pair, "lower": n_word}
    return {"context": found.view(np.int64), **{name: np.bincount(at, v, len(found)).astype(np.int64) for name, v in values.items()}}


def _evaluator(frequent: Frequent, smoothing: float, id_type: pa.DataType):
    """A group function that counts the pairs of a partition and evaluates all tokens in it."""
    schema = _schema(EVALUATED_SCHEMA, id_type)

    def evaluate(table: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        if table.column("part")[0].as_py() < 0:
            found = [table.column(f.name).cast(f.type) if f.name in table.column_names else pa.nulls(len(table), f.type) for f in schema]
            return pa.table(found, schema=schema)  # nothing but the texts' own rows, which only pass through
        kinds = (np.uint64, np.bool_, np.uint32, np.uint16, np.uint64, np.uint32, np.uint16)
        columns = [[np.frombuffer(v.as_buffer(), t) for v in table.column(c)] for c, t in zip(PACKED, kinds)]
        names = table.column("slice").to_pylist()
        keys, by_second, n_pairs, places, others, n_tokens, texts = (np.concatenate(column) for column in columns)
        keys, by_second = np.repeat(keys, n_pairs), np.repeat(by_second, n_pairs)
        border = np.where(by_second, np.uint64(START), np.uint64(END))
        known = np.concatenate([frequent.hashes, [np.uint64(0)]])
        rare = places == RARE
        other = np.where(rare, 0, np.where(places == len(frequent.hashes), border, known[np.minimum(places, len(frequent.hashes))]))
        other = other.astype(np.uint64)
        other[rare] = others

        pair = np.repeat(np.arange(len(keys), dtype=np.int32), n_tokens)
        trained = np.bincount(pair, (texts & 1) == 0, len(keys))
        _, one, at = np.unique(mixed(mixed(keys) + other * np.uint64(2) + by_second), return_index=True, return_inverse=True)
        type_count = np.bincount(at, trained, len(one)).astype(np.int64)
        n_pair = type_count[at]
        _, word = np.unique(keys, return_inverse=True)
        n_word = np.bincount(word, trained * by_second)[word].astype(np.int64)
        n_word = np.where(by_second, n_word, frequent.counts[np.where(by_second, 0, np.minimum(places, len(frequent.hashes)))])
        is_end = ~by_second & (places == len(frequent.hashes))
        values = _evaluated(frequent, n_word, n_pair, is_end, smoothing)
        context = np.where(by_second, other, keys)

        out = []
        end = 0
        for name, held_texts in zip(names, columns[-1]):
            tokens = slice(end, end + len(held_texts))
            end = tokens.stop
            text = (held_texts >> 1).astype(np.int64)
            present = np.flatnonzero(np.bincount(text))
            sums = _sum_by({c: v[pair[tokens]] for c, v in values.items()}, text, present[-1] + 1)
            unseen = np.flatnonzero(n_pair[pair[tokens]] == 0)
            backing = {"context": context[pair[tokens][unseen]].view(np.int64), "text": text[unseen]}
            documents = {"text": present, **{c: v[present] for c, v in sums.items()}}
            out.append(_batch(schema, {"slice": name, "documents": documents, "unseen": backing}))
        used = one[type_count > 0]
        contexts = _context_sums(context[used], n_pair[used], n_word[used])
        for begin in range(0, len(contexts["context"]), 10_000):
            out.append(_batch(schema, {"contexts": {c: v[begin : begin + 10_000] for c, v in contexts.items()}}))
        out.append(_batch(schema, {"pair_counts": _count_of_counts(n_pair[used]).tolist()}))
        return pa.Table.from_batches(out)

    return evaluate


def _text_sums(id_type: pa.DataType):
    """A group function that adds up what the partitions found for the texts of one slice."""
    fields = _schema(EVALUATED_SCHEMA, id_type).field("documents").type.value_type

    def add(table: pa.Table) -> pa.Table:
        found = pa.concat_arrays(table.column("documents").chunks).flatten()
        text = found.field("text").to_numpy()
        listed = np.flatnonzero(found.field("n_tokens").is_valid().to_numpy(zero_copy_only=False))  # every text once, in order
        columns = {"text": found.field("text").take(listed), "doc_id": found.field("doc_id").take(listed), "n_tokens": found.field("n_tokens").take(listed)}
        for name in SUMS:
            columns[name] = pa.array(np.bincount(text, found.field(name).to_numpy(), len(listed))).cast(fields.field(name).type)
        return pa.table({"slice": pa.array([table.column("slice")[0].as_py()] * len(listed)), **columns})

    return add


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, ... up to one more than is discounted."""
    return np.bincount(np.minimum(counts, MAX_DISCOUNTED + 2), minlength=MAX_DISCOUNTED + 3)[1 : MAX_DISCOUNTED + 2]


def discounts(n: list[int]) -> list[float]:
    """Katz's discounts of the counts 1 to 5, from the number n[r - 1] of pairs seen r times.

    Where the data are too few for an estimate between 0 and 1, a count loses half an
    occurrence.  Every count loses at least a tenth of one, as large counts do.
    """
    surplus = (MAX_DISCOUNTED + 1) * n[MAX_DISCOUNTED] / n[0] if n[0] else 1.0
    found = []
    for r in range(1, MAX_DISCOUNTED + 1):
        ratio = (r + 1) * n[r] / (r * n[r - 1]) if n[r - 1] else 0.0
        discount = (ratio - surplus) / (1 - surplus) if surplus < 1 else 0.0
        found.append(min(discount, 1 - LARGE_DISCOUNT / r) if 0 < discount < 1 else 1 - 0.5 / r)
    return found


def _frequent(training: DataFrame, words: DataFrame) -> Frequent:
    """The counts that all tasks get."""
    n_tokens, n_once = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1)).first()
    end = np.array([END], np.uint64).view(np.int64)[0].item()
    most = words.where(F.col("word") != end).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()
    counts = {row["word"]: row["n"] for row in most}
    n_texts = sum(row["n"] for row in words.where(F.col("word") == end).collect())
    hashes = np.sort(np.array(list(counts), np.int64).view(np.uint64))
    by_hash = [counts[h] for h in hashes.view(np.int64).tolist()]
    size = len(hashes) + 1
    frequent = Frequent(n_tokens, (n_once + 1) / (n_tokens + 2) if n_tokens else 1.0, hashes, np.array([*by_hash, n_texts]), np.zeros((size, size), np.int64))
    pairs = training.mapInArrow(_pair_counter(frequent), "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = pairs.toArrow()
    frequent.pairs.flat[pairs.column("pair").to_numpy()] = pairs.column("n").to_numpy()
    return frequent


def _backoff(evaluated: DataFrame, frequent: Frequent, discount: list[float]) -> DataFrame:
    """log10 of weight(h) * c(h) for every word h that a seen pair begins with: context, log_weight."""
    first, second = np.nonzero(frequent.pairs)
    starts = np.concatenate([frequent.hashes, [np.uint64(START)]]).astype(np.uint64)
    shared = _context_sums(starts[first], frequent.pairs[first, second], frequent.counts[second])
    rows = list(zip(*[v.tolist() for v in shared.values()]))
    contexts = evaluated.select(F.inline("contexts")).unionByName(evaluated.sparkSession.createDataFrame(rows, CONTEXT))
    sums = contexts.groupBy("context").agg(*[F.sum(c).alias(c) for c in CONTEXT_SUMS])
    left = F.col("n_more") * LARGE_DISCOUNT
    for r, d in enumerate(discount, 1):
        left = left + F.col(f"n{r}") * (r * (1 - d))
    lower = 1 - F.col("lower") * ((1 - frequent.unknown) / max(frequent.n_tokens, 1))
    return sums.select("context", F.log10(left / lower).alias("log_weight"))


def text_scores(documents: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Score every row of `documents` (doc_id, text) with a model learned from those outside fold 0.

    Tokens are the words, with A-Z in lower case, and one end.  Returns doc_id; held_out (is
    in fold 0); n_tokens; n_known (tokens seen in training); train_tokens (all of them);
    base_score, of a model of single words that adds `smoothing` to each count; and score,
    the log10 probability of the text under the backoff model.  A null text is empty: it
    has the end as its only token.  Repeated rows count, and are scored, one by one.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text", (fold(F.col("doc_id")) == 0).alias("held_out"))
    words = texts.mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    words = staged(words, "word_counts")
    frequent = _frequent(texts, words)
    n_types, n_bytes = words.count(), texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = n_bytes // PARTITION_BYTES + 1

    arrow_id = documents.select("doc_id").limit(0).toArrow().schema.field(0).type
    runs = texts.mapInArrow(_packer(frequent, parts, smoothing, arrow_id), RUN_SCHEMA.format(id_type=id_type))
    evaluated = runs.groupBy("part").applyInArrow(_evaluator(frequent, smoothing, arrow_id), EVALUATED_SCHEMA.format(id_type=id_type))
    evaluated = staged(evaluated, "evaluated_tokens")

    counted = _count_of_counts(frequent.pairs[frequent.pairs > 0])
    for row in evaluated.select(F.posexplode("pair_counts").alias("r", "n")).groupBy("r").agg(F.sum("n").alias("n")).collect():
        counted[row["r"]] += row["n"]
    discount = discounts(counted.tolist())
    weights = _backoff(evaluated, frequent, discount)
    unseen = evaluated.select("slice", F.inline("unseen")).join(weights, "context").groupBy("slice", "text")
    unseen = unseen.agg(F.sum("log_weight").alias("logs"))
    # A text has tokens in many partitions, so what they add is summed by slice, not as rows of single texts.
    parts_of_texts = evaluated.select("slice", "documents").where("documents IS NOT NULL").groupBy("slice")
    sums = parts_of_texts.applyInArrow(_text_sums(arrow_id), f"slice string, {TEXT.format(id_type=id_type)}")
    sums = sums.join(unseen.withColumnRenamed("logs", "backed_off"), ["slice", "text"], "left")
    n_texts = int(frequent.counts[-1])
    score = F.col("logs") + F.coalesce("backed_off", F.lit(0.0)) - float(np.log10(max(n_texts, 1)))
    for r, d in enumerate(discount, 1):
        score = score + F.col(f"n{r}") * float(np.log10(d))
    return sums.select(
        "doc_id",
        (fold(F.col("doc_id")) == 0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(frequent.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(frequent.n_tokens + smoothing * (n_types + 1)))).alias("base_score"),
        score.alias("score"),
    )
