"""Score toxicity with classifiers learned from toxic examples and unlabelled text.

Confirmed toxic texts are few, and what isn't labelled may be toxic too.  The training
risk therefore counts unlabelled text as clean and takes back the share of it that the
class prior says is toxic.  A flexible model can push that estimate below zero by
overfitting; whenever a batch gets there, the step unlearns instead (non-negative
positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeclerk.llm.words import ALPHANUMERIC, TextSlice, mixed, text_slices

# The training sample has about this many texts at most; the scores cover every text.
MAX_TOXIC = 5_000
MAX_UNLABELLED = 15_000
HELD_OUT_FOLDS = 5

# Beginnings of words, in bytes, stand for the stem that inflected and compound words share.
STEM_BYTES = (4, 5, 6, 8)
MAX_FEATURES = 8_192
LEAST_TEXTS = 3
CLASSIFIERS = 3
EPOCHS = 20
BATCH = 512
LEARNING_RATE = 0.05
DECAY = 1e-3
# A text that scores as toxic has at least this much more evidence than one without any known feature.
LEAST_LOGIT = 1.5


def features(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and word beginnings of each text, and the text each belongs to; they may repeat."""
    begins, ends = texts.spans(ALPHANUMERIC)
    owners = np.repeat(np.arange(len(texts)), np.diff(texts.first_of(begins)))
    values, whose = [texts.hashes(begins, ends, lower=True)], [owners]
    for size in STEM_BYTES:
        long = np.flatnonzero(ends - begins >= size)
        stems = texts.hashes(begins[long], begins[long] + size, lower=True)
        values.append(mixed(stems + np.uint64(size)))
        whose.append(owners[long])
    return (np.concatenate(values) >> np.uint64(32)).astype(np.uint32), np.concatenate(whose)


@dataclass
class Model:
    """Weights of the sorted `features`; a text's logit is `bias` plus the weights of those it has, averaged over classifiers."""

    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: TextSlice) -> np.ndarray:
        values, owners = features(texts)
        total = np.tile(self.bias, (len(texts), 1))
        if len(self.features):
            at = np.minimum(np.searchsorted(self.features, values), len(self.features) - 1)
            known = self.features[at] == values
            once = np.unique(owners[known] * len(self.features) + at[known])
            np.add.at(total, once // len(self.features), self.weights[once % len(self.features)])
        return 1 / (1 + np.exp(-np.clip(total.mean(axis=1), -30, 30)))


def _known(features: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Positions in the sorted `features` of those that `text` has."""
    at = np.minimum(np.searchsorted(features, text), len(features) - 1)
    return at[features[at] == text]


def _selected(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> np.ndarray:
    """The features that toxic texts have more often than chance would give them.

    How often clean texts have a feature follows from the unlabelled ones, less the toxic
    share among those.  The evidence has to make up for the number of features tried.
    """
    found, n_toxic = np.unique(np.concatenate(toxic), return_counts=True)
    tried = len(found)
    found, n_toxic = found[n_toxic >= LEAST_TEXTS], n_toxic[n_toxic >= LEAST_TEXTS]
    if not len(found):
        return found
    n_others = np.zeros(len(found), np.int64)
    for text in unlabelled:
        n_others[_known(found, text)] += 1
    clean_share = (n_others / len(unlabelled) - prior * n_toxic / len(toxic)) / (1 - prior)
    expected = (np.maximum(clean_share, 0) + 1 / len(unlabelled)) * len(toxic)
    evidence = np.where(n_toxic > expected, n_toxic * np.log(n_toxic / expected) - n_toxic + expected, 0)
    best = np.argsort(-evidence, kind="stable")[:MAX_FEATURES]
    return np.sort(found[best[evidence[best] > np.log(tried) + 1]])


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> Model:
    """Fit the classifiers to the feature sets of toxic and unlabelled texts, `prior` being the share of toxic texts.

    Scores are shifted so that 0.5 is where the estimated number of wrong verdicts is least.
    """
    prior = min(max(prior, 1e-4), 0.9)
    start = np.log(prior / (1 - prior))
    chosen = _selected(toxic, unlabelled, prior) if toxic and unlabelled else np.zeros(0, np.uint32)
    if not len(chosen):
        return Model(np.zeros(0, np.uint32), np.zeros((0, 1)), np.array([start]))

    toxic, unlabelled = ([_known(chosen, text) for text in texts] for texts in (toxic, unlabelled))
    fitted = [_fit(toxic, unlabelled, len(chosen), prior, start, np.random.default_rng(seed)) for seed in range(CLASSIFIERS)]
    weights = np.stack([w[:-1] for w in fitted], axis=1)
    evidence = [np.sort([weights[text].sum(axis=0).mean() for text in texts]) for texts in (toxic, unlabelled)]
    return Model(chosen, weights, np.full(len(fitted), -max(_limit(*evidence, prior), LEAST_LOGIT)))


def _limit(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> float:
    """The evidence from which a text counts as toxic, from the sorted evidence in toxic and unlabelled texts.

    Missed texts show among the toxic ones.  False alarms are the unlabelled texts above the
    limit, less the toxic ones that belong there, and never fewer than none.
    """
    missed = np.searchsorted(toxic, toxic) / len(toxic)
    above = 1 - np.searchsorted(unlabelled, toxic) / len(unlabelled)
    best = toxic[np.argmin(prior * missed + np.maximum(above - prior * (1 - missed), 0))]
    below = unlabelled[unlabelled < best]
    return float(best + below[-1]) / 2 if len(below) else float(best)


def _fit(toxic: list, unlabelled: list, n_features: int, prior: float, start: float, rng: np.random.Generator) -> np.ndarray:
    """Weights, the bias last, by Adam steps on the non-negative risk."""
    weights = np.zeros(n_features + 1)
    weights[-1] = start
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(unlabelled))
        for begin in range(0, len(order), BATCH):
            chosen = order[begin : begin + BATCH]
            examples = rng.integers(0, len(toxic), BATCH)
            p_grad, p_score = _gradient_parts(weights, [toxic[i] for i in examples])
            u_grad, u_score = _gradient_parts(weights, [unlabelled[i] for i in chosen])
            # Logistic loss: as toxic, its slope is score - 1; as clean, score.
            as_clean = np.mean(-np.log(np.maximum(1 - u_score, 1e-12))) - prior * np.mean(-np.log(np.maximum(1 - p_score, 1e-12)))
            clean_slope = u_grad(u_score / len(chosen)) - prior * p_grad(p_score / BATCH)
            slope = -clean_slope if as_clean < 0 else prior * p_grad((p_score - 1) / BATCH) + clean_slope
            slope[:-1] += DECAY * weights[:-1]
            step += 1
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            weights = weights - LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            weights[:-1] = np.maximum(weights[:-1], 0)  # every feature was selected as evidence of toxicity, so none speaks against it
    return weights


def _gradient_parts(weights: np.ndarray, texts: list[np.ndarray]):
    """The scores of `texts`, and a function that turns slopes by text into slopes by weight."""
    sizes = np.array([len(t) for t in texts])
    owners, columns = np.repeat(np.arange(len(texts)), sizes), np.concatenate(texts)
    logits = weights[-1] + np.bincount(owners, weights[columns], len(texts))

    def gradient(slopes: np.ndarray) -> np.ndarray:
        out = np.bincount(columns, slopes[owners], len(weights))
        out[-1] += slopes.sum()
        return out

    return gradient, 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fold(doc_id: Column, folds: int = HELD_OUT_FOLDS) -> Column:
    """The fold of a document, from its id as text; a null id counts as an empty one."""
    return (F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds).cast("int")


def _feature_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            values, owners = features(texts)
            both = np.unique((owners.astype(np.uint64) << np.uint64(32)) | values)
            sizes = np.bincount((both >> np.uint64(32)).astype(np.int64), minlength=len(texts))
            sets = np.split(both.astype(np.uint32), np.cumsum(sizes)[:-1])
            kind = batch.column("is_toxic").slice(texts.first_row, len(texts))
            yield pa.RecordBatch.from_arrays([kind, pa.array([s.tobytes() for s in sets], pa.binary())], ["is_toxic", "features"])


def learn(documents: DataFrame, labels: DataFrame, max_toxic: int = MAX_TOXIC, max_unlabelled: int = MAX_UNLABELLED) -> Model:
    """Train on a sample of the documents outside fold 0, with the ones that `labels` (doc_id, toxic) confirms as toxic.

    The sample has about `max_toxic` toxic and `max_unlabelled` unlabelled texts at most, so
    it fits into the driver.  Hashes of the ids choose it, so reruns train on the same texts.
    The prior is the share of toxic labels outside fold 0.  A document with several labels
    is toxic if one of them says so.
    """
    labels = labels.where(fold(F.col("doc_id")) != 0).where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    labels = labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("is_toxic"))
    n_labels, n_toxic = labels.agg(F.count("*"), F.count_if("is_toxic")).first()
    training = documents.select("doc_id", "text").where(fold(F.col("doc_id")) != 0)
    n_training = training.select("doc_id").count()

    def drawn(wanted: int, available: int, seed: int) -> Column:
        share = min(1.0, wanted / max(available, 1))
        # A number in [0, 1) with 60 random bits, fine enough for any number of documents.
        draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 60)) / float(1 << 60)
        return draw < share if share < 1 else F.lit(True)

    ids = labels.where("is_toxic").where(drawn(max_toxic, n_toxic, 1)).select("doc_id")
    toxic = training.join(F.broadcast(ids), "doc_id").withColumn("is_toxic", F.lit(True))
    unlabelled = training.where(drawn(max_unlabelled, n_training, 2)).withColumn("is_toxic", F.lit(False))
    sample = toxic.unionByName(unlabelled).select("is_toxic", "text").mapInArrow(_feature_sets, "is_toxic boolean, features binary")
    sets = {True: [], False: []}
    for row in sample.toLocalIterator():
        sets[row["is_toxic"]].append(np.frombuffer(row["features"], np.uint32))
    return train(sets[True], sets[False], n_toxic / max(n_labels, 1))


def toxicity_scores(documents: DataFrame, model: Model) -> DataFrame:
    """`documents` (doc_id, text) scored by `model`: doc_id, held_out (is in fold 0), score (0 to 1), predicted (1 from 0.5).

    Texts are scored whole; null and empty ones get the score of a text without any known
    feature.  Only the text enters the score.  Repeated rows are scored one by one.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                ids = batch.column("doc_id").slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(model.scores(texts))], ["doc_id", "score"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    scores = documents.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")
    return scores.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """The rows of `documents` that `model` scores below `limit`, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(texts) for texts in text_slices(batch.column("text"))]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) < limit))

    return documents.mapInArrow(keep, documents.schema)
