"""A text quality classifier on supervised subword embeddings.

Every word, and every character n-gram inside it, has a learned vector, found by hash. A document is the mean
of its vectors, and a softmax layer turns that into a probability. Training is stochastic gradient descent
in numpy over a bounded sample of labelled documents; scoring runs over all documents in Spark tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from bellgrid.llm.hashing import STEP, mixed
from bellgrid.llm.storage import written

BUCKETS = 1 << 16
SIZE = 16
GRAMS = (2, 3, 4)
EPOCHS = 5
# Few labelled documents are gone through more often, until this many steps are made.
LEAST_STEPS = 15_000
RATE = 0.5
# At most about this many labelled documents are learned from.
TRAINING_DOCUMENTS = 6_000
THRESHOLD = 0.3
# A word that only repeats the one before it counts as this word.
REPEAT = "="
# Words of which a scoring task remembers the worth, and characters that it scores at a time.
KNOWN_WORDS = 500_000
CHARACTERS = 2_000_000


def words_of(text: str | None) -> list[str]:
    words = (text or "").split()
    return words[:1] + [REPEAT if word == before else word for before, word in zip(words, words[1:])]


def features(words: list[str], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of all words and of their character n-grams (word ends marked), and the word each belongs to."""
    signs = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.array([len(w) + 2 for w in words])
    owner = np.repeat(np.arange(len(words)), lengths)
    ids, owners = [np.array([xxh3_64_intdigest(w) for w in words], np.uint64)], [np.arange(len(words))]
    for n in GRAMS:
        count = max(len(signs) - n + 1, 0)
        gram = np.full(count, n, np.uint64)
        for i in range(n):
            gram = gram * STEP + signs[i : i + count]
        inside = owner[:count] == owner[n - 1 : n - 1 + count]
        ids.append(mixed(gram[inside]))
        owners.append(owner[:count][inside])
    return (np.concatenate(ids) % np.uint64(buckets)).astype(np.int64), np.concatenate(owners)


@dataclass
class Model:
    vectors: np.ndarray  # buckets x size
    output: np.ndarray  # size x 2
    bias: np.ndarray  # 2

    def score(self, texts: list[str | None], known: dict[str, float]) -> list[float]:
        """The probability of label 1 for each text.

        The layers after the mean are linear, so each word's worth (its share of the difference between both
        outputs) is found once, kept in ``known`` and then looked up.
        """
        bags = [words_of(t) for t in texts]
        if len(known) > KNOWN_WORDS:
            known.clear()
        if new := list(set().union(*bags) - known.keys()):
            ids, owner = features(new, len(self.vectors))
            worth = self.vectors @ (self.output[:, 1] - self.output[:, 0])
            known.update(zip(new, (np.bincount(owner, worth[ids]) / np.bincount(owner)).tolist()))
        shift = float(self.bias[1] - self.bias[0])
        margins = (shift + (sum(map(known.__getitem__, bag)) / len(bag) if bag else 0.0) for bag in bags)
        return [1 / (1 + math.exp(-max(-30.0, min(30.0, m)))) for m in margins]


def fit(texts: list[str], labels: list[int], seed: int = 5, epochs: int = EPOCHS) -> Model:
    """Learn the vectors and the output layer; both labels weigh the same in total."""
    rng = np.random.default_rng(seed)
    bags = []
    for text in texts:
        counts = Counter(words_of(text) or [""])
        ids, owner = features(list(counts))
        share = (np.array(list(counts.values())) / np.bincount(owner) / counts.total())[owner]
        bag, back = np.unique(ids, return_inverse=True)
        bags.append((bag, np.bincount(back, share).astype(np.float32)))
    target = np.array(labels, int)
    classes = np.bincount(target, minlength=2)
    model = Model(
        rng.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32), np.zeros((SIZE, 2), np.float32), np.zeros(2, np.float32))
    if not classes.all():  # nothing to tell apart: every text gets the one label there is, or an even chance
        model.bias[int(classes.argmax())] = 4.0 if len(texts) else 0.0
        return model
    epochs = max(epochs, -(-LEAST_STEPS // len(bags)))
    steps, step = epochs * len(bags), 0
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            rate = RATE * (1 - step / steps)
            step += 1
            ids, share = bags[i]
            mean = share @ model.vectors[ids]
            z = mean @ model.output + model.bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[target[i]] -= 1
            p = np.clip(p * rate * len(bags) / (2 * classes[target[i]]), -1, 1).astype(np.float32)
            back = model.output @ p
            model.output -= np.outer(mean, p)
            model.bias -= 0.1 * p
            model.vectors[ids] -= np.outer(share, back)
    return model


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the checksum of their id, is never learned from."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """Fit the model on about ``most`` labelled documents at most, drawn by hash, none of them held out."""
    rows = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    share = most / max(rows.count(), 1)
    drawn = rows.where(F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("train")), 11) / F.lit(float(2**53)) < share)
    sample = written(documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "classifier-sample")
    texts, marks = [], []
    for row in sample.orderBy("doc_id").toLocalIterator():
        texts.append(row["text"] or "")
        marks.append(row["quality"])
    return fit(texts, marks)


def score_documents(documents: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted`` (1 from ``threshold`` on).

    Whole texts are scored. Null and empty texts have no vectors and get the score of the output layer's bias.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in batches:
            part = texts.str.len().fillna(0).cumsum() // CHARACTERS
            yield pd.concat([pd.Series(shared.value.score(list(t), known), dtype="float64") for _, t in texts.groupby(part)])

    return documents.withColumn("score", score("text")).withColumn(
        "predicted", F.when(F.col("score") >= threshold, 1).otherwise(0))
