"""A text classifier using supervised subword embeddings (Joulin et al., "Bag of Tricks", 2016).

Words and their character n-grams are hashed into one embedding table. A text is represented by the
mean of its embeddings, and a softmax layer predicts the label from that mean. Both are trained by
stochastic gradient descent: shards of the examples train in parallel and the weights are averaged.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from cabtally.llm.batches import HASH_MULTIPLIER, map_texts, to_valid_utf8
from cabtally.llm.words import split_words
from cabtally.sources.scratch import materialize, release

# The maximum number of training examples, and the minimum score required to keep a document.
MAX_EXAMPLES = 12_000
MIN_QUALITY_SCORE = 0.3

_BUCKET_BITS = 18
_DIMENSIONS = 8
_NGRAM_LENGTHS = range(2, 5)

# Reserved embedding rows: the end-of-text token, and a word that repeats the previous word.
_END, _DITTO = 0, 1

_EXAMPLES_PER_SHARD = 2000
_MAX_SHARDS = 16
_EPOCHS = 8
_MIN_STEPS = 8000
_LEARNING_RATE = 1.0

# Each embedding gets only a small fraction of a text's gradient, so its learning rate is scaled up.
_EMBEDDING_RATE = 8.0


class Subwords(NamedTuple):
    """Subword features for a batch of texts. Each distinct word is split into n-grams only once."""

    rows: np.ndarray
    words: np.ndarray
    owners: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Subwords":
        """Featurize: text ``rows[i]`` has ``words[i]``; word ``owners[j]`` has ``buckets[j]``."""
        rows, words = split_words(texts)
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy() + 2
        word_ids[1:][(np.diff(word_ids) == 0) & (np.diff(rows) == 0)] = _DITTO
        word_indices, hashes = _hash_subwords(encoded.dictionary)
        buckets = (hashes * HASH_MULTIPLIER >> np.uint64(64 - _BUCKET_BITS)).view(
            np.int64
        )
        return cls(
            np.concatenate([rows, np.arange(len(texts))]),
            np.concatenate([word_ids, np.full(len(texts), _END)]),
            np.concatenate([[_END, _DITTO], word_indices + 2]),
            np.concatenate([[_END, _DITTO], buckets + 2]),
        )

    def average(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket ``values`` over each text's features."""
        sums = np.bincount(self.owners, values[self.buckets])
        counts = np.bincount(self.owners)
        return np.bincount(self.rows, sums[self.words]) / np.bincount(
            self.rows, counts[self.words]
        )

    def bag(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets of a single text and their relative frequencies."""
        buckets, inverse = np.unique(self.buckets, return_inverse=True)
        counts = np.bincount(inverse, np.bincount(self.words, minlength=2)[self.owners])
        return buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each ``<word>`` and its character n-grams, returning word indices and hashes."""
    lengths = pc.utf8_length(words).to_numpy() + 2
    joined_words = "".join(f"<{word}>" for word in words.to_pylist())
    code_points = np.frombuffer(joined_words.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    char_to_word = np.repeat(np.arange(len(words)), lengths)
    starts = np.cumsum(lengths) - lengths

    powers = np.cumprod(np.full(lengths.max(initial=0), HASH_MULTIPLIER))
    weighted = code_points * powers[np.arange(len(code_points)) - starts[char_to_word]]
    word_indices = [np.arange(len(words))]
    hashes = [np.add.reduceat(weighted, starts)]
    ngram_hashes = code_points
    for length in _NGRAM_LENGTHS:
        ngram_hashes = ngram_hashes[:-1] * HASH_MULTIPLIER + code_points[length - 1 :]
        within_word = char_to_word[: len(ngram_hashes)] == char_to_word[length - 1 :]
        word_indices.append(char_to_word[: len(ngram_hashes)][within_word])
        hashes.append(ngram_hashes[within_word])
    return np.concatenate(word_indices), np.concatenate(hashes)


@dataclass(frozen=True)
class QualityModel:
    """Model weights: one embedding per hash bucket and a softmax row for each of the two labels."""

    vectors: np.ndarray
    output: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1. Null and empty texts have only an end-of-text token."""
        # The output layer is linear, so it can be applied to each embedding before averaging.
        margins = (self.vectors @ (self.output[1] - self.output[0])).astype(np.float64)

        def predict_proba(texts: pa.Array) -> np.ndarray:
            return np.exp(-np.logaddexp(0, -Subwords.of(texts).average(margins)))

        return map_texts(predict_proba, "double", text, chunk_bytes=2 << 20)


def fit_quality(examples: DataFrame, seed: int = 0) -> QualityModel:
    """Train a model deterministically on rows of ``text`` and 0/1 ``label``.

    Each shard holds its examples' features in memory, so pass a bounded sample such as
    ``training_examples(..., max_examples=MAX_EXAMPLES)``. Rows with any other label are ignored and
    null text is treated as empty. With no examples, every text scores 0.5.
    """
    examples = examples.filter("label IN (0, 1)").select(
        to_valid_utf8("text").alias("text"), col("label").cast("int")
    )
    examples = materialize(
        examples.withColumn("draw", xxhash64("text", "label")), "examples"
    )
    num_shards = min(
        math.ceil(examples.count() / _EXAMPLES_PER_SHARD) or 1, _MAX_SHARDS
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        model = _train_sgd(
            shard["text"].combine_chunks(), shard["label"].to_numpy(), seed
        )
        weights = np.concatenate([model.output, model.vectors]).tobytes()
        return pa.table({"shard": shard["shard"][:1], "weights": [weights]})

    sharded_df = examples.withColumn("shard", pmod("draw", lit(num_shards)).cast("int"))
    shard_weights = (
        sharded_df.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "shard int, weights binary")
        .collect()
    )
    release(examples)
    if not shard_weights:
        return _init_model(seed)
    mean_weights = sum(
        np.frombuffer(weights, np.float32) for _, weights in sorted(shard_weights)
    ) / len(shard_weights)
    output_weights, embeddings = np.split(mean_weights.reshape(-1, _DIMENSIONS), [2])
    return QualityModel(embeddings, output_weights)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``min_score``, unchanged."""
    return docs.filter(model.score("text") >= min_score)


def _init_model(seed: int) -> QualityModel:
    """Initialize a model. All shards start from the same weights so they can be averaged later."""
    output_weights = np.random.default_rng(seed).standard_normal(
        (2, _DIMENSIONS), np.float32
    )
    return QualityModel(
        np.zeros(((1 << _BUCKET_BITS) + 2, _DIMENSIONS), np.float32), output_weights
    )


def _train_sgd(texts: pa.Array, labels: np.ndarray, seed: int) -> QualityModel:
    """Minimize cross-entropy loss with SGD, decaying the learning rate linearly to zero."""
    model = _init_model(seed)
    embeddings = model.vectors
    output_weights = model.output
    features = [Subwords.of(texts.slice(row, 1)).bag() for row in range(len(texts))]
    rng = np.random.default_rng(seed)
    epochs = max(_EPOCHS, math.ceil(_MIN_STEPS / len(features)))
    order = np.concatenate([rng.permutation(len(features)) for _ in range(epochs)])

    for row, lr in zip(
        order.tolist(), np.linspace(_LEARNING_RATE, 0, len(order)).tolist()
    ):
        buckets, frequencies = features[row]
        active_embeddings = embeddings.take(buckets, axis=0)
        hidden = frequencies @ active_embeddings
        logits = output_weights @ hidden
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[row]] -= 1
        embeddings[buckets] = active_embeddings - np.outer(
            frequencies, lr * _EMBEDDING_RATE * error @ output_weights
        )
        output_weights -= np.outer(lr / _EMBEDDING_RATE * error, hidden)
    return model
