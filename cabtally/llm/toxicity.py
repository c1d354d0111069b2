"""Toxicity classification with class-conditional Kneser-Ney language models.

One interpolated word-bigram model is trained on the toxic examples and one on the non-toxic
(``ordinary``) examples. A text's evidence is its mean log-likelihood ratio per word, which Platt
scaling converts to a probability. The models are DataFrames that grow with the training data. The
vocabulary is sent to executors in bounded-size shards, and only occurrences of discriminative
(``marked``) words are joined to the bigram table.

The classes share estimates where data is sparse. A rare bigram backs off to its class's
continuation counts, then to the pooled continuation counts of both classes. Non-discriminative
words are predicted as a single OOV token: the specific word has the same probability in both models
and cancels out, which avoids overfitting to the language or topic of a few toxic examples.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    octet_length,
    pmod,
    rint,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh32_intdigest

from cabtally.llm.batches import iter_chunks, to_valid_utf8
from cabtally.llm.frames import join_lookup, unique_column_name
from cabtally.llm.words import tokenize
from cabtally.sources.scratch import materialize, release

DISCOUNT = 0.75

# Token for out-of-vocabulary words, also used as the start-of-text token.
OOV_TOKEN = ""

# Size of the vocabulary shard matched in one scan of the texts: about 300,000 words.
SHARD_BYTES = 8 << 20

# A word is marked as discriminative if its frequency ratio between the classes reaches this
# threshold and the difference is significant under a G-test at p = 0.0001.
_MIN_RATIO = 3.0
_MIN_G_STATISTIC = 15.1

# An unmarked word needs this many examples in each class to be kept as a bigram history.
_MIN_HISTORY_COUNT = 30

# Evidence beyond this many nats per word is compressed, so outliers do not distort calibration.
_EVIDENCE_SCALE = 0.02

# Weights are quantized to this step, so their sums are exact regardless of summation order.
_WEIGHT_STEP = 2.0**-24

_CHUNK_BYTES = 4 << 20
_CLASSES = ("ordinary", "toxic")
_COUNT_COLUMNS = (*_CLASSES, "ordinary_follows", "toxic_follows")


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic-to-ordinary log-probability ratios in backoff form, with Platt scaling coefficients.

    Given a ``history``, the weight of a ``word`` in ``words`` is its ``word_weight``, plus the
    ``backoff_weight`` in ``histories``, plus the ``bigram_weight`` in ``bigrams`` if present.
    Any other word gets the history's ``other_weight``.
    """

    words: DataFrame
    histories: DataFrame
    bigrams: DataFrame
    slope: float = 0.0
    intercept: float = float("-inf")


def fit_toxicity(examples: DataFrame) -> ToxicityModel:
    """Train and calibrate the model on ``text`` and ``label`` (1 is toxic, 0 non-toxic).

    Rows with any other label are ignored and null text is treated as empty. If there are no toxic
    examples, every text scores 0.
    """
    examples = examples.filter("label IN (0, 1)").select(
        xxhash64("text").alias("doc_id"),
        to_valid_utf8("text").alias("text"),
        col("label").cast("int"),
    )
    examples = materialize(examples, "examples")
    vocabulary = _select_vocabulary(examples)
    counts = materialize(_count_bigrams(examples, vocabulary), "bigrams")
    model = fit_kneser_ney(counts)

    # Rounding limits the histogram to a few thousand bins, regardless of the number of examples.
    evidence = F.round(_scale_evidence(col("evidence")), 2).alias("evidence")
    histogram = (
        _with_evidence(examples, model, SHARD_BYTES).groupBy(evidence, "label").count()
    )
    bins = histogram.toArrow().sort_by(
        [("evidence", "ascending"), ("label", "ascending")]
    )
    release(examples, vocabulary, counts)
    slope, intercept = _fit_platt_scaling(
        *(column.to_numpy() for column in bins.columns)
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``evidence`` and ``score``, the probability that ``text`` is toxic.

    Evidence is the mean toxic-to-ordinary log-likelihood ratio per word, or 0 if the text is null
    or has no words. ``doc_id`` is only used for partitioning: it may be null or duplicated, and
    identical texts always get the same score. Existing columns with either name are overwritten.
    """
    logit = _scale_evidence(col("evidence")) * model.slope + model.intercept
    return _with_evidence(docs, model, shard_bytes).withColumn(
        "score", 1 / (1 + exp(-logit))
    )


def fit_kneser_ney(counts: DataFrame, discount: float = DISCOUNT) -> ToxicityModel:
    """Build the model from ``ordinary`` and ``toxic`` counts per ``history`` and ``word``.

    If a history is unseen in a class, that class backs off entirely to its unigram distribution.
    """
    words = counts.select("word").union(
        counts.sparkSession.range(1).select(lit(OOV_TOKEN))
    )
    zero_counts = words.select("word", *map(lit, (OOV_TOKEN, 0, 0)))
    counts = counts.select("history", "word", *_CLASSES).union(zero_counts)
    counts = materialize(_sum_bigram_counts(counts), "counts")
    unigrams = _continuation_probabilities(counts, discount)
    histories = materialize(
        counts.groupBy("history").agg(*_count_aggregates(*_CLASSES)), "histories"
    )

    def backoff_factor(name: str) -> Column:
        return coalesce(
            try_divide(discount * col(f"{name}_kinds"), f"{name}_total"), lit(1.0)
        )

    def bigram_factor(name: str) -> Column:
        """Return the ratio of a bigram's interpolated probability to its backoff term alone."""
        backoff_mass = discount * col(f"{name}_kinds") * col(f"{name}_unigram")
        return 1 + when(col(name) > 0, (col(name) - discount) / backoff_mass).otherwise(
            0
        )

    weights = {
        "word_weight": _log_ratio(lambda name: col(f"{name}_unigram")),
        "backoff_weight": _log_ratio(backoff_factor),
        "bigram_weight": _log_ratio(bigram_factor),
    }
    bigrams = _join_word_table(counts, "word", unigrams, col("history"))
    bigrams = _join_word_table(bigrams, "history", histories, col("word"))
    bigrams = materialize(
        bigrams.withColumns(weights).select("history", "word", *weights), "weights"
    )
    release(counts, unigrams, histories)

    is_oov = col("word") == OOV_TOKEN
    oov_word_weight = bigrams.filter(is_oov).first().word_weight
    oov_bigram_weight = zeroifnull(F.max(when(is_oov, col("bigram_weight"))))
    return ToxicityModel(
        words=bigrams.filter(~is_oov).select("word", "word_weight").distinct(),
        histories=bigrams.groupBy("history", "backoff_weight").agg(
            (col("backoff_weight") + oov_word_weight + oov_bigram_weight).alias(
                "other_weight"
            )
        ),
        bigrams=bigrams.filter(~is_oov).select("history", "word", "bigram_weight"),
    )


def _continuation_probabilities(counts: DataFrame, discount: float) -> DataFrame:
    """Compute per-class ``word`` probabilities from the number of distinct preceding histories."""
    pooled = counts.withColumn("shared", col("ordinary") + col("toxic"))
    names = ("shared", *_CLASSES)
    continuations = pooled.groupBy("word").agg(
        *(count_if(col(x) > 0).alias(x) for x in names)
    )
    totals = continuations.agg(
        F.count("*").alias("words"), *_count_aggregates(*names)
    ).first()

    def interpolate(name: str, lower_order: Column) -> Column:
        total = totals[f"{name}_total"]
        num_types = totals[f"{name}_kinds"]
        discounted = greatest(col(name) - discount, lit(0.0))
        return (
            (discounted + discount * num_types * lower_order) / total
            if total
            else lower_order
        )

    shared = interpolate("shared", lit(1 / totals.words))
    unigrams = (interpolate(name, shared).alias(f"{name}_unigram") for name in _CLASSES)
    return materialize(continuations.select("word", *unigrams), "unigrams")


def _count_aggregates(*names: str) -> list[Column]:
    """Build aggregates for the sum and the number of nonzero values of each count column."""
    sums = [F.sum(name).alias(f"{name}_total") for name in names]
    return sums + [count_if(col(name) > 0).alias(f"{name}_kinds") for name in names]


def _log_ratio(class_expr: Callable[[str], Column]) -> Column:
    return (
        rint(log(class_expr("toxic") / class_expr("ordinary")) / _WEIGHT_STEP)
        * _WEIGHT_STEP
    )


def _scale_evidence(evidence: Column) -> Column:
    return asinh(evidence / _EVIDENCE_SCALE)


def _join_word_table(
    df: DataFrame, word_col: str, lookup: DataFrame, salt: Column
) -> DataFrame:
    """Left-join ``lookup`` on ``word_col``, replacing unmatched words with ``OOV_TOKEN``."""
    keyed = lookup.withColumn("key", col(word_col))
    joined = join_lookup(df, col(word_col), keyed, salt, 2 * octet_length("key"))
    return joined.fillna({word_col: OOV_TOKEN})


def _with_evidence(
    docs: DataFrame, model: ToxicityModel, shard_bytes: int
) -> DataFrame:
    """Add the mean weight of each text's words as its ``evidence``.

    Every word starts with the baseline weight of the (``OOV_TOKEN``, ``OOV_TOKEN``) bigram. The scan
    adds a delta for each known history, and the joins add the remaining delta for each marked word.
    """
    key_col = unique_column_name(docs, "text_key")
    keyed = docs.withColumn(
        key_col, struct("doc_id", xxhash64("text").alias("text_hash"))
    )
    texts = keyed.select(
        col(key_col).alias("text_key"), to_valid_utf8("text").alias("text")
    )
    oov_row = model.histories.filter(col("history") == OOV_TOKEN).first()
    deltas = model.histories.select(
        col("history").alias("word"),
        (col("other_weight") - oov_row.other_weight).alias("change"),
    )
    vocabulary = deltas.join(model.words, "word", "full").selectExpr(
        "word", "zeroifnull(change) AS change", "word_weight IS NOT NULL AS marked"
    )
    scans = _scan_in_shards(texts, vocabulary, shard_bytes)
    scan_results = reduce(DataFrame.union, scans)

    text_key = col("text_key")
    bigram_key = concat_ws(" ", "history", "word")
    matches = _join_word_table(
        scan_results.filter("word IS NOT NULL"), "word", model.words, text_key
    )
    matches = _join_word_table(matches, "history", model.histories, text_key).fillna(
        oov_row.asDict()
    )
    bigrams = model.bigrams.select(bigram_key.alias("key"), "bigram_weight")
    matches = join_lookup(
        matches, bigram_key, bigrams, text_key, octet_length("key")
    ).withColumn(
        "weight",
        expr("word_weight + backoff_weight + zeroifnull(bigram_weight) - other_weight"),
    )
    weights = scan_results.filter("word IS NULL").union(
        matches.select(scan_results.columns)
    )
    mean = oov_row.other_weight + try_divide(
        F.sum("weight"), F.sum("words") / len(scans)
    )
    means = weights.groupBy(text_key.alias("key")).agg(
        zeroifnull(mean).alias("evidence")
    )
    scored = join_lookup(keyed, col(key_col), means, col(key_col))
    release(*scans)
    return scored.drop(key_col)


def _scan_in_shards(
    texts: DataFrame, vocabulary: DataFrame, shard_bytes: int
) -> list[DataFrame]:
    """Run :func:`_scan_texts` for each vocabulary shard and return the materialized results."""
    vocabulary = materialize(vocabulary, "vocabulary")
    total_bytes = vocabulary.agg(F.sum(octet_length("word") + 16)).first()[0]
    num_shards = math.ceil(total_bytes / shard_bytes)
    key_type = texts.schema["text_key"].dataType.simpleString()
    schema = (
        f"text_key {key_type}, words long, weight double, history string, word string"
    )

    def scan_shard(shard_id: int) -> DataFrame:
        shard = vocabulary.filter(
            pmod(xxhash64("word"), lit(num_shards)) == shard_id
        ).toArrow()
        return materialize(
            texts.mapInArrow(partial(_scan_texts, shard), schema), "scan"
        )

    scans = [scan_shard(shard_id) for shard_id in range(num_shards)]
    release(vocabulary)
    return scans


def _scan_texts(
    vocabulary: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per text with its summed history deltas, and one per marked word occurrence."""
    deltas = np.append(vocabulary["change"].to_numpy(), 0.0)
    is_marked = np.append(vocabulary["marked"].to_numpy(), False)
    for chunk in _chunk_batches(batches):
        row_ids, words = tokenize(chunk["text"])
        vocab_ids = pc.index_in(words, vocabulary["word"]).fill_null(-1).to_numpy()
        word_counts = np.bincount(row_ids, minlength=len(chunk))
        weights = np.bincount(
            row_ids, _lag_within_rows(deltas[vocab_ids], row_ids), len(chunk)
        )

        matches = np.flatnonzero(is_marked[vocab_ids])
        is_first_word = np.diff(row_ids, prepend=-1)[matches] != 0
        histories = pc.if_else(
            is_first_word, OOV_TOKEN, words.take(np.maximum(matches - 1, 0))
        )
        null_words = pa.nulls(len(chunk), pa.string())
        yield pa.record_batch(
            {
                "text_key": chunk["text_key"].take(
                    np.append(np.arange(len(chunk)), row_ids[matches])
                ),
                "words": np.pad(word_counts, (0, len(matches))),
                "weight": np.append(weights, np.zeros(len(matches))),
                "history": pa.concat_arrays([null_words, histories]),
                "word": pa.concat_arrays([null_words, words.take(matches)]),
            }
        )


def _lag_within_rows(values: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Lag ``values`` by one position within each row, filling the first position with 0."""
    return np.where(np.diff(row_ids, prepend=-1) == 0, np.roll(values, 1), 0)


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in iter_chunks(batch["text"], _CHUNK_BYTES)
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit the document frequency and a bitmap of hashed histories per chunk, word and class."""
    for chunk in _chunk_batches(batches):
        row_ids, words = tokenize(chunk["text"])
        encoded = words.dictionary_encode()
        codes = encoded.indices.to_numpy()
        slot_count = 2 * len(encoded.dictionary)
        slots = 2 * codes + chunk["label"].to_numpy()[row_ids]
        deduped_slots = (
            pc.unique(pa.array(row_ids << 32 | slots)).to_numpy() & 0xFFFFFFFF
        )
        doc_freqs = np.bincount(deduped_slots, minlength=slot_count)

        word_bytes = encoded.dictionary.cast(pa.binary()).to_pylist()
        hashes = np.fromiter(map(xxh32_intdigest, word_bytes), np.int64)
        history_bitmaps = np.zeros(slot_count, np.int64)
        np.bitwise_or.at(
            history_bitmaps, slots, 1 << _lag_within_rows(hashes[codes], row_ids) % 64
        )
        stats = [*doc_freqs.reshape(-1, 2).T, *history_bitmaps.reshape(-1, 2).T]
        yield pa.record_batch([encoded.dictionary, *stats], ["word", *_COUNT_COLUMNS])


def _select_vocabulary(examples: DataFrame) -> DataFrame:
    """Select the words kept as histories, flagging those the model also predicts as ``marked``.

    A word's per-class document frequency is capped at its estimated number of distinct histories,
    as with continuation counts. This prevents near-duplicates of one toxic text from making its
    harmless words look toxic.
    """

    def capped_frequency(name: str) -> Column:
        count = F.sum(name)
        num_histories = bit_count(bit_or(f"{name}_follows"))
        # With half its bits set, the bitmap is too saturated to estimate the distinct count.
        return (
            when(num_histories < 32, least(count, num_histories))
            .otherwise(count)
            .alias(name)
        )

    schema = ", ".join(["word string", *(f"{name} long" for name in _COUNT_COLUMNS)])
    chunk_stats = examples.mapInArrow(_count_document_frequencies, schema)
    freqs = materialize(
        chunk_stats.groupBy("word").agg(*map(capped_frequency, _CLASSES)), "words"
    )
    total_ordinary, total_toxic = (
        total or 0 for total in freqs.agg(*map(F.sum, _CLASSES)).first()
    )

    ordinary = col("ordinary")
    toxic = col("toxic")
    toxic_share = (total_toxic + 1) / (total_ordinary + total_toxic + 2)
    g_stat = 2 * sum(
        when(
            observed > 0, observed * log(observed / ((ordinary + toxic) * share))
        ).otherwise(0)
        for observed, share in ((ordinary, 1 - toxic_share), (toxic, toxic_share))
    )
    rates = ordinary / (1 - toxic_share), toxic / toxic_share
    is_marked = (greatest(*rates) >= _MIN_RATIO * least(*rates)) & (
        g_stat >= _MIN_G_STATISTIC
    )
    selected = freqs.filter(is_marked | (least(ordinary, toxic) >= _MIN_HISTORY_COUNT))
    vocabulary = materialize(
        selected.select("word", is_marked.alias("marked")), "vocabulary"
    )
    release(freqs)
    return vocabulary


def _count_chunk_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the bigrams in each chunk by class."""
    for chunk in _chunk_batches(batches):
        row_ids, words = tokenize(chunk["text"])
        encoded = words.dictionary_encode()
        tokens = pa.concat_arrays([pa.array([OOV_TOKEN]), encoded.dictionary])
        codes = encoded.indices.to_numpy() + 1
        shape = (len(tokens), len(tokens), len(_CLASSES))
        triples = (
            _lag_within_rows(codes, row_ids),
            codes,
            chunk["label"].to_numpy()[row_ids],
        )
        slots, counts = np.unique(
            np.ravel_multi_index(triples, shape), return_counts=True
        )
        history, word, label = np.unravel_index(slots, shape)
        columns = [
            tokens.take(history),
            tokens.take(word),
            counts * (1 - label),
            counts * label,
        ]
        yield pa.record_batch(columns, ["history", "word", *_CLASSES])


def _count_bigrams(examples: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count bigrams by class, mapping unmarked words and unknown histories to ``OOV_TOKEN``."""
    schema = "history string, word string, ordinary long, toxic long"
    bigrams = examples.select("text", "label").mapInArrow(_count_chunk_bigrams, schema)
    bigrams = bigrams.withColumn("pair_hash", xxhash64("history", "word"))
    salt = col("pair_hash")
    bigrams = _join_word_table(
        bigrams, "word", vocabulary.filter("marked").select("word"), salt
    )
    bigrams = _join_word_table(
        bigrams, "history", vocabulary.selectExpr("word AS history"), salt
    )
    return _sum_bigram_counts(bigrams)


def _sum_bigram_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("history", "word").agg(
        *(F.sum(name).alias(name) for name in _CLASSES)
    )


def _fit_platt_scaling(
    evidence: np.ndarray, label: np.ndarray, count: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression with Platt's smoothed labels and return its slope and intercept.

    The slope is constrained to be non-negative, so higher evidence never lowers the score.
    """
    num_toxic = count[label == 1].sum()
    num_ordinary = count[label == 0].sum()
    if not num_toxic:
        return 0.0, float("-inf")
    target = np.where(
        label == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_ordinary + 2)
    )
    inputs = np.stack([evidence, np.ones(len(evidence))], axis=1)

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return count @ (np.logaddexp(0, logits) - target * logits)

    intercept_only = weights = np.array(
        [0.0, np.log((num_toxic + 1) / (num_ordinary + 1))]
    )
    for _ in range(50):
        predicted = np.exp(-np.logaddexp(0, -inputs @ weights))
        hessian = (
            inputs.T * count * predicted * (1 - predicted)
        ) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (count * (predicted - target)))
        weights = min(
            (weights - step / 4**backtracks for backtracks in range(8)), key=loss
        )
    slope, intercept = weights if weights[0] > 0 else intercept_only
    return float(slope), float(intercept)
