"""Tests for the quality and toxicity classifiers, including accuracy on held-out documents."""

import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from cabtally.llm import frames
from cabtally.llm.labels import training_examples
from cabtally.llm.quality import drop_low_quality, fit_quality
from cabtally.llm.queries import quality_scores, toxicity_scores
from cabtally.llm.toxicity import (
    OOV_TOKEN,
    ToxicityModel,
    fit_toxicity,
    fit_kneser_ney,
    score_toxicity,
)
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    make_documents,
    generate_prose,
    table,
    with_clashing_columns,
)

EXAMPLE_SCHEMA = "text string, label int"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "?!",
    "\U0001f600",
    "x" * 200_000,
    generate_prose(40_000, seed=0),
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def score_texts(spark, model, texts):
    docs = make_documents(spark, texts)
    if isinstance(model, ToxicityModel):
        scored = score_toxicity(docs, model)
    else:
        scored = docs.withColumn("score", model.score("text"))
    return [score for _, score in sorted(scored.select("doc_id", "score").collect())]


@pytest.mark.parametrize(
    "query, label, threshold, least_recall",
    [(quality_scores, "quality", 0.3, 0.85), (toxicity_scores, "toxic", 0.5, 0.7)],
)
def test_held_out_accuracy(spark, sample_dir, query, label, threshold, least_recall):
    data_dir = Path(sample_dir).with_name("sf0.1")

    scored = query(spark, str(data_dir)).toPandas()

    assert len(scored) == len(
        pd.read_parquet(data_dir / "documents.parquet", columns=["doc_id"])
    )
    assert scored.held_out.equals(scored.doc_id.map(is_held_out))
    assert (scored.predicted == (scored.score >= threshold)).all()
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(data_dir / "labels.parquet")
    )
    is_correct = held_out.predicted == held_out[label]
    assert is_correct.mean() > 0.95
    assert is_correct.groupby(held_out[label]).mean().min() > least_recall


def test_training_examples_exclude_held_out_docs_and_invalid_labels(spark):
    docs = make_documents(
        spark, [*(f"text {doc_id}" for doc_id in range(40)), "text 1", (None, "x")]
    )
    label_rows = [(doc_id, None if doc_id == 2 else 0) for doc_id in range(60)] + [
        (0, 1),
        (None, 1),
    ]
    labels = table(spark, label_rows, "doc_id long, toxic int")
    train_ids = [
        doc_id for doc_id in range(40) if not is_held_out(doc_id) and doc_id != 2
    ]

    examples = training_examples(
        docs.withColumn("label", lit(1)), labels, "toxic"
    ).collect()

    assert sorted(map(tuple, examples)) == sorted(
        (f"text {x}", int(x == 0)) for x in train_ids
    )
    assert (
        training_examples(docs, labels.where("doc_id != 40"), "toxic", 7).count() == 7
    )


@pytest.fixture(scope="module")
def small_model(spark):
    counts = [
        (OOV_TOKEN, OOV_TOKEN, 3, 0),
        (OOV_TOKEN, "a", 1, 0),
        ("a", OOV_TOKEN, 2, 0),
        (OOV_TOKEN, "b", 0, 4),
    ]
    schema = "history string, word string, ordinary long, toxic long"
    return fit_kneser_ney(table(spark, counts, schema), discount=0.5)


def compute_expected_evidence(text):
    """Compute the mean log-likelihood ratio from P(word | history) tables ordered OOV_TOKEN, a, b."""
    base_probs = np.array([1.5, 0.5, 0.5]) / 4 + 1.5 / 4 / 3
    backoff = np.array([1.5, 0.5, 0]) / 3 + base_probs / 3
    ordinary_probs = np.array(
        [([2.5, 0.5, 0] + backoff) / 4, ([1.5, 0, 0] + backoff / 2) / 2, backoff]
    )
    backoff = np.array([0, 0, 0.5]) + base_probs / 2
    toxic_probs = np.array([([0, 0, 3.5] + backoff / 2) / 4, backoff, backoff])
    assert np.vstack([ordinary_probs, toxic_probs]).sum(axis=1) == pytest.approx(1)
    word_ids = [{"a": 1, "b": 2}.get(word, 0) for word in (text or "").lower().split()]
    return (
        np.log(toxic_probs / ordinary_probs)[[0, *word_ids[:-1]], word_ids].mean()
        if word_ids
        else 0
    )


def test_kneser_ney_matches_hand_computed_evidence(spark, small_model):
    texts = [
        "x",
        "a",
        "B",
        "a x",
        "x b b a a y z a b",
        None,
        "",
        (0, "x"),
        (0, "b x"),
        (None, "a"),
    ]
    docs = with_clashing_columns(make_documents(spark, texts)).withColumn(
        "word", lit("b")
    )

    rows = score_toxicity(docs.withColumn("score", lit("old")), small_model).collect()

    assert len(rows) == len(texts)
    expected = [compute_expected_evidence(row.text) for row in rows]
    assert [row.evidence for row in rows] == pytest.approx(expected, abs=1e-6)
    assert_clashing_columns_kept(rows)


def test_sharded_model_matches_broadcast_model(spark, small_model, monkeypatch):
    docs = make_documents(spark, ["x b b a a y z a b", "a b " * 5000, "b", None])
    broadcast_rows = sorted(score_toxicity(docs, small_model).collect())

    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)

    assert (
        sorted(score_toxicity(docs, small_model, shard_bytes=20).collect())
        == broadcast_rows
    )


def test_toxicity_vocabulary_grows_with_training_data(spark):
    # 3,000 synthetic insults, each appearing in 24 toxic examples with different preceding words.
    word_expr = "IF(label = 1, 'blorp', 'kind') || (id % 300 * 50 + place)"
    bigrams_expr = f"transform(sequence(0, 49), place -> 'word' || (id div 300) || ' ' || {word_expr})"
    labelled = spark.range(300 * 24).selectExpr("id", "int(id % 300 < 60) AS label")
    examples = labelled.selectExpr(f"array_join({bigrams_expr}, ' ') AS text", "label")

    model = fit_toxicity(examples)

    assert model.words.where("word LIKE 'blorp%'").count() == 3000
    assert model.bigrams.where("word LIKE 'blorp%'").count() == 3000 * 24


def test_toxicity_is_length_normalized_and_topic_independent(spark):
    # "blorp" is a synthetic insult.
    def make_text(seed, is_toxic):
        return " ".join(
            f"{generate_prose(20, 9 * seed + part)} {'Blorp!' * is_toxic}"
            for part in range(4)
        )

    rows = [(make_text(seed, seed % 4 == 0), int(seed % 4 == 0)) for seed in range(120)]
    model = fit_toxicity(table(spark, [*rows, (None, 0), ("x", None)], EXAMPLE_SCHEMA))

    clean_score, toxic_score, repeated_score, *edge_case_scores = score_texts(
        spark,
        model,
        [
            make_text(500, False),
            make_text(500, True),
            f"{make_text(500, True)} " * 50,
            *EDGE_CASE_TEXTS,
        ],
    )
    assert clean_score < 0.1 and toxic_score > 0.9
    assert repeated_score == pytest.approx(toxic_score, abs=0.02)
    assert all(0 <= score < 0.5 for score in edge_case_scores)


def test_quality_model_generalizes_and_is_independent_of_partitioning(spark):
    # Low-quality examples are deliberately corrupted prose.
    def make_text(seed):
        prose = generate_prose(80, seed)
        return [
            prose,
            prose,
            prose.upper().replace(" ", "!! "),
            f"{prose.split()[0]} " * 60,
        ][seed % 4]

    rows = [(make_text(seed), int(seed % 4 < 2)) for seed in range(80)] + [
        (None, 0),
        ("x", None),
    ]
    examples = table(spark, rows, EXAMPLE_SCHEMA)
    docs = with_clashing_columns(
        make_documents(spark, [make_text(seed) for seed in range(400, 440)])
    )

    model = fit_quality(examples)
    retained_rows = drop_low_quality(docs, model).collect()

    assert sorted(row.doc_id for row in retained_rows) == [
        x for x in range(40) if x % 4 < 2
    ]
    assert_clashing_columns_kept(retained_rows)
    assert all(0 <= score <= 1 for score in score_texts(spark, model, EDGE_CASE_TEXTS))
    assert np.array_equal(model.vectors, fit_quality(examples.repartition(5)).vectors)


@pytest.mark.parametrize("fit, score", [(fit_quality, 0.5), (fit_toxicity, 0.0)])
def test_empty_training_set_gives_constant_score(spark, fit, score):
    model = fit(table(spark, [], EXAMPLE_SCHEMA))

    assert score_texts(spark, model, ["some words", None]) == [score, score]
    assert score_texts(spark, model, []) == []
