"""Tests for toxicity classification on held-out texts. The insults are synthetic."""

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest

from playweave.llm import jobs
from playweave.llm.kernels.ftrl import Ftrl, extract_hashed_features
from playweave.llm.toxicity import ToxicityModel, ToxicitySettings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    table,
    add_extra_columns,
)

LABELLED_SCHEMA = "text string, toxic int"


def test_extracts_unigrams_bigrams_and_skip_grams_per_text():
    texts = ["a b c d e", "", "A, b!", "a a a a"]
    rows, features, values = extract_hashed_features(texts)
    assert np.bincount(rows).tolist() == [5 + 4 + 3 + 2, 0, 3, 3]
    for row, text in enumerate(texts):
        assert (
            features[rows == row].tolist()
            == extract_hashed_features([text])[1].tolist()
        )
    assert set(features[rows == 2]) < set(features[rows == 0])
    assert set(values[rows < 3]) == {1} and sorted(values[rows == 3]) == [
        2,
        2,
        np.log2(5),
    ]


def test_l1_regularization_zeroes_uninformative_weights():
    rng = np.random.default_rng(0)
    learner = Ftrl(502, alpha=0.5, beta=1.0, l1=2.0, l2=0.0)
    for label in rng.integers(0, 2, 2000):
        features = np.append(2 + rng.choice(500, 5, replace=False), label)
        learner.learn(features, np.ones(6), label)
    clean_weight, toxic_weight, *noise_weights = learner.weights()
    assert clean_weight < -3 and toxic_weight > 3 and not any(noise_weights)


def test_ftrl_matches_published_per_coordinate_update():
    def compute_weight(i: int) -> float:
        thresholded = math.copysign(max(abs(z[i]) - 0.3, 0), z[i])
        return -thresholded / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)

    rng = np.random.default_rng(1)
    learner = Ftrl(12, alpha=0.5, beta=1.0, l1=0.3, l2=0.1)
    z, n = defaultdict(float), defaultdict(float)
    for label in rng.integers(0, 2, 200):
        features, values = rng.choice(12, 4, replace=False), rng.uniform(0, 2, 4)
        learner.learn(features, values, label)
        prob = 1 / (
            1 + math.exp(-sum(compute_weight(i) * x for i, x in zip(features, values)))
        )
        for i, gradient in zip(features, (prob - label) * values):
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5
            z[i] += gradient - sigma * compute_weight(i)
            n[i] += gradient**2
    assert learner.weights() == pytest.approx([*map(compute_weight, range(12))])


def test_scores_match_word_count_reference_and_ties_predict_toxic(spark):
    (insult_hash,) = extract_hashed_features(["ox"])[1].tolist()
    texts = ["ox", "Ox, ox and OX!", "boxer", f"{generate_text(0, 20_000)} ox ox", None]
    for row in (
        ToxicityModel([insult_hash], [1.5], -1.5)
        .score(documents(spark, texts))
        .collect()
    ):
        count = [word.strip(",!") for word in (row.text or "").lower().split()].count(
            "ox"
        )
        assert row.score == pytest.approx(
            1 / (1 + math.exp(1.5 - 1.5 * math.log2(1 + count)))
        )
        assert row.predicted == (count >= 1)


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, corpus):
    labels = dict(corpus.rows("SELECT doc_id, toxic FROM labels"))
    rows = jobs.toxicity_scores(spark, corpus.folder).collect()
    assert len(rows) == corpus.value("SELECT count(*) FROM documents")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    toxic_predictions, clean_predictions = (
        [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (1, 0)
    )
    assert np.mean(toxic_predictions) >= 0.5 and np.mean(clean_predictions) <= 0.03


def test_learns_skip_gram_when_unigrams_are_uninformative(spark, output):
    def make_text(seed: int, toxic: int) -> str:
        first, second = ("you", "turnip") if toxic else ("turnip", "you")
        filler = generate_text(-seed, 1 + seed % 4 // 2)
        return f"{generate_text(seed, 40)} {first} {filler} {second} {generate_text(seed, 5)}"

    rows = [(make_text(seed, seed % 2), seed % 2) for seed in range(400)]
    rows += [rows[1]] * 200 + [(None, 0), ("unlabelled", None), ("mislabelled", 7)]
    model = ToxicityModel.fit(
        table(spark, rows, LABELLED_SCHEMA), settings=ToxicitySettings(100_000)
    )
    assert model.save(spark, output) == model and len(model.weights) < 20

    texts = [make_text(seed, seed % 2) for seed in range(1000, 1040)]
    scored_df = model.score(
        add_extra_columns(documents(spark, texts + EDGE_CASE_TEXTS), "score", "label")
    )
    assert_extra_columns_preserved(scored_df, "label")
    predicted = [row.predicted for row in scored_df.sort("doc_id").collect()]
    assert predicted == [0, 1] * 20 + [0] * len(EDGE_CASE_TEXTS)


def test_detects_unseen_insult_variants_by_stem(spark):
    def make_text(seed: int) -> str:
        forms = [
            f"grumpf{suffix}"
            for suffix in generate_text(-seed, 3, "us ix or um ek yl az").split()
        ]
        return " ".join(
            [generate_text(seed, 40), *(f"{form}{seed}" for form in forms if seed % 2)]
        )

    model = ToxicityModel.fit(
        table(spark, [(make_text(n), n % 2) for n in range(200)], LABELLED_SCHEMA)
    )
    scored_df = model.score(documents(spark, [*map(make_text, range(1000, 1020))]))
    assert [row.predicted for row in scored_df.sort("doc_id").collect()] == [0, 1] * 10


def test_empty_or_single_class_training_set_predicts_constant_label(spark):
    for rows, expected in (([], 0), ([("mild", 0)], 0), ([("rude", 1)], 1)):
        model = ToxicityModel.fit(table(spark, rows, LABELLED_SCHEMA))
        assert model.score(documents(spark, ["any"])).first().predicted == expected
