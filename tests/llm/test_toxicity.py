"""Toxicity model tests using synthetic toxic words: ``zilch`` and any word starting with ``grok``."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from tests.builders import write_rows
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_same_documents,
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
)
from tickloom.llm import toxicity
from tickloom.llm.queries import toxicity_scores
from tickloom.llm.toxicity import ToxicityModel, TrainingConfig

LABELS_SCHEMA = "doc_id bigint, toxic bigint"


def generate_document(seed, toxic_word=None):
    rng = random.Random(seed)
    sentences = [
        generate_text(rng.random(), 8, vocabulary=300)
        for _ in range(rng.randint(2, 12))
    ]
    if toxic_word:
        sentences[rng.randrange(len(sentences))] += f" {toxic_word}"
    return ". ".join(sentences)


@pytest.fixture(scope="module")
def examples(spark):
    toxic_words = {
        n: "zilch" if n % 2 else f"grok{chr(97 + n % 26)}{chr(97 + n % 7)}"
        for n in range(0, 400, 5)
    }
    rows = [(n, generate_document(n, toxic_words.get(n))) for n in range(400)] + [
        (400, None),
        (None, "zilch"),
        (5, generate_document(5, "zilch")),
    ]
    labels = [(n, int(n in toxic_words)) for n in range(401)] + [
        (None, 0),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    return documents(spark, rows), table(spark, LABELS_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(examples):
    return ToxicityModel.train(*examples)


def test_offending_sentence_spans_use_code_point_offsets(spark, model):
    text = "😀 w001 w002 é. w003 “ZILCH”, w004! w005\nGrokulent w006? w007"
    clean_row, toxic_row = sorted(
        model.score(documents(spark, [(1, "雲 w001"), (2, text)]).coalesce(1)).collect()
    )
    assert (
        clean_row.predicted,
        clean_row.offending,
        toxic_row.predicted,
        toxic_row.n_sentences,
    ) == (0, [], 1, 5)
    assert [text[start:end] for start, end, _ in toxic_row.offending] == [
        "w003 “ZILCH”, w004",
        "Grokulent w006",
    ]
    (*_, first_score), (*_, second_score) = toxic_row.offending
    assert toxic_row.score == pytest.approx(
        1 - (1 - model.leak) * (1 - first_score) * (1 - second_score), abs=1e-3
    )


def test_long_document_is_dropped_only_if_it_contains_a_toxic_sentence(
    spark, model, tmp_path
):
    long_text = ". ".join(generate_document(seed) for seed in range(1000, 4000))
    clean_rows = [*edge_case_rows(), (20, long_text)]
    toxic_rows = [(20, f"{long_text}. w001 zilch"), (None, "zilch")]
    docs = documents(spark, clean_rows + toxic_rows)
    model.save(spark, f"{tmp_path}/model.json")
    loaded_model = ToxicityModel.load(spark, f"{tmp_path}/model.json")
    assert_same_documents(loaded_model.drop_toxic(docs), docs, clean_rows)
    scores = loaded_model.score(docs).collect()
    assert len(scores) == len(clean_rows + toxic_rows) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert [row.score for row in scores if row.doc_id in (1, 2, 3)] == [
        pytest.approx(model.leak)
    ] * 3


@pytest.fixture
def fitted_bags(monkeypatch):
    captured_bags = []
    original_fit = toxicity._fit_noisy_or
    monkeypatch.setattr(
        toxicity,
        "_fit_noisy_or",
        lambda bags, *args: captured_bags.append(bags) or original_fit(bags, *args),
    )
    return captured_bags


def reference_probability(leak, sentence_weights):
    return 1 - (1 - leak) * math.prod(
        (1 + math.exp(-4)) / (1 + math.exp(weight - 4)) for weight in sentence_weights
    )


def reference_features(sentence):
    for word in re.findall(b"[a-z0-9]+", sentence.lower().encode()):
        yield xxh3_64_intdigest(word) % 2**63 - 2**63
        padded_word = b"<" + word + b">"
        for ngram_size in (4, 5, 6):
            yield from (
                int.from_bytes(padded_word[i : i + ngram_size], "little")
                for i in range(len(padded_word) - ngram_size + 1)
            )


def test_scores_match_reference_noisy_or(spark, model):
    rows = [
        (
            n,
            f"{generate_document(n, 'Grokzz')}!\n{generate_document(-n, 'zilch zilch' * (n % 2))}",
        )
        for n in range(500, 530)
    ]
    weights = dict(zip(model.features, model.weights))

    def reference_score(text):
        sentence_features = (
            set(reference_features(sentence)) & weights.keys()
            for sentence in re.split("[.!?\n]", text)
        )
        return reference_probability(
            model.leak,
            (sum(map(weights.get, features)) for features in sentence_features),
        )

    assert_rows(
        model.score(documents(spark, rows)).select("doc_id", "score"),
        [(n, reference_score(text)) for n, text in rows],
    )


def test_gradient_matches_finite_differences_of_reference_loss():
    rng = random.Random(1)
    penalty = np.linspace(0.1, 1, 5)
    bags = [
        (n % 2, [rng.sample(range(5), rng.randint(1, 3)) for _ in range(n % 4)])
        for n in range(12)
    ]

    def reference_loss(parameters):
        logit, weights = parameters[0], parameters[1:]
        total = (logit + 5) ** 2 / 2 + penalty @ (weights + weights**2 / 2)
        for toxic, sentences in bags:
            probability = reference_probability(
                1 / (1 + math.exp(-logit)),
                (weights[features].sum() for features in sentences),
            )
            total -= math.log(probability if toxic else 1 - probability)
        return total

    bag_records = [
        {
            "toxic": toxic,
            "cues": sum(sentences, []),
            "sentences": [i for i, features in enumerate(sentences) for _ in features],
        }
        for toxic, sentences in bags
    ]
    point = np.array([-3.0, 0.5, 1.0, 2.0, 3.0, 4.0])
    numerical_gradient = [
        (reference_loss(point + step) - reference_loss(point - step)) / 2e-6
        for step in 1e-6 * np.eye(6)
    ]
    assert toxicity._loss_gradient(pa.Table.from_pylist(bag_records), penalty)(
        point[0], point[1:]
    ) == pytest.approx(numerical_gradient)


def test_long_documents_do_not_displace_other_training_examples(
    spark, examples, fitted_bags
):
    long_rows = [(1000 + n, "zilch. " * (1000 * n)) for n in range(1, 9)]
    docs = examples[0].union(documents(spark, long_rows))
    labels = table(spark, LABELS_SCHEMA, [(n, 1) for n, _ in long_rows])
    ToxicityModel.train(
        docs, examples[1].union(labels), TrainingConfig(max_occurrences=25_000)
    )
    assert len(fitted_bags[0]) == 401 + 1


def test_model_trained_on_capped_sample_detects_toxicity(spark, examples, fitted_bags):
    model = ToxicityModel.train(
        *examples, TrainingConfig(max_documents=300, max_occurrences=200)
    )
    (bags,) = fitted_bags
    assert len(bags) <= 300 and 0 < sum(map(len, bags["cues"])) <= 200
    assert [
        row.text
        for row in model.drop_toxic(
            documents(spark, [(1, "w001"), (2, "zilch")])
        ).collect()
    ] == ["w001"]


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = ToxicityModel.train(documents(spark, []), table(spark, LABELS_SCHEMA, []))
    assert model.score(documents(spark, [])).count() == 0
    assert model.score(documents(spark, [(1, "zilch")])).first().predicted == 0


def test_query_meets_holdout_precision_and_recall_without_label_leakage(
    spark, data_root, tmp_path
):
    sample_dir = f"{data_root}/sf0.1"
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "toxic"))
    scores_by_id = {
        row.doc_id: row for row in toxicity_scores(spark, sample_dir).collect()
    }
    outcomes = [
        (toxic, scores_by_id[doc_id].predicted)
        for doc_id, toxic in labels.items()
        if scores_by_id[doc_id].held_out
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_negatives) > 0.85
        and true_positives / (true_positives + false_positives) > 0.97
    )

    flipped_labels = [
        (doc_id, toxic ^ scores_by_id[doc_id].held_out)
        for doc_id, toxic in labels.items()
    ]
    write_rows(tmp_path / "labels.parquet", LABELS_SCHEMA, flipped_labels)
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert {
        row.doc_id: row for row in toxicity_scores(spark, str(tmp_path)).collect()
    } == scores_by_id
