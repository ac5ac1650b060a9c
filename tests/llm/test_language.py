"""Test the language identification GRU with numerical gradient checks and held-out accuracy."""

import random
from zlib import crc32

import numpy as np
import pytest

from spreadline.llm import queries
from spreadline.llm.gru import PADDING, Network
from spreadline.llm.language import fit_language_model, identify_languages
from tests.llm.support import SYLLABLES, generate_text, create_test_df
from tests.support import get_physical_plan, to_tuples

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 4, lang), lang) for lang in SYLLABLES for _ in range(60)
    ]
    return (
        rows
        + rows[:1] * 50
        + [(None, "aa"), ("", "bb"), ("12 34", "zz"), ("no label", None)]
    )


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_language_model(create_test_df(spark, LABELLED_SCHEMA, examples))


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    network = Network(
        *(3 * weights.astype(float) for weights in Network.random(3, 2, rng))
    )
    symbols = rng.integers(4, size=(7, 5))
    labels = rng.integers(2, size=(7, 5))
    symbols[4:, 0] = PADDING

    def compute_loss(weights: Network) -> float:
        label_probs = np.choose(labels, weights.probabilities(symbols))
        return -np.log(label_probs[symbols != PADDING]).mean()

    for name, gradient in network.gradients(symbols, labels)._asdict().items():
        step, weights = 1e-6 * rng.standard_normal(gradient.shape), getattr(
            network, name
        )
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: weights + s})) for s in (step, -step)
        )
        assert (gradient * step).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        )


def test_classifies_edge_case_texts(spark, model):
    rng = random.Random(1)
    mixed_text = generate_text(rng, 1000, "aa") + generate_text(rng, 3000, "bb")
    texts = [
        None,
        "",
        " 12 ?! 😀",
        generate_text(rng, 1, "cc"),
        mixed_text,
        "kakiko",
        "kakiko",
    ]
    docs_df = create_test_df(spark, "doc_id long, text string", enumerate(texts))
    predictions_df = identify_languages(docs_df, model)
    rows = predictions_df.orderBy("doc_id").collect()

    assert model.languages == ("aa", "bb", "cc")
    assert [row.lang_pred for row in rows] == ["und"] * 3 + ["cc", "bb", "aa", "aa"]
    assert [row.score for row in rows[:3]] == [0] * 3 and 0.9 < rows[3].score <= 1
    assert rows[4].byte_shares == pytest.approx([0.19, 0.81, 0], abs=0.03)
    plan = get_physical_plan(predictions_df.filter("score > 0.5"))
    assert plan.count(") ArrowEvalPython") == 1


def test_labels_every_byte_using_bidirectional_context(model):
    first = "tatoki nimuka "
    second = "schungber einlich"
    labels = model.label_bytes(first + second)
    assert len(labels) == len(first + second)
    assert set(labels[:10]) == {"aa"} and set(labels[-12:]) == {"bb"}
    assert (model.label_bytes(" kakiko")[0], model.label_bytes(" ловани")[0]) == (
        "aa",
        "cc",
    )


def test_training_is_independent_of_row_order(spark, examples):
    dfs = (
        create_test_df(spark, LABELLED_SCHEMA, examples, 1),
        create_test_df(spark, LABELLED_SCHEMA, examples[::-1], 4),
    )
    first_model, second_model = (
        fit_language_model(df, sample_segments=40, steps=2) for df in dfs
    )
    assert all(map(np.array_equal, first_model.network, second_model.network))


def test_empty_training_set_predicts_undetermined(spark, model):
    empty_df = create_test_df(spark, LABELLED_SCHEMA, [])
    unlabelled_df = create_test_df(spark, LABELLED_SCHEMA, [("kakiko", None)])
    predictions_df = identify_languages(unlabelled_df, fit_language_model(empty_df))
    assert to_tuples(predictions_df.select("lang_pred", "score")) == [("und", 0.0)]
    assert not to_tuples(identify_languages(empty_df, model))


def test_held_out_accuracy_on_sample_archive(spark, sample):
    true_labels = dict(
        to_tuples(queries.read(spark, sample, "documents").select("doc_id", "lang"))
    )
    predictions = to_tuples(queries.document_languages(spark, sample))
    assert sorted(row[:2] for row in predictions) == [
        (doc_id, crc32(str(doc_id).encode()) % 4 == 2) for doc_id in sorted(true_labels)
    ]
    assert (
        np.mean(
            [
                lang == true_labels[doc_id]
                for doc_id, is_held_out, lang, _ in predictions
                if is_held_out
            ]
        )
        >= 0.98
    )
