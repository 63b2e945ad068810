"""Toxicity tests on synthetic data, where any word starting with "grok" counts as toxic."""

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm import recurrent, toxicity
from daybook.llm.subwords import TokenizedTexts
from tests.llm.rows import (
    TEXT_SCHEMA,
    get_executed_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
FAST_TRAINING = toxicity.TrainingConfig(max_per_label=120, phases=2, steps=40)


def example(number):
    toxic_word = f"Grok{generate_text(number, 1)}!" if number % 3 == 0 else ""
    return f"{generate_text(number, number % 150)} {toxic_word} {generate_text(number + 1000, number % 70)}"


@pytest.fixture(scope="module")
def model(spark):
    documents_df = table(
        spark, TEXT_SCHEMA, [*((n, example(n)) for n in range(300)), (300, None)]
    )
    edge_cases = [(300, 0), (None, 1), (1, None), (2, 7), (3, 1), (999, 1)]
    labels_df = table(
        spark, LABEL_SCHEMA, [*((n, int(n % 3 == 0)) for n in range(300)), *edge_cases]
    )
    return toxicity.train(
        with_conflicting_columns(documents_df, "toxic", "draw"),
        labels_df,
        FAST_TRAINING,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        k: v.astype(float) for k, v in recurrent.initial_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 3))
    labels = np.array([1, 0, 1])
    mask = np.arange(5)[:, None] < [5, 1, 3]

    def compute_loss():
        logits = recurrent.ForwardPass(weights, inputs, mask).logits
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    weight_grads, input_grads = recurrent.ForwardPass(
        weights, inputs, mask, True
    ).gradients(labels)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[k], weight_grads[k]) for k in weights),
    ]:
        delta = 1e-7 * rng.normal(size=values.shape)
        base_loss = compute_loss()
        values += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-13
        )


def test_windows_overlap_and_cover_every_word():
    sizes = [1, 64, 65, 112, 113, 1000]
    tokenized = TokenizedTexts.of(
        pa.array([generate_text(size, size) for size in sizes])
    )
    windows = toxicity.Windows(tokenized)
    for text_index in range(len(sizes)):
        starts = windows.starts[windows.texts == text_index]
        ends = starts + windows.lengths[windows.texts == text_index]
        assert (starts[0], ends[-1]) == tuple(
            tokenized.bounds[text_index : text_index + 2]
        )
        assert np.all(
            ends[:-1] - starts[1:] >= toxicity.WINDOW_WORDS - toxicity.WINDOW_STRIDE
        )


def test_classifies_held_out_documents_with_unseen_word_forms(model):
    doc_ids = np.arange(2000, 2300)
    scores = model.scores(pa.array(map(example, doc_ids.tolist()))).to_numpy()
    assert np.mean((scores >= 0.5) == (doc_ids % 3 == 0)) >= 0.98


def test_scores_each_row_independently_on_its_full_text(spark, model):
    clean_text = generate_text(5, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (4, f"{clean_text} grokba"),
        *[(None, "ba de fi")] * 2,
    ]
    documents_df = with_conflicting_columns(
        table(spark, TEXT_SCHEMA, rows), "score", "row"
    )
    scores = toxicity.score(documents_df, model).select("doc_id", "score").collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1] == pytest.approx(dict(scores)[2], rel=1e-4)

    filtered_df = toxicity.drop_toxic(documents_df, model)
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    actual = sorted((row.doc_id or 0, row.score) for row in filtered_df.collect())
    assert actual == [(doc_id, "mine") for doc_id in (0, 0, 1, 2, 3)]


def test_model_without_training_data_predicts_non_toxic(spark):
    untrained = toxicity.train(table(spark, TEXT_SCHEMA), table(spark, LABEL_SCHEMA))
    assert untrained.scores(pa.array(["", "grokba"])).to_pylist() == pytest.approx(
        [1 / 3] * 2
    )
    assert toxicity.score(table(spark, TEXT_SCHEMA), untrained).collect() == []
