import random
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from basketmill.llm import toxicity
from basketmill.llm.logistic import SparseRows, fit_logistic, sigmoid
from basketmill.plans.sizing import create_local_df
from basketmill.sources.tables import read_table
from tests.llm.helpers import (
    collect_row_counts,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Synthetic abusive text for testing.
INSULT = "You IDIOT, you “moron”!"
THREAT = "I will kill you, I will stab you."
CATEGORIES = ["insult", "threat", "obscenity", "toxic"]


@pytest.fixture(scope="module")
def chain(spark) -> toxicity.ClassifierChain:
    suffixes = [INSULT, THREAT, *["You will, I say."] * 4]
    docs = make_documents(
        spark,
        make_edge_case_rows(
            [f"{generate_text(40, i)} {suffixes[i % 6]}" for i in range(300)]
        ),
    )
    label_rows = [
        *((i, int(i % 6 < 2)) for i in range(300)),
        (0, 1),
        (300, 0),
        (303, None),
        (None, 1),
    ]
    labels = create_local_df(spark, label_rows, "doc_id bigint, toxic int")
    examples = toxicity.add_weak_labels(
        toxicity.labelled_examples(with_conflicting_columns(docs), labels)
    )
    return toxicity.train_chain(examples, CATEGORIES)


def test_scores_distinguish_categories(spark, chain):
    docs = make_documents(
        spark,
        [f"{generate_text(40, seed=900)} {suffix}" for suffix in (INSULT, THREAT, "")],
    )
    scores = toxicity.score_toxicity(docs, chain).orderBy("doc_id").collect()
    assert [[round(p) for p in row[2:]] for row in scores] == [
        [1, 0, 0, 1],
        [0, 1, 0, 1],
        [0] * 4,
    ]
    assert [row.is_toxic for row in scores] == [True, True, False]


def test_final_model_uses_earlier_probabilities_as_features(chain):
    extra_weight_counts = [len(weights) - len(chain.terms) for weights in chain.weights]
    assert extra_weight_counts == [2, 3, 4, 5]
    assert chain.weights[-1][-3] > 0.5 and chain.weights[-1][-2] > 0.5


def test_later_models_train_on_out_of_fold_probabilities(monkeypatch):
    """A term that occurs in only one fold must not leak into that fold's predicted probabilities."""
    texts = pa.array(["secret"] * 30 + ["plain"] * 170)
    examples = pa.table(toxicity._term_counts(texts, ["secret"]))
    examples = examples.append_column(
        "labels", [[[1.0, 1.0]] * 30 + [[0.0, 0.0]] * 170]
    )
    examples = examples.append_column("fold", [[0] * 50 + [1, 2, 3] * 50])
    added_columns = []
    with_column = SparseRows.with_column
    monkeypatch.setattr(
        SparseRows,
        "with_column",
        lambda m, v: added_columns.append(v) or with_column(m, v),
    )
    first_weights, _ = toxicity._fit_classifiers(
        examples, ["secret"], ["a", "b"], toxicity.ChainSettings()
    )
    assert first_weights[0] > 5 and added_columns[-1][:30].max() < 0.01


def test_edge_case_rows_are_scored_and_filtered(spark, chain):
    rows = make_edge_case_rows([INSULT, generate_text(30)])
    docs = with_conflicting_columns(make_documents(spark, rows))
    predictions = toxicity.score_toxicity(docs, chain).select("doc_id", "is_toxic")
    assert collect_row_counts(predictions) == Counter(
        (doc_id, text == INSULT) for doc_id, text in rows
    )
    filtered_df = toxicity.drop_toxic(docs, chain)
    assert filtered_df.columns == docs.columns
    assert collect_row_counts(filtered_df.select("doc_id", "text")) == Counter(
        row for row in rows if row[1] != INSULT
    )


def test_held_out_accuracy(spark, tables):
    docs, labels = (
        read_table(spark, tables("sf0.1"), name) for name in ("documents", "labels")
    )
    examples = toxicity.labelled_examples(docs, labels.where("doc_id % 4 > 0"))
    model = toxicity.train_chain(
        toxicity.add_weak_labels(examples), [*toxicity.CATEGORY_SEEDS, "toxic"]
    )
    held_out = labels.where("doc_id % 4 = 0 AND quality = 1")
    confusion = collect_row_counts(
        toxicity.score_toxicity(docs, model).join(held_out, "doc_id")[
            "toxic", "is_toxic"
        ]
    )
    assert confusion[1, True] >= 0.95 * (confusion[1, True] + confusion[1, False]) > 50
    assert confusion[0, True] <= 0.005 * confusion[0, False]


def test_detects_every_word_in_large_abusive_vocabulary(spark):
    # Synthetic abusive words for testing. Together with their stems, they produce 3,000 terms.
    rng = random.Random(0)
    abusive_words = ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(600)]
    suffixes = abusive_words * 8 + ["hello"] * 15_000
    rows = [
        (f"note{i} says {suffix}", int(suffix != "hello"))
        for i, suffix in enumerate(suffixes)
    ]
    model = toxicity.train_chain(
        create_local_df(spark, rows, "text string, toxic int"), ["toxic"]
    )
    docs = make_documents(
        spark, [f"it says {suffix}" for suffix in [*abusive_words, "hello"]]
    )
    remaining_texts = [row.text for row in toxicity.drop_toxic(docs, model).collect()]
    assert remaining_texts == ["it says hello"]


def test_chain_trained_on_empty_input_drops_nothing(spark):
    docs = make_documents(spark, [])
    model = toxicity.train_chain(docs.selectExpr("text", "1 AS toxic"), ["toxic"])
    assert toxicity.score_toxicity(docs, model).count() == 0
    assert toxicity.drop_toxic(make_documents(spark, [INSULT]), model).count() == 1


def test_logistic_solver_converges_to_optimum():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(200, 5)) * (rng.random((200, 5)) < 0.5)
    labels = 1.0 * (rng.random(200) < sigmoid(dense @ [2, -1, 0, 1, 3]))
    matrix = SparseRows(*dense.nonzero(), dense[dense != 0], dense.shape)
    weights = fit_logistic(matrix, labels, np.ones(200), penalty=0.5)
    gradient = dense.T @ (sigmoid(dense @ weights) - labels) + 0.5 * weights
    assert np.abs(gradient).max() < 1e-2
