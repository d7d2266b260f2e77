import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketmill.llm import automaton, backoff
from basketmill.llm.automaton import Smoothing
from basketmill.llm.queries import language_model_scores
from tests.llm.helpers import (
    ascii_lower,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)

BEGIN, END = 0, 1


def brute_force_scores(rows: list[tuple], smoothing: Smoothing) -> list[tuple]:
    """Compute reference scores from the interpolation formula, without states or failure arcs."""

    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = [BEGIN, *split_words(ascii_lower(text)), END]
        return [
            tuple(tokens[max(0, i - smoothing.order) : i])
            for i in range(2, len(tokens) + 1)
        ]

    held_out = [doc_id is not None and doc_id % 5 == 1 for doc_id, _ in rows]
    counts, context_counts = Counter(), Counter()
    for (_, text), is_held_out in zip(rows, held_out):
        for ngram in [] if is_held_out else extract_ngrams(text):
            counts.update(ngram[i:] for i in range(len(ngram)))
            context_counts.update(ngram[i:-1] for i in range(len(ngram)))
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / (context_counts[()] + 0.5 * (vocab_size + 1))
        strength = smoothing.prior + smoothing.share * context_counts[ngram[:-1]]
        return (counts[ngram] + strength * probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + strength
        )

    return [
        (
            doc_id,
            is_held_out,
            len(ngrams := extract_ngrams(text)),
            sum(counts[ngram[-1:]] > 0 for ngram in ngrams),
            context_counts[()],
            sum(math.log10(probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(probability(ngram)) for ngram in ngrams),
        )
        for (doc_id, text), is_held_out in zip(rows, held_out)
    ]


@pytest.mark.parametrize(
    ("smoothing", "block_bytes"),
    [
        (Smoothing(), 40_000),
        (Smoothing(2, 1, 0), 1 << 30),
        (Smoothing(5, 3, 0.2), 150_000),
    ],
)
def test_scores_match_brute_force_across_block_sizes(spark, smoothing, block_bytes):
    rows = make_edge_case_rows(
        [*(generate_text(10 * i, seed=i % 7) for i in range(1, 43)), "la " * 900]
    )
    docs = with_conflicting_columns(make_documents(spark, rows))
    scores_df = backoff.score_documents(
        docs, F.expr("doc_id % 5 = 1"), smoothing, block_bytes
    )
    actual, expected = (
        sorted(map(tuple, scores), key=lambda row: (str(row[0]), row[2]))
        for scores in (scores_df.collect(), brute_force_scores(rows, smoothing))
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    np.testing.assert_allclose(
        [r[5:] for r in actual], [r[5:] for r in expected], rtol=1e-9
    )


def test_probabilities_sum_to_one_for_each_reachable_state():
    ngrams = automaton.extract_ngrams(
        pa.array(["a b a b c", "b c", "unseen"]), np.array([1, 2, 0]), 3
    )
    unigram_counts = ngrams.counts[ngrams.orders[0]]
    root_total = unigram_counts.sum() + 0.5 * (np.count_nonzero(unigram_counts) + 1)
    model = automaton.BackoffAutomaton(
        ngrams, ngrams.counts, root_total, Smoothing(3, 1, 0.5)
    )
    for state in range(len(model.failure_target)):
        _, log_probs = model.step(
            np.full(len(unigram_counts), state), np.arange(len(unigram_counts))
        )
        is_reachable = state == automaton.ROOT or state in model.arc_target
        assert not is_reachable or (10**log_probs).sum() == pytest.approx(1)


def test_held_out_likelihood_exceeds_unigram_baseline(spark, tables):
    held_out_df = language_model_scores(spark, tables("sf0.01")).where("held_out")
    [(base_score, score)] = held_out_df.select(
        F.sum("base_score"), F.sum("score")
    ).collect()
    assert base_score < score < 0


def test_handles_empty_training_set_and_empty_input(spark):
    [row] = backoff.score_documents(
        make_documents(spark, ["a b"]), F.lit(True)
    ).collect()
    assert row == (0, True, 3, 0, 0, 0.0, 0.0)
    assert backoff.score_documents(make_documents(spark, []), F.lit(False)).count() == 0
