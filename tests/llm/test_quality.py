import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from basketmill.llm import quality
from basketmill.llm.covariance import RobustCovariance, chi_square_quantile
from basketmill.llm.documents import select_texts
from basketmill.llm.text_statistics import text_statistics
from basketmill.plans.sizing import create_local_df
from tests.llm.helpers import (
    collect_row_counts,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoes",
]

# Synthetic low-quality texts: all caps, excessive symbols, a table row and repeated words.
LOW_QUALITY_TEXTS = [
    " ".join(f"{word}!!" for word in generate_text(80, seed=1).upper().split()),
    " ".join(f"{word}$$$" for word in generate_text(80, seed=2).split()),
    " | ".join(generate_text(80, seed=3).split()),
    " ".join(word for word in generate_text(20, seed=4).split() for _ in range(4)),
]


def brute_force_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        sum(a == b for a, b in zip(words, words[1:])),
    )


def test_statistics_match_brute_force_without_python_udfs(spark, capsys):
    phrase = generate_text(11, seed=5)
    repetitive_texts = [
        "x " * 8,
        "x " * 9,
        f"{phrase} a b {phrase}",
        f"{phrase}\n \n" * 2 + f"{phrase}\r",
    ]
    rows = make_edge_case_rows([*repetitive_texts, *LOW_QUALITY_TEXTS])
    stats_df = text_statistics(select_texts(make_documents(spark, rows)), ["doc_id"])
    assert collect_row_counts(
        stats_df.select("doc_id", *BASE_COUNT_COLUMNS)
    ) == Counter((i, *brute_force_counts(t)) for i, t in rows)
    stats_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_detects_outliers_per_language_and_source(spark):
    """Outliers in the web source (20% of its documents) can be inliers in the tables source."""
    clean = [(i, generate_text(25 + 7 * i, seed=i)) for i in range(64)]
    low_quality = [(100 + i, text) for i, text in enumerate(LOW_QUALITY_TEXTS * 4)]
    tabular = [
        (200 + i, " | ".join(generate_text(90, seed=i).split()), None, "tables")
        for i in range(50)
    ]
    edge_cases = [
        (300, generate_text(90), None, "tables"),
        (301, LOW_QUALITY_TEXTS[0], "fr", None),
    ]
    results = quality.assess_quality(
        make_documents(spark, clean + low_quality + tabular + edge_cases)
    ).collect()
    assert not any(row.base_failed for row in results)
    assert {row.doc_id for row in results if not row.kept} == {300, *dict(low_quality)}
    assert [row.doc_id for row in results if row.distance is None] == [301]


def test_base_rules_at_threshold_boundaries(spark):
    def make_repetitive_text(n_words: int) -> str:
        return " ".join(
            [f"w{i}" for i in range(n_words - 15)] + [f"w{i}" for i in range(15)]
        )

    docs = make_documents(
        spark,
        [
            generate_text(19),
            generate_text(20),
            make_repetitive_text(100),
            make_repetitive_text(99),
        ],
    )
    quality_df = (
        quality.assess_quality(docs).orderBy("doc_id").select("base_failed", "kept")
    )
    assert quality_df.collect() == [
        (True, False),
        (False, True),
        (False, True),
        (True, False),
    ]


def test_filter_handles_edge_case_rows_and_heavy_duplication(spark):
    rows = make_edge_case_rows([generate_text(60, seed=i % 3 and i) for i in range(60)])
    docs = with_conflicting_columns(
        make_documents(
            spark, [*rows, (0, LOW_QUALITY_TEXTS[0]), (None, LOW_QUALITY_TEXTS[1])]
        )
    )
    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    expected_rows = (row for row in rows if len(split_words(row[1])) >= 20)
    assert collect_row_counts(filtered_df.select("doc_id", "text")) == Counter(
        expected_rows
    )


def test_estimate_matches_brute_force_minimum_covariance_determinant(
    spark, either_path
):
    points = np.random.default_rng(0).normal(size=(16, 2)) @ [[1, 0.8], [0, 0.6]]
    points[:4] += [9, -9]
    estimator = RobustCovariance({"x": 1e-4, "y": 1e-4})
    points_df = create_local_df(
        spark, [(1, *p) for p in points.tolist()], "g int, x double, y double"
    )
    [fit] = estimator.fit(points_df, "g").frame.collect()

    subsets = (points[list(indices)] for indices in combinations(range(16), 12))
    best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    np.testing.assert_allclose(fit.center, best_subset.mean(axis=0))
    # Consistency correction: the central 75% of a bivariate normal has 1 / 1.859 of its covariance.
    covariance = 1.859 * np.cov(best_subset.T, bias=True)
    np.testing.assert_allclose(
        fit.precision, np.linalg.inv(covariance).ravel(), rtol=1e-3
    )
    assert fit.log_det == pytest.approx(np.linalg.slogdet(covariance)[1], abs=1e-3)


@pytest.mark.parametrize(
    ("dof", "tabulated"), [(1, 5.024), (2, 7.378), (6, 14.449), (7, 16.013)]
)
def test_chi_square_quantiles(dof, tabulated):
    assert chi_square_quantile(0.975, dof) == pytest.approx(tabulated, abs=1e-3)


def test_handles_empty_input(spark):
    assert quality.assess_quality(make_documents(spark, [])).count() == 0
