import math
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from basketmill.llm import imatch
from basketmill.plans.sizing import create_local_df
from tests.llm.helpers import (
    collect_row_counts,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

IDF_RANGE = (math.log10(4), math.log10(20))
TEXTS = [generate_text(150, seed=i) for i in range(40)]


def extract_terms(text: str) -> set[str]:
    return set(re.findall("[a-z]+", text.lower()))


def compute_signature(terms: set[str]) -> str:
    hashes = (
        xxhash.xxh64_intdigest(term.encode()).to_bytes(8, "little")
        for term in sorted(terms)
    )
    return xxhash.xxh64_hexdigest(b"".join(hashes))


@pytest.fixture(scope="module")
def lexicon(spark):
    return imatch.fit_lexicon(make_documents(spark, TEXTS), IDF_RANGE)


def collect_fingerprints(spark, lexicon, texts: list) -> list[str]:
    fingerprints_df = imatch.with_fingerprint(
        make_documents(spark, texts), lexicon
    ).orderBy("doc_id")
    return [row.fingerprint for row in fingerprints_df.collect()]


def test_lexicon_and_first_signature_match_brute_force(spark, lexicon):
    doc_freqs = Counter(term for text in TEXTS for term in extract_terms(text))
    expected_terms = {term for term, n in doc_freqs.items() if 2 <= n <= 10}
    assert {row.term for row in lexicon.frame.collect()} == expected_terms
    first_signatures = [
        fp.split(":")[0]
        for fp in collect_fingerprints(spark, lexicon, [*TEXTS, "Ba, yy!"])
    ]
    assert first_signatures == [
        *(compute_signature(extract_terms(t) & expected_terms) for t in TEXTS),
        compute_signature({"ba", "yy"}),
    ]


def test_duplicates_do_not_change_lexicon(spark, lexicon, either_path):
    duplicates = (
        [(None, TEXTS[0])] * 97 + [(1, TEXTS[1])] * 5 + [(2, TEXTS[2].upper())] * 2
    )
    fitted_lexicon = imatch.fit_lexicon(
        make_documents(spark, [*TEXTS, *duplicates]), IDF_RANGE
    )
    assert collect_row_counts(fitted_lexicon.frame) == collect_row_counts(lexicon.frame)


def test_fingerprint_ignores_order_repeats_and_terms_outside_idf_range(spark, lexicon):
    reordered = " ".join(sorted(TEXTS[0].upper().split() * 2))
    assert (
        len(
            set(
                collect_fingerprints(
                    spark, lexicon, [TEXTS[0], f"{reordered} ba unheardof"]
                )
            )
        )
        == 1
    )


def test_similarity_decreases_with_edit_size(spark, lexicon):
    base_words = TEXTS[0].split()
    other_words = TEXTS[1].split()
    edited_texts = [
        " ".join(base_words[: 150 - n] + other_words[:n]) for n in (0, 4, 40, 150)
    ]
    fingerprints = collect_fingerprints(spark, lexicon, edited_texts)
    pairs_df = create_local_df(
        spark,
        [(fingerprints[0], fp) for fp in [*fingerprints, None]],
        "a string, b string",
    )
    identical, small_edit, large_edit, unrelated, missing = (
        row[0] for row in pairs_df.select(imatch.estimate_jaccard("a", "b")).collect()
    )
    assert (
        1 == identical > small_edit > large_edit > 0.05 > unrelated and missing is None
    )


@pytest.mark.parametrize("n_terms", [40, 400, 4000])
def test_jaccard_estimate_is_accurate_across_document_lengths(spark, lexicon, n_terms):
    # None of these synthetic terms is in the lexicon, so fingerprinting falls back to all terms.
    def make_text_pair(similarity: float, pair_id: int) -> list[str]:
        terms = [f"t{pair_id}x{i}" for i in range(n_terms)]
        n_exclusive = round((1 - similarity) * n_terms / 2)
        return [" ".join(terms[n_exclusive:]), " ".join(terms[: n_terms - n_exclusive])]

    similarities = [s for s in (0.0, 0.2, 0.6, 0.9) for _ in range(120)]
    fingerprints = collect_fingerprints(
        spark,
        lexicon,
        [t for i, s in enumerate(similarities) for t in make_text_pair(s, i)],
    )
    rows = list(zip(similarities, fingerprints[::2], fingerprints[1::2]))
    pairs_df = create_local_df(spark, rows, "share double, a string, b string")
    means_df = pairs_df.groupBy("share").agg(F.avg(imatch.estimate_jaccard("a", "b")))
    assert dict(means_df.collect()) == pytest.approx(
        {s: s for s in similarities}, abs=0.07
    )


def test_rejects_invalid_subset_settings():
    for settings in ({"ladders": 0}, {"rungs": 0}, {"rungs": 33}):
        with pytest.raises(ValueError, match="ladder"):
            imatch.LexiconSubsets(**settings)


def test_broadcast_and_join_paths_match_on_edge_case_rows(spark, broadcast_limit):
    rows = make_edge_case_rows(TEXTS)
    docs = with_conflicting_columns(make_documents(spark, rows))
    fitted_lexicon = imatch.fit_lexicon(docs, IDF_RANGE)
    broadcast_result_df = imatch.with_fingerprint(docs, fitted_lexicon)
    assert collect_row_counts(broadcast_result_df.select("doc_id", "text")) == Counter(
        rows
    )
    fingerprint_by_text = dict(
        broadcast_result_df.select("text", "fingerprint").collect()
    )
    assert (
        fingerprint_by_text[None]
        == fingerprint_by_text[""]
        != fingerprint_by_text["one"]
    )
    broadcast_limit(0)
    assert collect_row_counts(
        imatch.with_fingerprint(docs, fitted_lexicon)
    ) == collect_row_counts(broadcast_result_df)


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    empty_lexicon = imatch.fit_lexicon(docs)
    assert imatch.with_fingerprint(docs, empty_lexicon).count() == 0
    assert len(set(collect_fingerprints(spark, empty_lexicon, TEXTS))) == len(TEXTS)
