import hashlib

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from basketmill.llm import queries
from basketmill.llm.__main__ import JOBS, main
from basketmill.llm.segments import tokenizer_file
from basketmill.plans.sizing import create_local_df
from basketmill.sources.tables import read_table
from tests.llm.helpers import (
    LONG_TEXT,
    collect_row_counts,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_simhash import brute_force_groups

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = [generate_text(60 + i, seed=i) for i in range(150)]
    # Synthetic toxic and low-quality documents.
    toxic = [f"{generate_text(60, seed=200 + i)} you stupid idiot" for i in range(25)]
    low_quality = [
        " ".join(f"{word}###" for word in generate_text(60, seed=300).split())
    ]
    rows = make_edge_case_rows(
        [*clean, *toxic, *low_quality, clean[7], clean[8].lower()]
    )
    docs = make_documents(
        spark, [*rows, (900, generate_text(70, seed=900), None, None)]
    )
    with_conflicting_columns(docs).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [*((i, 1, int(i >= 150)) for i in range(170)), (170, None, None)]
    create_local_df(spark, labels, LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    long_doc_id = next(doc_id for doc_id, text in rows if text == LONG_TEXT)
    expected_ids = [*range(150), long_doc_id, 900, None]
    assert collect_row_counts(packed_df.where("piece = 0").select("doc_id")) == {
        (doc_id,): 1 for doc_id in expected_ids
    }


def test_handles_empty_input(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_local_df(spark, [], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        packed_df.columns
        == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )
    assert packed_df.count() == 0


def test_near_duplicate_groups_query_matches_brute_force(spark, tables):
    rows = (
        read_table(spark, tables("sf0.001"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        (i, f"{fp % 2**64:016x}", group_id): 1
        for i, fp, group_id in brute_force_groups(rows)
    }
    assert (
        collect_row_counts(queries.near_duplicate_groups(spark, tables("sf0.001")))
        == expected
    )


def test_piece_round_trip_digests_match_sentencepiece(spark, tables):
    reference = SentencePieceProcessor(model_file=tokenizer_file(queries.PIECE_MODEL))
    expected = {}
    for row in read_table(spark, tables("sf0.001"), "documents").collect():
        ids = reference.encode(row.text, add_eos=True)
        digest_inputs = (" ".join(map(str, ids)), reference.decode(ids))
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs)
        expected[row.doc_id, len(ids), *digests] = 1
    assert (
        collect_row_counts(queries.piece_round_trip(spark, tables("sf0.001")))
        == expected
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_output_keys_match_input_keys(spark, tables, tmp_path, job):
    main([job, tables("sf0.001"), str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path))
    key = output_df.columns[0]
    input_df = read_table(
        spark, tables("sf0.001"), {"doc_id": "documents", "page_id": "pages"}[key]
    )
    assert (
        collect_row_counts(output_df.select(key)).keys()
        == collect_row_counts(input_df.select(key)).keys()
    )
