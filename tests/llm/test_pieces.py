from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from basketmill.llm import pieces
from basketmill.llm.queries import PIECE_MODEL
from basketmill.llm.segments import tokenizer_file
from basketmill.plans.sizing import create_local_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

UNCHECKED = 10**9


@pytest.fixture(scope="module")
def model_path() -> str:
    return tokenizer_file(PIECE_MODEL)


@pytest.fixture(scope="module")
def codec(model_path) -> pieces.PieceCodec:
    return pieces.PieceCodec(Path(model_path).read_bytes())


def test_encode_and_decode_match_sentencepiece(spark, model_path):
    rows = make_edge_case_rows([generate_text(200), "aaaaaaaaa ------- the the"])
    reference = SentencePieceProcessor(model_file=model_path)
    expected_ids = [
        (doc_id, tuple(reference.encode(text or "", add_eos=True)))
        for doc_id, text in rows
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    encoded_df = pieces.encode(docs, model_path)
    assert collect_row_counts(encoded_df) == Counter(expected_ids)
    expected_round_trip = Counter(
        (doc_id, ids, reference.decode(list(ids))) for doc_id, ids in expected_ids
    )
    assert (
        collect_row_counts(pieces.round_trip(docs, model_path)) == expected_round_trip
    )
    expected_texts = Counter((i, (text or "").replace("▁", " ")) for i, text in rows)
    assert collect_row_counts(pieces.decode(encoded_df, model_path)) == expected_texts


@given(st.lists(st.text() | st.text("aeht .-\n▁é"), max_size=5))
@settings(max_examples=150, deadline=None)
def test_encode_matches_sentencepiece_on_arbitrary_text(codec, texts):
    ids = codec.encode(pa.array(["", *texts]), False, UNCHECKED).to_pylist()
    assert ids == codec.library.encode(["", *texts])


def test_supports_user_defined_symbols_without_byte_fallback(model_path):
    model = sentencepiece_model_pb2.ModelProto.FromString(Path(model_path).read_bytes())
    del model.pieces[3:259]
    model.trainer_spec.byte_fallback = False
    model.normalizer_spec.remove_extra_whitespaces = True
    model.pieces.add(piece="<mark>", type=model.SentencePiece.USER_DEFINED)
    custom_codec = pieces.PieceCodec(model.SerializeToString())
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "the<mark>the <mark> \U00013000\U00013001 \U00013000",
    ]
    ids = custom_codec.encode(pa.array(texts), False, UNCHECKED).to_pylist()
    assert ids == custom_codec.library.encode(texts)


def test_detects_incorrect_bpe_merge(model_path):
    broken_codec = pieces.PieceCodec(Path(model_path).read_bytes())
    del broken_codec.costs["▁the"]
    with pytest.raises(ValueError, match="differ from the sentencepiece"):
        broken_codec.encode(pa.array(["", "on the mat"]), True, UNCHECKED)


def test_rejects_non_bpe_models(spark, model_path, tmp_path):
    model = sentencepiece_model_pb2.ModelProto.FromString(Path(model_path).read_bytes())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="merge-type"):
        pieces.encode(make_documents(spark, []), str(tmp_path / "other.model"))


def test_handles_null_token_ids_and_empty_input(spark, model_path):
    encoded_df = create_local_df(
        spark, [(1, None), (2, [None, 264])], "doc_id bigint, ids array<int>"
    )
    assert dict(pieces.decode(encoded_df, model_path).collect()) == {1: "", 2: "a"}
    assert pieces.round_trip(make_documents(spark, []), model_path).count() == 0
