"""Tests for tokenization: parity with the SentencePiece library and encode/decode round trips."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from claimtide.llm import queries
from claimtide.llm.piece_model import DEFAULT_MODEL, Segmenter, load_model
from claimtide.llm.tokenization import decode_ids, encode_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    records,
    stored,
    with_conflicting_columns,
)

FRAGMENTS = (
    *"    \n\r\t.;{}=-aeinst019éñ日本😀\U0010fffd",
    "the",
    "tion",
    "<s>",
    "<0x41>",
    "====",
)


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(17)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(80))) for _ in range(1500)]
    texts += [" " * n + "x" for n in range(70)]
    return [*texts, *EDGE_CASE_TEXTS, "ab" * 60_000, "to be " * 90_000]


def test_token_ids_match_sentencepiece_and_round_trip(spark, model_file):
    texts = make_edge_case_texts()
    model = load_model()
    reference = SentencePieceProcessor(model_file=str(model_file))
    encoded = encode_texts(documents(spark, texts), model)
    for row, text in zip(records(decode_ids(encoded, model)), texts, strict=True):
        assert row["token_ids"] == reference.encode(text or ""), text
        assert row["n_tokens"] == len(row["token_ids"])
        assert row["lossless"] and row["text"] == (text or "")


def test_unigram_segmentation_maximizes_total_score(spark, model_file, tmp_path):
    # Reuse the default model's vocabulary with synthetic scores.
    proto = ModelProto.FromString(model_file.read_bytes())
    rng = random.Random(18)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.randrange(16, 160) / 16
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    reference = SentencePieceProcessor(model_file=str(path))
    texts = make_edge_case_texts()[:500]
    for row in records(encode_texts(documents(spark, texts), load_model(str(path)))):
        actual_ids = row["token_ids"]
        reference_ids = reference.encode(row["text"])
        assert row["lossless"]
        assert sum(map(reference.get_score, actual_ids)) == sum(
            map(reference.get_score, reference_ids)
        )

    proto.normalizer_spec.remove_extra_whitespaces = True
    path.write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="lossless"):
        load_model(str(path))


def test_shared_prefix_is_searched_once(monkeypatch):
    segmenter, calls = Segmenter(load_model()), []
    last_merged = segmenter._last_merged
    monkeypatch.setattr(
        segmenter, "_last_merged", lambda *args: calls.append(1) or last_merged(*args)
    )
    assert len(list(segmenter.segment([" walk", " walked", " walker", " wall"]))) == 4
    assert len(calls) == len(" walk" + "ed" + "r" + "l")


def test_handles_edge_case_inputs(spark):
    model = load_model()
    docs = with_conflicting_columns(
        documents(spark, ["a b", "a b", "a▁b"], [1, 1, None])
    )
    rows = records(encode_texts(docs, model))
    assert [row["lossless"] for row in rows] == [True, True, False]
    assert rows[0]["token_ids"] == rows[1]["token_ids"] == rows[2]["token_ids"]
    assert decode_ids(encode_texts(documents(spark, []), model), model).count() == 0

    token_id_lists = [
        None,
        [],
        [1, model.ids[" a"], None, -5, 99_999, 2],
        [model.byte_ids[0xC3]],
    ]
    encoded = spark.createDataFrame(
        enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    assert [row["text"] for row in records(decode_ids(encoded, model))] == [
        "",
        "",
        "a",
        "�",
    ]


def test_query_matches_sentencepiece_on_sample(spark, medium_extract, model_file):
    result = queries.sentence_pieces(spark, medium_extract)
    assert "Exchange" not in get_executed_plan(result)
    texts = [doc["text"] for doc in stored(medium_extract, "documents")]
    expected = SentencePieceProcessor(model_file=str(model_file)).encode(texts)
    assert [row["token_ids"] for row in records(result)] == expected
