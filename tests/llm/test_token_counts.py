import random
from itertools import product
from pathlib import Path
from struct import pack_into

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from clipyard.llm import jobs
from clipyard.llm.tables import read_documents
from clipyard.llm.token_counts import UnigramCounter, count_tokens, piece_scores
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_document,
    documents,
    with_conflicting_columns,
)
from tests.support import plan_of


@pytest.fixture(scope="module")
def model_path():
    return jobs.resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(params=[0, 0.002])
def unigram_path(request, model_path, tmp_path):
    """Convert the BPE model to a unigram model using `piece_scores` and return its path.

    Adding a little noise to the scores turns exact ties into near ties decided by rounding.
    """
    rng = random.Random(0)
    model = SentencePieceProcessor(model_file=model_path)
    scores = piece_scores(model)
    serialized = bytearray(Path(model_path).read_bytes())
    offset = 0
    for piece in sorted(scores, key=model.piece_to_id):
        # The protobuf stores each piece as its text (field 1) followed by its score (field 2).
        score_prefix = bytes([0x0A, len(piece.encode()), *piece.encode(), 0x15])
        offset = serialized.index(score_prefix, offset) + len(score_prefix)
        pack_into(
            "<f", serialized, offset, scores[piece] - request.param * rng.random()
        )
    unigram_type_field = b"\x12\x02\x18\x01"
    (tmp_path / "unigram.model").write_bytes(serialized + unigram_type_field)
    return str(tmp_path / "unigram.model")


def unigram_tokenizer(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    byte_pieces = (
        [(f"<0x{byte:02X}>", 0.0) for byte in range(256)] if byte_fallback else []
    )
    return Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback)


def test_job_matches_unigram_tokenizer_without_shuffle(spark, sample_dir, model_path):
    model = SentencePieceProcessor(model_file=model_path)
    tokenizer = unigram_tokenizer(piece_scores(model), byte_fallback=True)
    rows = read_documents(spark, sample_dir).collect()
    counts_df = jobs.document_token_counts(spark, sample_dir)
    expected = {
        row.doc_id: len(tokenizer.tokenize(model.normalize(row.text))) for row in rows
    }
    assert {row.doc_id: row.n_tokens for row in counts_df.collect()} == expected
    assert "Exchange" not in plan_of(counts_df)


def test_unigram_model_counts_match_sentencepiece(spark, sample_dir, unigram_path):
    model = SentencePieceProcessor(model_file=unigram_path)
    docs = read_documents(spark, sample_dir)
    long_text = " ".join(row.text for row in docs.collect()) * 3
    assert len(long_text) > 10**6
    docs = docs.union(
        documents(spark, [*EDGE_CASE_DOCUMENTS, make_document(0, long_text)])
    )
    for row in count_tokens(docs, unigram_path).collect():
        assert row.n_tokens == len(model.encode(row.text or ""))


def test_bpe_model_counts_approximate_sentencepiece(spark, sample_dir, model_path):
    model = SentencePieceProcessor(model_file=model_path)
    rows = count_tokens(read_documents(spark, sample_dir), model_path).collect()
    expected_total = sum(len(model.encode(row.text)) for row in rows)
    assert sum(row.n_tokens for row in rows) == pytest.approx(expected_total, rel=0.05)


def test_counts_match_unigram_tokenizer_on_edge_cases(spark, model_path):
    model = SentencePieceProcessor(model_file=model_path)
    tokenizer = unigram_tokenizer(piece_scores(model), byte_fallback=True)
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    rows = count_tokens(docs, model_path).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        assert row.n_tokens == len(tokenizer.tokenize(model.normalize(row.text or "")))


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("across_words", [True, False])
def test_counts_match_tokenizer_on_ties_and_unknown_characters(
    byte_fallback, across_words
):
    rng = random.Random(0)
    pieces = [
        "".join(letters) for n in (1, 2, 3) for letters in product("abé▁", repeat=n)
    ]
    pieces = [piece for piece in pieces if across_words or "▁" not in piece.lstrip("▁")]
    for _ in range(60):
        scores = {
            piece: -float(rng.randint(1, 4)) for piece in ["▁", *rng.sample(pieces, 25)]
        }
        counter = UnigramCounter(scores, byte_fallback)
        tokenizer = unigram_tokenizer(scores, byte_fallback)
        for length in range(40):
            text = "".join(rng.choices("aabbé▁😀", k=length))
            assert counter.count(text) == len(tokenizer.tokenize(text))


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "abc": -3.0, "cd": -2.0}
    assert UnigramCounter(scores, byte_fallback=False).count("abcd") == 3


def test_empty_input_returns_no_rows(spark, model_path):
    assert (
        count_tokens(documents(spark, []), model_path).select("n_tokens").collect()
        == []
    )
