import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clipyard.llm import jobs
from clipyard.llm.byte_pairs import encode_text
from clipyard.llm.packing import (
    CREDIT_PER_PACKET,
    TOKEN_ID_DTYPE,
    RoundRobin,
    assemble_sequences,
    pack_documents,
)
from clipyard.llm.tables import read_documents
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import evaluate_expression, sort_rows, collect_sorted


@pytest.fixture(scope="module")
def path():
    return jobs.resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)

    def encode_with_eos(text: str | None) -> bytes:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, 0], TOKEN_ID_DTYPE).tobytes()

    return encode_with_eos


def assert_contiguous(pieces, group_col: str, offset_col: str) -> dict:
    """Assert that each group's pieces are contiguous from offset 0 and return them by group, in order."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        previous = groups[piece[group_col]][-1:]
        assert (
            piece[offset_col]
            == sum(last[offset_col] + last.length for last in previous)
            and piece.length
        )
        groups[piece[group_col]].append(piece)
    return groups


def assert_full_sequences(pieces, sequence_length: int) -> dict:
    sequences = assert_contiguous(pieces, "sequence_id", "offset")
    lengths = [
        sum(piece.length for piece in sequences[n]) for n in range(len(sequences))
    ]
    assert set(lengths[:-1]) == {sequence_length} and 0 < lengths[-1] <= sequence_length
    return sequences


def test_token_ids_match_tokenizers_library(spark, path, encode):
    rng = random.Random(0)
    alphabet = [*"aZé1٣'st .,\n\t\r 　\x1c😀", "  ", "'ll", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=40)) for _ in range(500)),
    ]
    texts += [
        f"a{' ' * 1_200_000}b",
        "a" + "\n" * 70_001,
        " \n" * 35_000 + "<|endoftext|>",
    ]
    uint16_ids = evaluate_expression(
        spark, lambda text: encode_text(text, path, 0)[0], texts
    )
    actual = [
        np.frombuffer(ids, "<u2").astype(TOKEN_ID_DTYPE).tobytes() for ids in uint16_ids
    ]
    assert [ids == encode(text) for ids, text in zip(actual, texts)] == [True] * len(
        texts
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            documents(spark, []), jobs.resolve_tokenizer_path("word_bpe_49k.json")
        )


@pytest.mark.parametrize("min_turn", [1, 4, 16])
def test_positions_match_deficit_round_robin_simulation(min_turn):
    scheduler = RoundRobin.weighted([500, 37, 1200, 1], [5, 2, 0.1, 1], 64, min_turn)
    stream, emitted, deficits = [], [0] * 4, [0] * 4
    while len(stream) < scheduler.lengths.sum():
        for queue, (length, packet_size) in enumerate(
            zip(scheduler.lengths, scheduler.packets)
        ):
            deficits[queue] += scheduler.quanta[queue]
            while deficits[queue] >= CREDIT_PER_PACKET and emitted[queue] < length:
                stream += [
                    (queue, n) for n in range(length)[emitted[queue] :][:packet_size]
                ]
                emitted[queue] += packet_size
                deficits[queue] -= CREDIT_PER_PACKET
    assert scheduler.place_of(*np.array(stream).T).tolist() == list(range(len(stream)))


def test_job_packs_each_token_once_and_preserves_source_proportions(
    spark, sample_dir, encode
):
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    expected_tokens = {
        row.doc_id: encode(row.text)
        for row in read_documents(spark, sample_dir).collect()
    }
    by_document = assert_contiguous(pieces, "doc_id", "start")
    for doc_id, token_bytes in expected_tokens.items():
        assert 4 * sum(piece.length for piece in by_document[doc_id]) == len(
            token_bytes
        )
        for piece in by_document[doc_id]:
            assert piece.doc_tokens == len(token_bytes) // 4
            assert piece.ids_crc32 == zlib.crc32(
                token_bytes[4 * piece.start :][: 4 * piece.length]
            )

    def count_tokens_by_source(piece_rows) -> Counter:
        return sum(
            (Counter({piece.source: piece.length}) for piece in piece_rows), Counter()
        )

    corpus_counts = count_tokens_by_source(pieces)
    sequences = assert_full_sequences(pieces, 1024)
    for sequence_id in range(len(sequences) - 1):
        sequence_counts = count_tokens_by_source(sequences[sequence_id])
        assert all(
            abs(sequence_counts[source] - 1024 * n / corpus_counts.total()) <= 32
            for source, n in corpus_counts.items()
        )


def test_weights_apply_until_queue_is_exhausted(spark, path):
    docs = documents(
        spark,
        [make_document(n, prose(n), source=["a", None][n % 2]) for n in range(20)],
    )
    pieces = pack_documents(docs, path, 64, {"a": 3, None: 1}).collect()
    sequences = assert_full_sequences(pieces, 64)
    source_a_counts = [
        sum(p.length for p in sequences[n] if p.source == "a")
        for n in range(len(sequences))
    ]
    n_full, remainder = divmod(sum(source_a_counts), 48)
    assert source_a_counts == [48] * n_full + [remainder] + [0] * (
        len(source_a_counts) - n_full - 1
    )
    with pytest.raises(ValueError, match="positive weight"):
        pack_documents(docs, path, weights={"a": 1})


def test_edge_case_rows_round_trip_through_sequences(spark, path, encode):
    def pack(partitions: int):
        docs = with_conflicting_columns(
            documents(spark, EDGE_CASE_DOCUMENTS, partitions)
        )
        return pack_documents(docs, path, 500, max_queues=2)

    packed_df = pack(3)
    pieces = packed_df.collect()
    assert_full_sequences(pieces, 500)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df, 500).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {4 * 500}

    def get_token_bytes(piece) -> bytes:
        return sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]

    restored = [
        (doc_pieces[0].doc_id, b"".join(map(get_token_bytes, doc_pieces)))
        for doc_pieces in assert_contiguous(pieces, "queue_offset", "start").values()
    ]
    assert sort_rows(restored) == sort_rows(
        (row[0], encode(row[1])) for row in EDGE_CASE_DOCUMENTS
    )
    assert collect_sorted(pack(5)) == sort_rows(pieces)


def test_preserves_proportions_with_hundreds_of_sources(spark, path):
    sizes = [200 - n % 40 for n in range(400)]
    rows = [
        make_document(n, " a" * (size - 1), source=f"s{n}")
        for n, size in enumerate(sizes)
    ]
    sequences = assert_full_sequences(
        pack_documents(documents(spark, rows), path).collect(), 1024
    )
    emitted = np.zeros(len(sizes))
    for sequence_id in range(len(sequences)):
        for piece in sequences[sequence_id]:
            emitted[piece.doc_id] += piece.length
        assert (
            np.abs(emitted - np.array(sizes) * emitted.sum() / sum(sizes)).max() <= 17
        )
    assert emitted.tolist() == sizes


def test_output_is_independent_of_max_queues(spark, path):
    rows = [
        make_document(n, prose(n, 5 * n), source=[None, *"aabcde"][n % 7])
        for n in range(40)
    ]
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, *rows])
    collected_df, distributed_df = (
        pack_documents(docs, path, 500, max_queues=n) for n in (256, 2)
    )
    assert collect_sorted(distributed_df) == collect_sorted(collected_df)


def test_positions_match_closed_form_with_many_small_sources(spark, path):
    rows = [
        make_document(n, prose(n, 1 + n % 90), source=f"s{n % 300}") for n in range(700)
    ]
    docs = documents(spark, rows)
    distributed_df, closed_form_df = (
        pack_documents(docs, path, max_queues=n) for n in (256, 300)
    )
    assert collect_sorted(distributed_df) == collect_sorted(closed_form_df)


def test_duplicate_documents_are_spread_across_queue(spark, path):
    rows = [make_document(n, prose(n, 20)) for n in range(200)] * 3
    packed_df, repartitioned_df = (
        pack_documents(documents(spark, rows, n), path) for n in (2, 5)
    )
    queue = [
        doc_id
        for _, doc_id in collect_sorted(
            packed_df.filter("start = 0"), "queue_offset", "doc_id"
        )
    ]
    assert len(queue) == 600 and sum(a == b for a, b in zip(queue, queue[1:])) < 10
    assert collect_sorted(packed_df) == collect_sorted(repartitioned_df)


def test_small_weights_are_not_rounded_up():
    lengths = np.array([10**10, 10**5, 100, 1])
    scheduler = RoundRobin.weighted(lengths, lengths, 1024, 16)
    tokens_per_cycle = scheduler.quanta / scheduler.prices * scheduler.packets
    assert tokens_per_cycle == pytest.approx(1024 * lengths / lengths.sum(), rel=1e-3)


def test_empty_input_returns_no_rows(spark, path):
    assert pack_documents(documents(spark, []), path).collect() == []
