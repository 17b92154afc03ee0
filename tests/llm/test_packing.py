import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.packing import assemble_sequences, pack_documents
from footfall.llm.round_robin import ONE_TOKEN, Schedule, allocate_quanta
from footfall.llm.tokenizer import get_tokenizer_path
from footfall.session import session_settings
from tests.llm.corpus import (
    sort_rows,
    make_documents_df,
    get_reference_encoder,
    make_edge_case_rows,
    generate_text,
)
from tests.settings import NO_BROADCAST

EOS_TOKEN_ID = 2


def pack(docs_df, **options):
    return pack_documents(
        docs_df, get_tokenizer_path(queries.TRAINING_TOKENIZER), EOS_TOKEN_ID, **options
    )


def simulate_deficit_round_robin(totals, weights, window) -> list[int]:
    """Return the queue index of each token in the stream by updating deficit counters one cycle at a time."""
    backlog = list(totals)
    deficits = [0] * len(totals)
    stream = []
    active_mask = None
    while any(backlog):
        if active_mask != (active_mask := list(map(bool, backlog))):
            quanta = allocate_quanta(backlog, weights, window)
        for queue, quantum in enumerate(quanta):
            num_tokens, deficits[queue] = divmod(deficits[queue] + quantum, ONE_TOKEN)
            stream += [queue] * min(num_tokens, backlog[queue])
            backlog[queue] = max(0, backlog[queue] - num_tokens)
    return stream


def assert_contiguous(pieces, window):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, window)
        assert 0 < piece.length <= window - piece.offset
        position += piece.length


@pytest.mark.parametrize("seed", range(25))
def test_closed_form_schedule_matches_simulation(seed):
    rng = random.Random(seed)
    totals = [
        rng.choice([0, 1, rng.randrange(900)]) for _ in range(rng.randint(1, 6))
    ] + [5]
    weights = [rng.choice([0, 1e-4, 1, rng.random()]) for _ in totals]
    window = rng.choice([1, 7, 64])
    queues = np.flatnonzero(totals)
    range_indices, positions, lengths = Schedule(totals, weights, window).turns(
        queues, 0 * queues, np.array(totals)[queues]
    )
    stream = [None] * sum(totals)
    for range_index, position, length in zip(range_indices, positions, lengths):
        stream[position : position + length] = [queues[range_index]] * length
    assert stream == simulate_deficit_round_robin(totals, weights, window)


def test_schedule_is_exact_for_tens_of_trillions_of_tokens():
    totals = np.array([3 * 10**13, 10**13 + 7, 12345])
    schedule = Schedule(totals.tolist(), totals.tolist(), 4096)
    _, positions, lengths = schedule.turns(np.arange(3), totals - 1, np.ones(3, int))
    assert max(positions + lengths) == totals.sum()


def test_packs_each_token_of_edge_case_rows_exactly_once(spark):
    encode = get_reference_encoder(queries.TRAINING_TOKENIZER)
    pieces = pack(
        make_documents_df(spark, make_edge_case_rows()), window=64, most_queues=2
    ).collect()
    assert_contiguous(pieces, 64)
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    encoded_docs = [
        (doc_id, [*encode(text or ""), EOS_TOKEN_ID])
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded_docs
        for entry in enumerate(ids)
    )


def test_each_window_matches_target_mixture_regardless_of_partitioning(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 60),
            ["web", "code", "books", "unlisted"][doc_id % 4],
        )
        for doc_id in range(120)
    ]
    weights = {"web": 0.6, "code": 0.3, "books": 0.1}
    pieces = pack(make_documents_df(spark, rows), window=128, weights=weights).collect()
    assert sort_rows(pieces) == sort_rows(
        pack(
            make_documents_df(spark, rows[::-1], partitions=1),
            window=128,
            weights=weights,
        ).collect()
    )
    mixtures = defaultdict(Counter)
    cumulative_tokens = Counter()
    for piece in pieces:
        mixtures[piece.sequence_id][piece.source] += piece.length
    last_web_sequence_id = max(
        piece.sequence_id for piece in pieces if piece.source == "web"
    )
    assert last_web_sequence_id > 50
    for sequence_id in range(last_web_sequence_id - 1):
        cumulative_tokens += mixtures[sequence_id]
        for source, weight in weights.items():
            assert abs(mixtures[sequence_id][source] - 128 * weight) <= 3
            assert (
                abs(cumulative_tokens[source] - 128 * weight * (sequence_id + 1)) <= 3
            )
    assert "unlisted" not in cumulative_tokens and set(mixtures[max(mixtures)]) == {
        "unlisted"
    }


def test_skewed_duplicates_spread_across_partitions_without_changing_result(spark):
    rows = [(7, generate_text(7, 200), "web")] * 300 + [
        (doc_id, generate_text(doc_id, 60), "web") for doc_id in range(100, 200)
    ]
    with session_settings(
        spark,
        {**NO_BROADCAST, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        pieces = (
            pack(make_documents_df(spark, rows, partitions=12))
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert_contiguous(pieces, 4096)
    duplicates_per_partition = Counter(
        piece.task for piece in pieces if piece.doc_id == 7 and piece.start == 0
    )
    assert (
        duplicates_per_partition.total() == 300
        and max(duplicates_per_partition.values()) <= 200
    )
    assert sort_rows(piece[:-1] for piece in pieces) == sort_rows(
        pack(make_documents_df(spark, rows, partitions=1)).collect()
    )


def test_assemble_sequences_concatenates_pieces_in_order_and_pads(spark):
    pieces_df = pack(make_documents_df(spark, make_edge_case_rows()[:-1]), window=100)
    stream = b"".join(
        piece.ids for piece in pieces_df.orderBy("sequence_id", "offset").collect()
    )
    sequences = (
        assemble_sequences(pieces_df, pad_id=300, window=100)
        .orderBy("sequence_id")
        .collect()
    )
    assert b"".join(row.ids for row in sequences) == stream + (300).to_bytes(
        4, "little"
    ) * (-len(stream) // 4 % 100)
    assert sum(row.n_tokens for row in sequences) == len(stream) // 4


def test_empty_input_returns_no_pieces(spark):
    assert pack(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_encoder_on_sample_documents(spark, small_data):
    encode = get_reference_encoder(queries.TRAINING_TOKENIZER)
    token_ids_by_doc = {
        doc.doc_id: [*encode(doc.text), EOS_TOKEN_ID]
        for doc in queries.read_corpus_table(spark, small_data).collect()
    }
    pieces = queries.mixture_packing(spark, small_data).collect()
    assert_contiguous(pieces, 4096)
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                token_ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
            )
        )
