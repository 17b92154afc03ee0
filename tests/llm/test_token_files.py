import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import addressable_codes, queries
from footfall.llm.batches import Ragged
from footfall.llm.token_files import (
    read_manifest,
    read_token_files,
    lookup_tokens,
    write_token_files,
)
from footfall.llm.token_segments import Segment
from footfall.llm.tokenizer import get_tokenizer_path
from footfall.session import session_settings
from tests.llm.corpus import (
    sort_rows,
    make_documents_df,
    get_reference_encoder,
    make_edge_case_rows,
    generate_text,
)

EOS_TOKEN_ID = 1


def write(spark, rows, path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            make_documents_df(spark, rows),
            str(path),
            get_tokenizer_path(queries.TRAINING_TOKENIZER),
            EOS_TOKEN_ID,
            700,
        )


@pytest.mark.parametrize(
    "widths", [[8, 8, 8, 8], [1, 2, 3, 4, 5, 6, 7], [3], [1], [7, 7]]
)
@pytest.mark.parametrize("count", [0, 1, 63, 512, 5000])
def test_addressable_codes_round_trip_and_support_random_access(widths, count):
    rng = np.random.default_rng(count)
    values = (
        rng.integers(0, 2 ** sum(widths), count) >> rng.integers(0, sum(widths), count)
    ).astype(np.uint32)
    levels = addressable_codes.encode(values, widths)
    positions = rng.permutation(count)
    assert addressable_codes.decode(levels, count).tolist() == values.tolist()
    assert (
        addressable_codes.access(levels, positions).tolist()
        == values[positions].tolist()
    )


def test_full_segment_compresses_skewed_ids_and_detects_corruption():
    ids = (49_000 - np.random.default_rng(0).zipf(1.2, 1_500_000) % 49_000).astype(
        np.uint32
    )
    serialized = Segment.encode(
        pa.array([7]), Ragged(ids, np.array([0, len(ids)]))
    ).to_bytes()
    assert len(serialized) < 1.5 * len(ids)
    assert np.array_equal(Segment.parse(serialized).ids().values, ids)
    for corrupted in (serialized[:-8], serialized[8:]):
        with pytest.raises(ValueError):
            Segment.parse(corrupted)


def test_edge_case_rows_round_trip_in_order_and_support_token_lookup(spark, tmp_path):
    store_path = tmp_path / "a störe"
    reference_encode = get_reference_encoder(queries.TRAINING_TOKENIZER)
    write(spark, make_edge_case_rows(), store_path)
    (store_path / "data" / "tokens-000000-of-a-lost-attempt.dac").write_bytes(
        b"cut off"
    )
    assert read_manifest(spark, str(store_path)).select("file").distinct().count() > 1
    stored_rows = read_token_files(spark, str(store_path)).orderBy("start").collect()
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    expected = [
        (doc_id, [*reference_encode(text or ""), EOS_TOKEN_ID])
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert sort_rows(zip((row.doc_id for row in stored_rows), ids)) == sort_rows(
        expected
    )
    assert [row.doc_id for row in stored_rows] == [
        *sorted(row[0] for row in expected if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == np.cumsum([0, *map(len, ids)])[
        :-1
    ].tolist()

    stream = sum(ids, [])
    valid_positions = [
        0,
        0,
        len(stream) - 1,
        *(row.start for row in stored_rows),
        *random.Random(0).sample(range(len(stream)), 300),
    ]
    positions_df = spark.createDataFrame(
        [(pos,) for pos in [*valid_positions, -1, len(stream), None]], "position bigint"
    )
    assert sort_rows(
        lookup_tokens(positions_df, str(store_path)).collect()
    ) == sort_rows((pos, stream[pos]) for pos in valid_positions)


def test_duplicate_rows_are_written_by_multiple_tasks(spark, tmp_path):
    text = generate_text(1, 20)
    write(spark, [(7, text)] * 300, tmp_path)
    assert read_manifest(spark, str(tmp_path)).select("file").distinct().count() > 1
    ids = np.array(
        [*get_reference_encoder(queries.TRAINING_TOKENIZER)(text), EOS_TOKEN_ID], "<u4"
    )
    expected = [(7, i * len(ids), len(ids), ids.tobytes()) for i in range(300)]
    assert sort_rows(read_token_files(spark, str(tmp_path)).collect()) == sort_rows(
        expected
    )


def test_empty_store_is_readable_but_cannot_be_overwritten(spark, tmp_path):
    write(spark, [], tmp_path)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write(spark, make_edge_case_rows(), tmp_path)


def test_addressable_tokens_query_matches_reference_on_sample_documents(
    spark, small_data
):
    reference_encode = get_reference_encoder(queries.TRAINING_TOKENIZER)
    expected = []
    offset = 0
    for doc in queries.read_corpus_table(spark, small_data).orderBy("doc_id").collect():
        ids = np.array([*reference_encode(doc.text), EOS_TOKEN_ID], "<u4")
        expected.append((doc.doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sort_rows(
        queries.addressable_tokens(spark, small_data).collect()
    ) == sort_rows(expected)
