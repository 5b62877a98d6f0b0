import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests import support
from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    write_documents,
)
from tests.support import assert_rows_equal, to_tuples
from varve.llm import pfor, queries, token_files
from varve.llm.tokenizer import get_tokenizer_path

VALUES = st.lists(
    st.one_of(st.integers(0, 3), st.integers(900, 1000), st.integers(0, 2**32 - 1)),
    max_size=400,
)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def expected_token_stream(rows):
    """Return (doc_id, token IDs) for each document, in token file order."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    )
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for _, text in sorted_rows
    )
    return [
        (doc_id, np.array([*ids, 0], "<u4"))
        for (doc_id, _), ids in zip(sorted_rows, encoded)
    ]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    values=VALUES,
    repeats=st.integers(1, 9),
    percentile=st.sampled_from([1, 50, 90, 100]),
    data=st.data(),
)
def test_pfor_round_trips_arbitrary_values_and_ranges(
    values, repeats, percentile, data
):
    values = values * repeats
    segment = pfor.pack(np.array(values, np.uint32), percentile)
    start, stop = (data.draw(st.integers(0, len(values) + 2)) for _ in range(2))
    assert pfor.unpack(segment).tolist() == values
    assert pfor.unpack(segment, start, stop).tolist() == values[start:stop]


def test_pfor_block_matches_documented_layout():
    values = np.array([1000, 1001] * 64, np.uint32)
    values[5] = 1000 + (0x1234 << 1) + 1
    header = b"PFOR" + (128).to_bytes(4, "little") + (12).to_bytes(4, "little")
    block = (
        (1000).to_bytes(4, "little")
        + bytes([1, 1, 2])
        + bytes([0b10101010] * 16)
        + bytes([5, 0x34, 0x12])
    )
    assert pfor.pack(values) == header + block


def test_pfor_range_read_skips_unrelated_blocks():
    values = np.arange(1000, dtype=np.uint32) ** 2
    corrupted = bytearray(pfor.pack(values))
    corrupted[40:200] = b"\xff" * 160
    assert pfor.unpack(bytes(corrupted), 500, 700).tolist() == values[500:700].tolist()
    with pytest.raises(ValueError, match="not a segment"):
        pfor.unpack(b"something else")


def test_read_back_query_matches_expected_token_stream(spark, data_dir, tmp_path):
    rows = (read_sample_rows(data_dir) + edge_case_rows())[::-1]
    expected = []
    start = 0
    for doc_id, ids in expected_token_stream(rows):
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    with support.settings(spark, NO_COALESCE_CONF):
        assert_rows_equal(
            queries.token_file_read_back(spark, write_documents(tmp_path, rows)),
            expected,
        )
    assert_rows_equal(
        queries.token_file_read_back(spark, write_documents(tmp_path, [])), []
    )


def test_read_token_range_spans_multiple_files(spark, tmp_path):
    rows = [(i, generate_text(i, 80)) for i in range(40)]
    token_dir = str(tmp_path / "tokens")
    with support.settings(spark, NO_COALESCE_CONF):
        token_files.write_tokens(
            create_documents_df(spark, rows),
            token_dir,
            get_tokenizer_path(queries.BYTE_TOKENIZER),
            end_id=0,
        )
    chunks = sorted(
        to_tuples(token_files.read_token_range(spark, token_dir, 777, 5000))
    )
    assert len(chunks) > 1 and chunks[0][0] == 777
    assert (
        b"".join(ids for _, ids in chunks)
        == np.concatenate([ids for _, ids in expected_token_stream(rows)])[
            777:5000
        ].tobytes()
    )


def test_skewed_doc_id_is_split_across_files_in_order(spark, tmp_path):
    rows = [(7 if i % 4 else i, generate_text(i, 30)) for i in range(200)]
    token_dir = str(tmp_path / "tokens")
    with support.settings(spark, NO_COALESCE_CONF):
        token_files.write_tokens(
            create_documents_df(spark, rows),
            token_dir,
            get_tokenizer_path(queries.BYTE_TOKENIZER),
            end_id=0,
        )
    assert (
        max(map(len, pq.read_table(f"{token_dir}/segments")["doc_ids"].to_pylist()))
        < len(rows) / 4
    )
    stored_rows = sorted(
        to_tuples(
            token_files.read_tokens(spark, token_dir).select("start", "doc_id", "ids")
        )
    )
    assert [row[1:] for row in stored_rows] == [
        (doc_id, ids.tobytes()) for doc_id, ids in expected_token_stream(rows)
    ]


def test_read_tokens_raises_on_incomplete_output(spark, tmp_path):
    (tmp_path / "segments").mkdir()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        token_files.read_tokens(spark, str(tmp_path))
