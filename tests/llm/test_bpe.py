import itertools
import re
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    write_documents,
)
from tests.support import assert_rows_equal, create_df
from varve.llm import bpe, queries, tokenizer
from varve.llm.tokenizer import Encoder, get_tokenizer_path

FRAGMENTS = [
    *("a", "the", "ing", "Z", "é", "e\u0301", "\u0323", "Σ", "7", "42", "漢", "🙂"),
    *("\u1100", "\u1161", "\u11a8", "ß", "İ", "\x01", "\x02"),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u3000",
        "\x1c",
        "'",
        "'s",
        "'ll",
        ".",
        ",",
        "!",
        "<|endoftext|>",
        "<|",
    ),
]
TEXTS = st.lists(
    st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 150])),
    max_size=40,
).map(lambda runs: "".join(fragment * repeats for fragment, repeats in runs))


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def path(request):
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path):
    return Encoder(Path(path).read_text(encoding="utf-8"))


def reference_token_ids(hf_tokenizer, text):
    return hf_tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_in_chunks(encoder, text, leaf_chars):
    leaves = [
        bpe.Encoded(leaf, encoder.encode_one(leaf))
        for leaf in bpe.split_into_leaves(text, leaf_chars)
    ]
    return bpe.merge_leaves(leaves, encoder.encode_one).ids.tolist()


@settings(max_examples=200, deadline=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_cached_word_encoding_matches_full_text_encoding(library, encoder, texts):
    assert encoder.splits_words
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(library, text) for text in texts
    ]


def test_encodes_words_ending_in_any_character(library, encoder):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x10000),
        *range(0x10000, 0x110000, 509),
    ]
    texts = [
        "".join(f"a{chr(code)}.{chr(code)} " for code in batch)
        for batch in itertools.batched(code_points, 64)
    ]
    texts += [
        f"a{chr(code)}\n\n{chr(code)}\n"
        for code in code_points
        if code < 256 or chr(code).isspace()
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(library, text) for text in texts
    ]


@settings(max_examples=100, deadline=None, derandomize=True)
@given(text=TEXTS, leaf_chars=st.sampled_from([40, 300]))
def test_chunked_encoding_matches_reference_for_any_chunk_boundary(
    library, encoder, text, leaf_chars
):
    assert encode_in_chunks(encoder, text, leaf_chars) == reference_token_ids(
        library, text
    )


@pytest.mark.parametrize(
    "text",
    [
        "a" * 5001,
        re.sub("[ .]", "", generate_text(1, 900)),
        "a" + "\u0334" * 900 + "\u0301",
        "x" + " " * 3000 + "y",
    ],
    ids=["one letter", "one word", "marks", "spaces"],
)
def test_chunked_encoding_matches_reference_for_long_unbroken_runs(
    library, encoder, text
):
    assert encode_in_chunks(encoder, text, 600) == reference_token_ids(library, text)


def test_join_reencodes_only_boundary_window_for_typical_text(encoder):
    left, right = (
        bpe.Encoded(text, encoder.encode_one(text))
        for text in (generate_text(1, 2000), generate_text(2, 2000))
    )
    lengths = []
    bpe.join(
        left, right, lambda text: lengths.append(len(text)) or encoder.encode_one(text)
    )
    assert max(lengths) == 2 * bpe.INITIAL_WINDOW_CHARS


def test_encoding_matches_reference_after_cache_reset(library, encoder, monkeypatch):
    monkeypatch.setattr(tokenizer, "MAX_CACHED_PIECES", 50)
    for text in (generate_text(1, 200), generate_text(2, 200)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            reference_token_ids(library, text)
        ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    prefix_space_tokenizer = Tokenizer.from_file(
        get_tokenizer_path(queries.BYTE_TOKENIZER)
    )
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    expected = [reference_token_ids(prefix_space_tokenizer, "one, two. three")]
    prefix_space_tokenizer.enable_truncation(2)
    encoder = Encoder(prefix_space_tokenizer.to_str())
    assert not encoder.splits_words
    assert encoder.encode(pa.array(["one, two. three"])).to_pylist() == expected


def test_encode_and_decode_match_reference_for_edge_case_rows(spark, path, library):
    encoded = bpe.encode(
        create_documents_df(spark, edge_case_rows()), path, leaf_chars=500
    )
    expected = [
        (doc_id, reference_token_ids(library, text))
        for doc_id, text in edge_case_rows()
    ]
    assert_rows_equal(
        encoded.withColumn("decoded", bpe.decode(spark, "ids", path)),
        [
            (doc_id, ids, library.decode(ids, skip_special_tokens=False))
            for doc_id, ids in expected
        ],
    )


def test_byte_level_round_trip_is_lossless(spark):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    encoded = bpe.encode(
        create_documents_df(spark, rows),
        get_tokenizer_path(queries.BYTE_TOKENIZER),
        decoded=True,
        leaf_chars=4,
    )
    assert_rows_equal(
        encoded.drop("ids"), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_decode_treats_null_arrays_as_empty_and_skips_invalid_ids(spark, path, library):
    ids_df = create_df(spark, "ids array<int>", [(None,), ([],), ([64, None, 99_999],)])
    assert_rows_equal(
        ids_df.select(bpe.decode(spark, "ids", path)),
        [("",), ("",), (library.decode([64]),)],
    )


def test_bpe_round_trip_query_matches_reference(spark, data_dir, tmp_path):
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    rows = read_sample_rows(data_dir) + edge_case_rows()

    def summarize_ids(ids):
        texts = " ".join(map(str, ids)), hf_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(sha256(text.encode()).hexdigest() for text in texts)

    expected = [
        (doc_id, *summarize_ids(reference_token_ids(hf_tokenizer, text)))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        queries.bpe_round_trip(spark, write_documents(tmp_path, rows)), expected
    )
    assert_rows_equal(queries.bpe_round_trip(spark, write_documents(tmp_path, [])), [])
