import random
from collections import Counter

import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    edge_case_rows,
    generate_text,
    write_documents,
    write_table,
)
from tests.support import assert_rows_equal, to_tuples
from varve.llm.corpus import read_documents
from varve.llm.queries import WORD_TOKENIZER
from varve.llm.tokenizer import get_tokenizer_path
from varve.session import materialize


def write_corpus(output_dir, rows, labels, items):
    write_table(
        output_dir, "labels", {"doc_id": pa.int64(), "toxic": pa.int32()}, labels
    )
    write_table(
        output_dir, "benchmark", {"item_id": pa.int64(), "text": pa.string()}, items
    )
    return write_documents(output_dir, rows)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    def generate_toxic_text(seed):
        # The toxic words are synthetic, so the model can only learn them from the labels.
        words = generate_text(seed, 100).split() + ["grumbash", "grumbix", "grumbor"]
        random.Random(seed).shuffle(words)
        return " ".join(words)

    item = generate_text("item", 30)
    original = generate_text("original", 2000)
    clean = [(n, generate_text(n, 100)) for n in range(100, 300)]
    toxic = [(n, generate_toxic_text(n)) for n in range(300, 330)]
    with_footer = [
        (n, f"{generate_text(n, 50)}\nAll rights reserved") for n in range(400, 410)
    ]
    rows = [
        *clean,
        *toxic,
        *with_footer,
        (500, original),
        (501, original + " end"),
        (600, f"{generate_text(600, 90)} {item}"),
    ]
    labels = [(doc_id, int(doc_id >= 300)) for doc_id, _ in clean + toxic]
    corpus_dir = write_corpus(
        tmp_path, rows + edge_case_rows(), labels, [(1, item), (None, None)]
    )

    docs, removed_ids = read_documents(spark, corpus_dir), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, corpus_dir))
        assert output_df.dtypes == docs.dtypes
        removed_ids[name] = [
            doc_id
            for (doc_id,) in to_tuples(
                docs.select("doc_id").exceptAll(output_df.select("doc_id"))
            )
        ]
        docs = output_df
    assert sorted(removed_ids["toxicity"]) == list(range(300, 330))
    assert removed_ids["line_dedup"] == []
    blank_ids = [1001, 1002, 1003, 1004, None]
    same_words_id = 1012
    duplicate_id = 2000
    assert Counter(removed_ids["simhash_near_dedup"]) == Counter(
        [501, *blank_ids, same_words_id, duplicate_id]
    )
    assert removed_ids["benchmark_decontamination"] == [600]
    without_footer = docs.filter("doc_id BETWEEN 400 AND 409").select(
        "text", "n_chars", "score"
    )
    assert_rows_equal(
        without_footer,
        [
            (generate_text(n, 50), len(generate_text(n, 50)), "extra")
            for n in range(400, 410)
        ],
    )

    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    texts = to_tuples(docs.select("doc_id", "text"))
    assert_rows_equal(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "ids"),
        [
            (doc_id, hf_tokenizer.encode(text or "", add_special_tokens=False).ids)
            for doc_id, text in texts
        ],
    )


def test_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], []))
    assert (
        result.columns == ["doc_id", "n_tokens", "ids", "decoded"] and result.isEmpty()
    )
