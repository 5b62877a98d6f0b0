import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, create_df, to_tuples
from varve.llm import bm25, queries
from varve.llm.decontamination import (
    split_completion_items,
    drop_contaminated,
    find_leaks,
)

ITEM_SCHEMA = "item_id long, question string, answer string"

# Synthetic benchmark items.
ITEMS = [
    (1, generate_text("q1", 25), generate_text("a1", 8)),
    (2, generate_text("q2", 15), generate_text("a2", 300)),
    (3, generate_text("q3", 20), "forty two"),
    (4, "yes", None),
    (5, None, None),
    (6, "天地玄黄，宇宙洪荒。日月盈昃？", "辰宿列张寒来"),
]


def reference_bm25_scores(entries, query):
    mean_length = sum(map(len, entries)) / len(entries)
    doc_freq = Counter(term for entry in entries for term in set(entry))

    def score(entry, terms):
        length_norm = bm25.K1 * (1 - bm25.B + bm25.B * len(entry) / mean_length)
        idf = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in entry
        }
        return sum(
            idf[t] * tf * (bm25.K1 + 1) / (tf + length_norm)
            for t, tf in Counter(entry).items()
            if t in terms
        )

    return [score(entry, query) / score(entry, entry) for entry in entries]


@pytest.mark.parametrize("threshold", [0.05, 0.35, 0.8])
def test_block_max_wand_matches_exhaustive_scoring(threshold, monkeypatch):
    monkeypatch.setattr(bm25, "BOUNDS_PER_STEP", 2000)
    rng = np.random.default_rng(1)
    entries = [(rng.zipf(1.3, rng.integers(1, 20)) % 90).tolist() for _ in range(61)]
    query_terms = [
        sorted(set((rng.zipf(1.3, rng.integers(0, 50)) % 100).tolist()))
        for _ in range(80)
    ]
    pairs = np.array(
        [
            (query_id, term)
            for query_id, terms in enumerate(query_terms)
            for term in terms
        ]
    )
    query_ids, entry_ids, scores = bm25.Bm25Index(
        list(map(np.array, entries)), 100
    ).search(*pairs.T, threshold)
    expected = {
        (query_id, entry_id): score
        for query_id, terms in enumerate(query_terms)
        for entry_id, score in enumerate(reference_bm25_scores(entries, terms))
        if score >= threshold
    }
    assert len(scores) == len(expected) > 0
    assert dict(
        zip(zip(query_ids.tolist(), entry_ids.tolist()), scores)
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    "max_index_bytes", [1000, 10**6], ids=["several indexes", "one index"]
)
def test_find_leaks_detects_copies_and_rejects_false_positives(spark, max_index_bytes):
    (_, question, answer), (_, short_question, long_answer), (_, math_question, _) = (
        ITEMS[:3]
    )
    edited_words = question.split()
    edited_words[12] = "changed"
    cases = {
        "copy": (f"{question} {answer}".upper().replace(" ", ",\n "), [(1, 1.0, 1.0)]),
        "edited": (" ".join(edited_words) + " " + answer, [(1, 0.96, 1.0)]),
        "question alone": (short_question, [(2, 1.0, 0.0)]),
        "long answer alone": (long_answer, [(2, 0.0, 1.0)]),
        "two, short answer apart": (
            f"{question} {math_question} It is: forty-two",
            [(1, 1.0, 0.0), (3, 1.0, 1.0)],
        ),
        "unspaced script": ("天地玄黄宇宙洪荒日月盈昃辰宿列张寒来", [(6, 1.0, 1.0)]),
        "same words in another order": (
            " ".join(sorted(f"{question} {answer}".split())),
            [],
        ),
        "one phrase": (" ".join(question.split()[:7]) + " yes", []),
    }
    rows = [
        (n, f"{generate_text(n, 3000 + 31 * n)} {text} {generate_text(-n, 9)}")
        for n, (text, _) in enumerate(cases.values())
    ]
    items = create_df(spark, ITEM_SCHEMA, ITEMS + ITEMS[:1])
    leaks = find_leaks(
        create_documents_df(spark, rows), items, max_index_bytes=max_index_bytes
    )
    actual = {
        list(cases)[doc_id]: [
            (leak["item_id"], leak["question_overlap"], leak["answer_overlap"])
            for leak in doc_leaks
        ]
        for doc_id, doc_leaks in to_tuples(leaks.select("document.doc_id", "leaks"))
    }
    assert actual == {name: expected for name, (_, expected) in cases.items()}


@pytest.mark.parametrize(
    "items", [ITEMS, ITEMS[3:5], []], ids=["items", "only useless items", "no items"]
)
def test_drop_contaminated_preserves_clean_edge_case_rows(spark, items):
    docs = create_documents_df(spark, edge_case_rows())
    assert_rows_equal(
        drop_contaminated(docs, create_df(spark, ITEM_SCHEMA, items)), docs
    )
    assert_rows_equal(
        drop_contaminated(docs.limit(0), create_df(spark, ITEM_SCHEMA, items)), []
    )


def test_split_completion_items_uses_last_sentence_as_answer(spark):
    texts = ["One. Two? Three.", "Only one.", "3.5 is it", None]
    assert_rows_equal(
        split_completion_items(
            create_df(spark, "item_id long, text string", list(enumerate(texts)))
        ),
        [
            (0, "One. Two?", " Three."),
            (1, "Only one.", ""),
            (2, "3.5 is it", ""),
            (3, "", ""),
        ],
    )


def test_benchmark_leaks_query_matches_substring_search(spark, data_dir):
    def normalize_text(text):
        return " " + " ".join(re.findall(r"\w+", text.lower())) + " "

    items = [
        (item_id, normalize_text(text))
        for item_id, text in to_tuples(
            pq.read_table(f"{data_dir}/sf0.01/benchmark.parquet")
        )
    ]
    texts = [
        (doc_id, normalize_text(text))
        for doc_id, text in read_sample_rows(data_dir, "sf0.01")
    ]
    expected_leaks = [
        (doc_id, [str(item_id) for item_id, item in items if item in text])
        for doc_id, text in texts
    ]
    actual = queries.benchmark_leaks(spark, f"{data_dir}/sf0.01").select(
        "doc_id", "contaminated", "items"
    )
    assert sum(bool(item_ids) for _, item_ids in expected_leaks) > 10
    assert_rows_equal(
        actual,
        [
            (doc_id, bool(item_ids), ",".join(item_ids))
            for doc_id, item_ids in expected_leaks
        ],
    )
