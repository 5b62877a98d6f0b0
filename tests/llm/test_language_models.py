import math
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    write_documents,
)
from tests.support import assert_rows_equal, create_df
from varve.llm import queries
from varve.llm.counts import most_frequent
from varve.llm.ppm import END, ORDER, START, ALPHABET_SIZE, PpmModel
from varve.llm.unigrams import UnigramModel


def split_words(text):
    return (text or "").encode().lower().split()


class ReferencePpm:
    """Reference implementation of PPM method C with exclusion, scoring one symbol at a time."""

    def __init__(self, texts, order):
        self.order = order
        self.trie = defaultdict(Counter)
        for context, symbol in (step for text in texts for step in self.steps(text)):
            for start in range(order + 1):
                self.trie[context[start:]][symbol] += 1

    def steps(self, text):
        stream = (
            bytes([START] * self.order) + b" ".join(split_words(text)) + bytes([END])
        )
        return [
            (stream[i - self.order : i], stream[i])
            for i in range(self.order, len(stream))
        ]

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (self.trie.get(context[start:]) for start in range(self.order + 1))
        ):
            total = sum(
                count for other, count in counts.items() if other not in excluded
            ) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob, excluded = (
                escape_prob * len(counts) / total,
                excluded | counts.keys(),
            )
        return escape_prob / (ALPHABET_SIZE - len(excluded))

    def score(self, text):
        return sum(math.log10(self.probability(*step)) for step in self.steps(text))


def fit_reference_unigrams(train_texts):
    counts = Counter(
        token for text in train_texts for token in (*split_words(text), None)
    )
    total = counts.total()

    def compute_metrics(text):
        tokens = [*split_words(text), None]
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        return len(tokens), sum(token in counts for token in tokens), total, score

    return compute_metrics


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePpm(["abracadabra", "a cab"], 2)
    for context in (b"ab", b"ra", b"zz", b"za"):
        assert sum(
            model.probability(context, symbol) for symbol in range(ALPHABET_SIZE)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "max_head_keys"), [(0, 3), (2, 0), (6, 500)])
def test_ppm_scores_match_reference_for_any_broadcast_limit(
    spark, order, max_head_keys
):
    train_rows = [(n, generate_text(n, 100)) for n in range(8)] + [(8, None)]
    eval_rows = edge_case_rows()
    reference_ppm = ReferencePpm([text for _, text in train_rows], order)
    scores = PpmModel.fit(create_documents_df(spark, train_rows), order).score(
        create_documents_df(spark, eval_rows), max_head_keys
    )
    assert_rows_equal(
        scores.select("document.doc_id", "score"),
        [(doc_id, reference_ppm.score(text)) for doc_id, text in eval_rows],
    )


def test_unigram_scoring_joins_words_beyond_broadcast_limit(spark):
    train_rows = [(n, generate_text(n, 100) + " " + "x" * 100) for n in range(8)]
    eval_rows = edge_case_rows() + train_rows
    compute_metrics = fit_reference_unigrams([text for _, text in train_rows])
    model = UnigramModel.fit(create_documents_df(spark, train_rows))
    scores = model.score(create_documents_df(spark, eval_rows), max_head_keys=10)
    assert_rows_equal(
        scores.selectExpr(
            "document.doc_id", "n_tokens", "n_known", str(model.n_tokens), "score"
        ),
        [(doc_id, *compute_metrics(text)) for doc_id, text in eval_rows],
    )


def test_most_frequent_respects_limit_with_tied_counts(spark):
    counts = create_df(spark, "key long, count long", list(enumerate([9, 5, 5, 5, 1])))
    assert [most_frequent(counts, limit).count() for limit in (0, 3, 4, 9)] == [
        0,
        1,
        4,
        5,
    ]


@pytest.mark.parametrize("corpus", ["mixed", "only held out", "empty"])
def test_language_model_scores_query_matches_reference(
    spark, data_dir, tmp_path, corpus
):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    rows = read_sample_rows(data_dir)[:40] + edge_case_rows()
    rows = {
        "mixed": rows,
        "only held out": [row for row in rows if is_held_out(row[0])],
        "empty": [],
    }[corpus]
    train_texts = [text for doc_id, text in rows if not is_held_out(doc_id)]
    compute_metrics = fit_reference_unigrams(train_texts)
    reference_ppm = ReferencePpm(train_texts, ORDER)
    assert_rows_equal(
        queries.language_model_scores(spark, write_documents(tmp_path, rows)).drop(
            "bits_per_symbol"
        ),
        [
            (
                doc_id,
                is_held_out(doc_id),
                *compute_metrics(text),
                reference_ppm.score(text),
            )
            for doc_id, text in rows
        ],
    )
