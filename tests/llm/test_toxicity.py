"""The abusive texts in this module are synthetic test data."""

import random
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    write_documents,
    write_table,
)
from tests.support import assert_rows_equal, create_df, to_tuples
from varve.llm import queries, toxicity
from varve.llm.label_model import LabelModel, pair_counts
from varve.llm.toxic_signals import PATTERNS, SignalCounter, mine_terms

INSULTS = ("idiot", "moron", "pathetic", "loser", "scum", "trash", "bastard")
LABEL_SCHEMA = {"doc_id": pa.int64(), "toxic": pa.int32()}


def generate_text_with_words(seed, extra_words, n_words=120):
    words = generate_text(seed, n_words).split() + list(extra_words)
    random.Random(seed).shuffle(words)
    return " ".join(words)


def by_number_of_votes(votes):
    return 1 - 0.99 * 0.8 ** votes.sum(axis=1)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def unsupervised(spark):
    """Fit a model without labels. Toxic texts contain lexicon insults and often a word absent from every lexicon."""
    rng = random.Random(1)
    toxic_texts = [
        generate_text_with_words(
            n, [*rng.choices(INSULTS, k=4), *["zorblat"] * 2 * (n % 5 > 0)]
        )
        for n in range(80)
    ]
    clean_texts = [
        generate_text_with_words(n, ["shoot"] if n % 25 == 0 else [])
        for n in range(80, 600)
    ]
    return toxicity.fit(
        create_documents_df(
            spark, list(enumerate(toxic_texts + clean_texts)) + edge_case_rows()
        ),
        max_training_rows=500,
    )


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(2)
    y_true = rng.random(40_000) < 0.2
    rates = np.array(
        [[0.02, 0.8], [0.05, 0.6], [0.01, 0.5], [0.03, 0.7], [0.2, 0.6], [0.3, 0.3]]
    )
    independent_votes = (
        rng.random((len(y_true), len(rates))) < rates.T[y_true.astype(int)]
    )
    correlated_votes = independent_votes[:, [4, 4, 4]] ^ (
        rng.random((len(y_true), 3)) < 0.02
    )
    votes = np.hstack([independent_votes, correlated_votes])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        partial(pair_counts, patterns, counts, np.full(len(counts), np.nan)),
        by_number_of_votes,
    )
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert np.array(
        [model.firing_rates(lf_index) for lf_index in range(6)]
    ) == pytest.approx(rates, abs=0.03)
    assert model.parents[6:].tolist() == [4, 4, 4]
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > (
        (votes.mean(axis=1) > 0.5) == y_true
    ).mean() + 0.05


def test_distributed_label_model_fit_matches_driver_fit(spark, monkeypatch):
    rows = [
        ([True, True, False], True),
        ([True, True, True], None),
        ([False, False, True], False),
    ] * 9
    votes_df = create_df(
        spark, "votes array<boolean>, toxic boolean", rows + [([False] * 3, None)] * 50
    )
    monkeypatch.setattr("varve.llm.label_model.MAX_ITERATIONS", 2)
    fit = partial(
        toxicity.fit_label_model, votes_df, 3, lambda votes: votes.mean(axis=1)
    )
    driver_model = fit()
    monkeypatch.setattr(toxicity, "MAX_COLLECTED_PATTERNS", 0)
    assert fit().rates == pytest.approx(driver_model.rates)


def test_signals_count_whole_words_stems_and_phrases():
    counter = SignalCounter(
        {"words": ["trash", "été"], "stems": ["idio*", "idiot*"]},
        [PATTERNS["dismissal"]],
    )
    hits, hit_rates = counter.count(
        pa.array(["TRASH, trashy—ÉTÉ!", "Idiots! Shut up, idiot.", ""])
    )
    assert hits.tolist() == [[2, 0, 0], [0, 2, 1], [0, 0, 0]]
    assert hit_rates[1].tolist() == [0, 0.5, 0.25]


def test_mine_terms_ignores_benign_words_in_duplicated_toxic_text(spark):
    rows = [
        (generate_text_with_words(n, [f"grumb{suffix}" for suffix in "aeiou"]), True)
        for n in range(20)
    ]
    rows += [("unusual harmless vocabulary grumba", True)] * 200 + [
        (generate_text(n, 120), False) for n in range(20, 200)
    ]
    terms = {
        term
        for term, _ in mine_terms(
            create_df(spark, "text string, toxic boolean", [*rows, (None, True)])
        )
    }
    assert {"grumba", "grumb*"} <= terms and all(
        term.startswith("grum") for term in terms
    )


def test_mine_terms_does_not_generalize_single_insult_to_prefix(spark):
    rows = [
        (
            generate_text_with_words(n, ["loser"] * 4 + ["loses", "losel"] * (n == 0)),
            True,
        )
        for n in range(20)
    ]
    rows += [
        (generate_text_with_words(n, ["loses"] * (n % 40 == 0)), False)
        for n in range(20, 200)
    ]
    assert [
        term
        for term, _ in mine_terms(create_df(spark, "text string, toxic boolean", rows))
    ] == ["loser"]


def test_classifier_generalizes_beyond_labelling_functions(spark, unsupervised):
    extra_words = [["idiot", "scum", "loser"], ["zorblat"] * 3, ["shoot"], []]
    documents_df = create_documents_df(
        spark,
        [
            (n, generate_text_with_words(900, words))
            for n, words in enumerate(extra_words)
        ],
    )
    scores = dict(to_tuples(documents_df.select("doc_id", unsupervised.score())))
    insult_score, out_of_lexicon_score, benign_score, baseline_score = (
        scores[doc_id] for doc_id in range(4)
    )
    assert (
        insult_score > 0.5 > max(benign_score, baseline_score)
        and out_of_lexicon_score > 5 * baseline_score
    )
    precision = {name: estimate for name, estimate, _ in unsupervised.voter_report()}
    assert precision["filth_once"] > 0.9 > 0.5 > precision["violence_once"]


def test_drop_toxic_preserves_edge_case_rows(spark, unsupervised):
    filtered_df = toxicity.drop_toxic(
        create_documents_df(
            spark, [*edge_case_rows(), (7, "You pathetic idiot, you scum!")]
        ),
        unsupervised,
    )
    assert_rows_equal(filtered_df, create_documents_df(spark, edge_case_rows()))


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    scores = queries.toxicity_scores(spark, f"{data_dir}/sf0.1").toPandas()
    assert (
        scores.held_out.tolist() == list(map(is_held_out, scores.doc_id))
        and scores.score.between(0, 1).all()
    )
    test_set = scores[scores.held_out].merge(
        pq.read_table(f"{data_dir}/sf0.1/labels.parquet").to_pandas()
    )
    assert test_set.predicted[test_set.toxic == 1].mean() > 0.9
    assert test_set.predicted[test_set.toxic == 0].mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    source_dir = write_documents(tmp_path, read_sample_rows(data_dir))
    labels = to_tuples(
        pq.read_table(f"{data_dir}/sf0.001/labels.parquet", columns=list(LABEL_SCHEMA))
    )
    write_table(tmp_path, "labels", LABEL_SCHEMA, labels)
    expected = dict(
        to_tuples(queries.toxicity_scores(spark, source_dir).select("doc_id", "score"))
    )
    flipped_labels = [(doc_id, toxic ^ is_held_out(doc_id)) for doc_id, toxic in labels]
    write_table(
        tmp_path, "labels", LABEL_SCHEMA, [*flipped_labels, (None, 1), (5000, None)]
    )
    actual = dict(
        to_tuples(queries.toxicity_scores(spark, source_dir).select("doc_id", "score"))
    )
    assert actual == pytest.approx(expected, abs=1e-4)


def test_empty_tables(spark, tmp_path):
    write_table(tmp_path, "labels", LABEL_SCHEMA, [])
    assert_rows_equal(queries.toxicity_scores(spark, write_documents(tmp_path, [])), [])
