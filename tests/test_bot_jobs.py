"""Tests for the bot detection jobs, run against the sample accounts."""

import json

import numpy as np
import pytest

from tests.support import run_sql
from varve.bots import jobs, jobs_sql
from varve.bots.features import FEATURES
from varve.plans import marts_sql

FEATURE_NAMES = list(FEATURES)


@pytest.fixture(scope="module")
def sample_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def accounts(spark, sample_dir):
    """Return the labelled accounts with their raw features and train/test assignment."""
    features = run_sql(jobs_sql.LABELLED_FEATURES, sample_dir).to_pandas()
    split = jobs.bot_stratified_split(spark, sample_dir).toPandas()
    assert len(split) == len(features)
    return index_by_account(features.merge(split, validate="one_to_one"))


def index_by_account(pdf):
    return pdf.set_index("account_id").sort_index()


def impute_and_scale(features, train):
    medians = train[FEATURE_NAMES].median()
    imputed = train[FEATURE_NAMES].fillna(medians)
    return (features[FEATURE_NAMES].fillna(medians) - imputed.mean()) / imputed.std(
        ddof=0
    ).replace(0, 1)


def roc_auc(scores, labels):
    positive_ranks = scores.fillna(scores.median()).rank()[labels == 1]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(labels) - len(positive_ranks)
    )


def best_single_feature_auc(accounts):
    test_set = accounts[accounts.split == "test"]
    return max(
        roc_auc(sign * test_set[name], test_set.label)
        for name in FEATURES
        for sign in (1, -1)
    )


def test_stratified_split_holds_out_20_percent_per_label(accounts):
    for _, group in accounts.groupby("label"):
        assert abs((group.split == "test").sum() - 0.2 * len(group)) <= 1


def test_imputation_and_scaling_are_fit_on_training_set(spark, sample_dir, accounts):
    train = accounts[accounts.split == "train"]
    imputed = index_by_account(jobs.bot_impute_median(spark, sample_dir).toPandas())
    assert imputed[FEATURE_NAMES].equals(
        accounts[FEATURE_NAMES].fillna(train[FEATURE_NAMES].median())
    )
    assert np.allclose(
        index_by_account(jobs.bot_standardize(spark, sample_dir).toPandas())[
            FEATURE_NAMES
        ],
        impute_and_scale(accounts, train),
    )


def test_smote_interpolates_nearest_neighbours_and_balances_classes(
    spark, sample_dir, accounts
):
    train = accounts[accounts.split == "train"]
    bots = impute_and_scale(train[train.label == 1], train)
    oversampled = jobs.bot_oversample_minority(spark, sample_dir).toPandas()
    assert (oversampled.copy_no == 0).sum() == len(
        train
    ) and oversampled.label.mean() == 0.5
    synthetic = oversampled[oversampled.copy_no > 0]
    base_points = bots.loc[synthetic.account_id].to_numpy()
    neighbours = bots.loc[synthetic.neighbour_id.astype("int64")].to_numpy()
    assert np.allclose(
        synthetic[FEATURE_NAMES],
        base_points + synthetic.gap.to_numpy()[:, None] * (neighbours - base_points),
    )
    fifth_neighbour_distance = np.sort(
        np.linalg.norm(base_points[:, None] - bots.to_numpy(), axis=2)
    )[:, 5]
    assert (
        np.linalg.norm(base_points - neighbours, axis=1)
        <= fifth_neighbour_distance + 1e-9
    ).all()


def test_logistic_weights_match_newtons_method(spark, sample_dir, accounts):
    design_matrix = np.column_stack(
        [impute_and_scale(accounts, accounts), np.ones(len(accounts))]
    )
    weights = np.zeros(design_matrix.shape[1])
    penalty = np.diag([1.0] * len(FEATURES) + [0.0])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (probs - accounts.label.to_numpy()) + penalty @ weights
        )
        weights -= np.linalg.solve(
            (design_matrix.T * probs * (1 - probs)) @ design_matrix + penalty, gradient
        )
    actual = dict(jobs.bot_logistic_weights(spark, sample_dir).collect())
    assert actual == pytest.approx(
        dict(zip([*FEATURES, "intercept"], weights)), rel=1e-3, abs=1e-5
    )


def test_cross_validation_evaluates_full_grid_on_non_synthetic_training_rows(
    spark, sample_dir, accounts
):
    cv_results = jobs.bot_cross_validation(spark, sample_dir).toPandas()
    by_c = cv_results.groupby("c")
    assert by_c.size().to_dict() == dict.fromkeys((0.01, 0.1, 1, 10), 3)
    assert (by_c.validation_rows.sum() == (accounts.split == "train").sum()).all()
    assert (
        np.allclose(cv_results.mean_roc_auc, by_c.roc_auc.transform("mean"))
        and cv_results.roc_auc.min() > 0.7
    )
    assert set(cv_results.c[cv_results.is_best]) == {by_c.roc_auc.mean().idxmax()}


def test_scores_every_account_in_account_master(spark, sample_dir):
    scores = index_by_account(jobs.bot_score_accounts(spark, sample_dir).toPandas())
    account_master = index_by_account(
        run_sql(marts_sql.ACCOUNT_MASTER, sample_dir).to_pandas()
    )
    assert (
        scores.label.equals(account_master.potential_bot) and scores.label.isna().any()
    )
    assert (
        scores.probability.between(0, 1).all()
        and (scores.prediction == (scores.probability > 0.5)).all()
    )
