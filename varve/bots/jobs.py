"""Bot detection jobs, from individual preprocessing steps to end-to-end training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.bots.features import ACCOUNT_ID, FEATURES, LABEL, select_labelled_features
from varve.bots.models import (
    BoostedTrees,
    Family,
    Logistic,
    RandomForest,
    SupportVectors,
    fit_logistic,
)
from varve.bots.oversampling import oversample
from varve.bots.preparation import Preparation
from varve.bots.run_log import LAYER, best_saved_model
from varve.bots.splitting import SPLIT
from varve.bots.training import score_accounts, split_accounts, train_models
from varve.bots.tuning import best_trial, cross_validate, leak_free_folds
from varve.bots.vectors import Vectors, vectorizer
from varve.domain.current import make_snapshot_reader
from varve.plans.gold import ACCOUNT_MASTER
from varve.session import create_literal_df, materialize
from varve.sources.lake import Lake


def _build_master_view(lake: Lake) -> DataFrame:
    return ACCOUNT_MASTER.build(make_snapshot_reader(lake.source))


def _get_or_build_gold_master(lake: Lake) -> DataFrame:
    """Read the gold account master, building it first if it does not exist."""
    table = lake.table("gold", ACCOUNT_MASTER.name)
    return (
        table.read()
        if table.exists
        else ACCOUNT_MASTER.refresh(lake, make_snapshot_reader(lake.source))
    )


def _prepare_training_data(lake: Lake) -> tuple[DataFrame, DataFrame, Preparation]:
    """Return the labelled accounts, training set and fitted preprocessor, which is saved for use on new data."""
    accounts_df, train_df = split_accounts(_build_master_view(lake))
    preprocessor = Preparation.learn(train_df)
    lake.table(LAYER, "preparation").replace(preprocessor.to_rows(lake.spark))
    return accounts_df, train_df, preprocessor


def _train_and_predict(lake: Lake, model_family: Family) -> DataFrame:
    [model], _ = train_models(lake, _get_or_build_gold_master(lake), [model_family])
    return model.predictions.withColumn("best_params", F.lit(model.best_params))


def bot_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the label and nine numeric features for each labelled account."""
    return select_labelled_features(_build_master_view(Lake(spark, source_dir)))


def bot_stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the labelled accounts, stratified by label."""
    accounts_df, _ = split_accounts(_build_master_view(Lake(spark, source_dir)))
    return accounts_df.select(ACCOUNT_ID, LABEL, SPLIT)


def bot_impute_median(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Impute null feature values with the training set medians."""
    accounts_df, _, preprocessor = _prepare_training_data(
        Lake(spark, source_dir, lake_dir)
    )
    return preprocessor.impute(accounts_df)


def bot_standardize(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Scale the imputed features to zero mean and unit variance using training set statistics."""
    accounts_df, _, preprocessor = _prepare_training_data(
        Lake(spark, source_dir, lake_dir)
    )
    return preprocessor.standardize(accounts_df)


def bot_oversample_minority(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Balance the standardized training set by interpolating between minority-class nearest neighbours."""
    _, train_df, preprocessor = _prepare_training_data(
        Lake(spark, source_dir, lake_dir)
    )
    return oversample(preprocessor.standardize(train_df))


def bot_boosted_trees(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Tune and fit gradient-boosted trees, and return predictions for all labelled accounts."""
    return _train_and_predict(Lake(spark, source_dir, lake_dir), BoostedTrees())


def bot_random_forest(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Tune and fit a random forest, and return predictions for all labelled accounts."""
    return _train_and_predict(Lake(spark, source_dir, lake_dir), RandomForest())


def bot_logistic_regression(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Tune and fit a regularised logistic regression, and return predictions for all labelled accounts."""
    return _train_and_predict(Lake(spark, source_dir, lake_dir), Logistic())


def bot_svm(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Tune and fit a support vector classifier, and return predictions for all labelled accounts."""
    return _train_and_predict(Lake(spark, source_dir, lake_dir), SupportVectors())


def bot_detection_training(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Tune, save and log all four classifiers on one split, and return test metrics with the best model flagged."""
    lake = Lake(spark, source_dir, lake_dir)
    _, metrics_df = train_models(
        lake,
        _get_or_build_gold_master(lake),
        [BoostedTrees(), RandomForest(), Logistic(), SupportVectors()],
    )
    return metrics_df


def bot_score_accounts(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Score every account in the account master with the lake's latest saved model.

    If `retrain` is set, train and save a logistic regression first and score with that model.
    """
    lake = Lake(spark, source_dir, lake_dir)
    master_df = _get_or_build_gold_master(lake)
    if retrain:
        train_models(lake, master_df, [Logistic()])
    return score_accounts(lake, master_df, best_saved_model(lake))


def bot_cross_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-validate the logistic regression grid, oversampling within each fold to prevent data leakage."""
    _, train_df = split_accounts(_build_master_view(Lake(spark, source_dir)))
    folds = leak_free_folds(train_df)
    trials = cross_validate(Logistic(), folds)
    best = best_trial(trials)
    rows = [
        (
            float(trial.point["C"]),
            fold_no,
            fold.held_out_rows,
            roc_auc,
            trial.mean_roc_auc,
            trial is best,
        )
        for trial in trials
        for fold_no, (fold, roc_auc) in enumerate(zip(folds, trial.roc_aucs), 1)
    ]
    schema = "c double, fold int, validation_rows bigint, roc_auc double, mean_roc_auc double, is_best boolean"
    return create_literal_df(spark, rows, schema)


def bot_logistic_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a logistic regression (C = 1) to convergence on all labelled accounts and return its weights."""
    accounts_df = materialize(bot_features(spark, source_dir))
    vectors = Vectors.of(
        Preparation.learn(accounts_df).standardize(accounts_df), vectorizer()
    )
    weights = []
    if len(vectors.labels) == 2:
        model = fit_logistic(vectors, c=1, tolerance=1e-12)
        weights = [
            *zip(FEATURES, model.coefficients.toArray().tolist()),
            ("intercept", model.intercept),
        ]
    return create_literal_df(spark, weights, "term string, weight double")
