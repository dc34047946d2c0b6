"""Jobs that tune the hyperparameters and decision threshold of the rulings classifier."""

import logging
from collections.abc import Sequence
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.jobs.rulings import classify_test_corpus, fit_model
from tallyforge.operators.logistic import FULL_BATCH
from tallyforge.operators.metrics import classification_metrics, threshold_curve
from tallyforge.operators.optimizers import Optimizer
from tallyforge.operators.ranking import SCORE_DECIMALS
from tallyforge.operators.skew import broadcast_or_salted_join
from tallyforge.operators.text_classifier import (
    DICTIONARY_SIZE,
    TrainingCorpus,
    predict_linear,
)
from tallyforge.operators.vocabulary import Vocabulary, word_counts
from tallyforge.runtime import materialize, run_concurrently
from tallyforge.sources.datasets import read_corpus
from tallyforge.sources.local import create_local_df
from tallyforge.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

TRIAL_COLUMNS = """learning_rate double, penalty double, fold int, tp long, fp long, fn long,
    tn long, f1 double, mean_f1 double, best boolean"""
EMPTY_METRICS = (0, 0, 0, 0, None)


def trace_thresholds(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Compute the ROC and precision-recall curves of the full-batch classifier on the test corpus.

    Returns one row per decision threshold, with the ROC AUC and a flag for the best F1.
    The result is empty if either corpus is missing a class.
    """
    return threshold_curve(
        classify_test_corpus(spark, fit_model(spark, train_path), test_path)
    )


def tune_classifier(
    spark: SparkSession,
    train_path: str,
    model_folder: str,
    *,
    learning_rates: Sequence[float] = (0.01, 0.05),
    penalties: Sequence[float] = (0.01, 0.05),
    folds: int = 3,
) -> DataFrame:
    """Tune the learning rate and penalty by cross-validation, then refit and store the best model.

    Documents are assigned to folds by their first line number. Words are counted once per fold.
    Each training run builds its vocabulary from its own training folds and fits all parameter
    combinations in the same passes over the data. The highest mean F1 is selected, with ties
    broken by lower learning rate and penalty. Returns metrics per combination and fold, or an
    empty DataFrame if any training split is missing a class.
    """
    lines = read_corpus(spark, train_path, "train", first_line_no=1)
    fold_expr = F.pmod(F.min("line_no"), folds).alias("fold")
    doc_folds = materialize(lines.groupBy("doc_id").agg(fold_expr))
    docs = materialize(
        broadcast_or_salted_join(
            lines.drop("split_name"), doc_folds, "doc_id", doc_folds.count()
        )
    )
    param_grid = sorted(product(learning_rates, penalties))
    optimizers = [Optimizer("rmsprop", *params) for params in param_grid]
    term_counts = materialize(word_counts(docs, by=["fold"]))

    def build_corpus(in_folds: Column) -> TrainingCorpus:
        totals = term_counts.filter(in_folds).groupBy("term").agg(F.sum("n").alias("n"))
        return TrainingCorpus(
            docs.filter(in_folds), Vocabulary.from_counts(totals, DICTIONARY_SIZE)
        )

    def evaluate_fold(fold: int) -> dict[int, tuple] | None:
        corpus = build_corpus(F.col("fold") != fold)
        models = [
            fit.state.coefficients for fit in corpus.train(optimizers, FULL_BATCH)
        ]
        if not models:
            return None
        predictions = predict_linear(
            docs.filter(F.col("fold") == fold), corpus.dictionary, models
        )
        scores = classification_metrics(predictions, "model").collect()
        return {row.model: (row.tp, row.fp, row.fn, row.tn, row.f1) for row in scores}

    fold_scores = run_concurrently(
        spark, *(partial(evaluate_fold, fold) for fold in range(folds))
    )
    if None in fold_scores:
        return create_local_df(spark, [], TRIAL_COLUMNS)
    trials = [
        [scores.get(i, EMPTY_METRICS) for scores in fold_scores]
        for i in range(len(param_grid))
    ]
    mean_f1 = [fmean(f1 for *_, f1 in trial if f1 is not None) for trial in trials]
    best_index = max(
        range(len(param_grid)), key=lambda i: round(mean_f1[i], SCORE_DECIMALS)
    )

    corpus = build_corpus(F.lit(True))
    (fit,) = corpus.train([optimizers[best_index]], FULL_BATCH)
    best_params = dict(
        zip(("learning_rate", "penalty"), map(F.lit, param_grid[best_index]))
    )
    StoredTable(spark, model_folder).replace(
        corpus.model(fit).as_table(spark).withColumns(best_params)
    )
    log.info(
        "learning rate %s and penalty %s stored in %s",
        *param_grid[best_index],
        model_folder,
    )
    rows = [
        (*param_grid[i], fold, *metrics, mean_f1[i], i == best_index)
        for i, trial in enumerate(trials)
        for fold, metrics in enumerate(trial)
    ]
    return create_local_df(spark, rows, TRIAL_COLUMNS)
