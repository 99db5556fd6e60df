"""Supervised match scoring for id pairs, trained on clerical review labels."""

from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.identity.agreement import (
    AGREES,
    COARSE_ATTRIBUTES,
    DIFFERS,
    BASE_ATTRIBUTES,
    extract_id_attributes,
    with_agreement,
)
from tillworks.identity.matching import ID_PAIR
from tillworks.session import run_concurrently
from tillworks.sources.warehouse import materialize

TRAITS = BASE_ATTRIBUTES + COARSE_ATTRIBUTES
UNDECIDED = 0.5


def score_reviews(
    records: DataFrame, reviews: DataFrame, model_path: str, num_folds: int = 3
) -> DataFrame:
    """Add a match `score` from 0 to 1 to each review, using logistic regression on attribute agreement.

    A model trained on all labelled pairs is saved and used to score the pending reviews. Labelled pairs get
    out-of-fold predictions, so their scores reflect performance on unseen pairs.
    If a training set does not contain both classes, the score defaults to 0.5.
    """
    fold = F.when(
        F.col("is_match").isin(0, 1), F.pmod(F.xxhash64(*ID_PAIR), F.lit(num_folds))
    )
    comparisons = materialize(
        with_agreement(
            reviews, extract_id_attributes(records, TRAITS), TRAITS
        ).withColumn("fold", fold)
    )
    # Train on distinct agreement patterns weighted by count, so iteration cost does not grow with the review count.
    patterns = materialize(
        comparisons.where("fold IS NOT NULL")
        .groupBy("fold", "is_match", *TRAITS)
        .count()
    )
    fold_labels = patterns.select("fold", "is_match").distinct().collect()

    def fit(holdout_fold: int) -> LogisticRegressionModel | None:
        if (
            len({label for fold_id, label in fold_labels if fold_id != holdout_fold})
            < 2
        ):
            return None
        estimator = LogisticRegression(
            labelCol="is_match", weightCol="count", regParam=0.01, tol=1e-3
        )
        return estimator.fit(
            patterns.where(F.col("fold") != holdout_fold).withColumn(
                "features", _feature_vector()
            )
        )

    def score_pending() -> DataFrame:
        model = fit(holdout_fold=-1)
        if model:
            model.write().overwrite().save(model_path)
            model = LogisticRegressionModel.load(model_path)
        return _predict_scores(comparisons.where("fold IS NULL"), model)

    def score_fold(fold_id: int) -> DataFrame:
        return _predict_scores(
            comparisons.where(F.col("fold") == fold_id), fit(fold_id)
        )

    scored_dfs = run_concurrently(
        reviews.sparkSession,
        score_pending,
        *(partial(score_fold, n) for n in range(num_folds)),
    )
    return reduce(
        DataFrame.union, (df.select(*reviews.columns, "score") for df in scored_dfs)
    )


def score_pairs(records: DataFrame, pairs: DataFrame, model_path: str) -> DataFrame:
    """Add a match `score` to arbitrary id pairs, using the model saved by `score_reviews`."""
    comparisons = with_agreement(pairs, extract_id_attributes(records, TRAITS), TRAITS)
    return _predict_scores(
        comparisons, LogisticRegressionModel.load(model_path)
    ).select(*pairs.columns, "score")


def _feature_vector() -> Column:
    indicators = ", ".join(
        f"double({name} = {level})" for name in TRAITS for level in (AGREES, DIFFERS)
    )
    return array_to_vector(F.expr(f"array({indicators})"))


def _predict_scores(
    comparisons: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    if model is None:
        return comparisons.withColumn("score", F.lit(UNDECIDED))
    predictions = model.transform(comparisons.withColumn("features", _feature_vector()))
    return predictions.withColumn("score", vector_to_array("probability")[1])
