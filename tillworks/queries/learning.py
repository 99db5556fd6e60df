"""Model training and inference jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.identity.records import union_parties
from tillworks.models import (
    forecast,
    match_scoring,
    match_weights,
    recommendations,
    segments,
)
from tillworks.queries.inputs import read_lines, read_parties, read_records
from tillworks.sources.files import read_dataset, write_folder
from tillworks.sources.warehouse import Warehouse


def learned_match_scoring(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train and save a match model, and return each reviewed ID pair with its match probability."""
    model_path = (warehouse or Warehouse.fresh(spark, "match_scoring")).path(
        "match_model"
    )
    reviews_df = read_dataset(spark, data_dir, "match_reviews")
    return match_scoring.score_reviews(
        union_parties(*read_parties(spark, data_dir)), reviews_df, model_path
    )


def unsupervised_match_weights(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score each candidate ID pair with per-identifier match weights fitted without labels.

    The fitted weights are written to `match_weights`.
    """
    weights, scored_df = match_weights.fit_and_score_candidates(
        read_records(spark, data_dir)
    )
    weights_path = (warehouse or Warehouse.fresh(spark, "match_weights")).path(
        "match_weights"
    )
    write_folder(weights.table(spark), weights_path, "parquet")
    return scored_df


def customer_segments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit and save a five-segment model, and return each known customer's purchase features and segment."""
    model_path = (warehouse or Warehouse.fresh(spark, "segments")).path("segment_model")
    return segments.segment_customers(read_lines(spark, data_dir), model_path)


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast items sold per country for the last 14 days, training on earlier days."""
    return forecast.backtest(read_lines(spark, data_dir))


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    held_out_days: int = 28,
    neighbours: int | None = 15,
) -> DataFrame:
    """Recommend ten new products per known customer, holding out the last `held_out_days` days for evaluation.

    `neighbours` limits the number of nearest neighbours used per product; None uses all of them.
    """
    train_df, _ = recommendations.split_purchases(
        read_lines(spark, data_dir), held_out_days
    )
    return recommendations.recommend_products(train_df, neighbours=neighbours)
