"""Tests for the ML models, evaluated on held-out data."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, connect_duckdb, invoice_lines, sql_rows
from tillworks.identity.records import union_parties
from tillworks.models import forecast, match_scoring, match_weights, segments
from tillworks.queries import learning
from tillworks.queries.inputs import read_lines, read_records
from tillworks.queries.sales_analysis_sql import KNOWN_CUSTOMER
from tillworks.sources.files import read_dataset

PURCHASES_SQL = f"""
SELECT *, max(invoicedate::DATE) OVER () - invoicedate::DATE AS age FROM invoice_lines
WHERE {KNOWN_CUSTOMER} AND invoicedate IS NOT NULL AND quantity > 0
"""


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_match_scores_have_high_auc_and_saved_model_reproduces_unlabeled_scores(
    spark, sample_data, warehouse
):
    scored_df = learning.learned_match_scoring(spark, sample_data, warehouse)
    reviews_df = read_dataset(spark, sample_data, "match_reviews")
    assert row_multiset(scored_df.drop("score")) == row_multiset(reviews_df)
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.score.between(0, 1).all()
    assert roc_auc(scored_pdf.dropna().score, scored_pdf.dropna().is_match) > 0.96

    is_unlabeled = "is_match IS NULL"
    records_df = read_records(spark, sample_data)
    rescored_df = match_scoring.score_pairs(
        records_df, reviews_df.where(is_unlabeled), warehouse.path("match_model")
    )
    assert row_multiset(rescored_df) == row_multiset(scored_df.where(is_unlabeled))


def test_pair_labels_do_not_leak_into_own_score(spark, awkward_data, warehouse):
    records_df = read_records(spark, awkward_data)
    reviews_df = read_dataset(spark, awkward_data, "match_reviews")
    review = reviews_df.where("is_match = 1").first()
    is_same_pair = (F.col("omni_id") == review.omni_id) & (
        F.col("partner_id") == review.partner_id
    )
    flipped_df = reviews_df.withColumn(
        "is_match", F.when(is_same_pair, 0).otherwise(F.col("is_match"))
    )
    model_path = warehouse.path("model")
    before, after = (
        {
            row.review_id: row.score
            for row in match_scoring.score_reviews(
                records_df, labels_df, model_path
            ).collect()
        }
        for labels_df in (reviews_df, flipped_df)
    )
    assert len(before) == reviews_df.count()
    assert after[review.review_id] == pytest.approx(before[review.review_id])
    assert after != pytest.approx(before)


@pytest.mark.parametrize("kept", ["is_match IS DISTINCT FROM 0", "false"])
def test_scores_default_to_half_when_a_label_class_is_missing(
    spark, awkward_data, warehouse, kept
):
    reviews_df = read_dataset(spark, awkward_data, "match_reviews").where(kept)
    scored_df = match_scoring.score_reviews(
        read_records(spark, awkward_data), reviews_df, warehouse.path("model")
    )
    assert row_multiset(scored_df) == row_multiset(
        reviews_df.withColumn("score", F.lit(0.5))
    )


def test_unsupervised_weights_agree_with_review_labels(spark, sample_data, warehouse):
    scored_df = learning.unsupervised_match_weights(spark, sample_data, warehouse)
    labels_df = read_dataset(spark, sample_data, "match_reviews").dropna()
    labeled_pdf = scored_df.join(labels_df, ["omni_id", "partner_id"]).toPandas()
    assert roc_auc(labeled_pdf.match_weight, labeled_pdf.is_match) > 0.9
    weights = {
        row.identifier: row
        for row in spark.read.parquet(warehouse.path("match_weights")).collect()
    }
    assert all(
        row.agreement_weight > 0 > row.disagreement_weight for row in weights.values()
    )
    assert weights["email"].agreement_weight > weights["zip"].agreement_weight


def test_frequent_placeholder_values_do_not_generate_candidates(spark, sample_data):
    signup_dfs = [
        read_dataset(spark, sample_data, f"{party}_signups")
        for party in ("consumer", "partner")
    ]
    _, scored_df = match_weights.fit_and_score_candidates(union_parties(*signup_dfs))
    assert 0 < scored_df.count() < 2 * signup_dfs[0].count()


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_weights_are_finite_on_edge_case_data(spark, request, data):
    scored_pdf = learning.unsupervised_match_weights(
        spark, request.getfixturevalue(data)
    ).toPandas()
    assert not scored_pdf.duplicated(["omni_id", "partner_id"]).any()
    assert (
        np.isfinite(scored_pdf.match_weight).all()
        and scored_pdf.match_probability.between(0, 1).all()
    )


def assert_clusters_beat_baseline(segmented_df):
    customers_pdf = segmented_df.orderBy("units", "customerid").toPandas()
    points = np.log1p(customers_pdf[list(segments.SEGMENT_FEATURES)].to_numpy(float))
    points = points[:, np.ptp(points, axis=0) > 0]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(customers_pdf.segment) == set(range(5))
    clusters = [points[customers_pdf.segment == segment] for segment in range(5)]
    distances = np.stack(
        [((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters]
    )
    assert (distances.argmin(axis=0) == customers_pdf.segment).mean() >= 0.97
    model_inertia, baseline_inertia = (
        sum(part.var(axis=0).sum() * len(part) for part in parts)
        for parts in (clusters, np.array_split(points, 5))
    )
    assert model_inertia < baseline_inertia


def test_segments_beat_baseline_and_saved_model_reproduces_assignments(
    spark, sample_data, warehouse
):
    segmented_df = learning.customer_segments(spark, sample_data, warehouse)
    features_sql = f"SELECT customerid, min(age), count(DISTINCT age), sum(quantity) FROM ({PURCHASES_SQL}) GROUP BY 1"
    assert row_multiset(segmented_df.drop("segment")) == Counter(
        sql_rows(features_sql, sample_data)
    )
    assert_clusters_beat_baseline(segmented_df)

    model = segments.SegmentModel.load(spark, warehouse.path("segment_model"))
    assert row_multiset(model.assign(segmented_df.drop("segment"))) == row_multiset(
        segmented_df
    )


@pytest.mark.parametrize(
    "units", ["exp(3 + pmod(hash(id), 6000) / 1000)", "if(id < 240, 5, id)"]
)
def test_segments_beat_baseline_when_only_units_vary_or_most_customers_are_identical(
    spark, units
):
    df = spark.range(303).selectExpr(
        "id customerid", "0 recency_days", "1 active_days", f"bigint({units}) units"
    )
    assert_clusters_beat_baseline(segments.fit_segments(df).assign(df))


def test_fit_segments_raises_when_not_converged(spark):
    df = spark.range(50).selectExpr(
        "id customerid", "0 recency_days", "1 active_days", "id units"
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        segments.fit_segments(df, max_steps=1)


@pytest.mark.parametrize("customers", [0, 1, 3])
def test_too_few_or_identical_customers_share_a_segment(spark, warehouse, customers):
    purchase = {"quantity": 1, "invoicedate": datetime(2024, 1, 1)}
    lines_df = invoice_lines(
        spark, *({**purchase, "customerid": i + 1.0} for i in range(customers))
    )
    segmented_df = segments.segment_customers(lines_df, warehouse.path("model")).drop(
        "customerid"
    )
    assert row_multiset(segmented_df) == Counter([(0, 1, 1, 0)] * customers)


def test_forecast_equals_weekday_mean(spark, sample_data):
    sql = """SELECT coalesce(country, 'NOVALUE') AS country, invoicedate::DATE AS invoice_date,
        sum(quantity)::DOUBLE AS sold FROM invoice_lines WHERE invoicedate IS NOT NULL GROUP BY 1, 2"""
    sales_pdf = (
        connect_duckdb(sample_data)
        .execute(sql)
        .df()
        .pivot(index="invoice_date", columns="country", values="sold")
    )
    sales_pdf = sales_pdf.asfreq("D")
    sales_pdf = sales_pdf.loc[:, sales_pdf[:-14].notna().any()].fillna(0)
    train_pdf = sales_pdf[:-14]
    test_pdf = sales_pdf[-14:]
    weekday_means = (
        train_pdf.groupby(train_pdf.index.weekday).mean().loc[test_pdf.index.weekday]
    )

    result_pdf = (
        learning.daily_sales_forecast(spark, sample_data)
        .toPandas()
        .pivot(index="invoice_date", columns="country")
    )
    assert (result_pdf.items_sold.to_numpy() == test_pdf.to_numpy()).all()
    assert result_pdf.forecast.to_numpy() == pytest.approx(weekday_means.to_numpy())


def test_constant_weekly_pattern_is_forecast_exactly(spark):
    days = [datetime(2024, 1, 1) + timedelta(offset) for offset in range(42)]
    lines_df = invoice_lines(
        spark,
        *({"invoicedate": day, "quantity": 10 * day.isoweekday()} for day in days),
    )
    rows = forecast.backtest(lines_df).orderBy("invoice_date").collect()
    assert [row.forecast for row in rows] == [*range(10, 71, 10)] * 2


def test_holdout_data_does_not_leak_into_forecast(spark, any_data):
    lines_df = read_lines(spark, any_data)
    latest_date = lines_df.agg(F.to_date(F.max("invoicedate"))).first()[0] or date.max
    is_holdout = F.to_date("invoicedate") > latest_date - timedelta(14)
    modified_df = lines_df.withColumn(
        "quantity", F.when(is_holdout, 77).otherwise(F.col("quantity"))
    )
    before_df, after_df = (
        forecast.backtest(df).drop("items_sold") for df in (lines_df, modified_df)
    )
    assert row_multiset(before_df) == row_multiset(after_df.dropna())


def purchases_by_customer(data_dir, condition):
    subquery = f"{PURCHASES_SQL} AND stockcode IS NOT NULL"
    rows = sql_rows(
        f"SELECT customerid, list(stockcode) FROM ({subquery}) WHERE {condition} GROUP BY 1",
        data_dir,
    )
    return {customer: set(codes) for customer, codes in rows}


def recommendations_by_customer(spark, data_dir):
    recommendations = {}
    for customer, rank, code in sorted(
        learning.product_recommendations(spark, data_dir).collect()
    ):
        recommendations.setdefault(customer, []).append(code)
        assert rank == len(recommendations[customer])
    return recommendations


def test_recommends_up_to_ten_unpurchased_products_per_customer(spark, any_data):
    train = purchases_by_customer(any_data, "age >= 28")
    recommendations = recommendations_by_customer(spark, any_data)
    products = set().union(*train.values())
    assert recommendations.keys() <= train.keys()
    for customer, bought in train.items():
        recommended = recommendations.get(customer, [])
        assert (
            len(recommended)
            == len(set(recommended) & (products - bought))
            == min(10, len(products - bought))
        )


def test_recommendations_beat_popularity_baseline_on_holdout(spark, sample_data):
    train, holdout = (
        purchases_by_customer(sample_data, condition)
        for condition in ("age >= 28", "age < 28")
    )
    buyer_counts = Counter(code for codes in train.values() for code in codes)
    popular = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    baseline = {
        customer: [code for code in popular if code not in bought][:10]
        for customer, bought in train.items()
    }
    model_hits, baseline_hits = (
        sum(
            len(holdout.get(customer, set()) & set(codes))
            for customer, codes in recommendations.items()
        )
        for recommendations in (
            recommendations_by_customer(spark, sample_data),
            baseline,
        )
    )
    assert model_hits >= 1.3 * baseline_hits > 0
