"""Customer segmentation by purchase recency, frequency and volume."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.invoice_fields import has_customer, has_timestamp, is_sale
from tillworks.operators.ordering import with_positions
from tillworks.sales.cleaning import invoice_date
from tillworks.sources.files import write_folder
from tillworks.sources.literals import literal_table
from tillworks.sources.warehouse import materialize

SEGMENT_FEATURES = ("recency_days", "active_days", "units")


@dataclass(frozen=True)
class SegmentModel:
    """Standardization parameters for the log-transformed `SEGMENT_FEATURES`, and each segment's centroid."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load a model written by `save`."""
        return cls(**spark.read.parquet(path).first().asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single Parquet row."""
        write_folder(literal_table(spark, [Row(**asdict(self))]), path, "parquet")

    def assign(self, features: DataFrame) -> DataFrame:
        """Add a `segment` column that assigns each customer, existing or new, to the nearest centroid."""
        return features.withColumn("segment", self.nearest()["segment"])

    def point(self) -> list[str]:
        """Return SQL expressions for a customer's standardized features."""
        scaling = zip(SEGMENT_FEATURES, self.means, self.scales, strict=True)
        return [
            f"(log1p({name}) - {mean}D) * {scale}D" for name, mean, scale in scaling
        ]

    def nearest(self) -> Column:
        """Return a struct of the squared `distance` to the nearest centroid and that centroid's `segment`."""
        candidates = []
        for segment, centroid in enumerate(self.centres):
            distance = " + ".join(
                f"pow({feature} - {coordinate}D, 2)"
                for feature, coordinate in zip(self.point(), centroid, strict=True)
            )
            candidates.append(
                F.expr(f"named_struct('distance', {distance}, 'segment', {segment})")
            )
        return F.array_min(F.array(*candidates))


def build_customer_features(lines: DataFrame) -> DataFrame:
    """Compute days since last purchase, number of purchase days and total units for each known customer."""
    customers = materialize(
        lines.where(has_customer() & has_timestamp() & is_sale())
        .groupBy("customerid", invoice_date())
        .agg(F.sum("quantity").alias("units"))
        .groupBy("customerid")
        .agg(
            F.max("invoice_date").alias("last"),
            F.count("*").alias("active_days"),
            F.sum("units").alias("units"),
        )
    )
    max_date = customers.agg(F.max("last")).first()[0]
    recency = F.datediff(F.lit(max_date).cast("date"), "last")
    return customers.withColumn("recency_days", recency).select(
        "customerid", *SEGMENT_FEATURES
    )


def fit_segments(
    features: DataFrame,
    num_segments: int = 5,
    tolerance: float = 0.02,
    max_steps: int = 100,
) -> SegmentModel:
    """Run k-means until another iteration would reassign at most a `tolerance` fraction of customers.

    Requires at least one customer. Centroids are initialized from equal-sized buckets ordered by units, so the fit is
    deterministic and never worse than that baseline. MLlib's k-means does not accept initial clusters, and its random
    initialization can end up worse than the baseline.
    """
    ranked = with_positions(features, ["units", "customerid"], "place")
    num_customers, model = _fit_scaler(ranked)
    bucket_size, remainder = divmod(num_customers, num_segments)
    bucket = F.expr(
        f"greatest(place div {bucket_size + 1}, (place - {remainder}) div {max(bucket_size, 1)})"
    )
    centroid = F.array(*(F.avg(F.expr(feature)) for feature in model.point())).alias(
        "centre"
    )
    model = replace(
        model,
        centres=[
            row.centre for row in sorted(ranked.groupBy(bucket).agg(centroid).collect())
        ],
    )

    # The previous iteration's model, or None if it left an empty cluster that could have been filled.
    prev_model = None
    for _ in range(max_steps):
        nearest = model.nearest()
        num_reassigned = F.count_if(
            nearest["segment"] != (prev_model or model).nearest()["segment"]
        ).alias("moved")
        farthest = F.max(
            F.struct(nearest["distance"], *map(F.expr, model.point()))
        ).alias("farthest")
        clusters = (
            ranked.groupBy(nearest["segment"].alias("segment"))
            .agg(centroid, num_reassigned)
            .collect()
        )
        if (
            prev_model
            and sum(cluster.moved for cluster in clusters) <= tolerance * num_customers
        ):
            return prev_model
        centroids = {cluster.segment: cluster.centre for cluster in clusters}
        # Reinitialize empty clusters at the point farthest from its nearest centroid.
        distance, *farthest_point = (
            ranked.agg(farthest).first()[0]
            if len(centroids) < len(model.centres)
            else [0.0]
        )
        prev_model = model if distance < 1e-12 else None
        model = replace(
            model,
            centres=[
                centroids.get(segment, farthest_point)
                for segment in range(len(model.centres))
            ],
        )
    raise RuntimeError(f"the segments did not settle in {max_steps} steps")


def segment_customers(
    lines: DataFrame, model_path: str, num_segments: int = 5
) -> DataFrame:
    """Fit a segment model to the invoice lines, save it and return each customer's features and segment."""
    features = build_customer_features(lines)
    if features.isEmpty():
        return features.withColumn("segment", F.lit(0))
    model = fit_segments(features, num_segments)
    model.save(lines.sparkSession, model_path)
    return model.assign(features)


def _fit_scaler(features: DataFrame) -> tuple[int, SegmentModel]:
    """Return the customer count and a model with scaling parameters only. Constant features are scaled to 0."""
    means = (F.avg(F.log1p(name)) for name in SEGMENT_FEATURES)
    scales = (
        F.when(F.min(name) < F.max(name), 1 / F.stddev_pop(F.log1p(name))).otherwise(
            0.0
        )
        for name in SEGMENT_FEATURES
    )
    num_customers, *scaling = features.agg(
        F.count("*"), F.array(*means), F.array(*scales)
    ).first()
    return num_customers, SegmentModel(*scaling, centres=[])
