"""Customer service segmentation using k-means."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.folders import Journal
from routebook.functions.columns import alias_columns
from routebook.functions.quantities import is_order
from routebook.plans.visits.log import build_visit_history
from routebook.run import DEFAULT_RUN, Run
from routebook.sources.tables import Tables
from routebook.workspace import materialize, resolve_output_dir

# Standard deviations up to this value are floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


@dataclass(frozen=True)
class Segmentation:
    """Per-feature mean and standard deviation, and the cluster centroids in standardised units."""

    scaling: dict[str, tuple[float, float]]
    centres: list[list[float]]

    def standardised(self) -> list[Column]:
        """Return the features scaled to zero mean and unit variance. Constant features become 0."""
        return [
            (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
            for name, (mean, stddev) in self.scaling.items()
        ]

    def segment(self) -> Column:
        """Return the index of each row's nearest centroid."""
        point = self.standardised()
        distances = [
            sum((x - value) * (x - value) for x, value in zip(point, centroid))
            for centroid in self.centres
        ]
        candidates = [
            F.struct(distance, F.lit(i).alias("segment"))
            for i, distance in enumerate(distances)
        ]
        return F.array_min(F.array(*candidates))["segment"]


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
    segments: int = 6,
) -> DataFrame:
    """Cluster customers into service segments by visit frequency, reliability, survey use and order size.

    The segments are k-means clusters of the standardised features. The centroids and scaling parameters
    are saved to ``output_dir/customer_segments``, so that new customers can be assigned later.
    """
    avg_order_size = F.coalesce(
        F.avg(F.when(is_order("cases"), F.col("cases"))), F.lit(0.0)
    )
    features = {
        "log_visits": F.log(F.count("*")),
        "served_share": F.count_if("served") / F.count("*"),
        "explained_share": F.count_if(F.col("surveyed") & ~F.col("served"))
        / F.count("*"),
        "log_cases": F.log1p(avg_order_size),
    }
    customer_features = materialize(
        build_visit_history(Tables(spark, data_dir), run, with_cases=True)
        .groupBy("customer_id")
        .agg(*alias_columns(features))
        .hint("rebalance", "customer_id")
    )
    model = fit_segmentation(customer_features, list(features), segments)
    Journal(spark, f"{resolve_output_dir(spark, output_dir)}/customer_segments").append(
        asdict(model)
    )
    return customer_features.withColumn("segment", model.segment())


def fit_segmentation(
    df: DataFrame, feature_cols: list[str], segments: int
) -> Segmentation:
    """Standardise the features and fit k-means. Too few distinct rows yield fewer than ``segments`` centroids."""
    stats = df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in feature_cols)
    ).first()
    scaling = {
        name: (mean or 0.0, stddev or 0.0)
        for name, (mean, stddev) in zip(feature_cols, stats)
    }
    single_cluster_model = Segmentation(scaling, [[0.0] * len(feature_cols)])
    if all(stddev <= _MIN_STDDEV for _, stddev in scaling.values()):
        return single_cluster_model
    feature_vectors = df.select(
        array_to_vector(F.array(*single_cluster_model.standardised())).alias("features")
    )
    kmeans_model = KMeans(k=segments, seed=0, maxIter=60, tol=0.01).fit(feature_vectors)
    return Segmentation(
        scaling, sorted(centroid.tolist() for centroid in kmeans_model.clusterCenters())
    )
