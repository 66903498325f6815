"""Driver profiling with k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.models.layout import repartition_for_training
from parcelpace.operators.concurrency import map_concurrently
from parcelpace.operators.quantiles import compute_exact_quantiles
from parcelpace.plans.histories import load_positive_duration_rounds
from parcelpace.settings import DEFAULT_SETTINGS, Settings
from parcelpace.sources.tables import Source
from parcelpace.storage.scratch import checkpoint_reliably, materialize


def cluster_drivers(
    drivers: DataFrame, profiles: int, seed: int, num_runs: int = 6
) -> DataFrame:
    """Assign each driver a ``cluster``, numbered from the fastest profile to the slowest.

    K-means converges to a local optimum, so the lowest-cost model of ``num_runs`` initializations
    is used. ``drivers`` is read many times and should be materialized.
    """
    num_drivers = drivers.count()
    if num_drivers == 0:
        return drivers.withColumn("cluster", F.lit(0))
    raw_features = array_to_vector(F.array(F.log("rounds"), "mean_load", "median_pace"))
    features_df = drivers.withColumn("habits", raw_features)
    scaler = StandardScaler(inputCol="habits", outputCol="features", withMean=True)
    features_df = scaler.fit(features_df).transform(features_df)
    training_df = checkpoint_reliably(
        repartition_for_training(features_df, num_drivers, ["user_id"]).select(
            "features"
        )
    )

    def fit_kmeans(run_index: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=profiles, maxIter=100, tol=1e-3, solver="row", seed=seed + run_index
        )
        return kmeans.fit(training_df)

    models = map_concurrently(drivers.sparkSession, fit_kmeans, range(num_runs))
    clustered_df = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
    pace_by_cluster = dict(
        clustered_df.groupBy("prediction").avg("median_pace").collect()
    )
    sorted_clusters = F.lit(
        sorted(pace_by_cluster, key=lambda cluster: (pace_by_cluster[cluster], cluster))
    )
    cluster = F.array_position(sorted_clusters, F.col("prediction")).cast("int") - 1
    return clustered_df.select(*drivers.columns, cluster.alias("cluster"))


def driver_profile_clusters(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    profiles: int = 4,
) -> DataFrame:
    """Cluster drivers by round count, mean load and median time per delivery."""
    rounds = load_positive_duration_rounds(spark, source, settings)
    drivers = compute_exact_quantiles(
        materialize(rounds.select("user_id", "deliveries", "time_per_delivery")),
        "time_per_delivery",
        {"median_pace": 0.5},
        ["user_id"],
        also=[F.count("*").alias("rounds"), F.avg("deliveries").alias("mean_load")],
    )
    return cluster_drivers(materialize(drivers), profiles, settings.model.seed)
