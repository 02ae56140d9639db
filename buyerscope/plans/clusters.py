"""Jobs for feature scaling, clustering, PCA and cluster evaluation of web shop customers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from buyerscope.functions.times import month_starts
from buyerscope.operators import diagnostics, projection
from buyerscope.operators.accounts import join_accounts
from buyerscope.operators.bootstrap import segment_stability
from buyerscope.operators.centres import assign_clusters, find_two_nearest_centres
from buyerscope.operators.features import FEATURES, build_features_as_of
from buyerscope.operators.kmeans import fitting
from buyerscope.operators.kmeans.fitting import RANDOM_STATE
from buyerscope.operators.kmeans.grouped import cluster_by_group
from buyerscope.operators.kmeans.lloyd import Points, run_lloyd
from buyerscope.operators.kmeans.starts import stored_starts
from buyerscope.operators.labels import exact_mean
from buyerscope.operators.scaling import SCALED_COLUMNS, fit_scaler
from buyerscope.operators.segmentation import segment_customers
from buyerscope.plans.retailer import TILL_TABLE, WEB_SHOP_TABLE, Retailer
from buyerscope.settings import ANALYSIS_DATE, DEFAULT_SETTINGS
from buyerscope.sources.scratch import materialize

CLUSTERS = 5
FIT_SAMPLE_SIZE = 20_000
FIRST_REFIT = date(2025, 1, 1)
GRID_CELL_SIDE = 0.25
CHART_SAMPLE_SIZE = 500


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return web shop customer features with z-scores, so clustering weights them equally.

    Use ``Retailer.scaled`` to also get the fitted means and standard deviations for reuse.
    """
    scaled, _ = Retailer(spark, data_dir).scaled()
    return scaled


def kmeans_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's nearest and second-nearest persona centroids."""
    return find_two_nearest_centres(
        scaled_features(spark, data_dir), Retailer(spark, data_dir).personas()
    )


def kmeans_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five centroids, keeping the best of twenty k-means++ initializations."""
    run = fitting.fit_kmeans(Retailer(spark, data_dir).points(), CLUSTERS)
    return fitting.centre_table(spark, run).drop("rounds")


def kmeans_from_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run K-Means to convergence, initialized from the persona centroids."""
    retailer = Retailer(spark, data_dir)
    return fitting.centre_table(
        spark, fitting.refine(retailer.points(), retailer.personas())
    )


def inertia_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elbow curve using k-means++ initialization and flag the selected k."""
    k_range = DEFAULT_SETTINGS.min_k, DEFAULT_SETTINGS.max_k
    with Retailer(spark, data_dir).points().packed(
        fitting.sweep_size(*k_range)
    ) as points:
        elbow = fitting.sweep(points, fitting.sweep_starts(points, *k_range))
    return elbow.table(spark).select("k", "inertia", "chosen")


def elbow_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elbow curve from stored initial centroids, reproducible without an RNG."""
    retailer = Retailer(spark, data_dir)
    initial_centroids = stored_starts(retailer.table("start_centres"))
    return fitting.sweep(retailer.points(), initial_centroids).table(spark)


def restart_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sensitivity to initialization by comparing each stored k=5 restart with the best."""
    retailer = Retailer(spark, data_dir)
    scaled, scaler = retailer.scaled()
    initial_centroids = stored_starts(
        retailer.table("start_centres").filter(col("k") == CLUSTERS)
    )
    runs = run_lloyd(Points.of(scaled, scaler.customers), initial_centroids)
    return diagnostics.compare_restarts(scaled, runs)


def kmeans_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each market separately and summarize the clusters in unscaled feature units."""
    retailer = Retailer(spark, data_dir)
    features = join_accounts(
        retailer.features(WEB_SHOP_TABLE), retailer.table("shoppers"), "market"
    )
    clustered = cluster_by_group(
        materialize(features, "features"), "market", retailer.personas()
    )
    return clustered.groupBy("market", "cluster").agg(
        count("*").alias("customers"),
        *(exact_mean(name).alias(f"avg_{name}") for name in FEATURES),
        F.max("rounds").alias("rounds"),
    )


def kmeans_quarterly_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the persona centroids each quarter, warm-starting from the previous fit."""
    retailer = Retailer(spark, data_dir)
    dates = month_starts(FIRST_REFIT, ANALYSIS_DATE, step=3)
    features = build_features_as_of(retailer.orders(WEB_SHOP_TABLE), dates)
    return fitting.refit_over_time(features, dates, retailer.personas())


def kmeans_sampled_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five centroids on a weighted sample and assign every customer to the nearest one."""
    scaled, scaler = Retailer(spark, data_dir).scaled()
    sample = fitting.importance_sample(
        scaled, scaler.customers, FIT_SAMPLE_SIZE, RANDOM_STATE
    )
    nearest = fitting.fit_kmeans(sample, CLUSTERS).centres.nearest()
    assigned = scaled.withColumn("nearest", nearest)
    return assigned.select(
        "customer_id", *SCALED_COLUMNS, "nearest.cluster", "nearest.squared_distance"
    )


def log_scaled_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment till customers on log-scaled features to limit the walk-in account's influence."""
    features = Retailer(spark, data_dir).features(TILL_TABLE)
    scaler = fit_scaler(features, logarithmic=True)
    run = fitting.fit_kmeans(Points.of_customers(features, scaler), CLUSTERS)
    return segment_customers(features, run.centres, scaler)


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the persona clusters over all customers."""
    personas = Retailer(spark, data_dir).personas()
    return diagnostics.compute_silhouettes(scaled_features(spark, data_dir), personas)


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers within each persona cluster, such as trade buyers."""
    personas = Retailer(spark, data_dir).personas()
    outliers = diagnostics.find_outliers(
        assign_clusters(scaled_features(spark, data_dir), personas)
    )
    return outliers.drop(*SCALED_COLUMNS)


def bootstrap_segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each customer keeps their segment when refitting on bootstrap samples."""
    return segment_stability(Retailer(spark, data_dir).features(WEB_SHOP_TABLE))


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature loadings and explained variance of the first two principal components."""
    return projection.fit_components(scaled_features(spark, data_dir)).table(spark)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's PCA coordinates for the segment scatter plot."""
    return projection.chart_points(Retailer(spark, data_dir).segments())


def segment_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the segment scatter plot into a density grid."""
    return projection.density_grid(pca_projection(spark, data_dir), GRID_CELL_SIDE)


def segment_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a reproducible sample of plot points per segment, so small segments stay visible."""
    points = pca_projection(spark, data_dir)
    return projection.sample_per_segment(points, CHART_SAMPLE_SIZE, RANDOM_STATE)
