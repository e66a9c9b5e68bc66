"""Segmentation jobs: scaling, k-means segments with a saved model, and
segment-count, stability and projection reports."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.config import state_path, work_path, write_scratch, write_table
from basketlens.operators import business as bx
from basketlens.operators import density as dn
from basketlens.operators import gates
from basketlens.operators import segment as sg
from basketlens.plans.features import feature_matrix_all


def standardise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised numeric features of the all-shopper matrix as one array per customer."""
    return sg.standardise(feature_matrix_all(spark, data_dir))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised points written once, so repeated model fits re-read them."""
    matrix = write_scratch(feature_matrix_all(spark, data_dir), spark, "feature_matrix")    # read for the scale and for the points
    return write_scratch(sg.standardise(matrix), spark, "standardised_features")


def segment_model_path(spark: SparkSession, data_dir: str) -> str:
    return state_path(spark, data_dir, "models", "customer_segments")


def train_segments(spark: SparkSession, matrix: DataFrame, model_dir: str, k: int = 5,
                   seed: int = 42) -> tuple[sg.SegmentModel, DataFrame]:
    """Fit scaler and k-means, save the model, write labels and profiles."""
    matrix = write_scratch(matrix, spark, "segment_training_rows")
    model = sg.SegmentModel.fit(matrix, k, seed)
    model.save(spark, model_dir)
    labels = write_table(model.transform(matrix), spark, "segment_labels")
    write_table(bx.cluster_profiles(matrix, labels, model.features), spark, "segment_profiles")
    return model, labels


def segment_customers(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """k-means segments of all shoppers (labels 0..k-1), with model and profiles saved."""
    _, labels = train_segments(spark, feature_matrix_all(spark, data_dir), segment_model_path(spark, data_dir), k, seed)
    return labels


def assign_segments(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Label feature rows with the saved segmentation model (trained first when absent)."""
    path = model_dir or segment_model_path(spark, data_dir)
    matrix = feature_matrix_all(spark, data_dir)
    try:
        model = sg.SegmentModel.load(spark, path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        model, _ = train_segments(spark, matrix, model_dir=path)
    return model.transform(matrix)


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted model, load it back in a new session and compare labels."""
    matrix = write_scratch(feature_matrix_all(spark, data_dir), spark, "segment_training_rows")
    model = sg.SegmentModel.fit(matrix)
    path = work_path(spark, "models", "customer_segments_roundtrip")
    model.save(spark, path)
    before = model.transform(matrix).withColumnRenamed("cluster", "cluster_before")
    other = spark.newSession()
    loaded = sg.SegmentModel.load(other, path)
    after = loaded.transform(matrix).withColumnRenamed("cluster", "cluster_after")
    return before.join(after, "customer_id").select("customer_id", "cluster_before", "cluster_after")


def choose_segment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.choose_segment_count(_points(spark, data_dir))


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.elbow_curve(_points(spark, data_dir))


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.pca_projection(_points(spark, data_dir))


def segment_stability_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.segment_stability_folds(_points(spark, data_dir))


def cluster_inertia(spark: SparkSession, data_dir: str, labels: DataFrame) -> DataFrame:
    """Inertia of the standardised customers under the given labels."""
    pts = _points(spark, data_dir).join(labels.select("customer_id", "cluster"), "customer_id")
    return sg.inertia(pts).select("inertia", F.col("n_clusters").cast("int"), "n_points")


def silhouette_exact(spark: SparkSession, data_dir: str, labels: DataFrame) -> DataFrame:
    pts = _points(spark, data_dir).join(labels.select("customer_id", "cluster"), "customer_id")
    return sg.silhouette_exact(pts)


def silhouette_squared(spark: SparkSession, data_dir: str, labels: DataFrame) -> DataFrame:
    pts = _points(spark, data_dir).join(labels.select("customer_id", "cluster"), "customer_id")
    return sg.silhouette_squared(pts).select("silhouette", "n_points", F.col("n_clusters").cast("int"))


def dbscan_segments(spark: SparkSession, data_dir: str, eps: float = 0.5, min_points: int = 5) -> DataFrame:
    """Density-based segments of the standardised customers (noise is -1)."""
    return write_table(dn.dbscan(_points(spark, data_dir), eps, min_points), spark, "dbscan_segments")


def segmentation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _points(spark, data_dir)
    labels = write_scratch(dn.dbscan(points), spark, "dbscan_labels")
    return dn.segmentation_metrics(labels, points)


def small_segment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return gates.small_segment_check(dbscan_segments(spark, data_dir))
