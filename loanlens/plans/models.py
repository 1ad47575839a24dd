"""Segmentation and probability-of-default jobs."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import default_model as dm
from loanlens.operators import risk, segmentation
from loanlens.plans import sqlparts as S
from loanlens.session import kept_table, new_table, table_path, unique_name
from loanlens.sources.tables import read_snapshots, snapshots_path

_RAW_FEATURES = ["loan_id", "report_date_local", "outstanding_balance", "loan_duration", "delayed_days"]


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segmentation.feature_rows(risk.loan_delay_flags(read_snapshots(spark, tables_dir)))


def feature_standardization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir).select(*_RAW_FEATURES, "z_balance", "z_duration", "z_delay")


def _segment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standardised features, and what describes a segment. The raw values are written once, as a fit reads them several times."""
    flags = risk.loan_delay_flags(read_snapshots(spark, tables_dir)).select(*_RAW_FEATURES, "country")
    return segmentation.feature_rows(new_table(flags, "segment_rows"))


def _mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature row with its mixture segment, fitted once for each state of the snapshot table."""
    return kept_table(spark, "mixture_segments", snapshots_path(tables_dir), lambda: segmentation.gmm_clusters(_segment_rows(spark, tables_dir)).drop(*segmentation.SEGMENT_FEATURES))


def gmm_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mixture(spark, tables_dir).select(*_RAW_FEATURES, "cluster")


def gmm_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    probs = [f"cluster_prob_{i}" for i in range(4)]
    return _mixture(spark, tables_dir).select("loan_id", "report_date_local", "cluster", *probs)


def _kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature row with its k-means segment, fitted once for each state of the snapshot table."""
    return kept_table(spark, "kmeans_segments", snapshots_path(tables_dir), lambda: segmentation.kmeans_clusters(_segment_rows(spark, tables_dir)).drop(*segmentation.SEGMENT_FEATURES))


def kmeans_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kmeans(spark, tables_dir).select(*_RAW_FEATURES, "cluster")


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the k-means segments."""
    return segmentation.cluster_profile(_kmeans(spark, tables_dir))


def cluster_delay_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segmentation.cluster_delay_interval(_kmeans(spark, tables_dir))


def riskiest_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segmentation.riskiest_cluster(segmentation.cluster_profile(_kmeans(spark, tables_dir)))


def cluster_transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segmentation.cluster_transitions(_kmeans(spark, tables_dir))


def gmm_cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the mixture segments."""
    return segmentation.cluster_profile(_mixture(spark, tables_dir))


# Probability of default.

def _model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dm.default_model_rows(risk.loan_delay_flags(read_snapshots(spark, tables_dir)))


def country_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dm.country_indicators(_model_rows(spark, tables_dir)).select("loan_id", "report_date_local", "country", "indicators")


def balanced_class_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class shares after oversampling; both are one half if there were two classes."""
    classes = smote_oversample(spark, tables_dir).groupBy("in_default").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.broadcast(classes.agg(F.sum("n_rows").alias("total")))
    return classes.join(total).select("in_default", "n_rows", (F.col("n_rows") / F.col("total")).alias("share"))


def default_model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model_rows(spark, tables_dir).select(
        "loan_id", "report_date_local", "z_balance", "z_duration", "country_Netherlands", "in_default"
    )


def smote_oversample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model rows with both classes equally large.

    The model rows and the synthetic ones are each written once, as later steps read them several times.
    """
    rows = new_table(default_model_rows(spark, tables_dir), "default_model_rows")
    return dm.original_rows(rows).unionByName(new_table(dm.synthetic_rows(rows), "synthetic_rows"))


def default_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = dm.stratified_split(smote_oversample(spark, tables_dir))
    return split.select("z_balance", "z_duration", "country_Netherlands", "in_default", "is_synthetic", "split")


def _fitted(spark: SparkSession, tables_dir: str) -> tuple[LogisticRegressionModel, DataFrame]:
    """Fits the model, saves it under the output folder, and returns it with the split rows.

    What the model sees of the split rows is written once and read back, so later passes read a table.
    """
    split = dm.stratified_split(smote_oversample(spark, tables_dir))
    split = new_table(split.select(*dm.MODEL_FEATURES, "in_default", "split"), "default_split")
    model = dm.fit_default_model(split.filter(F.col("split") == "train"))
    path = f"{table_path(spark, 'default_model')}/{unique_name('run')}"
    model.save(path)
    return LogisticRegressionModel.load(path), split


def default_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, split = _fitted(spark, tables_dir)
    return dm.predict(model, split.filter(F.col("split") == "test"))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dm.classification_report(default_model(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dm.roc_auc(default_model(spark, tables_dir))


def model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = _fitted(spark, tables_dir)
    return dm.model_coefficients(model, spark)


def pd_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every original model row with the saved model; writes and returns the score table."""
    model, _ = _fitted(spark, tables_dir)
    rows = _model_rows(spark, tables_dir)
    scored = dm.score(model, rows, out="pd").select(
        "borrower_id", "loan_id", "report_date_local", "outstanding_balance", "loan_duration", "country",
        "delayed_days", "in_default", "pd",
    )
    return new_table(scored, "pd_scores")


# Reference SQL (DuckDB) restating the deterministic jobs; tests compare the jobs with these.

def _zscore(src: str, stats: str, z: str) -> str:
    return (
        f"CASE WHEN {stats}.sd_{z} > 0 THEN (CAST({src} AS DOUBLE) - {stats}.m_{z}) / {stats}.sd_{z} ELSE 0.0 END AS {z}"
    )


def _moments(z: str, src: str) -> str:
    m = f"CAST(sum(CAST({src} AS DECIMAL(28,6))) AS DOUBLE) / count(*)"
    s2 = f"CAST(sum(CAST({src} AS DECIMAL(28,6)) * CAST({src} AS DECIMAL(28,6))) AS DOUBLE) / count(*)"
    return f"{m} AS m_{z}, sqrt(greatest({s2} - ({m}) * ({m}), 0.0)) AS sd_{z}"


FEATURE_STANDARDIZATION_SQL = f"""
WITH flags AS ({S.delay_flags_sql()}),
used AS (SELECT * FROM flags WHERE outstanding_balance IS NOT NULL AND NOT isnan(outstanding_balance)
         AND NOT isinf(outstanding_balance) AND loan_duration IS NOT NULL AND delayed_days IS NOT NULL),
st AS (SELECT {_moments('z_balance', 'outstanding_balance')}, {_moments('z_duration', 'loan_duration')},
              {_moments('z_delay', 'delayed_days')} FROM used)
SELECT loan_id, report_date_local, outstanding_balance, loan_duration, delayed_days,
       {_zscore('outstanding_balance', 'st', 'z_balance')}, {_zscore('loan_duration', 'st', 'z_duration')},
       {_zscore('delayed_days', 'st', 'z_delay')}
FROM used, st
"""

DEFAULT_MODEL_ROWS_SQL = f"""
WITH flags AS ({S.delay_flags_sql()}),
used AS (SELECT * FROM flags WHERE outstanding_balance IS NOT NULL AND loan_duration IS NOT NULL AND country IS NOT NULL),
st AS (SELECT {_moments('z_balance', 'outstanding_balance')}, {_moments('z_duration', 'loan_duration')} FROM used)
SELECT loan_id, report_date_local, {_zscore('outstanding_balance', 'st', 'z_balance')},
       {_zscore('loan_duration', 'st', 'z_duration')},
       CASE WHEN country = 'Netherlands' THEN 1.0 ELSE 0.0 END AS country_Netherlands, in_default
FROM used, st
"""
