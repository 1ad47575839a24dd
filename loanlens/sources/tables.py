"""Reading the snapshot tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.schema import ARCHIVE_SCHEMA, DISBURSEMENT_SCHEMA, FEED_SCHEMA, RAW_SCHEMA


def snapshots_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/loan_snapshots.parquet"


def read_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw daily loan snapshots (``loan_snapshots``), with the declared schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(snapshots_path(tables_dir))


def read_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded ZIP deliveries (``snapshot_archives``)."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/snapshot_archives.parquet")


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received live-feed lines (``snapshot_feed``) as a batch table."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/snapshot_feed.parquet")


def read_disbursements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payout ledger (``loan_disbursements``), one row per booking."""
    return spark.read.schema(DISBURSEMENT_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/loan_disbursements.parquet")
