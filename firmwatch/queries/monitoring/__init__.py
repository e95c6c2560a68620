"""Queries that run each streaming job until it has processed all available log records."""

from pyspark.sql import DataFrame, SparkSession

from firmwatch.queries.settings import create_book
from firmwatch.streaming import enrichment, tracking, usage


def stream_enrichment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed API responses into the enrichment table and return it."""
    catalog = create_book(spark, data_dir)
    enrichment.maintain_enrichment(catalog).awaitTermination()
    return catalog["company_enrichment"]


def stream_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore companies from streamed payloads and return those whose score changed."""
    catalog = create_book(spark, data_dir)
    enrichment.maintain_scores(catalog).awaitTermination()
    return enrichment.get_changed_scores(catalog)


def stream_history_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion progress and resume offset for each officer's streamed history."""
    catalog = create_book(spark, data_dir)
    tracking.track_history_progress(catalog).awaitTermination()
    return catalog["history_progress"]


def stream_status_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each status change in the streamed profiles."""
    catalog = create_book(spark, data_dir)
    tracking.track_status_changes(catalog).awaitTermination()
    return tracking.get_current_alerts(catalog)


def stream_api_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the streamed API call rate in each five-minute window with the rate limit."""
    catalog = create_book(spark, data_dir)
    usage.monitor_api_rate(catalog).awaitTermination()
    return catalog["api_rate_windows"]


def stream_inference_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare streamed inference spend per day and query type with the budget."""
    catalog = create_book(spark, data_dir)
    usage.monitor_inference_spend(catalog).awaitTermination()
    return catalog["inference_spend"]
