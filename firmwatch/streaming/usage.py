"""Streaming jobs that monitor the API rate limit and the model inference budget."""

from functools import partial

from pyspark.sql.streaming import StreamingQuery

from firmwatch.operators import usage
from firmwatch.plans.book import TableCatalog
from firmwatch.streaming.runner import AVAILABLE_NOW, TriggerConfig, start


def monitor_api_rate(
    book: TableCatalog, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert call, throttling and failure metrics per sliding window into ``api_rate_windows``."""
    responses = book.landing.stream("api_responses", pace.files_per_batch)
    rate_windows = usage.api_rate_windows(responses)
    return start(
        book, "api_rate", rate_windows, partial(book.upsert, "api_rate_windows"), pace
    )


def monitor_inference_spend(
    book: TableCatalog, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the daily cost per query type, with an over-budget flag, into ``inference_spend``."""
    calls = book.landing.stream("model_calls", pace.files_per_batch)
    daily_spend = usage.compute_daily_spend(calls)
    return start(
        book,
        "inference_spend",
        daily_spend,
        partial(book.upsert, "inference_spend"),
        pace,
    )
