"""API usage and model cost reports. The windowed reports support both batch and streaming input."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.sql import rounded_ratio, explode_rows

# API rate limit: the maximum number of calls per window, and the window length.
RATE_LIMIT = 600
RATE_WINDOW_MINUTES = 5

DAILY_BUDGET_GBP = Decimal("0.10")

# Log columns needed by the two windowed reports.
RATE_COLUMNS = ("response_id", "status", "fetched_at")
SPEND_COLUMNS = ("call_id", "query_type", "in_tokens", "out_tokens", "called_at")

# Distinct costs are bucketed into bands of 2^_BAND_BITS values, which bounds the array size collected per row.
_BAND_BITS = 12


@dataclass(frozen=True)
class TokenPrices:
    """Prices in GBP per input and output token. Costs are summed as fixed-point integers."""

    input_token: Decimal = Decimal("0.000001")
    output_token: Decimal = Decimal("0.000005")

    @property
    def units_per_pound(self) -> int:
        return 10 ** max(
            0,
            *(
                -price.as_tuple().exponent
                for price in (self.input_token, self.output_token)
            ),
        )

    @property
    def units(self) -> str:
        """SQL expression for the exact cost of a row's ``in_tokens`` and ``out_tokens``, in fixed-point units."""
        input_rate, output_rate = (
            int(price * self.units_per_pound)
            for price in (self.input_token, self.output_token)
        )
        return f"({input_rate} * coalesce(in_tokens, 0) + {output_rate} * coalesce(out_tokens, 0))"


LIST_PRICES = TokenPrices()


def inference_cost(calls: DataFrame, prices: TokenPrices = LIST_PRICES) -> DataFrame:
    """Compute the call count and the mean, 95th percentile and total cost, per query type and overall.

    The percentile is exact: the cost at zero-based rank ``floor(0.95 n)``. Calls are counted per distinct cost,
    a cumulative count over cost bands locates the band containing that rank, and only that band is exploded.
    """
    grouping_sets_expr = explode_rows(
        [
            {"is_total": "false", "query_type": "kind"},
            {"is_total": "true", "query_type": "NULL"},
        ]
    )
    cost_bands = (
        calls.selectExpr("call_id", "query_type AS kind", f"{prices.units} AS cost")
        .distinct()
        .selectExpr("cost", grouping_sets_expr)
        .groupBy("is_total", "query_type", "cost")
        .count()
        .groupBy(
            "is_total", "query_type", F.expr(f"shiftright(cost, {_BAND_BITS}) AS band")
        )
        .agg(
            F.expr("sum(count) AS band_calls"),
            F.expr("sum(count * CAST(cost AS DECIMAL(18, 0))) AS band_cost"),
            F.expr("collect_list(struct(cost, count)) AS costs"),
        )
    )
    window_spec = "PARTITION BY is_total, query_type"
    units_per_pound = f"{prices.units_per_pound}BD"
    return (
        cost_bands.selectExpr(
            "*",
            f"sum(band_calls) OVER ({window_spec}) AS calls",
            f"sum(band_cost) OVER ({window_spec}) AS total",
            f"sum(band_calls) OVER ({window_spec} ORDER BY band) - band_calls AS cheaper",
        )
        .withColumn("place", F.expr("95 * calls div 100 - cheaper"))
        .filter("place >= 0 AND place < band_calls")
        .selectExpr(
            "is_total", "query_type", "calls", "total", "place", "inline(costs)"
        )
        .withColumn("reached", F.expr(f"sum(count) OVER ({window_spec} ORDER BY cost)"))
        .filter("place >= reached - count AND place < reached")
        .selectExpr(
            "is_total",
            "query_type",
            "calls",
            f"{rounded_ratio('total', f'calls * {units_per_pound}', 5)} AS mean_gbp",
            f"{rounded_ratio('cost', units_per_pound, 5)} AS p95_gbp",
            f"{rounded_ratio('total', units_per_pound, 4)} AS total_gbp",
        )
    )


def compute_daily_spend(
    calls: DataFrame,
    prices: TokenPrices = LIST_PRICES,
    budget: Decimal = DAILY_BUDGET_GBP,
) -> DataFrame:
    """Compute model spend per UTC day and query type, deduplicating on ``call_id``."""
    return (
        calls.select(*SPEND_COLUMNS)
        .dropDuplicates(["call_id"])
        .groupBy(
            F.expr(
                "date_from_unix_date(int(floor(unix_seconds(called_at) / 86400))) AS call_date"
            ),
            F.expr("coalesce(query_type, '(none)') AS query_type"),
        )
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("sum(coalesce(in_tokens, 0)) AS in_tokens"),
            F.expr("sum(coalesce(out_tokens, 0)) AS out_tokens"),
        )
        .selectExpr(
            "*",
            f"{prices.units} / {prices.units_per_pound} AS cost_gbp",
            f"{prices.units} > {budget * prices.units_per_pound:f} AS over_budget",
        )
    )


def api_rate_windows(
    responses: DataFrame,
    limit: int = RATE_LIMIT,
    window_minutes: int = RATE_WINDOW_MINUTES,
) -> DataFrame:
    """Count total, throttled and failed calls per sliding window (one-minute slide), deduplicating on ``response_id``."""
    return (
        responses.select(*RATE_COLUMNS)
        .dropDuplicates(["response_id"])
        .groupBy(F.window("fetched_at", f"{window_minutes} minutes", "1 minute"))
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("count_if(status = 429) AS throttled"),
            F.expr(
                "count_if(status IS NULL OR status NOT IN (200, 404, 429)) AS failed"
            ),
        )
        .selectExpr(
            "window.start AS window_start",
            "calls",
            "throttled",
            "failed",
            f"calls > {limit} AS over_limit",
        )
    )
