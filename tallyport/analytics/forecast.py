"""Monthly forecasts of each product's World trade.

The model is a log-linear trend plus a seasonal effect per calendar month, both shrunk towards
zero so that short or noisy series fall back to their mean. Its sufficient statistics are sums, so
it is fitted by aggregation. Logarithms are summed as fixed-point integers (millionths) to make
results deterministic. Months without a positive value carry no trend information and are excluded.
"""

from pyspark.sql import DataFrame

from tallyport.analytics.official import official_totals
from tallyport.domain import GAP_YEAR, LAST_PUBLISHED_YEAR
from tallyport.functions.expressions import named_columns
from tallyport.functions.periods import month_of, year_of

# Shrinkage halves the slope at about 29 months of history, and a seasonal effect at two years.
TREND_PRIOR = 2000
SEASON_PRIOR = 2

_SCALE = 1_000_000


def forecast_world_trade(
    trade: DataFrame,
    first_year: int = LAST_PUBLISHED_YEAR,
    last_year: int = GAP_YEAR,
    min_history: int = 24,
) -> DataFrame:
    """Forecast every month of the given years, training each year's model on earlier years only.

    Series with fewer than ``min_history`` reports before ``first_year`` are not forecast.
    """
    model_keys = ["commodity_key", "flow_key", "target_year"]
    year = year_of("date_key")
    month = month_of("date_key")
    is_training_row = f"{year} < target_year AND total > 0"
    observations = (
        official_totals(
            trade, "commodity_key", "flow_key", "date_key", partner_scope="world"
        )
        .repartition("commodity_key", "flow_key")
        .selectExpr("*", f"explode(sequence({first_year}, {last_year})) AS target_year")
        .selectExpr(
            "*",
            f"{month} AS month",
            f"IF({is_training_row}, ({year} - target_year) * 12L + {month}, NULL) AS t",
            f"IF({is_training_row}, bigint(log1p(total) * {_SCALE}), NULL) AS y",
        )
    )
    monthly_stats = observations.groupBy(*model_keys, "month").agg(
        *named_columns(
            history=f"sum(IF({year} < {first_year}, records, 0))",
            n="count(y)",
            t="sum(t)",
            y="sum(y)",
            tt="sum(t * t)",
            ty="sum(t * y)",
            peak="max(y)",
            actual=f"max(total) FILTER (WHERE {year} = target_year)",
            last_year=f"max(total) FILTER (WHERE {year} = target_year - 1)",
        )
    )
    mean_t = "try_divide(sum(t), sum(n))"
    mean_y = "try_divide(sum(y), sum(n))"
    slope = (
        f"(sum(ty) - {mean_t} * sum(y)) / (sum(tt) - {mean_t} * sum(t) + {TREND_PRIOR})"
    )
    models = monthly_stats.groupBy(*model_keys).agg(
        *named_columns(
            history="sum(history)",
            slope=slope,
            level=f"{mean_y} - {slope} * {mean_t}",
            peak="max(peak)",
            months="map_from_entries(collect_list((month, struct(n, t, y, actual, last_year))))",
        )
    )
    seasonal_effect = f"coalesce((own.y - own.n * level - own.t * slope) / (own.n + {SEASON_PRIOR}), 0)"
    # Cap forecasts at e times the series' peak month to limit extrapolation of stale trends.
    log_forecast = (
        f"least(level + slope * month + {seasonal_effect}, peak + {_SCALE}) / {_SCALE}"
    )
    return (
        models.filter(f"history >= {min_history}")
        .selectExpr("*", "explode(sequence(1, 12)) AS month")
        .selectExpr("*", "months[month] AS own")
        .selectExpr(
            "commodity_key",
            "flow_key",
            "target_year * 100 + month AS date_key",
            "try_cast(own.actual AS DECIMAL(18,3)) AS actual_usd",
            "try_cast(own.last_year AS DECIMAL(18,3)) AS last_year_usd",
            f"greatest(expm1({log_forecast}), 0) AS forecast_usd",
        )
    )


def backtest_metrics(year: int = LAST_PUBLISHED_YEAR) -> dict[str, str]:
    """Return SQL aggregates for the mean absolute log error of the model and a seasonal naive baseline."""
    is_test_row = (
        f"{year_of('date_key')} = {year} AND actual_usd > 0 AND last_year_usd > 0"
    )

    def mean_abs_log_error(forecast_col: str) -> str:
        return f"avg(IF({is_test_row}, abs(log1p({forecast_col}) - log1p(actual_usd)), NULL))"

    return {
        "tested_months": f"count_if({is_test_row})",
        "model_error": mean_abs_log_error("forecast_usd"),
        "last_year_error": mean_abs_log_error("last_year_usd"),
    }
