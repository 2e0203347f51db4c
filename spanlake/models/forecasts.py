"""Token usage forecasts: a linear daily trend per tenant and hourly seasonality per agent."""

from datetime import date, datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlake.functions.measures import total
from spanlake.functions.times import HOUR_SECONDS, hours_since_epoch
from spanlake.operators.conversations import with_valid_start_ts
from spanlake.operators.rollups import with_day_bucket
from spanlake.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct_schema
from spanlake.sources.keyed import TableLayout
from spanlake.sources.scratch import materialize

WEEK_DAYS = 7
WEEK_HOURS = 24 * WEEK_DAYS

HOURLY_FORECASTS_LAYOUT = TableLayout(
    struct_schema(
        agent_name=STRING,
        hour_bucket=TIMESTAMP,
        forecast_tokens=DOUBLE,
        actual_tokens=LONG,
        last_week_tokens=LONG,
    ),
    key=("agent_name", "hour_bucket"),
    by_agent=True,
)

# Prior strength: at this many conversations, an agent's own seasonality and the global seasonality have equal weight.
_PRIOR_CONVERSATIONS = 30


def forecast_daily_tokens(
    conversations: DataFrame, as_of: date, history_days: int = 28
) -> DataFrame:
    """Forecast a week of daily tokens per agent and tenant using a least-squares linear trend.

    Days without activity contribute nothing to the regression sums, so they do not need to be zero-filled.
    """
    day, tokens = F.col("day"), F.col("total_tokens")
    mean_day = (history_days - 1) / 2
    day_sum_of_squares = history_days * (history_days**2 - 1) / 12
    slope = total((day - mean_day) * tokens) / day_sum_of_squares
    trends = (
        with_day_bucket(conversations)
        .withColumn("day", F.datediff("day_bucket", F.lit(as_of)) + history_days)
        .filter(day.between(0, history_days - 1))
        .groupBy("agent_name", "customer_id")
        .agg(
            slope.alias("slope"),
            (total(tokens) / history_days - slope * mean_day).alias("intercept"),
            (total(F.when(day >= history_days - WEEK_DAYS, tokens)) / WEEK_DAYS).alias(
                "trailing_mean_tokens"
            ),
        )
    )
    prediction = F.col("intercept") + F.col("slope") * (F.col("ahead") + history_days)
    return trends.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(WEEK_DAYS - 1)))
    ).select(
        "agent_name",
        "customer_id",
        F.date_add(F.lit(as_of), "ahead").alias("forecast_day"),
        F.greatest(prediction, F.lit(0.0)).alias("forecast_tokens"),
        "slope",
        "intercept",
        "trailing_mean_tokens",
    )


def forecast_hourly_tokens(
    conversations: DataFrame, cutoff: datetime, half_weight_weeks: int = 4
) -> DataFrame:
    """Forecast each agent's tokens for the 168 hours starting at the `cutoff` hour, using only earlier data.

    The forecast is the agent's hourly mean times hour-of-day and day-of-week seasonal factors.
    The factors use conversation counts, so a single outlier conversation cannot distort them.
    `actual_tokens` and `last_week_tokens` are included for backtesting.

    All history is used, but each week's weight decays with age, reaching half at `half_weight_weeks`. Days with
    no conversations for any agent are treated as missing data rather than zero activity.
    """
    hour = F.col("hour")
    cutoff_hour = hours_since_epoch(F.lit(cutoff))
    hourly_usage = materialize(
        with_valid_start_ts(conversations)
        .groupBy(
            "agent_name", (hours_since_epoch("start_ts") - cutoff_hour).alias("hour")
        )
        .agg(F.count("*").alias("conversations"), total("total_tokens").alias("tokens"))
    )
    day = F.floor(hour / 24)
    observed_days = [
        offset
        for (offset,) in hourly_usage.filter(hour < 0).select(day).distinct().collect()
    ]
    days = F.lit(np.array(sorted({*observed_days, *range(-WEEK_DAYS, WEEK_DAYS)})))
    hour_spine = F.explode(
        F.flatten(
            F.transform(days, lambda offset: F.sequence(offset * 24, offset * 24 + 23))
        )
    )
    agents = hourly_usage.filter(hour < 0).select("agent_name").distinct()
    agent_window = Window.partitionBy("agent_name")
    # Exclude days before an agent's first conversation, since they carry no information about its usage.
    in_history = day.isin(observed_days) & (
        day >= F.min(F.when(F.col("conversations") > 0, day)).over(agent_window)
    )
    scaled_age = F.floor((-1 - hour) / WEEK_HOURS) / half_weight_weeks

    def apply_weight(col_name: str) -> Column:
        return F.col("weight") * F.col(col_name)

    def weighted_mean(col_name: str) -> Column:
        return F.sum(apply_weight(col_name)).over(agent_window) / F.sum("weight").over(
            agent_window
        )

    def seasonal_factor(slot: Column) -> Column:
        slot_window = Window.partitionBy(slot)
        agent_slot_window = Window.partitionBy(slot, "agent_name")
        observed = F.sum(apply_weight("conversations"))
        expected = F.sum(apply_weight("usual_conversations"))
        global_factor = (observed.over(slot_window) + 1) / (
            expected.over(slot_window) + 1
        )
        prior = _PRIOR_CONVERSATIONS * F.coalesce(global_factor, F.lit(1.0))
        return (F.zeroifnull(observed.over(agent_slot_window)) + prior) / (
            F.zeroifnull(expected.over(agent_slot_window)) + _PRIOR_CONVERSATIONS
        )

    seasonality = seasonal_factor(F.pmod(hour, F.lit(24))) * seasonal_factor(
        F.pmod(day, F.lit(WEEK_DAYS))
    )
    return (
        agents.withColumn("hour", hour_spine)
        .join(hourly_usage, ["agent_name", "hour"], "left")
        .fillna(0)
        .withColumn("weight", F.when(in_history, 1 / (1 + scaled_age * scaled_age)))
        .withColumns(
            {
                "usual_conversations": weighted_mean("conversations"),
                "usual_tokens": weighted_mean("tokens"),
                "last_week_tokens": F.lag("tokens", WEEK_HOURS).over(
                    agent_window.orderBy("hour")
                ),
            }
        )
        .withColumn(
            "forecast_tokens",
            F.greatest(F.col("usual_tokens") * seasonality, F.lit(0.0)),
        )
        .filter(hour >= 0)
        .withColumn(
            "hour_bucket", F.timestamp_seconds((cutoff_hour + hour) * HOUR_SECONDS)
        )
        .withColumnRenamed("tokens", "actual_tokens")
        .select(*HOURLY_FORECASTS_LAYOUT.columns.names)
    )


def backtest(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the RMSE of the hourly forecasts and of a seasonal naive baseline that repeats the previous week."""

    def rmse(prefix: str) -> Column:
        return F.sqrt(
            F.avg(F.pow(F.col(f"{prefix}_tokens") - F.col("actual_tokens"), 2))
        ).alias(f"{prefix}_rmse")

    return forecasts.agg(rmse("forecast"), rmse("last_week")).first().asDict()
