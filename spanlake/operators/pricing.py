"""Pricing token usage from a price list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKENS_PER_PRICE = 1_000_000

_MAX_BROADCAST_PRICE_ROWS = 100_000


def with_list_cost(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Add `priced` and `list_cost_usd` to rows with `model`, `input_tokens` and `output_tokens`.

    Models missing from the price list get a cost of 0, and null token counts are treated as 0.
    """
    can_broadcast = (
        prices.limit(_MAX_BROADCAST_PRICE_ROWS + 1).count() <= _MAX_BROADCAST_PRICE_ROWS
    )
    cost = (
        F.zeroifnull("input_tokens") * F.col("input_usd_per_m") / TOKENS_PER_PRICE
        + F.zeroifnull("output_tokens") * F.col("output_usd_per_m") / TOKENS_PER_PRICE
    )
    return usage.join(
        F.broadcast(prices) if can_broadcast else prices, "model", "left"
    ).select(
        *usage.columns,
        F.col("input_usd_per_m").isNotNull().alias("priced"),
        F.coalesce(cost, F.lit(0.0)).alias("list_cost_usd"),
    )
