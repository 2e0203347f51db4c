"""Gold feature table: point-in-time user and agent features as of each conversation's start."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.functions.measures import is_error
from spanlake.functions.times import DAY_SECONDS, hours_since_epoch
from spanlake.operators.conversations import with_valid_start_ts
from spanlake.operators.ordered import with_running_aggregates
from spanlake.operators.skew import detect_hot_keys
from spanlake.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct_schema
from spanlake.sources.keyed import TableLayout

_HISTORY_MICROS = DAY_SECONDS * 1_000_000

FEATURES = TableLayout(
    struct_schema(
        trace_id=STRING,
        start_ts=TIMESTAMP,
        user_conversations_24h=LONG,
        user_errors_24h=LONG,
        user_tokens_24h=LONG,
        seconds_since_previous=DOUBLE,
        agent_error_rate_prev_hour=DOUBLE,
    ),
    key=("trace_id",),
    by_time="start_ts",
    rows_can_move=True,
)


def with_history(conversations: DataFrame, *columns: str) -> DataFrame:
    """Return the `FEATURES` columns and `columns` for each conversation with a valid start time.

    Features use only conversations that started strictly earlier, so a row's own outcome cannot leak in.
    """
    valid_df = with_valid_start_ts(conversations)
    passthrough_columns = list(
        dict.fromkeys(["trace_id", "start_ts", "agent_name", *columns])
    )
    has_user = F.col("user_id_hashed").isNotNull()
    user_features = _with_user_history(
        valid_df.filter(has_user),
        passthrough_columns,
        detect_hot_keys(conversations.filter(has_user), "user_id_hashed"),
    )
    next_hour = (hours_since_epoch("start_ts") + 1).alias("hour")
    agent_features = valid_df.groupBy("agent_name", next_hour).agg(
        F.avg(is_error("conversation_status").cast("int")).alias(
            "agent_error_rate_prev_hour"
        )
    )
    return (
        user_features.unionByName(
            valid_df.filter(~has_user).select(*passthrough_columns),
            allowMissingColumns=True,
        )
        .withColumn("hour", hours_since_epoch("start_ts"))
        .join(agent_features, ["agent_name", "hour"], "left")
        .select(*dict.fromkeys([*FEATURES.columns.names, *columns]))
    )


def _with_user_history(
    df: DataFrame, passthrough_columns: list[str], is_hot_key: Column | None
) -> DataFrame:
    """Compute 24-hour sliding sums per user as running sums: add each conversation at its start, subtract it a day later.

    This is linear in a user's conversation count, whereas a sliding window frame would re-aggregate
    the whole day for each row. It also allows hot keys to be split. Each conversation reads the sums
    before any additions or subtractions at its own timestamp.
    """
    start = F.unix_micros("start_ts")

    def timeline_event(time: Column, sign: int) -> Column:
        row = F.when(F.lit(sign == 0), F.struct(*passthrough_columns))
        return F.struct(time.alias("time"), F.lit(sign).alias("sign"), row.alias("row"))

    timeline = df.select(
        "user_id_hashed",
        F.hash("trace_id").alias("tie"),
        is_error("conversation_status").cast("int").alias("errors"),
        F.zeroifnull("total_tokens").alias("tokens"),
        F.inline(
            F.array(
                timeline_event(start, 0),
                timeline_event(start, 1),
                timeline_event(start + _HISTORY_MICROS, -1),
            )
        ),
    )
    sign = F.col("sign")
    sums = {
        "user_conversations_24h": sign,
        "user_errors_24h": sign * F.col("errors"),
        "user_tokens_24h": sign * F.col("tokens"),
    }
    maxima = {"previous": F.when(sign == 1, F.col("time"))}
    running_df = with_running_aggregates(
        timeline,
        ["user_id_hashed"],
        ["time", sign != 0, "tie"],
        is_hot_key,
        sums,
        maxima,
    )
    return running_df.filter(sign == 0).select(
        "row.*",
        *sums,
        ((F.col("time") - F.col("previous")) / 1e6).alias("seconds_since_previous"),
    )
