"""One-minute-ahead forecasts of speed and congestion onset for each road.

A single model is shared by all roads. Speeds are normalized by free-flow speed, and historical averages capture
road-specific behaviour. Each window's features are computed from earlier windows only.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lag, lit

from linkpace.models.linear import LinearModel, fit_linear, fit_logistic
from linkpace.traffic.readings import (
    SPEED_SCALE,
    SPIKE_LIMIT,
    congested,
    aggregate_road_windows,
    speed_ratio_sql,
)

MINUTE = 60

FEATURES = (
    "last_share",  # speed ratio in the previous minute
    "closing_share",  # speed ratio in the last 15 seconds of that minute
    "stopped_share",  # fraction of that minute's readings with zero speed
    "volume",  # log reading count for that minute
    "closing_volume",  # log reading count for its last 15 seconds
    "closing_queue",  # interaction of volume and slowdown in those 15 seconds
    "recent_share",  # mean speed ratio over the previous five minutes
    "usual_share",  # mean speed ratio over all earlier minutes
    "congested_share",  # fraction of earlier minutes that were congested
)


def build_minute_examples(
    log: DataFrame, links: DataFrame, spike_limit: float = SPIKE_LIMIT
) -> DataFrame:
    """Build labels and `FEATURES` for each road and minute that directly follows a minute with readings.

    Speeds in the features and the training label are capped at `spike_limit` times the free-flow speed.
    """
    last_quarter_filter = f"FILTER (WHERE pmod(t, {MINUTE}) >= {MINUTE * 3 // 4})"
    minute_stats = aggregate_road_windows(
        log,
        links,
        MINUTE,
        "count_if(v = 0) AS stopped",
        f"count(*) {last_quarter_filter} AS closing_records",
        f"avg(v) {last_quarter_filter} AS closing_speed",
    ).selectExpr(
        "*",
        f"{speed_ratio_sql('mean_speed', spike_limit)} AS share",
        f"{speed_ratio_sql('coalesce(closing_speed, mean_speed)', spike_limit)} AS closing",
        f"{congested()} AS congested",
    )
    link_window = Window.partitionBy("link").orderBy("window_start")
    history_window = link_window.rowsBetween(Window.unboundedPreceding, -1)
    lag_exprs = {
        "previous_start": "window_start",
        "previous_speed": "mean_speed",
        "was_congested": "congested",
        "last_share": "share",
        "closing_share": "closing",
        "stopped_share": "stopped / records",
        "volume": "log1p(records)",
        "closing_volume": "log1p(closing_records)",
        "closing_queue": "log1p(closing_records) * (1 - closing)",
    }
    return minute_stats.select(
        "link",
        "window_start",
        "share",
        "congested",
        F.expr("mean_speed AS actual_speed"),
        F.expr(f"{SPEED_SCALE} AS scale"),
        *[
            lag(F.expr(expr)).over(link_window).alias(name)
            for name, expr in lag_exprs.items()
        ],
        avg("share")
        .over(link_window.rangeBetween(-5 * MINUTE, -MINUTE))
        .alias("recent_share"),
        avg("share").over(history_window).alias("usual_share"),
        avg(F.expr("int(congested)")).over(history_window).alias("congested_share"),
    ).filter(f"previous_start = window_start - {MINUTE}")


def filter_examples_before(examples: DataFrame, cutoff_t: int) -> DataFrame:
    """Return the examples that use only readings from before `cutoff_t`."""
    return examples.filter(col("window_start") + MINUTE <= cutoff_t)


def train_speed_model(examples: DataFrame) -> LinearModel:
    """Fit a linear model of next-minute speed, falling back to a no-change forecast if there are no examples."""
    return fit_linear(
        examples, FEATURES, "share", fallback=LinearModel(0.0, {"last_share": 1.0})
    )


def forecast_speeds(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return the predicted, actual and previous-minute speed for each example."""
    predicted = greatest(model.score(), lit(0.0)) * col("scale")
    return examples.select(
        "link",
        "window_start",
        "actual_speed",
        "previous_speed",
        predicted.alias("predicted_speed"),
    )


def train_onset_model(examples: DataFrame) -> LinearModel:
    """Fit a logistic model of whether an uncongested road becomes congested in the next minute."""
    return fit_logistic(examples.filter("NOT was_congested"), FEATURES, "congested")


def predict_congestion_onsets(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return the congestion label and predicted `probability` for each example that follows an uncongested minute."""
    candidates = examples.filter("NOT was_congested")
    return candidates.select(
        "link", "window_start", "congested", model.probability().alias("probability")
    )
