"""Trip duration prediction at departure time."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, expr, greatest, least, lit, log1p

from linkpace.functions.numeric import bucket_start, is_finite
from linkpace.models.linear import LinearModel, fit_linear
from linkpace.operators.skew import lookup_join
from linkpace.workspace import materialize

# (grouping keys, prior weight), from coarse to fine. The previous level's estimate counts as that many trips.
_GROUPING_LEVELS = (
    (["orig"], 5),
    (["orig", "dest"], 1),
    (["orig", "dest", "period"], 1),
)
_PERIOD_SECONDS = 300

# Cap predictions at ten days by default so that extreme extrapolations stay finite.
MAX_DURATION_SECONDS = 864_000.0


@dataclass(frozen=True)
class DurationModel:
    """A regression of log duration on log straight-line distance, corrected by the residuals of similar trips.

    Corrections use hierarchical shrinkage, so small groups have little effect and unseen groups have none.
    """

    by_distance: LinearModel
    deviations: DataFrame
    nodes: DataFrame

    def predict(
        self, departures: DataFrame, max_seconds: float = MAX_DURATION_SECONDS
    ) -> DataFrame:
        """Add `predicted_seconds`, clamped to [0, `max_seconds`], to rows with `orig`, `dest` and `first_t`."""
        df = _with_features(departures, self.nodes).withColumn("correction", lit(0.0))
        for keys, prior_weight in _GROUPING_LEVELS:
            stats = self.deviations.groupBy(*keys).agg(
                expr("sum(trips) AS trips"), expr("sum(total) AS total")
            )
            smoothed = expr(
                f"coalesce((total + {prior_weight} * correction) / (trips + {prior_weight}), correction)"
            )
            df = (
                lookup_join(df, stats, keys, "left")
                .withColumn("correction", smoothed)
                .drop("trips", "total")
            )
        seconds = least(
            expm1(self.by_distance.score() + col("correction")), lit(max_seconds)
        )
        return df.select(
            *departures.columns, greatest(seconds, lit(0.0)).alias("predicted_seconds")
        )


def train_duration_model(completed_trips: DataFrame, nodes: DataFrame) -> DurationModel:
    """Fit a model on trips with `orig`, `dest`, `first_t` and their duration in `seconds`."""
    examples = _with_features(completed_trips, nodes).withColumn(
        "log_seconds", log1p("seconds")
    )
    distance_model = fit_linear(
        examples, ["log_distance", "unplaced"], "log_seconds", LinearModel(0.0, {})
    )
    residuals = examples.groupBy("orig", "dest", "period").agg(
        expr("count(*) AS trips"),
        F.sum(col("log_seconds") - distance_model.score()).alias("total"),
    )
    return DurationModel(distance_model, materialize(residuals), nodes)


def _with_features(trips: DataFrame, nodes: DataFrame) -> DataFrame:
    for end in ("orig", "dest"):
        coords = nodes.filter(is_finite("x", "y")).selectExpr(
            f"node AS {end}", f"x AS {end}_x", f"y AS {end}_y"
        )
        trips = lookup_join(trips, coords, [end], "left")
    distance_sql = "hypot(dest_x - orig_x, dest_y - orig_y)"
    return trips.withColumns(
        {
            "log_distance": expr(f"coalesce(log1p({distance_sql}), 0)"),
            "unplaced": expr(f"double({distance_sql} IS NULL)"),
            "period": bucket_start(
                f"first_t + {_PERIOD_SECONDS // 2}", _PERIOD_SECONDS
            ),
        }
    )
