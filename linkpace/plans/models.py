"""Jobs that train models on the recorded run. Prediction jobs return holdout predictions with the actual values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from linkpace.models import imputation, link_types, next_minute
from linkpace.models.incidents import INCIDENT_FIELDS, IncidentDetector
from linkpace.models.linear import LinearModel
from linkpace.models.trip_duration import MAX_DURATION_SECONDS, train_duration_model
from linkpace.plans.common import OutputLayout
from linkpace.sources.dataset import Dataset
from linkpace.traffic.readings import SPIKE_LIMIT
from linkpace.traffic.trips import build_trips
from linkpace.workspace import materialize


def forecast_link_speed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: int = 2400,
    spike_limit: float = SPIKE_LIMIT,
) -> DataFrame:
    """Forecast each link's mean speed one minute ahead.

    The model is trained on data before `train_until`, saved, and reloaded to score the rest. Returns one row per
    link and held-out minute with the actual, previous and predicted speed.
    The model caps speeds at `spike_limit` times the free-flow speed; pass infinity to disable the cap.
    """
    data = Dataset(spark, data_dir)
    model_path = OutputLayout(spark, output_dir).path("speed_model")
    examples = materialize(
        next_minute.build_minute_examples(data.log(), data.links(), spike_limit)
    )
    next_minute.train_speed_model(
        next_minute.filter_examples_before(examples, train_until)
    ).save(spark, model_path)
    holdout_examples = examples.filter(col("window_start") >= train_until)
    return next_minute.forecast_speeds(
        holdout_examples, LinearModel.load(spark, model_path)
    )


def predict_congestion_onset(
    spark: SparkSession,
    data_dir: str,
    train_until: int = 2400,
    spike_limit: float = SPIKE_LIMIT,
) -> DataFrame:
    """Predict which uncongested links will become congested in the next minute.

    The model is trained on data before `train_until`. Returns one row per link and held-out minute that follows an
    uncongested minute, with the actual outcome and the predicted probability.
    The model caps speeds at `spike_limit` times the free-flow speed; pass infinity to disable the cap.
    """
    data = Dataset(spark, data_dir)
    examples = materialize(
        next_minute.build_minute_examples(data.log(), data.links(), spike_limit)
    )
    model = next_minute.train_onset_model(
        next_minute.filter_examples_before(examples, train_until)
    )
    return next_minute.predict_congestion_onsets(
        examples.filter(col("window_start") >= train_until), model
    )


def predict_trip_duration(
    spark: SparkSession, data_dir: str, longest_seconds: float = MAX_DURATION_SECONDS
) -> DataFrame:
    """Predict trip duration at departure time.

    Completed trips that depart in the last minute of each five-minute window are held out; the rest train the model.
    Returns one row per held-out trip with its actual duration and a prediction capped at `longest_seconds`.
    """
    data = Dataset(spark, data_dir)
    completed_trips = materialize(build_trips(data.log()).filter("seconds IS NOT NULL"))
    is_holdout = expr("pmod(floor(first_t), 300) >= 240")
    model = train_duration_model(completed_trips.filter(~is_holdout), data.nodes())
    predictions = model.predict(completed_trips.filter(is_holdout), longest_seconds)
    return predictions.selectExpr(
        "name", "first_t", "seconds AS actual_seconds", "predicted_seconds"
    )


def estimate_unobserved_speeds(
    spark: SparkSession, data_dir: str, spike_limit: float = SPIKE_LIMIT
) -> DataFrame:
    """Impute missing link speeds from other time windows and neighbouring links.

    Returns one row per link and five-minute window. A fifth of the observed cells are flagged `held_out` and
    excluded from the model's input, so the imputation error can be measured.
    The model caps speeds at `spike_limit` times the free-flow speed; pass infinity to disable the cap.
    """
    data = Dataset(spark, data_dir)
    is_holdout = expr(
        "actual_speed IS NOT NULL AND (window_start div 300 + pmod(floor(length), 5)) % 5 = 0"
    )
    speed_grid = imputation.build_speed_grid(data.log(), data.links()).withColumn(
        "held_out", is_holdout
    )
    estimates = imputation.estimate_speeds(
        speed_grid, "if(held_out, NULL, actual_speed)", spike_limit
    )
    return estimates.select(
        "link", "window_start", "actual_speed", "held_out", "estimated_speed"
    )


def cluster_link_profiles(
    spark: SparkSession, data_dir: str, types: int = 4
) -> DataFrame:
    """Cluster links by their speed profile over the run.

    Returns one row per link with traffic: its `profile` (speed as a fraction of free flow in six ten-minute
    windows), its k-means `cluster`, and its distance from the cluster centroid.
    """
    data = Dataset(spark, data_dir)
    return link_types.cluster_profiles(
        materialize(link_types.build_speed_profiles(data.log(), data.links())), types
    )


def detect_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect incidents in the live stream: blockages and slowdowns not explained by peak traffic or red signals.

    The baseline is learned from the recorded run. Returns one row per incident: its link, start, end and `kind`,
    the observed and expected speed, and `severity`, the relative drop in speed.
    """
    data = Dataset(spark, data_dir)
    output = OutputLayout(spark, output_dir)
    records = data.record_stream(INCIDENT_FIELDS)
    incidents = IncidentDetector().watch(
        records,
        data.log(),
        data.links(),
        data.nodes(),
        output.path("incidents"),
        output.until_done(),
    )
    return incidents.final()
