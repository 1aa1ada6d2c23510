"""Tests that compare sketches with exact results and evaluate models on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from linkpace.models import imputation, next_minute
from linkpace.models.linear import LinearModel
from linkpace.plans import junctions, models, roads
from linkpace.plans import shared_sql as sql
from linkpace.sources.dataset import Dataset
from linkpace.traffic import signals, sketches
from tests.support import (
    NAN,
    assert_rows,
    connect_duckdb,
    make_links_df,
    make_log_df,
    make_nodes_df,
    make_reading,
    make_road,
)


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((predicted - actual) ** 2)))


@pytest.fixture(scope="module")
def recorded(small_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Load the log rows with a finite time and the roads indexed by link name, without Spark."""
    log, links = (
        pd.read_parquet(f"{small_dir}/{table}.parquet")
        for table in ("trajectory_log", "road_links")
    )
    return log[np.isfinite(log.t)], links.set_index("link")


def compute_actual_speeds(
    log: pd.DataFrame, window_seconds: int, links, window_starts
) -> np.ndarray:
    """Return the mean speed for each pair in `zip(links, window_starts)`, or NaN if it has no valid readings."""
    valid_pdf = log[np.isfinite(log.v) & (log.v >= 0)]
    return (
        valid_pdf.groupby(
            [valid_pdf.link, valid_pdf.t // window_seconds * window_seconds]
        )
        .v.mean()
        .reindex(zip(links, window_starts))
        .to_numpy()
    )


def test_approx_distinct_platoons_within_tolerance_at_every_rollup_level(
    spark, awkward_dir
):
    exact_counts = connect_duckdb(awkward_dir).sql(
        f"""SELECT link, {sql.bucket_sql(300)} AS start, count(*), count(DISTINCT name) FROM trajectory_log
            WHERE isfinite(t) AND name IS NOT NULL AND link IS NOT NULL GROUP BY ROLLUP (link, start)"""
    )
    rows = roads.approx_distinct_platoons(spark, awkward_dir).collect()
    estimates = {(row.link, row.window_start): row for row in rows}
    for link, start, record_count, platoon_count in exact_counts.fetchall():
        row = estimates.pop((link, start))
        assert row.level == (
            "all" if link is None else "link" if start is None else "link_window"
        )
        assert row.records == record_count and abs(row.platoons - platoon_count) <= max(
            2, 0.05 * platoon_count
        )
    assert not estimates


def test_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    log_df = spark.range(200_000).selectExpr(
        "string(id % 150000) AS name", "double(id % 600) AS t", "'AB' AS link"
    )
    sketches_df = sketches.build_platoon_sketches(log_df)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 20_000
    overall = (
        sketches.estimate_distinct_platoons(sketches_df).where("level = 'all'").first()
    )
    assert overall.platoons == pytest.approx(150_000, rel=0.03)


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_approx_speed_percentiles_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statement = f"""WITH {sql.RECORDS_CTE} SELECT link, list(v ORDER BY v) FROM records
                    WHERE link IS NOT NULL AND isfinite(v) AND v > 0 GROUP BY link"""
    speeds_by_link = dict(connect_duckdb(data_dir).sql(statement).fetchall())
    for link, record_count, *estimates in roads.approx_speed_percentiles(
        spark, data_dir
    ).collect():
        speeds = speeds_by_link.pop(link)
        assert record_count == len(speeds)
        for quantile, estimate in zip((0.15, 0.5, 0.85), estimates):
            ranks = [rank for rank, speed in enumerate(speeds, 1) if speed == estimate]
            assert (
                min(abs(rank - quantile * record_count) for rank in ranks)
                <= 0.01 * record_count + 1
            )
    assert not speeds_by_link


def test_inferred_signal_cycles_match_planned_cycles(spark, small_dir):
    audit_pdf = junctions.infer_signal_cycles(spark, small_dir).toPandas()
    expected = connect_duckdb(small_dir).sql(
        """SELECT node, count(*) AS stops, list_sum(signal_plan) AS cycle
           FROM trajectory_log JOIN road_links USING (link) JOIN road_nodes ON node = end_node
           WHERE isfinite(t) AND v = 0 AND len(signal_plan) > 0 GROUP BY node, cycle HAVING stops >= 100"""
    )
    assert_rows(audit_pdf.iloc[:, :3].itertuples(index=False), expected.fetchall())
    assert (
        (audit_pdf.estimated_cycle - audit_pdf.planned_cycle).abs() <= 2
    ).mean() >= 0.9


def test_cycle_estimate_is_independent_of_signal_plan(spark):
    stops = [
        make_reading(link="AB" if t % 47 < 20 else "CB", t=t, v=0)
        for t in range(0, 2000, 5)
    ]
    log_df = make_log_df(
        spark, [*stops, make_reading(t=NAN, v=0), make_reading(link="ab", v=0)]
    )
    links_df = make_links_df(spark, [make_road("A", "B"), make_road("C", "B")])
    assert_rows(
        signals.audit_cycles(
            log_df, links_df, make_nodes_df(spark, "ABC", B=[30, None, 60])
        ),
        [("B", 400, 90, 47.0)],
    )


def test_saved_speed_model_beats_persistence_baseline(
    spark, small_dir, recorded, tmp_path
):
    result = models.forecast_link_speed(spark, small_dir, str(tmp_path)).toPandas()
    assert len(result) >= 500 and result.window_start.min() == 2400
    assert np.allclose(
        result.actual_speed,
        compute_actual_speeds(recorded[0], 60, result.link, result.window_start),
    )
    assert np.allclose(
        result.previous_speed,
        compute_actual_speeds(recorded[0], 60, result.link, result.window_start - 60),
    )
    assert rmse(result.predicted_speed, result.actual_speed) < 0.95 * rmse(
        result.previous_speed, result.actual_speed
    )
    assert (
        tuple(LinearModel.load(spark, tmp_path / "speed_model").weights)
        == next_minute.FEATURES
    )
    assert_rows(
        models.forecast_link_speed(spark, small_dir), result.itertuples(index=False)
    )


def test_features_do_not_leak_current_or_future_minutes(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    perturbed_df = dataset.log().withColumn(
        "v", expr("if(t >= 240 AND v >= 0, v + 7, v)")
    )
    before_df, after_df = (
        next_minute.build_minute_examples(log_df, dataset.links())
        .where("window_start <= 240")
        .select(*next_minute.FEATURES)
        for log_df in (dataset.log(), perturbed_df)
    )
    assert not before_df.isEmpty()
    assert_rows(before_df, after_df)


def test_onset_model_ranks_congested_minutes_higher(spark, small_dir):
    result = models.predict_congestion_onset(spark, small_dir).toPandas()
    expected = connect_duckdb(small_dir).sql(f"""WITH {sql.READINGS_CTE},
            minutes AS (SELECT link, {sql.bucket_sql(60)} AS start, avg(v) < any_value(free_flow_speed) / 2 AS slow
                        FROM readings GROUP BY ALL)
            SELECT now.* FROM minutes now JOIN minutes past ON now.link = past.link AND now.start = past.start + 60
            WHERE now.start >= 2400 AND NOT past.slow""")
    assert_rows(result.iloc[:, :3].itertuples(index=False), expected.fetchall())
    positive_scores, negative_scores = (
        result.probability[result.congested == label].to_numpy()
        for label in (True, False)
    )
    assert result.probability.between(0, 1).all()
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.7


def test_trip_duration_model_beats_training_median_baseline(spark, small_dir, recorded):
    result = models.predict_trip_duration(spark, small_dir).toPandas()
    trips = (
        connect_duckdb(small_dir)
        .sql(f"WITH {sql.TRIPS_CTE} FROM trips WHERE seconds IS NOT NULL")
        .df()
    )
    holdout_mask = trips.first_t % 300 >= 240
    assert sorted(result.name) == sorted(trips.name[holdout_mask])
    log, _ = recorded
    durations = (
        log[log.link == "arrived"].groupby("name").t.min() - log.groupby("name").t.min()
    )
    assert np.allclose(result.actual_seconds, durations[result.name])
    baseline_mae = (
        (result.actual_seconds - trips.seconds[~holdout_mask].median()).abs().mean()
    )
    assert (
        result.actual_seconds - result.predicted_seconds
    ).abs().mean() <= 0.6 * baseline_mae


def test_imputed_speeds_beat_link_mean_baseline(spark, small_dir, recorded):
    result = models.estimate_unobserved_speeds(spark, small_dir).toPandas()
    log, links = recorded
    actual_speeds = compute_actual_speeds(log, 300, result.link, result.window_start)
    free_flow_speeds = links.free_flow_speed
    assert np.allclose(result.actual_speed, actual_speeds, equal_nan=True)
    in_holdout_fold = (
        result.window_start // 300 + result.link.map(links.length) // 1
    ) % 5 == 0
    assert (result.held_out == (in_holdout_fold & ~np.isnan(actual_speeds))).all()
    link_means = (
        result[~result.held_out]
        .groupby("link")
        .actual_speed.mean()
        .fillna(free_flow_speeds)
    )
    holdout = result[result.held_out]
    assert len(result) == 12 * len(free_flow_speeds) and len(holdout) >= 150
    assert rmse(holdout.estimated_speed, holdout.actual_speed) <= 0.95 * rmse(
        holdout.link.map(link_means), holdout.actual_speed
    )


def test_held_out_speeds_do_not_leak_into_estimates(spark, tiny_dir):
    dataset = Dataset(spark, tiny_dir)
    grid_df = imputation.build_speed_grid(dataset.log(), dataset.links())
    holdout_predicate = "window_start = 900"
    perturbed_df = grid_df.withColumn(
        "actual_speed", expr(f"if({holdout_predicate}, 1, actual_speed)")
    )
    before_df, after_df = (
        imputation.estimate_speeds(
            df, f"if({holdout_predicate}, NULL, actual_speed)"
        ).drop("actual_speed")
        for df in (grid_df, perturbed_df)
    )
    assert_rows(before_df, after_df)


def test_link_profiles_form_compact_clusters(spark, small_dir, recorded):
    result = models.cluster_link_profiles(spark, small_dir).toPandas()
    profiles = np.stack(result.profile)
    assert profiles.shape[1] == 6 and 0 <= profiles.min() and profiles.max() <= 1
    log, links = recorded
    for period, speed_ratios in enumerate(profiles.T):
        speeds = compute_actual_speeds(
            log, 600, result.link, [600 * period] * len(result)
        )
        assert np.allclose(
            speed_ratios, np.fmin(speeds / result.link.map(links.free_flow_speed), 1)
        )
    centroids = np.stack(
        [profiles[result.cluster == label].mean(axis=0) for label in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.cluster]
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.65 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (models.forecast_link_speed, "predicted_speed"),
        (models.predict_congestion_onset, "probability"),
        (models.predict_trip_duration, "predicted_seconds"),
        (models.estimate_unobserved_speeds, "estimated_speed"),
        (models.cluster_link_profiles, "distance"),
    ],
)
def test_model_outputs_are_finite_on_edge_case_data(spark, awkward_dir, job, column):
    values = job(spark, awkward_dir).toPandas()[column]
    assert len(values) and np.isfinite(values).all() and (values >= 0).all()


@pytest.mark.parametrize(("spike_limit", "share"), [(2.0, 2.0), (float("inf"), 45.0)])
def test_speed_spike_clipping_can_be_disabled(spark, spike_limit, share):
    log_df = make_log_df(spark, [make_reading(t=0), make_reading(t=60, v=900)])
    links_df = make_links_df(spark, [make_road("A", "B")])
    assert_rows(
        next_minute.build_minute_examples(log_df, links_df, spike_limit).select(
            "share", "actual_speed"
        ),
        [(share, 900.0)],
    )
