"""Tests that models beat baselines on held-out data, avoid target leakage and handle edge cases."""

import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import functions as F

from pollhouse.catalog import discover_queries
from pollhouse.functions.text import words
from pollhouse.functions.times import to_epoch_seconds, timestamp_ntz_lit
from pollhouse.models import (
    anomalies,
    durations,
    fault_types,
    forecast,
    load_classes,
    outages,
    topics,
)
from pollhouse.models.registry import load_latest_metrics, load_latest_model
from pollhouse.sources.inputs import ParquetInputs, read_input
from tests.building import HOUR, at, make_df, network, table
from tests.comparing import assert_rows_equal, run_sql


def mean_absolute_log_error(predicted, actual):
    return np.abs(np.log1p(predicted) - np.log1p(actual)).mean()


@pytest.mark.parametrize(
    "query", discover_queries("pollhouse.models").values(), ids=lambda q: q.__name__
)
def test_edge_case_and_empty_tables_give_finite_results(
    spark, awkward_tables, empty_tables, query
):
    rows = query(spark, awkward_tables).collect()
    assert rows
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert query(spark, empty_tables).isEmpty()


def test_fault_classifier_beats_majority_class_baseline(
    spark, warehouse, sample_tables
):
    predictions_pdf = fault_types.ticket_fault_classifier(
        spark, sample_tables, warehouse.root.path
    ).toPandas()
    labelled_pdf = predictions_pdf.dropna()
    accuracy = (labelled_pdf.actual_type == labelled_pdf.predicted_type).mean()
    assert (
        predictions_pdf.predicted_type.between(1, 4).all()
        and predictions_pdf.incident_number.is_unique
    )
    assert accuracy > labelled_pdf.actual_type.value_counts(normalize=True).max() + 0.25
    assert load_latest_metrics(warehouse, fault_types.NAME)[
        "accuracy"
    ] == pytest.approx(accuracy)

    model = load_latest_model(warehouse, fault_types.NAME, NaiveBayesModel)
    new_ticket_df = make_df(
        "detailed_description string", [("fibra dañada por una obra",)]
    )
    assert (
        fault_types.predict_fault_types(model, new_ticket_df).first().predicted_type
        == 2
    )


def test_fault_type_codes_are_preserved_when_training_data_lacks_classes():
    labelled_df = make_df(
        "detailed_description string, actual_type int", [("fibra", 2), ("visita", 4)]
    )
    predictions_df = fault_types.predict_fault_types(
        fault_types.fit_fault_classifier(labelled_df), labelled_df
    )
    assert_rows_equal(predictions_df, [("fibra", 2, 2), ("visita", 4, 4)])


def test_duration_model_beats_median_baseline(spark, warehouse, sample_tables):
    predictions_pdf = durations.ticket_duration_model(
        spark, sample_tables, warehouse.root.path
    ).toPandas()
    metrics = load_latest_metrics(warehouse, durations.NAME)
    assert (predictions_pdf.predicted_hours >= 0).all()
    assert metrics["error"] < 0.9 * metrics["baseline_error"]
    closed_pdf = predictions_pdf.dropna()
    baseline_error = mean_absolute_log_error(
        closed_pdf.actual_hours.median(), closed_pdf.actual_hours
    )
    assert (
        mean_absolute_log_error(closed_pdf.predicted_hours, closed_pdf.actual_hours)
        < baseline_error
    )


def test_future_outcomes_do_not_leak_into_ticket_models(spark, warehouse, small_tables):
    help_desk_df = read_input(spark, small_tables, "help_desk")
    train_cutoff = fault_types.TRAIN_UNTIL
    is_before_cutoff = F.col("submit_date") < to_epoch_seconds(train_cutoff)
    outcome_columns = ("closed_date", "resolution_category_tier_2", "resolution")
    masked_df = help_desk_df.withColumns(
        {name: F.when(is_before_cutoff, F.col(name)) for name in outcome_columns}
    )

    def collect_predictions(df):
        types_df = fault_types.classify_faults(df, warehouse, train_cutoff)
        durations_df = durations.train_and_evaluate_durations(
            df, warehouse, train_cutoff, durations.EVAL_UNTIL
        )
        return (
            types_df.join(durations_df, "incident_number")
            .drop("actual_type", "actual_hours")
            .collect()
        )

    assert_rows_equal(collect_predictions(masked_df), collect_predictions(help_desk_df))


def test_outage_risk_ranks_failing_nodes_first(spark, warehouse, sample_tables):
    risk_pdf = outages.outage_early_warning(
        spark, sample_tables, root=warehouse.root.path
    ).toPandas()
    positive_scores = risk_pdf.risk[risk_pdf.goes_down].values
    negative_scores = risk_pdf.risk[~risk_pdf.goes_down].values
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert risk_pdf.risk.between(0, 1).all() and auc > 0.75
    reported_auc = load_latest_metrics(warehouse, outages.NAME)["area_under_roc"]
    assert reported_auc == pytest.approx(auc, abs=0.005)


def test_outage_labels_look_ahead_but_features_do_not(spark, awkward_tables):
    _, expected = run_sql(
        """
        WITH states AS (
            SELECT node_id, sample_ts, min(availability) < 1 AS down FROM response_samples
            WHERE isfinite(availability) AND node_id IS NOT NULL AND sample_ts IS NOT NULL
            GROUP BY ALL
        )
        SELECT node_id, sample_ts, EXISTS (
            SELECT 1 FROM states later
            WHERE later.node_id = s.node_id AND later.down AND later.sample_ts > s.sample_ts
                AND later.sample_ts <= s.sample_ts + INTERVAL 600 SECOND
        )
        FROM states s WHERE NOT down
        """,
        awkward_tables,
    )
    inputs = ParquetInputs(spark, awkward_tables)
    is_past = F.col("sample_ts") <= timestamp_ntz_lit(at(-HOUR))
    feed_dfs = inputs["response_samples"], inputs["cpu_samples"]
    examples_df = outages.build_outage_examples(*feed_dfs)
    assert_rows_equal(examples_df.select("node_id", "sample_ts", "goes_down"), expected)
    point_in_time_df = outages.build_outage_examples(
        *(df.where(is_past) for df in feed_dfs)
    )
    assert_rows_equal(
        examples_df.where(is_past).drop("goes_down"), point_in_time_df.drop("goes_down")
    )


def test_load_clusters_are_compact_and_ordered_by_load(spark, warehouse, sample_tables):
    traffic_df = read_input(spark, sample_tables, "traffic_samples")
    assignments_pdf = load_classes.classify_loads(traffic_df, warehouse).toPandas()
    centroids_pdf = (
        warehouse.read(load_classes.CENTROID_TABLE).orderBy("cluster_id").toPandas()
    )
    points, centroids = (
        pdf[["in_level", "out_level"]].values
        for pdf in (assignments_pdf, centroids_pdf)
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        list(centroids_pdf.interfaces) == list(np.bincount(assignments_pdf.cluster_id))
        and len(centroids_pdf) == 5
    )
    assert (np.diff(centroids.sum(axis=1)) > 0).all()
    assert (
        squared_distances.argmin(axis=1) == assignments_pdf.cluster_id
    ).mean() >= 0.98
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.15 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("rates", [[0, 0, 0, 1, 2, 3, 1e12], [4, 4, 9]])
def test_few_distinct_loads_each_get_their_own_cluster(warehouse, rates):
    rows = (
        (interface_id, float(rate), float(rate))
        for interface_id, rate in enumerate(rates)
    )
    traffic_df = table("traffic_samples", "interface_id in_avg_bps out_avg_bps", *rows)
    assignments_df = load_classes.classify_loads(traffic_df, warehouse).select(
        "interface_id", "cluster_id"
    )
    assert_rows_equal(
        assignments_df, enumerate(sorted(set(rates)).index(rate) for rate in rates)
    )


def test_forecast_beats_last_value_baseline_without_leakage(
    spark, warehouse, sample_tables
):
    traffic_df = read_input(spark, sample_tables, "traffic_samples")
    origin = at(-HOUR)
    forecast_df = forecast.forecast_next_hour(traffic_df, warehouse, origin)
    forecast_pdf = forecast_df.toPandas().dropna()
    error = mean_absolute_log_error(forecast_pdf.forecast_bps, forecast_pdf.actual_bps)
    assert error < 0.8 * mean_absolute_log_error(
        forecast_pdf.last_bps, forecast_pdf.actual_bps
    )
    assert load_latest_metrics(warehouse, forecast.NAME)["error"] == pytest.approx(
        error
    )
    history_df = traffic_df.where(F.col("sample_ts") < timestamp_ntz_lit(origin))
    point_in_time_df = forecast.forecast_next_hour(history_df, warehouse, origin)
    assert_rows_equal(
        point_in_time_df.drop("actual_bps"), forecast_df.drop("actual_bps")
    )


def test_last_and_actual_rates_match_reference_sql(spark, awkward_tables):
    _, expected = run_sql(
        """
        SELECT
            interface_id,
            last(in_avg_bps ORDER BY sample_ts, in_avg_bps) FILTER (sample_ts < '2024-03-12') AS l,
            avg(in_avg_bps) FILTER (date_trunc('hour', sample_ts) = '2024-03-12')
        FROM traffic_samples
        WHERE interface_id IS NOT NULL AND isfinite(in_avg_bps) AND in_avg_bps >= 0
        GROUP BY 1 HAVING l IS NOT NULL
        """,
        awkward_tables,
    )
    assert_rows_equal(
        forecast.traffic_forecast(spark, awkward_tables).drop("forecast_bps"), expected
    )


def test_broken_correlation_scores_higher_than_high_load():
    # Response time and CPU load are correlated, except for one hour on node 0.
    hourly_levels = [
        (node, at(-hour * HOUR), hour % 5) for node in range(6) for hour in range(25)
    ]
    anomaly_key = (0, at(-4 * HOUR))
    response_rows = [(node, ts, 10 * 1.5**level) for node, ts, level in hourly_levels]
    cpu_rows = [
        (node, ts, 10 * 1.5 ** (0 if (node, ts) == anomaly_key else level))
        for node, ts, level in hourly_levels
    ]
    inputs = network(
        [],
        [],
        response_samples=table(
            "response_samples", "node_id sample_ts avg_response_time", *response_rows
        ),
        cpu_samples=table("cpu_samples", "node_id sample_ts avg_load", *cpu_rows),
    )
    first, second = anomalies.score_anomalies(inputs).orderBy(F.desc("score")).take(2)
    assert first[:2] == anomaly_key and first.score > 3 * second.score


def test_traffic_drop_and_error_spike_score_highest():
    hourly_levels = [
        (node, node, at(-hour * HOUR), hour % 3)
        for node in range(6)
        for hour in range(25)
    ]
    drop_key = (1, at(-3 * HOUR))
    spike_key = (2, at(-9 * HOUR))
    traffic_rows = [
        (*row[:3], 9.0 if row[1:3] == drop_key else 1e6 * 1.2 ** row[3], 0.0)
        for row in hourly_levels
    ]
    error_rows = [
        (*row[:3], 90_000.0 if row[1:3] == spike_key else float(row[3]))
        for row in hourly_levels
    ]
    key_columns = "interface_id node_id sample_ts"
    inputs = network(
        [],
        [],
        traffic_samples=table(
            "traffic_samples", f"{key_columns} in_avg_bps out_avg_bps", *traffic_rows
        ),
        error_samples=table("error_samples", f"{key_columns} in_errors", *error_rows),
    )
    anomalies_df = anomalies.score_anomalies(inputs).where("score > 3")
    actual_df = anomalies_df.select("node_id", "hour_start", "main_signal")
    assert_rows_equal(actual_df, [(*drop_key, "traffic"), (*spike_key, "errors")])


def test_tokenizer_keeps_short_technical_terms():
    text_df = make_df("text string", [("Sin IP en el E1 y 4G, sitio ID100055",)])
    assert_rows_equal(
        text_df.select(words("text")), [("sin ip en el e1 4g sitio id".split(),)]
    )


def test_finds_rare_topic_among_thousands_of_more_frequent_words(warehouse):
    # Synthetic tickets: four large topics of 1,500 words each, plus one rare topic.
    rng = random.Random(1)
    vocabulary = ["".join(letters) for letters in product("bcdfghjkm", repeat=4)]
    rows = [
        (
            f"{topic}-{n}",
            1,
            " ".join(rng.sample(vocabulary[topic:6000:4], 300)),
            category,
        )
        for topic, category in enumerate(["Servicios", "Física", "Lógica", "Revision"])
        for n in range(120)
    ]
    rows += [(f"rare-{n}", 1, "roedores mordieron cableado", "Otros") for n in range(6)]
    columns = "incident_number last_modified_date detailed_description resolution_category_tier_2"
    topics_df = topics.find_topics(table("help_desk", columns, *rows), warehouse)
    rare_topic_df = topics_df.where("catch_all_incidents > 0").select(
        "keywords", "incidents"
    )
    assert_rows_equal(rare_topic_df, [("cableado, mordieron, roedores", 6)])


def test_sample_ticket_topics_have_high_fault_type_purity(
    spark, warehouse, sample_tables
):
    topics.find_topics(read_input(spark, sample_tables, "help_desk"), warehouse)
    assignments_pdf = (
        warehouse.read(topics.TOPIC_TABLE).where("tipofalla_id < 5").toPandas().dropna()
    )
    majority_count = (
        assignments_pdf.groupby(["topic_id", "tipofalla_id"])
        .size()
        .groupby("topic_id")
        .max()
        .sum()
    )
    assert (
        majority_count / len(assignments_pdf)
        > assignments_pdf.tipofalla_id.value_counts(normalize=True).max() + 0.3
    )


def test_topics_group_tickets_by_symptom_not_greeting(warehouse):
    # Synthetic tickets.
    category_by_symptom = {
        "fibra cortada obra": "Física",
        "ruta anunciada túnel": "Lógica",
        "duda cobro factura": "Otros",
    }
    greetings = ["buen día estimados compañeros", "urgente apoyo gracias saludos"]
    rows = [
        (f"{category}-{greeting[0]}{n}", 1, f"{greeting} {symptom}", category)
        for symptom, category in category_by_symptom.items()
        for greeting in greetings
        for n in range(10)
    ]
    columns = "incident_number last_modified_date detailed_description resolution_category_tier_2"
    help_desk_df = table("help_desk", columns, *rows, ("silent", 1, None, None))
    topic_rows = topics.find_topics(help_desk_df, warehouse, topics=3).collect()
    topics_by_keywords = {
        frozenset((row.keywords or "").split(", ")[:3]): row for row in topic_rows
    }
    for symptom, category in category_by_symptom.items():
        topic = topics_by_keywords[frozenset(symptom.split())]
        assert (topic.incidents, topic.catch_all_share) == (
            20,
            float(category == "Otros"),
        )
    assert warehouse.read(topics.TOPIC_TABLE).count() == len(rows) + 1
