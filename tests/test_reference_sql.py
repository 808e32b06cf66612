"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from squall.jobs import delays, flights, landing, model, reports, stations, streams, training, weather
from squall.jobs.reference_sql import reference_sql

from .compare import assert_same

JOBS = {
    "carrier_flights": flights.carrier_flights,
    "flight_departure_times": flights.flight_departure_times,
    "hourly_flight_outcomes": flights.hourly_flight_outcomes,
    "monthly_operations_summary": flights.monthly_operations_summary,
    "standardized_outcomes": flights.standardized_outcomes,
    "carrier_share_by_airport": flights.carrier_share_by_airport,
    "airport_code_map": flights.airport_code_map,
    "station_ids": stations.station_ids,
    "target_stations": stations.target_stations,
    "station_catalog": stations.station_catalog,
    "station_year_files": stations.station_year_files,
    "pending_weather_files": stations.pending_weather_files,
    "first_available_station": stations.first_available_station,
    "weather_manifest": stations.weather_manifest,
    "fetch_volume_plan": stations.fetch_volume_plan,
    "weather_file_audit": weather.weather_file_audit,
    "decoded_weather_reports": weather.decoded_weather_reports,
    "hourly_weather_means": weather.hourly_weather_means,
    "hourly_weather": weather.hourly_weather,
    "weather_fill_per_airport": weather.weather_fill_per_airport,
    "weather_lag_features": weather.weather_lag_features,
    "weather_rolling_means": weather.weather_rolling_means,
    "calendar_features": weather.calendar_features,
    "history_severity_bands": reports.history_severity_bands,
    "mean_score_by_airport": reports.mean_score_by_airport,
    "mean_score_by_hour": reports.mean_score_by_hour,
    "score_airports": reports.score_airports,
    "score_preview": reports.score_preview,
    "export_predictions_csv": reports.export_predictions_csv,
    "scenario_features": model.scenario_features,
    "disruption_index": flights.disruption_index,
    "disruption_index_fill_mean": flights.disruption_index_fill_mean,
    "disruption_loadings": flights.disruption_loadings,
    "airport_disruption_ranking": flights.airport_disruption_ranking,
    "daily_disruption_summary": flights.daily_disruption_summary,
    "worst_disruption_hours": flights.worst_disruption_hours,
    "weather_outcome_join": training.weather_outcome_join,
    "training_table": training.training_table,
    "ordered_split": training.ordered_split,
    "time_ordered_split": training.time_ordered_split,
    "minmax_scores": training.minmax_scores,
    "training_row_drops": training.training_row_drops,
    "hourly_completeness": training.hourly_completeness,
    "wind_disruption_profile": training.wind_disruption_profile,
    "airport_one_hot": training.airport_one_hot,
    "weather_condition_hours": training.weather_condition_hours,
    "flight_record_quarantine": flights.flight_record_quarantine,
    "duplicate_flight_audit": flights.duplicate_flight_audit,
    "weather_interaction_features": weather.weather_interaction_features,
    "weather_coverage_gaps": weather.weather_coverage_gaps,
    "weather_time_window_features": weather.weather_time_window_features,
    "decoded_weather_strict_precip": weather.decoded_weather_strict_precip,
    "weather_report_airports": weather.weather_report_airports,
    "weather_sentinel_audit": weather.weather_sentinel_audit,
    "duplicate_report_audit": weather.duplicate_report_audit,
    "airport_station_coverage": stations.airport_station_coverage,
    "disruption_index_train_fit": training.disruption_index_train_fit,
    "timezone_aligned_join": training.timezone_aligned_join,
    "weather_hour_coverage_by_month": weather.weather_hour_coverage_by_month,
    "feature_names": training.feature_names,
    "fill_carry_audit": weather.fill_carry_audit,
    "flight_archive_landing": landing.flight_archive_landing,
    "station_continuity_audit": stations.station_continuity_audit,
    "backup_weather_stations": stations.backup_weather_stations,
    "storm_spells": streams.storm_spells,
    "departure_weather": delays.departure_weather,
    "knock_on_delays": delays.knock_on_delays,
    "similar_past_hours": model.similar_past_hours,
}


def test_every_reference_query_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, folder):
    import os

    from .conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    assert_same(JOBS[name](spark, data_dir), data_dir, reference_sql()[name])
