"""Tests that every query with a SQL equivalent matches DuckDB on sample, edge-case and empty tables."""

import pytest

from aerolens.jobs import (
    exploration,
    jobs_sql,
    loading,
    merge_export,
    photo_join,
    training_set,
)
from aerolens.plans import (
    delays,
    delays_sql,
    encodings,
    encodings_sql,
    photos,
    photos_sql,
    profiles,
    profiles_sql,
    samples,
    samples_sql,
    saved_trees,
    saved_trees_sql,
    scans,
    scans_sql,
    training,
    training_sql,
)
from aerolens.streaming import ingest, monitoring, photo_joins, streaming_sql, upsert
from tests.support import assert_matches_sql


def _map_queries_to_sql(query_module, sql_module) -> dict:
    """Map each query function to the statement of the same name in a ``*_sql`` module."""
    sql_by_name = {
        name.lower(): sql
        for name, sql in vars(sql_module).items()
        if name.isupper() and name[0] != "_"
    }
    return {
        getattr(query_module, name): sql
        for name, sql in sql_by_name.items()
        if hasattr(query_module, name)
    }


SQL_BY_QUERY = {
    **_map_queries_to_sql(scans, scans_sql),
    **_map_queries_to_sql(profiles, profiles_sql),
    **_map_queries_to_sql(delays, delays_sql),
    **_map_queries_to_sql(photos, photos_sql),
    **_map_queries_to_sql(samples, samples_sql),
    **_map_queries_to_sql(encodings, encodings_sql),
    **_map_queries_to_sql(training, training_sql),
    **_map_queries_to_sql(saved_trees, saved_trees_sql),
    delays.longest_departure_delays_sql: delays_sql.LONGEST_DEPARTURE_DELAYS,
    merge_export.flight_merge_export_job: jobs_sql.MERGED_EXPORT,
    exploration.flight_exploration_job: jobs_sql.EXPLORATION_REPORT,
    loading.flight_json_quarantine: jobs_sql.QUARANTINED_LINES,
    loading.flight_file_validation: jobs_sql.FILE_VALIDATION_SUMMARY,
    training_set.flight_training_set_job: jobs_sql.TRAINING_VECTORS,
    photo_join.photo_join_job: jobs_sql.JOINED_LINES,
    photo_join.photo_join_incremental: jobs_sql.JOINED_LINES_WITH_SOURCES,
    ingest.stream_flight_ingest: streaming_sql.INGESTED_FLIGHTS,
    upsert.stream_flight_upsert: streaming_sql.CURRENT_FLIGHTS,
    monitoring.stream_carrier_delays: streaming_sql.CARRIER_DELAYS,
    monitoring.stream_delay_alerts: streaming_sql.DELAY_ALERTS,
    monitoring.stream_daily_model_quality: streaming_sql.DAILY_MODEL_QUALITY,
    photo_joins.stream_photo_join: photos_sql.PHOTO_TIME_JOIN,
}

SIZE_DEPENDENT_QUERIES = [
    profiles.repeated_flight_ids,
    delays.longest_delays_per_origin,
    photos.photo_time_join,
    photos.photo_join_dropped_rows,
    photos.likes_by_filter_and_hour,
    photos.user_photo_activity,
    photo_join.photo_join_job,
    photo_joins.stream_photo_join,
    monitoring.stream_delay_alerts,
    monitoring.stream_daily_model_quality,
    loading.flight_file_validation,
    encodings.category_index,
    encodings.feature_slot_names,
    encodings.holdout_feature_vectors,
    training.best_split_per_feature,
    training.exact_greedy_tree,
    saved_trees.saved_tree_scoring,
    saved_trees.saved_tree_rule_coverage,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_large_input_code_path_matches_reference_sql(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, SQL_BY_QUERY[query])
