"""Registry of all built-in queries, keyed by name."""

from dewline.plans import (
    aggregates,
    audits,
    corrections,
    dimension,
    enrichment,
    lateness,
    main_job,
    models,
    series,
    statistics,
    streams,
    topics,
)

QUERIES = {
    query.__name__: query
    for query in (
        main_job.stream_minute_aggregates,
        main_job.stream_restart_minute_aggregates,
        main_job.stream_resubmit_minute_aggregates,
        main_job.stream_sql_insert,
        main_job.stream_progress_report,
        main_job.samples_to_aggregates_end_to_end,
        topics.decode_event_records,
        topics.quarantine_event_records,
        topics.redrive_quarantined_records,
        topics.stream_follow_topics,
        topics.publish_sensor_samples,
        topics.replay_aggregate_records,
        topics.dedup_aggregate_records,
        topics.restore_aggregate_dates,
        dimension.load_device_types,
        dimension.upsert_device_types,
        dimension.validate_device_type_changes,
        dimension.device_type_name_history,
        enrichment.enrich_readings,
        enrichment.enrich_as_of_processing_time,
        enrichment.enrich_with_lookup_cache,
        enrichment.minute_aggregates_across_renames,
        aggregates.backfill_minute_aggregates,
        aggregates.minute_median_humidity,
        aggregates.hourly_aggregates,
        aggregates.multi_grain_rollup,
        aggregates.custom_feed_aggregates,
        aggregates.custom_window_function,
        aggregates.publishing_distortion,
        corrections.merge_late_corrections,
        corrections.restate_aggregates_after_upsert,
        audits.event_field_audit,
        audits.payload_field_drift,
        audits.record_key_audit,
        audits.reading_quality_report,
        audits.unknown_type_report,
        audits.device_type_activity,
        lateness.replay_minute_aggregates_in_order,
        lateness.replay_partitioned_topic,
        lateness.late_readings,
        lateness.late_loss_by_type,
        lateness.watermark_delay_sweep,
        lateness.window_close_latency,
        lateness.open_windows,
        lateness.fast_clock_damage,
        lateness.arrival_delay_percentiles,
        series.reporting_gaps,
        series.gap_filled_minute_series,
        series.day_over_day_comparison,
        series.most_humid_minutes,
        series.smoothed_minute_temperature,
        statistics.type_climate_profiles,
        statistics.temperature_outliers,
        statistics.sigma_clipped_profiles,
        statistics.approx_daily_quantiles,
        statistics.approx_window_state_size,
        models.climate_clusters,
        models.infer_unknown_device_types,
        models.impute_missing_humidity,
        models.forecast_hourly_temperature,
        streams.stream_enriched_archive,
        streams.compact_reading_archive,
        streams.stream_dedup_event_records,
        streams.stream_dimension_refresh,
        streams.stream_late_side_output,
        streams.stream_ingest_health,
        streams.stream_latest_reading,
        streams.stream_running_daily_aggregates,
        streams.stream_sliding_aggregates,
        streams.stream_approx_median_humidity,
        streams.stream_raw_sample_aggregates,
        streams.stream_activity_sessions,
        streams.stream_custom_window_function,
        streams.stream_humidity_alerts,
    )
}
