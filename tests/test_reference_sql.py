"""Relational jobs against reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from wattcast.operators import (
    aggregates, frame, gaps, half_hours, history, ingest, joins_sql, outliers, peers, savings, series_sql,
)
from wattcast.plans import jobs

CASES = {
    "clean_meter_days": (lambda s, f: jobs.readings(s, f, stats=True),
                         ingest.CLEAN_METER_DAYS_SQL),
    "meter_day_rejects": (lambda s, f: jobs.ingest.meter_day_rejects(
        jobs.RawTables(s, f).meter_days), ingest.METER_DAY_REJECTS_SQL),
    "redelivery_audit": (jobs.redelivery_audit, ingest.REDELIVERY_AUDIT_SQL),
    "day_text_parsing": (jobs.day_text_parsing, ingest.DAY_TEXT_PARSING_SQL),
    "clean_weather_days": (jobs.weather, ingest.CLEAN_WEATHER_DAYS_SQL),
    "weather_local_days": (jobs.weather_local_days, ingest.WEATHER_LOCAL_DAYS_SQL),
    "weather_day_rejects": (jobs.weather_day_rejects, ingest.WEATHER_DAY_REJECTS_SQL),
    "clean_bank_holidays": (jobs.holidays, ingest.CLEAN_BANK_HOLIDAYS_SQL),
    "clean_households": (jobs.profiles, ingest.CLEAN_HOUSEHOLDS_SQL),
    "clean_model_pools": (jobs.pools, ingest.CLEAN_MODEL_POOLS_SQL),
    "orphan_households": (jobs.orphan_households, joins_sql.ORPHAN_HOUSEHOLDS_SQL),
    "daily_energy_totals": (jobs.daily_energy_totals, aggregates.DAILY_ENERGY_TOTALS_SQL),
    "monthly_energy": (jobs.monthly_energy, aggregates.MONTHLY_ENERGY_SQL),
    "segment_daily_energy": (jobs.segment_daily_energy, aggregates.SEGMENT_DAILY_ENERGY_SQL),
    "weather_energy_sensitivity": (jobs.weather_energy_sensitivity,
                                   aggregates.WEATHER_ENERGY_SENSITIVITY_SQL),
    "tariff_daily_energy": (jobs.tariff_daily_energy, aggregates.TARIFF_DAILY_ENERGY_SQL),
    "enrich_readings": (jobs.enrich_readings, joins_sql.ENRICH_READINGS_SQL),
    "holiday_energy_effect": (jobs.holiday_energy_effect, aggregates.HOLIDAY_ENERGY_EFFECT_SQL),
    "weather_feature_ranges": (jobs.weather_feature_ranges,
                               aggregates.WEATHER_FEATURE_RANGES_SQL),
    "readings_with_weather": (jobs.readings_with_weather, joins_sql.READINGS_WITH_WEATHER_SQL),
    "energy_vs_temperature": (jobs.energy_vs_temperature, joins_sql.ENERGY_VS_TEMPERATURE_SQL),
    "readings_with_holidays": (jobs.readings_with_holidays,
                               joins_sql.READINGS_WITH_HOLIDAYS_SQL),
    "segment_readings": (jobs.segment_readings, joins_sql.SEGMENT_READINGS_SQL),
    "holiday_week_actuals": (jobs.holiday_week_actuals, joins_sql.HOLIDAY_WEEK_ACTUALS_SQL),
    "align_pool_members": (jobs.align_pool_members, joins_sql.ALIGN_POOL_MEMBERS_SQL),
    "stack_pool_splits": (jobs.stack_pool_splits, joins_sql.STACK_POOL_SPLITS_SQL),
    "row_ordinals": (jobs.row_ordinals, series_sql.ROW_ORDINALS_SQL),
    "series_gaps": (jobs.series_gaps, series_sql.SERIES_GAPS_SQL),
    "energy_differences": (jobs.energy_differences, series_sql.ENERGY_DIFFERENCES_SQL),
    "holdout_split": (jobs.holdout_split, series_sql.HOLDOUT_SPLIT_SQL),
    "daily_model_frame": (jobs.model_frame, frame.DAILY_MODEL_FRAME_SQL),
    "series_head": (jobs.series_head, series_sql.SERIES_HEAD_SQL),
    "series_tail": (jobs.series_tail, series_sql.SERIES_TAIL_SQL),
    "train_tail_window": (jobs.train_tail_window, series_sql.TRAIN_TAIL_WINDOW_SQL),
    "series_lengths": (jobs.series_lengths, series_sql.SERIES_LENGTHS_SQL),
    "weekday_energy": (jobs.weekday_energy, aggregates.WEEKDAY_ENERGY_SQL),
    "energy_percentiles": (jobs.energy_percentiles, aggregates.ENERGY_PERCENTILES_SQL),
    "temperature_band_energy": (jobs.temperature_band_energy,
                                aggregates.TEMPERATURE_BAND_ENERGY_SQL),
    "daily_from_half_hours": (jobs.daily_from_half_hours, half_hours.DAILY_FROM_HALF_HOURS_SQL),
    "half_hour_reconciliation": (jobs.half_hour_reconciliation,
                                 half_hours.half_hour_reconciliation_sql(ingest.CLEAN_METER_DAYS_SQL)),
    "energy_outliers": (jobs.energy_outliers, outliers.ENERGY_OUTLIERS_SQL),
    "weather_corrected_energy": (jobs.weather_corrected_energy, savings.WEATHER_CORRECTED_ENERGY_SQL),
    "peer_comparison": (jobs.peer_comparison, peers.PEER_COMPARISON_SQL),
    "reading_history": (jobs.reading_history, history.READING_HISTORY_SQL),
    "fill_missing_days": (jobs.fill_missing_days, gaps.FILL_MISSING_DAYS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql) >= 0
