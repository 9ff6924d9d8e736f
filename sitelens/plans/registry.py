"""Named jobs: every query the library answers over a folder of landed tables."""

from __future__ import annotations

from sitelens.plans import (catalog_jobs, geocode_jobs, ingest_jobs, marker_jobs,
                            quality_jobs, snapshot_jobs, stream_jobs)

QUERIES = {
    "already_corrected": quality_jobs.already_corrected,
    "geocode_worklist": quality_jobs.geocode_worklist,
    "classify_coordinates": quality_jobs.classify_coordinates,
    "coordinate_problems": quality_jobs.coordinate_problems,
    "coordinate_quality_summary": quality_jobs.coordinate_quality_summary,
    "correction_audit": quality_jobs.correction_audit,
    "apply_coordinate_overrides": quality_jobs.apply_coordinate_overrides,
    "attach_facility_id": quality_jobs.attach_facility_id,
    "sheet_coordinate_check": quality_jobs.sheet_coordinate_check,
    "stale_corrections": quality_jobs.stale_corrections,
    "colocated_groups": quality_jobs.colocated_groups,
    "duplicate_name_audit": quality_jobs.duplicate_name_audit,
    "repair_text_columns": quality_jobs.repair_text_columns,
    "repair_mojibake": quality_jobs.repair_mojibake_offers,
    "cleaning_funnel": quality_jobs.cleaning_funnel,
    "clean_facilities": quality_jobs.clean_facilities,
    "geocode_parse_google": geocode_jobs.geocode_parse_google,
    "geocode_parse_nominatim": geocode_jobs.geocode_parse_nominatim,
    "geocode_provider_outcomes": geocode_jobs.geocode_provider_outcomes,
    "compose_geocode_query": geocode_jobs.compose_geocode_query,
    "city_lookup_exact": geocode_jobs.city_lookup_exact,
    "city_lookup_partial": geocode_jobs.city_lookup_partial,
    "geocode_resume": geocode_jobs.geocode_resume,
    "geocode_cascade": geocode_jobs.geocode_cascade,
    "merge_corrections": geocode_jobs.merge_corrections,
    "build_corrections": geocode_jobs.build_corrections,
    "geocode_run_counts": geocode_jobs.geocode_run_counts,
    "geocode_batch": geocode_jobs.geocode_batch,
    "payload_shape_profile": catalog_jobs.payload_shape_profile,
    "decode_json_records": catalog_jobs.decode_json_records,
    "decode_json_rows_cols": catalog_jobs.decode_json_rows_cols,
    "card_fetch_latest": catalog_jobs.card_fetch_latest,
    "catalog_flatten": catalog_jobs.catalog_flatten,
    "catalog_head": catalog_jobs.catalog_head,
    "catalog_keyword_search": catalog_jobs.catalog_keyword_search,
    "catalog_discovery": catalog_jobs.catalog_discovery,
    "marker_display_fields": marker_jobs.marker_display_fields,
    "marker_filter": marker_jobs.marker_filter,
    "visible_count": marker_jobs.visible_count,
    "switch_visibility_matrix": marker_jobs.switch_visibility_matrix,
    "viewport_bounds": marker_jobs.viewport_bounds,
    "filter_city_specialization": marker_jobs.filter_city_specialization,
    "live_statistics": marker_jobs.live_statistics,
    "approx_live_statistics": marker_jobs.approx_live_statistics,
    "brand_activity_rollup": marker_jobs.brand_activity_rollup,
    "city_activity_rollup": marker_jobs.city_activity_rollup,
    "specialization_demand": marker_jobs.specialization_demand,
    "skill_demand": marker_jobs.skill_demand,
    "approx_salary_quantiles": marker_jobs.approx_salary_quantiles,
    "approx_heavy_sites": marker_jobs.approx_heavy_sites,
    "split_skills": marker_jobs.split_skills,
    "brand_tag": marker_jobs.brand_tag_sites,
    "truncate_text": marker_jobs.truncate_descriptions,
    "facility_markers": marker_jobs.facility_markers,
    "facility_marker_pages": marker_jobs.facility_marker_pages,
    "correction_markers": marker_jobs.correction_markers,
    "shift_activity_stream": stream_jobs.shift_activity_stream,
    "card_response_stream": stream_jobs.card_response_stream,
    "geocode_response_stream": stream_jobs.geocode_response_stream,
    "ingest_snapshot": ingest_jobs.ingest_snapshot,
    "sheet_csv_roundtrip": ingest_jobs.sheet_csv_roundtrip,
    "land_from_cards_report": snapshot_jobs.land_from_cards_report,
    "snapshot_changes": snapshot_jobs.snapshot_changes,
    "activity_status_history": snapshot_jobs.activity_status_history,
    "geocode_batch_requests": geocode_jobs.geocode_batch_requests,
    "geocode_moves": geocode_jobs.geocode_moves,
    "draft_correction_sheet": geocode_jobs.draft_correction_sheet,
    "unmatched_corrections": quality_jobs.unmatched_corrections,
    "clean_facilities_run_report": quality_jobs.clean_facilities_run_report,
    "catalog_history": catalog_jobs.catalog_history,
    "map_from_csv_exports": marker_jobs.map_from_csv_exports,
    "refresh_map_from_cards": snapshot_jobs.refresh_map_from_cards,
    "land_listed_cards": snapshot_jobs.land_listed_cards,
    "nearest_open_sites": marker_jobs.nearest_open_sites,
    "site_counts_card_stream": stream_jobs.site_counts_card_stream,
}
