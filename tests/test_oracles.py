"""Every plan with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from shelterflow.plans import analytics, history, publishing, quality, reports, runlog, staging, streams
from tests.compare import assert_same, duck

CASES = [
    (staging, "read_animal_pages", staging.READ_ANIMAL_PAGES_SQL),
    (staging, "read_organization_pages", staging.READ_ORGANIZATION_PAGES_SQL),
    (staging, "explode_records", staging.EXPLODE_RECORDS_SQL),
    (staging, "flatten_animals", staging.FLATTEN_ANIMALS_SQL),
    (staging, "flatten_organizations", staging.FLATTEN_ORGANIZATIONS_SQL),
    (staging, "explode_tags", staging.EXPLODE_TAGS_SQL),
    (staging, "explode_photos", staging.EXPLODE_PHOTOS_SQL),
    (staging, "primary_photo", staging.PRIMARY_PHOTO_SQL),
    (staging, "collapse_animals", staging.COLLAPSE_ANIMALS_SQL),
    (staging, "collapse_organizations", staging.COLLAPSE_ORGANIZATIONS_SQL),
    (staging, "stage_animals", staging.STAGE_ANIMALS_RESULT_SQL),
    (staging, "stage_organizations", staging.STAGE_ORGANIZATIONS_RESULT_SQL),
    (staging, "latest_per_key", staging.LATEST_PER_KEY_RESULT_SQL),
    (staging, "tag_vocabulary", staging.TAG_VOCABULARY_SQL),
    (staging, "dog_tag_links", staging.DOG_TAG_LINKS_SQL),
    (staging, "tag_normalization_audit", staging.TAG_NORMALIZATION_AUDIT_SQL),
    (reports, "longest_waiting", reports.LONGEST_WAITING_SQL),
    (reports, "longest_waiting_by_org", reports.LONGEST_WAITING_BY_ORG_SQL),
    (reports, "top_values", reports.TOP_VALUES_SQL),
    (reports, "search_animals", reports.SEARCH_ANIMALS_SQL),
    (reports, "drill_down", reports.DRILL_DOWN_SQL),
    (reports, "photo_carousel", reports.PHOTO_CAROUSEL_SQL),
    (reports, "top_tags", reports.TOP_TAGS_SQL),
    (reports, "tag_cooccurrence", reports.TAG_COOCCURRENCE_SQL),
    (reports, "breed_mix", reports.BREED_MIX_SQL),
    (reports, "description_search", reports.DESCRIPTION_SEARCH_SQL),
    (reports, "waiting_time_by_org", reports.WAITING_TIME_BY_ORG_SQL),
    (reports, "org_directory", reports.ORG_DIRECTORY_SQL),
    (reports, "photo_coverage", reports.PHOTO_COVERAGE_SQL),
    (publishing, "archive_published_pages", publishing.ARCHIVE_PUBLISHED_PAGES_SQL),
    (staging, "keep_animal_versions", staging.COLLAPSE_ANIMALS_SQL),
    (reports, "facet_counts", reports.FACET_COUNTS_SQL),
    (reports, "similar_dogs", reports.SIMILAR_DOGS_SQL),
    (quality, "page_gaps", quality.PAGE_GAPS_SQL),
    (quality, "error_pages", quality.ERROR_PAGES_SQL),
    (quality, "duplicate_pages", quality.DUPLICATE_PAGES_SQL),
    (quality, "late_pages", quality.LATE_PAGES_SQL),
    (quality, "quarantine_bad_pages", quality.QUARANTINE_BAD_PAGES_SQL),
    (quality, "validate_snapshot", quality.VALIDATE_SNAPSHOT_SQL),
    (quality, "conflicting_copies", quality.CONFLICTING_COPIES_SQL),
    (quality, "orphan_animals", quality.ORPHAN_ANIMALS_SQL),
    (quality, "organizations_without_listings", quality.ORGANIZATIONS_WITHOUT_LISTINGS_SQL),
    (quality, "published_at_parse_audit", quality.PUBLISHED_AT_PARSE_AUDIT_SQL),
    (quality, "partial_pull_detection", quality.PARTIAL_PULL_DETECTION_SQL),
    (runlog, "file_manifest", runlog.FILE_MANIFEST_SQL),
    (runlog, "classify_raw_files", runlog.CLASSIFY_RAW_FILES_SQL),
    (runlog, "log_raw_arrivals", runlog.LOG_RAW_ARRIVALS_SQL),
    (runlog, "log_timeline", runlog.LOG_TIMELINE_SQL),
    (runlog, "admin_log", runlog.ADMIN_LOG_SQL),
    (runlog, "admin_log_summary", runlog.ADMIN_LOG_SUMMARY_SQL),
    (runlog, "landing_reconciliation", runlog.LANDING_RECONCILIATION_SQL),
    (history, "weekly_listing_changes", history.WEEKLY_LISTING_CHANGES_SQL),
    (history, "reactivated_animals", history.REACTIVATED_ANIMALS_SQL),
    (history, "organization_activity", history.ORGANIZATION_ACTIVITY_SQL),
    (history, "attribute_change_history", history.ATTRIBUTE_CHANGE_HISTORY_SQL),
    (history, "status_transitions", history.STATUS_TRANSITIONS_SQL),
    (history, "listing_duration_by_breed", history.LISTING_DURATION_BY_BREED_SQL),
    (history, "stale_listings", history.STALE_LISTINGS_SQL),
    (history, "adoption_rate_by_org", history.ADOPTION_RATE_BY_ORG_SQL),
    (history, "org_changes", history.ORG_CHANGES_SQL),
    (history, "organization_history", history.ORGANIZATION_HISTORY_SQL),
    (publishing, "upsert_registry", publishing.UPSERT_REGISTRY_SQL),
    (publishing, "upsert_matched", publishing.UPSERT_MATCHED_SQL),
    (publishing, "upsert_inserted", publishing.UPSERT_INSERTED_SQL),
    (publishing, "expire_stale", publishing.EXPIRE_STALE_SQL),
    (publishing, "qc_cohort_counts", publishing.QC_COHORT_COUNTS_SQL),
    (publishing, "initial_load", publishing.INITIAL_LOAD_SQL),
    (publishing, "refresh_reference_tables", publishing.REFRESH_REFERENCE_TABLES_SQL),
    (publishing, "registry_history", publishing.STAGE_TO_PRESENTATION_SQL),
    (publishing, "apply_late_pages", publishing.APPLY_LATE_PAGES_SQL),
    (history, "adoption_curves", history.ADOPTION_CURVES_SQL),
    (analytics, "dogs_across_reposts", analytics.DOGS_ACROSS_REPOSTS_SQL),
    (streams, "ingest_new_pages_stream", streams.INGEST_NEW_PAGES_STREAM_SQL),
    (streams, "stream_listing_counts", streams.STREAM_LISTING_COUNTS_SQL),
    (streams, "stream_dedupe_sightings", streams.STREAM_DEDUPE_SIGHTINGS_SQL),
    (streams, "stream_late_pages", streams.STREAM_LATE_PAGES_SQL),
    (streams, "stream_upsert_registry", publishing.PUBLISH_SNAPSHOT_SQL),
    (analytics, "relisted_animals", analytics.RELISTED_ANIMALS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    import os
    from tests.conftest import data_root
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_plan_matches_reference_sql(spark, data_dir, module, name, sql):
    con = duck(data_dir)
    assert_same(getattr(module, name)(spark, data_dir), con, sql)
