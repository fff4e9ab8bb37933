"""Physical-plan checks: no Python in the hot path, no cross products, pruned scans."""

from __future__ import annotations

import pytest

from shelterflow.plans import analytics, history, publishing, quality, reports, staging

PLANS = [
    staging.flatten_animals, staging.stage_animals, staging.latest_per_key, staging.dog_tag_links,
    staging.tag_vocabulary, reports.longest_waiting, reports.longest_waiting_by_org,
    reports.photo_carousel, reports.tag_cooccurrence, reports.search_animals, reports.drill_down,
    quality.page_gaps, quality.validate_snapshot, quality.partial_pull_detection,
    quality.orphan_animals, history.weekly_listing_changes, history.attribute_change_history,
    history.org_changes, analytics.approx_distinct_animals, analytics.approx_top_tags,
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("plan", PLANS, ids=[p.__name__ for p in PLANS])
def test_no_python_or_cross_products(spark, sf_small, plan):
    text = physical(plan(spark, sf_small))
    for node in FORBIDDEN:
        assert node not in text, node


def read_schemas(df) -> list[str]:
    import io
    import contextlib
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return [line for line in buf.getvalue().splitlines() if line.startswith("ReadSchema")]


def test_staging_reads_only_attribute_fields(spark, sf_small):
    schemas = read_schemas(staging.stage_animals(spark, sf_small))
    assert schemas
    for s in schemas:
        for unused in ("videos", "photos", "tags", "gender", "email"):
            assert unused not in s, (unused, s)


def test_id_only_queries_read_only_ids(spark, sf_small):
    for s in read_schemas(history.weekly_listing_changes(spark, sf_small)):
        assert "description" not in s and "name:" not in s


@pytest.mark.parametrize("query", [publishing.expire_stale, publishing.registry_history],
                         ids=lambda q: q.__name__)
def test_attributes_are_read_only_for_rows_without_an_id(spark, sf_small, tmp_path, query):
    pages = spark.read.parquet(f"{sf_small}/animal_pages.parquet")
    pages.where("NOT exists(animals, a -> a.id IS NULL)").write.parquet(
        f"{tmp_path}/animal_pages.parquet")
    assert all("description" not in s for s in read_schemas(query(spark, str(tmp_path))))


def test_photos_are_read_without_descriptions(spark, sf_small):
    scans = [s for s in read_schemas(reports.photo_carousel(spark, sf_small)) if "photos" in s]
    assert scans and all("description" not in s for s in scans)


def test_latest_pull_filter_reaches_the_scan(spark, sf_small):
    text = physical(reports.photo_carousel(spark, sf_small))
    assert "PushedFilters: [IsNotNull(snapshot_at), EqualTo(snapshot_at" in text


@pytest.mark.parametrize("query", [quality.page_gaps, quality.partial_pull_detection,
                                   quality.quarantine_bad_pages, staging.read_animal_pages],
                         ids=lambda q: q.__name__)
def test_page_checks_do_not_read_descriptions(spark, sf_small, query):
    assert "description" not in physical(query(spark, sf_small))
