"""Approximate summaries against exact values, components against brute force, model quality."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shelterflow.operators import collapse, model
from shelterflow.plans import analytics
from shelterflow.plans.context import Listings
from tests.compare import duck


@pytest.fixture(scope="module")
def medium(sf_medium):
    return sf_medium


def test_distinct_estimates_within_error_and_exact_when_small(spark, medium):
    exact = dict(duck(medium).execute(analytics.EXACT_DISTINCT_ANIMALS_SQL).fetchall())
    est = {r[0]: r[1] for r in analytics.approx_distinct_animals(spark, medium).collect()}
    assert set(est) == set(exact)
    for org, n in exact.items():
        assert abs(est[org] - n) <= 0.05 * n
        if n < 100:
            assert est[org] == n


def test_waiting_quantiles_within_rank_tolerance(spark, medium):
    values = sorted(r[0] for r in duck(medium).execute(analytics.EXACT_WAITING_DAYS_SQL).fetchall())
    n = len(values)
    got = {r.q: r.value for r in analytics.approx_waiting_quantiles(spark, medium).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks, v
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_top_tags_estimates_and_coverage(spark, medium):
    counts = dict(duck(medium).execute(analytics.EXACT_TAG_COUNTS_SQL).fetchall())
    got = {r.tags: r.sightings_estimate for r in analytics.approx_top_tags(spark, medium).collect()}
    assert len(got) == 10
    for tag, est in got.items():
        assert abs(est - counts[tag]) <= 0.01 * counts[tag]
    tenth = sorted(counts.values(), reverse=True)[9]
    for tag, n in counts.items():
        if n > tenth * 1.02:
            assert tag in got


def _components_by_union_find(spark, data_dir):
    ctx = Listings(spark, data_dir)
    pairs = (ctx.animal_sightings.selectExpr("rec.id AS id", "explode(rec.photos.full) AS url")
             .where("id IS NOT NULL AND url IS NOT NULL").distinct().collect())
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for p in pairs:
        find(p.id)
        if p.url in owner:
            a, b = find(owner[p.url]), find(p.id)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            owner[p.url] = p.id
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for x in g}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_relisted_groups_match_brute_force(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = _components_by_union_find(spark, data_dir)
    got = {r.animals_id: (r.group_id, r.group_size)
           for r in analytics.relisted_animals(spark, data_dir).collect()}
    assert got == want


def test_adoption_model_sees_only_adoptable_dogs(spark, medium):
    ctx = Listings(spark, medium)
    examples = model.labelled_examples(collapse.latest_per_key(ctx.stage_animals), ctx.calendar)
    assert {r.status for r in examples.select("status").distinct().collect()} == {"adoptable"}
    hasher = model.pipeline().getStages()[0]
    assert not {"status", "status_cat", "label"} & set(hasher.getInputCols())
    rows = analytics.adoption_outcome_model(spark, medium).collect()
    assert len(rows) == ctx.active.where("status = 'adoptable'").count()
    assert all(0.0 <= r.adoption_probability <= 1.0 for r in rows)
    assert 0.0 <= rows[0].holdout_auc <= 1.0


def test_adoption_model_works_after_a_frame_was_observed(spark):
    seen = Observation()
    rows = spark.range(60).observe(seen, F.count(F.lit(1)).alias("rows")).select(
        F.col("id").alias("animals_id"), F.lit("org").alias("organization_id"),
        F.lit("adoptable").alias("status"), (F.col("id") % 2).cast("double").alias("label"),
        F.when(F.col("id") % 2 == 0, "Adult").otherwise("Baby").alias("age"),
        F.timestamp_seconds("id").alias(model.PULL),
        *[F.lit(None).cast("string").alias(c)
          for c in [*model.CATEGORICAL[1:], "published", "description"]],
        *[F.lit(True).alias(c) for c in model.FLAGS])
    assert rows.count() == seen.get["rows"] == 60
    examples = model.features(rows)
    assert model.holdout_auc(examples) == 1.0
    scores = {r.age: r.adoption_probability for r in model.score_active(examples, rows).collect()}
    assert scores["Adult"] < 0.5 < scores["Baby"]


def test_dashboard_columns_one_row_per_active_dog(spark, medium):
    df = analytics.report_custom_columns(spark, medium)
    ctx = Listings(spark, medium)
    assert df.count() == ctx.active.count() == df.select("animals_id").distinct().count()
    bands = {r.waiting_band for r in df.select("waiting_band").distinct().collect()}
    assert bands <= {"under 1 week", "1-4 weeks", "1-3 months", "3-6 months",
                     "6 months or more", "unknown"}
