"""Hand-built pages that exercise the awkward cases of flattening and staging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelterflow.functions import columns as C
from shelterflow.operators import collapse, quality, reshape
from tests.builders import PULL_1, PULL_2, animal, animal_pages, organization_pages, page


def two_pages(spark):
    # Made up for the test: animal 1 is on both pages, animal 2 changes status.
    rex = animal(1, name="Rex", attributes={"declawed": False, "house_trained": True,
                                            "shots_current": None, "spayed_neutered": None,
                                            "special_needs": None},
                 tags=[" calm", "Calm", "calm ", "  "],
                 photos=[{"full": "f1", "large": None, "medium": None, "small": None},
                         {"full": "f2", "large": None, "medium": None, "small": None}],
                 primary_photo_cropped={"full": "c1", "large": None, "medium": None, "small": None})
    rex2 = dict(rex, tags=["shy", None])
    p1 = page("p1.json", PULL_1, [rex, animal(2, name="Bo", tags=[], photos=[])], 1)
    p2 = page("p2.json", PULL_1, [rex2, animal(2, name="Bo", status="adopted"),
                                  animal(3, org="FL2", name="Pip", videos=['{"embed": "v"}'])], 2)
    return animal_pages(spark, [p1, p2])


def test_flatten_counts_and_declawed_field(spark):
    flat = reshape.flatten_animals(two_pages(spark))
    assert flat.count() == 5
    rex = flat.where("animals_id = 1").select("declawed", "housetrained").first()
    assert (rex.declawed, rex.housetrained) == (False, True)


def test_collapse_keeps_changed_versions(spark):
    staged = collapse.stage_animals(reshape.flatten_animals(two_pages(spark)))
    rows = {(r.animals_id, r.status): r for r in staged.collect()}
    assert len(rows) == 4
    assert rows[(1, "adoptable")].cnt == 2
    assert (rows[(1, "adoptable")].min_current_page, rows[(1, "adoptable")].max_current_page) == (1, 2)
    assert {(2, "adoptable"), (2, "adopted")} <= set(rows)


def test_tags_photos_and_cropped_photo(spark):
    sightings = reshape.explode_sightings(two_pages(spark))
    tags = reshape.explode_tags_from(sightings)
    assert tags.count() == 6
    assert tags.where(F.col("tags").isNull()).count() == 1
    vocab = [r.tags for r in collapse.tag_vocabulary(tags).orderBy("position").collect()]
    assert vocab == ["CALM", "CALM ", "SHY"]
    assert reshape.explode_photos_from(sightings).count() == 4
    cropped = reshape.primary_photo_from(sightings)
    assert cropped.count() == 5
    assert cropped.where(F.col("primary_cropped_photos_full").isNull()).count() == 3


def test_dog_tag_links_count_a_repeated_tag_once_per_sighting(spark):
    links = collapse.dog_tag_links(reshape.explode_sightings(two_pages(spark)))
    calm = links.where("animals_id = 1 AND tags = 'CALM'").first()
    assert calm.sightings == 1


def test_latest_per_key_prefers_highest_page_then_smallest_values(spark):
    staged = collapse.stage_animals(reshape.flatten_animals(two_pages(spark)))
    kept = {r.animals_id: r for r in collapse.latest_per_key(staged).collect()}
    assert kept[2].status == "adopted"
    assert set(kept) == {1, 2, 3}


def test_copies_error_bodies_and_null_arrays_hold_no_records(spark):
    # Made up for the test: a re-delivered copy, an error body and a page without records.
    good = page("a.json", PULL_1, [animal(10)])
    err = page("b.json", PULL_1, None, 2, error={"status": 429, "title": "Too Many", "detail": "x"})
    empty = page("c.json", PULL_1, None, 3)
    pages = animal_pages(spark, [good, good, err, empty])
    assert reshape.explode_records(pages).count() == 1
    q = {(r.reason, r.file_name)
         for r in quality.quarantine(pages, organization_pages(spark, [])).collect()}
    assert q == {("error_body", "b.json"), ("no_records", "c.json")}


def test_null_ids_never_collapse_into_other_ids(spark):
    pages = animal_pages(spark, [page("a.json", PULL_1, [animal(None, name="X"), animal(None, name="Y")])])
    staged = collapse.stage_animals(reshape.flatten_animals(pages))
    assert staged.count() == 2
    assert collapse.latest_per_key(staged).count() == 0


def test_tag_normalization_is_upper_and_left_space_trim_only(spark):
    df = spark.createDataFrame([(" calm",), ("\tcalm",), ("café ",), ("  ",), (None,)], "t STRING")
    got = [r[0] for r in df.select(C.normalized_tag_or_null("t")).collect()]
    assert got == ["CALM", "\tCALM", "CAFÉ ", None, None]


def test_published_dates_classify_and_parse(spark):
    values = ["2025-12-31T20:50:40-0500", "2025-12-31T20:50:40+0000", "", None,
              "2025-13-40T99:00:00+0000", "2025-12-31 20:50:40"]
    df = spark.createDataFrame([(v,) for v in values], "p STRING")
    forms = [r[0] for r in df.select(C.published_form("p")).collect()]
    assert forms == ["offset", "utc", "empty", "null", "invalid", "invalid"]
    days = df.select(C.days_between_utc_dates(C.parse_published("p"),
                                              F.lit(dt.datetime(2026, 1, 2, 6)))).collect()
    assert days[0][0] == 1 and days[1][0] == 2 and days[2][0] is None


def test_expiry_cutoff_is_midnight_starting_the_previous_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 14, 23, 0),)], "now TIMESTAMP")
    assert df.select(C.expiry_cutoff("now", 1)).first()[0] == dt.datetime(2024, 1, 13, 0, 0)


def test_classification_later_rule_wins_and_matching_is_case_sensitive(spark):
    rules = [("dog_listing_page", "Dogs"), ("org_listing_page", "Orgs")]
    names = ["dog_listing_page_1.json", "org_listing_page_1.json",
             "dog_listing_page_org_listing_page.json", "Org_Listing_Page.json"]
    df = spark.createDataFrame([(n,) for n in names], "n STRING")
    got = [r[0] for r in df.select(C.classify_by_rules("n", rules)).collect()]
    assert got == ["Dogs", "Orgs", "Orgs", "Org_Listing_Page.json"]


def test_page_gaps_only_inside_blocks(spark):
    pages = animal_pages(spark, [page(f"p{n}.json", PULL_2, [animal(n)], n)
                                 for n in (1, 2, 5, 1_000_001, 1_000_003)])
    gaps = sorted(r.missing_page for r in quality.page_gaps(pages, chunk=2).collect())
    assert gaps == [3, 4, 1_000_002]


def test_top_values_ranks_ties_like_sql_rank(spark):
    # Made up for the test: counts 3, 3, 2, 1, 1, 1 and a NULL value.
    values = ["a"] * 3 + ["b"] * 3 + ["c"] * 2 + ["d", "e", "f", None, None, None, None]
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    from collections import Counter

    from shelterflow.operators import reports
    counts = Counter(v for v in values if v is not None)
    for k in range(1, 7):
        want = {(v, n, 1 + sum(1 for m in counts.values() if m > n))
                for v, n in counts.items()}
        want = {row for row in want if row[2] <= k}
        got = {(r.v, r.dogs, r.rank) for r in reports.top_values(df, "v", k).collect()}
        assert got == want, k


def test_tag_pairs_match_brute_force_across_slices(spark):
    # Made up for the test: one dog with a long tag list, dogs with one or two tags.
    from itertools import combinations

    from shelterflow.operators import reports
    rows = [(1, f"T{i:02d}") for i in range(11)] + [(2, "T03"), (2, "T05"), (3, "T07")]
    df = spark.createDataFrame(rows, "animals_id BIGINT, tags STRING")
    sets = {}
    for dog, tag in rows:
        sets.setdefault(dog, set()).add(tag)
    want = {}
    for tags in sets.values():
        for a, b in combinations(sorted(tags), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    for anchors in (1, 3, 64):
        got = {(r.tag_a, r.tag_b): r.dogs
               for r in reports.tag_cooccurrence(df, anchors=anchors).collect()}
        assert got == want, anchors
