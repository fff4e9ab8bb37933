"""Small page tables built in tests. All names, ids and texts are made up for the tests."""

from __future__ import annotations

import datetime as dt

from shelterflow import schemas

PULL_1 = dt.datetime(2024, 1, 7, 6, 0)
PULL_2 = dt.datetime(2024, 1, 14, 6, 0)
PULL_3 = dt.datetime(2024, 1, 21, 6, 0)


def animal(id_, org="FL1", name=None, **fields):
    rec = {"id": id_, "organization_id": org, "name": name or f"Dog {id_}", "age": "Adult",
           "gender": None, "coat": None, "size": None, "status": "adoptable", "type": "Dog",
           "url": None, "published_at": "2023-07-01T10:00:00+0000", "status_changed_at": None,
           "description": None, "breeds": None, "colors": None, "attributes": None,
           "environment": None, "contact": None, "tags": None, "photos": None,
           "primary_photo_cropped": None, "videos": None}
    rec.update(fields)
    return rec


def page(file_name, snapshot, records, page_no=1, org="FL1", fetched=None, error=None):
    return {"file_name": file_name, "snapshot_at": snapshot,
            "fetched_at": fetched or snapshot + dt.timedelta(minutes=5),
            "request": {"type": "dog", "organization": org, "page": page_no, "limit": 20},
            "animals": records,
            "pagination": None if error else {"count_per_page": 20, "current_page": page_no},
            "error": error}


def animal_pages(spark, pages):
    return spark.createDataFrame(pages, schemas.ANIMAL_PAGE_DDL)


def org(id_, name="Rescue", city="Town", **fields):
    rec = {"id": id_, "name": name, "mission_statement": None, "email": None,
           "address": {"address1": None, "address2": None, "city": city, "state": "FL",
                       "postcode": None},
           "adoption": None, "social_media": None, "hours": None}
    rec.update(fields)
    return rec


def organization_pages(spark, pages):
    rows = [{"file_name": p["file_name"], "snapshot_at": p["snapshot_at"],
             "fetched_at": p["fetched_at"], "request": {"state": "FL", "page": 1, "limit": 20},
             "organizations": p["animals"], "pagination": p["pagination"], "error": p["error"]}
            for p in pages]
    return spark.createDataFrame(rows or [], schemas.ORGANIZATION_PAGE_DDL)
