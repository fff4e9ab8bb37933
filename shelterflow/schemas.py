"""Declared schemas of the landed data and the column layout of every dataset.

Pages are read with these schemas instead of inferring them, so a struct that
is NULL on every row of a batch still reads as a struct and a stray field in
one page cannot add a column.
"""

from __future__ import annotations

PHOTO_DDL = "STRUCT<small: STRING, medium: STRING, large: STRING, full: STRING>"

ANIMAL_RECORD_DDL = (
    "STRUCT<id: BIGINT, organization_id: STRING, name: STRING, age: STRING, gender: STRING,"
    " coat: STRING, size: STRING, status: STRING, type: STRING, url: STRING,"
    " published_at: STRING, status_changed_at: STRING, description: STRING,"
    " breeds: STRUCT<primary: STRING, secondary: STRING, mixed: BOOLEAN, unknown: BOOLEAN>,"
    " colors: STRUCT<primary: STRING, secondary: STRING, tertiary: STRING>,"
    " attributes: STRUCT<declawed: BOOLEAN, house_trained: BOOLEAN, shots_current: BOOLEAN,"
    " spayed_neutered: BOOLEAN, special_needs: BOOLEAN>,"
    " environment: STRUCT<children: BOOLEAN, cats: BOOLEAN, dogs: BOOLEAN>,"
    " contact: STRUCT<email: STRING, phone: STRING, address: STRUCT<address1: STRING,"
    " address2: STRING, city: STRING, state: STRING, postcode: STRING>>,"
    f" tags: ARRAY<STRING>, photos: ARRAY<{PHOTO_DDL}>, primary_photo_cropped: {PHOTO_DDL},"
    " videos: ARRAY<STRING>>"
)

ORGANIZATION_RECORD_DDL = (
    "STRUCT<id: STRING, name: STRING, mission_statement: STRING, email: STRING,"
    " address: STRUCT<address1: STRING, address2: STRING, city: STRING, state: STRING,"
    " postcode: STRING>,"
    " adoption: STRUCT<policy: STRING, url: STRING>,"
    " social_media: STRUCT<facebook: STRING, instagram: STRING, twitter: STRING,"
    " youtube: STRING, pinterest: STRING>,"
    " hours: STRUCT<sunday: STRING, monday: STRING, tuesday: STRING, wednesday: STRING,"
    " thursday: STRING, friday: STRING, saturday: STRING>>"
)

PAGINATION_DDL = "STRUCT<count_per_page: INT, current_page: BIGINT>"
ERROR_DDL = "STRUCT<status: INT, title: STRING, detail: STRING>"

ANIMAL_PAGE_DDL = (
    "file_name STRING, snapshot_at TIMESTAMP, fetched_at TIMESTAMP,"
    " request STRUCT<type: STRING, organization: STRING, page: BIGINT, limit: INT>,"
    f" animals ARRAY<{ANIMAL_RECORD_DDL}>, pagination {PAGINATION_DDL}, error {ERROR_DDL}"
)

# A page document as landed by the listing API (one JSON object per file); the
# file name and pull times come from the landing zone, not the document.
ANIMAL_PAGE_BODY_DDL = (
    "snapshot_at TIMESTAMP, fetched_at TIMESTAMP,"
    " request STRUCT<type: STRING, organization: STRING, page: BIGINT, limit: INT>,"
    f" animals ARRAY<{ANIMAL_RECORD_DDL}>, pagination {PAGINATION_DDL}, error {ERROR_DDL}"
)

ORGANIZATION_PAGE_DDL = (
    "file_name STRING, snapshot_at TIMESTAMP, fetched_at TIMESTAMP,"
    " request STRUCT<state: STRING, page: BIGINT, limit: INT>,"
    f" organizations ARRAY<{ORGANIZATION_RECORD_DDL}>, pagination {PAGINATION_DDL},"
    f" error {ERROR_DDL}"
)

LANDING_FILES_DDL = (
    "path STRING, folder STRING, file_name STRING, size_bytes BIGINT,"
    " created_at TIMESTAMP, modified_at TIMESTAMP"
)

RUN_LOG_DDL = (
    "entry_name STRING, created_timestamp STRING, modified_timestamp STRING,"
    " timestamp_category STRING"
)


# Animal attribute columns and the record field each one is read from, in the
# order the stage and registry tables list them.
ANIMAL_ATTRIBUTES: list[tuple[str, str]] = [
    ("animals_id", "id"),
    ("organization_id", "organization_id"),
    ("animal_name", "name"),
    ("age", "age"),
    ("description", "description"),
    ("primary_breed", "breeds.primary"),
    ("secondary_breed", "breeds.secondary"),
    ("mixed", "breeds.mixed"),
    ("breed_unknown", "breeds.unknown"),
    ("declawed", "attributes.declawed"),
    ("housetrained", "attributes.house_trained"),
    ("shots_current", "attributes.shots_current"),
    ("spayed_neutered", "attributes.spayed_neutered"),
    ("special_needs", "attributes.special_needs"),
    ("coat", "coat"),
    ("primary_colors", "colors.primary"),
    ("secondary_colors", "colors.secondary"),
    ("tertiary_colors", "colors.tertiary"),
    ("good_with_children", "environment.children"),
    ("good_with_cats", "environment.cats"),
    ("good_with_dogs", "environment.dogs"),
    ("published", "published_at"),
    ("size", "size"),
    ("status", "status"),
    ("status_changed_at", "status_changed_at"),
    ("type", "type"),
    ("url", "url"),
    ("address1", "contact.address.address1"),
    ("address2", "contact.address.address2"),
    ("city", "contact.address.city"),
    ("state", "contact.address.state"),
    ("postcode", "contact.address.postcode"),
]
ANIMAL_COLUMNS = [name for name, _ in ANIMAL_ATTRIBUTES]

# Parent columns copied onto every tag and photo row.
ANIMAL_PARENT_COLUMNS = ["current_page", "animals_id", "animal_name", "age", "description",
                         "primary_breed", "processed_date"]

ORGANIZATION_ATTRIBUTES: list[tuple[str, str]] = [
    ("org_id", "id"),
    ("name", "name"),
    ("mission_statement", "mission_statement"),
    ("address1", "address.address1"),
    ("address2", "address.address2"),
    ("city", "address.city"),
    ("state", "address.state"),
    ("postcode", "address.postcode"),
    ("adoption_policy", "adoption.policy"),
    ("adoption_url", "adoption.url"),
    ("email", "email"),
    ("facebook", "social_media.facebook"),
    ("instagram", "social_media.instagram"),
    ("twitter", "social_media.twitter"),
    ("youtube", "social_media.youtube"),
    ("pinterest", "social_media.pinterest"),
    ("sunday", "hours.sunday"),
    ("monday", "hours.monday"),
    ("tuesday", "hours.tuesday"),
    ("wednesday", "hours.wednesday"),
    ("thursday", "hours.thursday"),
    ("friday", "hours.friday"),
    ("saturday", "hours.saturday"),
]
ORGANIZATION_COLUMNS = [name for name, _ in ORGANIZATION_ATTRIBUTES]

LINEAGE_COLUMNS = ["min_current_page", "max_current_page", "cnt",
                   "min_processed_date", "max_processed_date"]

AUDIT_COLUMNS = ["row_created", "row_modified", "active_indicator"]

STAGE_ANIMAL_COLUMNS = ANIMAL_COLUMNS + LINEAGE_COLUMNS
REGISTRY_COLUMNS = STAGE_ANIMAL_COLUMNS + AUDIT_COLUMNS
STAGE_ORGANIZATION_COLUMNS = ORGANIZATION_COLUMNS + LINEAGE_COLUMNS

# Record fields read by the plans; naming them lets the scan skip the rest.
ATTRIBUTE_FIELDS = [path for _, path in ANIMAL_ATTRIBUTES]
PARENT_FIELDS = ["id", "name", "age", "description", "breeds.primary"]
