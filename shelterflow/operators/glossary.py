"""The report's glossary: what each published column means and how well it is filled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterflow import schemas

#: One sentence for each column name; a name means the same in every published table.
DEFINITIONS = {
    "animals_id": "Number of the dog's listing.",
    "organization_id": "Code of the organization that lists the dog.",
    "animal_name": "Name under which the dog is listed.",
    "age": "Age group of the dog.",
    "description": "Text that introduces the dog.",
    "primary_breed": "Breed that the dog mainly belongs to.",
    "secondary_breed": "Second breed of a mixed dog.",
    "mixed": "Whether the dog is of mixed breed.",
    "breed_unknown": "Whether the breed is not known.",
    "declawed": "Whether the animal's claws were removed.",
    "housetrained": "Whether the dog is house-trained.",
    "shots_current": "Whether the vaccinations are up to date.",
    "spayed_neutered": "Whether the dog is spayed or neutered.",
    "special_needs": "Whether the dog needs special care.",
    "coat": "Length or kind of the coat.",
    "primary_colors": "Main color of the coat.",
    "secondary_colors": "Second color of the coat.",
    "tertiary_colors": "Third color of the coat.",
    "good_with_children": "Whether the dog gets on with children.",
    "good_with_cats": "Whether the dog gets on with cats.",
    "good_with_dogs": "Whether the dog gets on with other dogs.",
    "published": "When the listing was published, as text with its time zone.",
    "size": "Size group of the dog.",
    "status": "Whether the dog can be adopted.",
    "status_changed_at": "When the status last changed, as text with its time zone.",
    "type": "Kind of animal.",
    "url": "Web page of the listing.",
    "address1": "Street and number.",
    "address2": "Second line of the address.",
    "city": "City of the address.",
    "state": "State of the address.",
    "postcode": "Postal code of the address.",
    "org_id": "Code of the organization.",
    "name": "Name of the organization.",
    "mission_statement": "What the organization says about its aims.",
    "adoption_policy": "Conditions under which the organization gives dogs away.",
    "adoption_url": "Web page on how to adopt.",
    "email": "Mail address of the organization.",
    **{site: f"The organization's page on {site.capitalize()}."
       for site in ("facebook", "instagram", "twitter", "youtube", "pinterest")},
    **{day: f"Opening hours on {day.capitalize()}."
       for day in ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")},
    "current_page": "Number of the result page that showed the dog.",
    "min_current_page": "First result page that showed this version of the record.",
    "max_current_page": "Last result page that showed this version of the record.",
    "cnt": "How often this version of the record was seen.",
    "processed_date": "When the pull that showed the record started.",
    "min_processed_date": "Start of the first pull with this version of the record.",
    "max_processed_date": "Start of the last pull with this version of the record.",
    **{f"{size}_photo": f"Address of the photo in {size} size."
       for size in ("full", "large", "medium", "small")},
    **{f"primary_cropped_photos_{size}": f"Address of the cropped main photo in {size} size."
       for size in ("full", "large", "medium", "small")},
    "position": "Place of the tag in the sorted vocabulary.",
    "tags": "A tag in upper case, without white space before it.",
    "first_seen": "Start of the first pull in which the dog had the tag.",
    "last_seen": "Start of the last pull in which the dog had the tag.",
    "sightings": "How many times the dog was shown with the tag.",
    "row_created": "When the row was first published.",
    "row_modified": "When the row was last published.",
    "active_indicator": "1 while the row is current, 0 after it has expired.",
}


def landed_fields(records: str) -> dict[str, str]:
    """The landed field behind each column of a table made from these records."""
    attributes = (schemas.ORGANIZATION_ATTRIBUTES if records == "organizations"
                  else schemas.ANIMAL_ATTRIBUTES)
    fields = {column: f"{records}[].{path}" for column, path in attributes}
    fields |= dict.fromkeys(["current_page", "min_current_page", "max_current_page"],
                            "pagination.current_page")
    fields |= dict.fromkeys(["processed_date", "min_processed_date", "max_processed_date",
                             "first_seen", "last_seen"], "snapshot_at")
    for size in ("full", "large", "medium", "small"):
        fields[f"{size}_photo"] = f"{records}[].photos[].{size}"
        fields[f"primary_cropped_photos_{size}"] = f"{records}[].primary_photo_cropped.{size}"
    return fields | {"tags": f"{records}[].tags[]"}


def column_fill(published: dict[str, DataFrame]) -> DataFrame:
    """Rows, filled rows and distinct values per table and column; none for an empty table.

    Values are counted by their digests, all tables and columns in one aggregate, so long
    texts are not shuffled and equal values are combined before they are.
    """
    def values(name: str, table: DataFrame) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("column_name"),
                          F.unhex(F.md5(F.col(c).cast("string"))).alias("digest"))
                 for c in table.columns]
        return table.select(F.lit(name).alias("table_name"), F.inline(F.array(*cells)))

    rows = reduce(DataFrame.unionByName, [values(*item) for item in published.items()])
    return (rows.groupBy("table_name", "column_name", "digest").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("table_name", "column_name")
            .agg(F.sum("n").alias("row_count"),
                 F.sum(F.when(F.col("digest").isNotNull(), F.col("n")).otherwise(0)).alias("filled"),
                 F.count("digest").alias("distinct_values")))


def glossary(published: dict[str, DataFrame], upserted: str = "dogs") -> DataFrame:
    """One row per table and column: type, definition, landed field, way of loading and fill."""
    spark = next(iter(published.values())).sparkSession
    columns = []
    for name, table in published.items():
        fields = landed_fields("organizations" if name == "organizations" else "animals")
        columns += [(name, f.name, f.dataType.simpleString(), DEFINITIONS[f.name],
                     fields.get(f.name), "upsert" if name == upserted else "refresh")
                    for f in table.schema]
    described = spark.createDataFrame(columns, "table_name STRING, column_name STRING, "
                                      "data_type STRING, definition STRING, source STRING, "
                                      "load STRING")
    counted = ["row_count", "filled", "distinct_values"]
    return (described.join(column_fill(published), ["table_name", "column_name"], "left")
            .select(*described.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in counted]))
