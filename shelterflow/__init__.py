"""shelterflow: weekly snapshot ETL for paginated animal-listing pages on Spark.

Landed listing pages (one row per fetched page, records nested in an array) are
flattened into sightings, collapsed into stage datasets, merged into a
current-state registry with first/last-seen times and an active flag, and
reported on. Everything is expressed with the DataFrame API so Catalyst plans
the joins, aggregations and shuffles.
"""

__version__ = "0.1.0"
