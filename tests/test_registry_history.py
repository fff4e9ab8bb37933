"""The registry after every pull, against the registry of each pull on its own."""

from __future__ import annotations

from pyspark.sql import functions as F
from shelterflow.plans import publishing
from shelterflow.plans.context import Listings


def test_registry_after_each_pull_equals_the_registry_of_that_pull(spark, sf_small):
    ctx = Listings(spark, sf_small)
    every = publishing.registry_as_of(spark, sf_small).persist()
    pulls = [r.as_of for r in every.select("as_of").distinct().collect()]
    assert len(pulls) == ctx.calendar.count()
    for pull in sorted(pulls)[::4] + [max(pulls)]:
        one = publishing.registry_as_of(spark, sf_small, pull)
        both = every.where(F.col("as_of") == F.lit(pull))
        assert one.exceptAll(both).isEmpty() and both.exceptAll(one).isEmpty()
