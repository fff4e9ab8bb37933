"""Keep the registry current from a stream of page files, one complete pull at a time.

A pull is complete when a page of a later pull has arrived, or when the input
ends. Complete pulls are merged in time order through versioned registry
folders, so expiry runs once per merged pull and never per micro-batch, and a
version becomes current only when its marker is written.

Each version records the ledger epoch of the newest page file it saw for any
pull up to its own. When a page of an already merged pull arrives later (a
late fetch, or files landing out of order), that pull and the ones after it
no longer match their inputs; they are merged again, in order, starting from
the last version that still does. The registry after the last pull therefore
equals publishing every pull in order, however the files arrived.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterflow.operators import collapse, reshape
from shelterflow import schemas
from shelterflow.plans.weekly import pull_key, write_registry_version
from shelterflow.sources import tables
from shelterflow.streaming.pages import PageLedgerSink
