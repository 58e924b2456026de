"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.billing import queries as billing
from claimloom.plans.changes import queries as changes
from claimloom.plans.consolidation import queries as consolidation
from claimloom.plans.downloads import queries as downloads
from claimloom.plans.extracts import queries as extracts
from claimloom.plans.files import queries as files
from claimloom.plans.publication import queries as publication
from claimloom.plans.quality import queries as quality
from claimloom.plans.streams import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        consolidation,
        publication,
        files,
        extracts,
        downloads,
        quality,
        changes,
        billing,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
