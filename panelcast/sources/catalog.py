"""The demand dataset's catalogue entry: which files can be downloaded."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger("panelcast.catalog")


def catalog_resources(catalog: DataFrame):
    """Resources with a non-blank url, and an observation counting skipped entries.

    The ``skipped`` count is available from the observation once the result
    has been computed.
    """
    has_url = F.col("url").isNotNull() & (F.length(F.trim("url")) > 0)
    obs = Observation("catalog")
    out = (catalog
           .observe(obs, F.count_if(~has_url).alias("skipped"))
           .where(has_url)
           .select("name", "resource_id", "url"))
    return out, obs
