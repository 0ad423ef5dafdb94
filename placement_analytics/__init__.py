"""Governance reporting for main-slider advertising placements on Spark.

The library answers one operational question — which line items are live in the
main slider placement right now, in which priority cluster, and with what
delivery — and builds the feed, dashboard figures and data audits around it.
Every job is a function from DataFrames (or table paths) to a DataFrame, so
Catalyst plans the whole pipeline and nothing passes through the driver.
"""

from placement_analytics.config import (
    CLUSTER_CATALOGUE,
    PERIODS,
    ROS_FILTERS,
    SITE_CODES,
    TIME_WINDOWS,
)

__all__ = ["CLUSTER_CATALOGUE", "PERIODS", "ROS_FILTERS", "SITE_CODES", "TIME_WINDOWS"]
