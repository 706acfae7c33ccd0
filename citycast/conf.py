"""Session settings the jobs are planned for on a cluster.

Adaptive execution re-plans joins from measured sizes and splits skewed
partitions (one city may hold a large share of all responses). Listing pages
are tens of kilobytes each, so Arrow batches sent to the HTML parser are kept
to a thousand rows.
"""

from __future__ import annotations

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def apply(builder):
    """Add the recommended settings to a ``SparkSession.builder``."""
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    return builder
