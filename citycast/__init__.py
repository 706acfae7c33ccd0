"""citycast: daily city-forecast loads as Spark jobs.

Stored web pages (a country ranking page and per-country city listings) and
stored JSON forecast responses are parsed, validated, flattened, enriched with
continents and loaded into typed tables, with explicit policies for bad pages,
bad documents, bad rows and bad files.
"""

__version__ = "0.1.0"
