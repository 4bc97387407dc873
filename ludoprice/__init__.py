"""Catalog ingestion, title matching and best-price analytics on Spark.

The library turns landed catalog API pages and price-source responses into
stored tables, matches catalog titles to shop listings, keeps the cheapest
matching offer per game and reports on coverage and match quality.  Every
operator is a plain function over DataFrames or Columns, so jobs compose them
into one lazy plan that Catalyst optimises as a whole.
"""

from datetime import datetime

#: Default "current time" of the jobs; every operator takes ``now`` as a parameter.
DEFAULT_NOW = datetime(2024, 3, 1, 0, 0, 0)

__all__ = ["DEFAULT_NOW"]
