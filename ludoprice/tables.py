"""Names and loading of the stored and landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Landed raw responses.
CATALOG_PAGES = "catalog_pages"
SEARCH_RESPONSES = "search_responses"
OFFER_RESPONSES = "offer_responses"
DEAL_RESPONSES = "deal_responses"
STOREFRONT_RESPONSES = "storefront_responses"
SHOP_LISTINGS = "shop_listings"
SHOP_HTML = "shop_html"
#: Stored tables the jobs merge into.
GAME_ROWS = "game_rows"
PRICE_ROWS = "price_rows"
INGEST_CURSOR = "ingest_cursor"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
