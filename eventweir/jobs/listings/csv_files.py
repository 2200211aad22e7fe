"""Listings that sellers deliver as headerless CSV files."""

from pyspark.sql import DataFrame, SparkSession

from eventweir.jobs.listings.prices import LISTINGS_VIEW, register_listings_view
from eventweir.sources.csv_table import CsvColumn, CsvTable

LISTING_COLUMNS = [
    CsvColumn("seq", "BIGINT"),
    CsvColumn("item_id", "STRING"),
    CsvColumn("item_type", "STRING"),
    CsvColumn("eventtime", "STRING"),
    CsvColumn("price", "DOUBLE"),
]


def register_listing_files(
    spark: SparkSession, path: str, view: str = LISTINGS_VIEW, multi_line: bool = False
) -> DataFrame:
    """Register the CSV files under ``path`` as ``view`` and return the DataFrame.

    ``listed_at`` is a computed column, derived on read, and is null for unparseable timestamps.
    Large files are split across tasks unless ``multi_line`` allows line breaks inside values.
    """
    return register_listings_view(
        CsvTable(path, LISTING_COLUMNS, multi_line).read(spark), view
    ).rows
