"""Reading delimited text exports with a header row.

Columns are read as text and bound to a record type by header name
(case-insensitive), then cast; nothing is inferred, so ids made only of
digits keep their leading zeros and the text ``NULL`` stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.tables import BOOK_RATINGS, BOOKS, GAME_SALES, READERS, conform

# Header names of the public export formats, mapped to the record columns.
SALES_RENAME = {
    "Rank": "sale_id",
    "Name": "name",
    "Platform": "platform",
    "Year": "year",
    "Genre": "genre",
    "Publisher": "publisher",
    "NA_Sales": "na_sales",
    "EU_Sales": "eu_sales",
    "JP_Sales": "jp_sales",
    "Other_Sales": "other_sales",
}
RATINGS_RENAME = {"User-ID": "user_id", "UserID": "user_id", "ISBN": "isbn", "Book-Rating": "book_rating",
                  "BookRating": "book_rating"}
BOOKS_RENAME = {
    "ISBN": "isbn",
    "Book-Title": "book_title",
    "BookTitle": "book_title",
    "Book-Author": "book_author",
    "BookAuthor": "book_author",
    "Year-Of-Publication": "year_of_publication",
    "YearOfPublication": "year_of_publication",
    "Publisher": "publisher",
    "Image-URL-S": "image_url_s",
    "ImageURLS": "image_url_s",
    "Image-URL-M": "image_url_m",
    "ImageURLM": "image_url_m",
    "Image-URL-L": "image_url_l",
    "ImageURLL": "image_url_l",
}
READERS_RENAME = {"User-ID": "user_id", "UserID": "user_id", "Location": "location", "Age": "age"}


def read_delimited(spark: SparkSession, path: str, sep: str = ",", infer: bool = False) -> DataFrame:
    """Read delimited files with a header; every column is text unless ``infer`` is set.

    A row with more or fewer fields than the header raises.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", bool(infer))
        .option("mode", "FAILFAST")
        .option("columnPruning", False)  # rows are only checked if all their fields are read
        .csv(path)
    )


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """A comma-separated sales listing export as ``game_sales`` records."""
    return conform(read_delimited(spark, path, ","), GAME_SALES, SALES_RENAME)


def read_ratings_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """A rating export (semicolon-separated by default) as ``book_ratings`` records."""
    return conform(read_delimited(spark, path, sep), BOOK_RATINGS, RATINGS_RENAME)


def read_books_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """A book catalogue export as ``books`` records."""
    return conform(read_delimited(spark, path, sep), BOOKS, BOOKS_RENAME)


def read_readers_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """A reader export as ``readers`` records (age stays text)."""
    return conform(read_delimited(spark, path, sep), READERS, READERS_RENAME)
