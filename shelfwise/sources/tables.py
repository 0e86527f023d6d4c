"""Record schemas and readers for the named tables.

Tables are stored one per ``<folder>/<name>.parquet``.  ``read_table`` binds
columns *by name* and casts them to the declared types, so a table written by
another tool with extra columns or wider types still reads as the record the
operators expect.  Projection happens right after the scan, so Parquet column
pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GAME_SALES = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("na_sales", T.DoubleType()),
        T.StructField("eu_sales", T.DoubleType()),
        T.StructField("jp_sales", T.DoubleType()),
        T.StructField("other_sales", T.DoubleType()),
    ]
)

BOOKS = T.StructType(
    [
        T.StructField("isbn", T.StringType()),
        T.StructField("book_title", T.StringType()),
        T.StructField("book_author", T.StringType()),
        T.StructField("year_of_publication", T.IntegerType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("image_url_s", T.StringType()),
        T.StructField("image_url_m", T.StringType()),
        T.StructField("image_url_l", T.StringType()),
    ]
)

READERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("age", T.StringType()),
    ]
)

BOOK_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("isbn", T.StringType()),
        T.StructField("book_rating", T.IntegerType()),
    ]
)

RATING_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("isbn", T.StringType()),
        T.StructField("book_rating", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)

FEED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SEED_BOOKS = T.StructType([T.StructField("isbn", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    "game_sales": GAME_SALES,
    "books": BOOKS,
    "readers": READERS,
    "book_ratings": BOOK_RATINGS,
    "rating_events": RATING_EVENTS,
    "feed_lines": FEED_LINES,
    "seed_books": SEED_BOOKS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, rename: dict[str, str] | None = None) -> DataFrame:
    """Bind ``df``'s columns to ``schema`` by name (case-insensitive) and cast.

    ``rename`` maps a source column name to a schema field name.  A field with
    no source column raises, as a typed read would, and so does a value that
    does not fit its field's type.
    """
    rename = {k.lower(): v for k, v in (rename or {}).items()}
    by_target = {}
    for c in df.columns:
        by_target.setdefault(rename.get(c.lower(), c).lower(), c)
    cols = []
    for field in schema.fields:
        src = by_target.get(field.name.lower())
        if src is None:
            raise ValueError(f"column {field.name!r} missing; have {df.columns}")
        value = F.col(f"`{src}`")
        if df.schema[src].dataType != field.dataType:
            fitted = value.try_cast(field.dataType)
            problem = F.concat(F.lit(f"{field.name} is not {field.dataType.simpleString()}: "), value.cast("string"))
            value = F.when(value.isNotNull() & fitted.isNull(), F.raise_error(problem)).otherwise(fitted)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as its declared record type."""
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df
