"""Jobs that put the catalogue in order: one spelling per isbn, one work for all its editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.editions import works
from shelfwise.operators.isbn import with_canonical_isbn
from shelfwise.operators.recommend import dedupe_books
from shelfwise.session import pinned, scratch_path
from shelfwise.sources.snapshots import new_run_id, read_snapshot, write_snapshot
from shelfwise.sources.tables import read_table


def run_canonical_isbn(spark: SparkSession, ratings: DataFrame, books: DataFrame, out: str) -> dict[str, str]:
    """Write the ratings of catalogue books as ``catalogue_ratings``, under their canonical isbn, and the others as ``ratings_quarantine``."""
    run_id = new_run_id()
    told = pinned(with_canonical_isbn(ratings, books), "canonical-isbns")
    found = told.where("in_catalogue").selectExpr("user_id", "canonical_isbn AS isbn", "book_rating", "isbn AS delivered_isbn")
    return {
        "catalogue_ratings": write_snapshot(found, out, "catalogue_ratings", run_id),
        "ratings_quarantine": write_snapshot(told.where("NOT in_catalogue").drop("in_catalogue"), out, "ratings_quarantine", run_id),
    }


def canonical_isbn_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating with its canonical isbn, and whether the catalogue has that book."""
    out = scratch_path(spark, "canonical-isbn")
    run_canonical_isbn(spark, read_table(spark, folder, "book_ratings"), read_table(spark, folder, "books"), out)
    found = read_snapshot(spark, out, "catalogue_ratings").selectExpr("user_id", "delivered_isbn AS isbn", "isbn AS canonical_isbn", "book_rating", "true AS in_catalogue")
    rest = read_snapshot(spark, out, "ratings_quarantine").selectExpr("user_id", "isbn", "canonical_isbn", "book_rating", "false AS in_catalogue")
    return found.unionAll(rest)


def book_editions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the work that each isbn of the catalogue belongs to."""
    out = scratch_path(spark, "book-editions")
    write_snapshot(works(dedupe_books(read_table(spark, folder, "books"))), out, "works")
    return read_snapshot(spark, out, "works")
