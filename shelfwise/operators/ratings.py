"""Rating-table operators: imputation, positive cut, age bands and profiles.

Ratings are long-form ``(user_id, isbn, book_rating)`` rows; 0 means the
reader gave no score.  Joins against the readers table are semi/anti joins,
so a repeated reader row can never multiply ratings, and Spark is free to
broadcast the (filtered) readers side when its runtime size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.exprs import AGE_BANDS, UNKNOWN_AGE, age_band_of, in_age_band, seeded_hash32

RATING_COLUMNS = ("user_id", "isbn", "book_rating")


def impute_hashed(ratings: DataFrame, seed: int = 42, rating: str = "book_rating") -> DataFrame:
    """Replace each 0 rating by a repeatable score 1..10 drawn from md5(seed|user|isbn).

    Other values, null included, pass through.  The fill depends only on the
    row's key, so it is the same on every run and every partitioning.
    """
    fill = (F.pmod(seeded_hash32(F.lit(str(seed)), F.col("user_id"), F.col("isbn")), F.lit(10)) + 1).cast("int")
    return ratings.withColumn(rating, F.when(F.col(rating) == 0, fill).otherwise(F.col(rating)))


def impute_constant(ratings: DataFrame, constant: int, rating: str = "book_rating") -> DataFrame:
    """Replace every 0 rating by one constant in 1..10 (one run of a random-per-run fill)."""
    if not 1 <= int(constant) <= 10:
        raise ValueError("constant must be between 1 and 10")
    return ratings.withColumn(
        rating, F.when(F.col(rating) == 0, F.lit(int(constant))).otherwise(F.col(rating))
    )


def impute(ratings: DataFrame, seed: int = 42, constant: int | None = None) -> DataFrame:
    """Hashed fill by default, a constant fill when ``constant`` is given."""
    return impute_hashed(ratings, seed) if constant is None else impute_constant(ratings, constant)


def positive(ratings: DataFrame, min_rating: int = 4, rating: str = "book_rating") -> DataFrame:
    """Ratings at or above the cut-off; null ratings are dropped."""
    return ratings.where(F.col(rating) >= F.lit(min_rating))


def readers_in_band(readers: DataFrame, band: int) -> DataFrame:
    """Readers whose age text puts them in ``band``; the unknown-age token is in every band."""
    return readers.where(in_age_band("age", band))


def ratings_in_band(ratings: DataFrame, readers: DataFrame, band: int | None) -> DataFrame:
    """Ratings of readers in ``band``; any other band value keeps every rating.

    A left-semi join: ratings are never multiplied, and raters without a
    readers row are dropped only when a band applies.
    """
    if band not in {b for b, _, _ in AGE_BANDS}:
        return ratings
    band_readers = readers_in_band(readers, band).select("user_id")
    return ratings.join(band_readers, "user_id", "left_semi")


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Row count and share per rating value (null is a value of its own)."""
    counts = ratings.groupBy("book_rating").agg(F.count(F.lit(1)).alias("n_ratings"))
    total = ratings.agg(F.count(F.lit(1))).scalar()
    return counts.select("book_rating", "n_ratings", (F.col("n_ratings") / total).alias("share"))


def book_rating_counts(ratings: DataFrame, min_rating: int = 4) -> DataFrame:
    """Per isbn: rows, zeros, positives, distinct raters and the mean explicit score."""
    r = F.col("book_rating")
    return ratings.groupBy("isbn").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_if(r == 0).alias("n_zero"),
        F.count_if(r >= min_rating).alias("n_positive"),
        F.countDistinct("user_id").alias("n_raters"),
        F.avg(F.when((r >= 1) & (r <= 10), r)).alias("mean_explicit"),
    )


def user_pair_counts(ratings: DataFrame, min_rating: int = 4) -> DataFrame:
    """Per rater: kept positive rows and the number of co-rating pairs they produce.

    Pairs are n*(n-1)/2 less m*(m-1)/2 for each book kept m times (equal
    books never pair).  Computed from per-(user, isbn) counts, so the
    quadratic pair set is never built.
    """
    per_book = positive(ratings, min_rating).groupBy("user_id", "isbn").agg(F.count(F.lit(1)).alias("m"))
    agg = per_book.groupBy("user_id").agg(
        F.sum("m").alias("n_kept"),
        F.sum(F.col("m") * (F.col("m") - 1) / 2).alias("_same"),
    )
    return agg.select(
        "user_id",
        F.col("n_kept").cast("bigint").alias("n_kept"),
        (F.col("n_kept") * (F.col("n_kept") - 1) / 2 - F.col("_same")).cast("bigint").alias("n_pairs"),
    )


def orphan_ratings(ratings: DataFrame, books: DataFrame, readers: DataFrame) -> DataFrame:
    """Ratings whose isbn is missing from the catalogue or whose rater has no readers row.

    Each side is reduced to its distinct keys before a left join on that key;
    the flags are whether the join found a match.
    """
    book_keys = books.select("isbn").distinct().withColumn("_has_book", F.lit(True))
    reader_keys = readers.select("user_id").distinct().withColumn("_has_reader", F.lit(True))
    flagged = ratings.join(book_keys, "isbn", "left").join(reader_keys, "user_id", "left")
    missing_book = F.col("_has_book").isNull()
    missing_reader = F.col("_has_reader").isNull()
    return flagged.where(missing_book | missing_reader).select(
        "user_id",
        "isbn",
        "book_rating",
        missing_book.alias("missing_book"),
        missing_reader.alias("missing_reader"),
    )


def repeated_ratings(ratings: DataFrame) -> DataFrame:
    """(user_id, isbn) keys occurring more than once, with whether their ratings disagree."""
    agg = ratings.groupBy("user_id", "isbn").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("book_rating").alias("n_values"),
        F.min("book_rating").alias("min_rating"),
        F.max("book_rating").alias("max_rating"),
    )
    return agg.where(F.col("n_rows") > 1).withColumn("conflicting", F.col("n_values") > 1)


def age_band_counts(readers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Readers, unknown-age readers and ratings per age band; all bands present.

    Each reader maps to the bands it belongs to (its numeric band, or all
    three for the unknown-age token) with ``explode`` -- at most three rows
    per reader -- and ratings are matched to readers by a join on user_id.
    """
    bands = F.array(*[F.lit(b) for b, _, _ in AGE_BANDS])
    unknown = F.col("age") == F.lit(UNKNOWN_AGE)
    band_of = age_band_of("age")
    reader_bands = readers.select(
        "user_id",
        F.coalesce(unknown, F.lit(False)).alias("unknown"),
        F.explode(
            F.when(unknown, bands).when(band_of.isNotNull(), F.array(band_of)).otherwise(F.array().cast("array<int>"))
        ).alias("age_band"),
    )
    per_reader = reader_bands.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("n_readers"), F.count_if("unknown").alias("n_unknown")
    )
    rating_users = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_rating = (
        rating_users.join(reader_bands.select("user_id", "age_band"), "user_id")
        .groupBy("age_band")
        .agg(F.sum("_n").alias("n_ratings"))
    )
    spark = readers.sparkSession
    all_bands = spark.createDataFrame([(b,) for b, _, _ in AGE_BANDS], "age_band int")
    return (
        all_bands.join(per_reader, "age_band", "left")
        .join(per_rating, "age_band", "left")
        .select(
            F.col("age_band").cast("int"),
            F.coalesce("n_readers", F.lit(0)).cast("bigint").alias("n_readers"),
            F.coalesce("n_unknown", F.lit(0)).cast("bigint").alias("n_unknown"),
            F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
        )
    )


def approx_distinct_raters(ratings: DataFrame, log2_size: int = 14) -> DataFrame:
    """Per isbn, a HyperLogLog estimate of distinct raters and the exact row count.

    A sketch grows with the raters it has seen, up to two to the power of
    ``log2_size`` bytes, so the many books with few raters cost little.
    """
    return ratings.groupBy("isbn").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_size)).alias("n_raters"),
        F.count(F.lit(1)).alias("n_ratings"),
    )


def with_age_bands(
    ratings: DataFrame, readers: DataFrame, bands: tuple[int, ...] = (1, 2, 3), unfiltered_band: int | None = None
) -> DataFrame:
    """Ratings tagged with every age band their rater belongs to, as ``age_band``.

    A rating appears once per band (at most three, plus ``unfiltered_band``
    when given, which every rating joins, raters without a readers row
    included).  This lets one pass compute per-band results that would
    otherwise need a scan per band.
    """
    member = [F.when(in_age_band("age", b), F.lit(b)) for b in bands]
    reader_bands = readers.select("user_id", F.filter(F.array(*member), lambda x: x.isNotNull()).alias("_bands"))
    tagged = ratings.join(reader_bands, "user_id", "left" if unfiltered_band is not None else "inner")
    arr = F.coalesce(F.col("_bands"), F.array().cast("array<int>"))
    if unfiltered_band is not None:
        arr = F.concat(F.array(F.lit(unfiltered_band)), arr)
    return tagged.select(*ratings.columns, F.explode(arr).alias("age_band"))


def country_of(location: str = "location"):
    """The country part of a ``city, region, country`` location: last part, trimmed, lower-case; empty is null."""
    last = F.lower(F.trim(F.element_at(F.split(F.col(location), ","), -1)))
    return F.when(last != "", last)


def country_report(readers: DataFrame, ratings: DataFrame, min_rating: int = 4) -> DataFrame:
    """Per reader country: readers, their ratings, positive ratings and the positive share.

    Ratings are first reduced to one row per rater (partial-aggregated), so
    the join to readers is one row per reader whatever a rater's volume.
    Ratings of raters without a readers row are not counted.
    """
    r = F.col("book_rating")
    per_user = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(r >= min_rating).alias("_p")
    )
    located = readers.select("user_id", country_of().alias("country"))
    joined = located.join(per_user, "user_id", "left")
    agg = joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_readers"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_ratings"),
        F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("n_positive"),
    )
    return agg.withColumn("positive_share", F.try_divide(F.col("n_positive"), F.nullif(F.col("n_ratings"), F.lit(0))))
