import pytest

from shelfwise.plans import ratings as P
from shelfwise.plans import recommend as RP
from tests._oracle import assert_same

EXACT = [
    (P.impute_ratings_hashed, P.IMPUTE_RATINGS_HASHED_SQL),
    (P.impute_ratings_constant, P.IMPUTE_RATINGS_CONSTANT_SQL),
    (P.positive_ratings, P.POSITIVE_RATINGS_SQL),
    (P.readers_in_age_band, P.READERS_IN_AGE_BAND_SQL),
    (P.ratings_by_age_band, P.RATINGS_BY_AGE_BAND_SQL),
    (P.co_rating_pairs, P.CO_RATING_PAIRS_SQL),
    (P.pair_moments, P.PAIR_MOMENTS_SQL),
    (P.item_similarities, P.ITEM_SIMILARITIES_SQL),
    (P.item_neighbor_edges, P.ITEM_NEIGHBOR_EDGES_SQL),
    (P.similarities_by_age_band, P.SIMILARITIES_BY_AGE_BAND_SQL),
    (P.rating_distribution, P.RATING_DISTRIBUTION_SQL),
    (P.book_rating_counts, P.BOOK_RATING_COUNTS_SQL),
    (P.user_pair_counts, P.USER_PAIR_COUNTS_SQL),
    (P.orphan_ratings, P.ORPHAN_RATINGS_SQL),
    (P.repeated_ratings, P.REPEATED_RATINGS_SQL),
    (P.readers_age_band_counts, P.READERS_AGE_BAND_COUNTS_SQL),
    (RP.dedupe_books, RP.DEDUPE_BOOKS_SQL),
    (RP.lookup_books, RP.LOOKUP_BOOKS_SQL),
    (RP.similar_pairs, RP.SIMILAR_PAIRS_SQL),
    (RP.pair_neighbors, RP.PAIR_NEIGHBORS_SQL),
    (RP.ranked_recommendations, RP.RANKED_RECOMMENDATIONS_SQL),
    (RP.enrich_recommendations, RP.ENRICH_RECOMMENDATIONS_SQL),
    (RP.recommend_books, RP.RECOMMEND_BOOKS_SQL),
    (RP.recommend_books_all_bands, RP.RECOMMEND_BOOKS_ALL_BANDS_SQL),
    (RP.recommend_books_batch, RP.RECOMMEND_BOOKS_BATCH_SQL),
]


@pytest.mark.parametrize("fn,sql", EXACT, ids=[f.__name__ for f, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_rating_query_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    n = assert_same(fn(spark, folder), folder, sql)
    assert n > 0
