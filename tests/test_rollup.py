"""Subtotals of ratings count every user once in each group."""

from reelstat.operators.rollup import ratings_rollup


def test_users_are_marked_before_subtotals_multiply_rows(spark):
    # Made-up ratings: one user rates two movies of a year that share a genre, one of them twice.
    movies = spark.createDataFrame([(1, "A (1999)", "Drama|War"), (2, "B (1999)", "Drama")], "movie_id long, title string, genres string")
    ratings = spark.createDataFrame(
        [(7, 1, 4.0, 0), (7, 1, 2.0, 0), (7, 2, 3.0, 40 * 86400), (8, 2, 5.0, 0)],
        "user_id long, movie_id long, rating double, ts long")
    found = ratings_rollup(ratings, movies)
    rows = {(r.level, r.genre, r.month and r.month.month): (r.n_ratings, r.n_users, r.avg_rating) for r in found.collect()}
    assert rows == {
        (3, "Drama", 1): (3, 2, 11 / 3), (3, "Drama", 2): (1, 1, 3.0), (3, "War", 1): (2, 1, 3.0),
        (2, "Drama", None): (4, 2, 3.5), (2, "War", None): (2, 1, 3.0), (1, None, None): (4, 2, 3.5), (0, None, None): (4, 2, 3.5)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    multiplied = [line for line in plan.splitlines() if "Expand [" in line]
    assert multiplied and not any("user_id" in line for line in multiplied)
