"""The contrarian analysis and its stages.

1. Top movies: among catalogued movies with at least R current ratings, the M
   with the highest average, ties to the newer release, then the title, then
   the movie id.
2. Contrarian users: among users who rated every top movie, the U with the
   lowest average over those movies, ties to the lower user id.
3. Favourites: each contrarian's catalogued movie with their highest stars,
   ties to the newer release, then the title, then the movie id.

Every stage is a lazy plan.  The heavy work is two aggregations over the
ratings (per movie, then per user restricted to the top movies); the top-M
and top-U lists are bounded by their parameters, so they are broadcast, and
the per-user choices are aggregations combined map-side, so a heavy user never
sits whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.order import contrarian_order, favourite_key, movie_rank_order
from marquee.operators.current import CURRENT_RATINGS_SQL, current_ratings
from marquee.operators.division import covers_all, covers_some
from marquee.operators.ranking import check_positive, min_support, movie_stats, top_k

DEFAULT_R = 50
DEFAULT_M = 5
DEFAULT_U = 25

CANDIDATE_COLUMNS = ["user_id", "movie_id", "rating", "title", "release_year", "rating_date"]
FAVOURITE_COLUMNS = ["user_id", "movie_id", "title", "release_year", "rating_date"]
REPORT_COLUMNS = ["user_id", "title", "release_year", "rating_date"]


def catalogue(titles: DataFrame) -> DataFrame:
    return titles.select("movie_id", "release_year", "title")


def movies_min_support(current: DataFrame, min_ratings: int = DEFAULT_R) -> DataFrame:
    """Movies with at least ``min_ratings`` current ratings: movie_id, n_ratings."""
    check_positive(min_ratings=min_ratings)
    stats = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return min_support(stats, min_ratings)


def leaderboard(current: DataFrame, titles: DataFrame, min_ratings: int = DEFAULT_R) -> DataFrame:
    """Catalogued movies with enough ratings and their mean stars, unranked.

    The ratings are aggregated before the catalogue join, so the join sees one
    row per movie.
    """
    check_positive(min_ratings=min_ratings)
    stats = min_support(movie_stats(current), min_ratings)
    return stats.join(catalogue(titles), "movie_id").select(
        "movie_id", "n_ratings", "avg_rating", "release_year", "title"
    )


def movie_leaderboard(current: DataFrame, titles: DataFrame, min_ratings: int = DEFAULT_R) -> DataFrame:
    """The leaderboard numbered by the movie order (rank_no is unique).

    The ranking window is global, which is fine because the leaderboard has
    at most one row per catalogued movie.
    """
    board = leaderboard(current, titles, min_ratings)
    return board.withColumn("rank_no", F.row_number().over(Window.orderBy(*movie_rank_order())))


def top_movies(
    current: DataFrame, titles: DataFrame, min_ratings: int = DEFAULT_R, n_movies: int = DEFAULT_M
) -> DataFrame:
    """The first ``n_movies`` of the leaderboard: rank_no, movie_id, title, release_year, avg_rating, n_ratings."""
    check_positive(n_movies=n_movies)
    top = top_k(leaderboard(current, titles, min_ratings), movie_rank_order(), n_movies)
    return top.select("rank_no", "movie_id", "title", "release_year", "avg_rating", "n_ratings")


def cohort(current: DataFrame, top: DataFrame) -> DataFrame:
    """Users with a current rating of every top movie: user_id, n_rated, avg_rating.

    The average covers the top movies only.
    """
    return covers_all(current, top, key="user_id", member="movie_id", value="rating")


def users_rated_all(current: DataFrame, top: DataFrame) -> DataFrame:
    return cohort(current, top).select("user_id", "n_rated")


def cohort_average(current: DataFrame, top: DataFrame) -> DataFrame:
    return cohort(current, top).select("user_id", "avg_rating")


def partial_top_raters(current: DataFrame, top: DataFrame) -> DataFrame:
    """Users who rated at least one but not every top movie: user_id, n_rated."""
    return covers_some(current, top, key="user_id", member="movie_id")


def contrarian_users(cohort_df: DataFrame, n_users: int = DEFAULT_U) -> DataFrame:
    """The ``n_users`` lowest cohort averages: rank_no, user_id, avg_rating."""
    check_positive(n_users=n_users)
    top = top_k(cohort_df.select("user_id", "avg_rating"), contrarian_order(), n_users)
    return top.select("rank_no", "user_id", "avg_rating")


def top_starred_candidates(current: DataFrame, titles: DataFrame, users: DataFrame) -> DataFrame:
    """Every catalogued movie a listed user gave their own highest stars.

    ``users`` is a bounded list (the contrarians), broadcast to restrict the
    ratings without a shuffle.  The highest stars are taken over all of the
    user's movies, catalogued or not, so a user whose top-starred movies are
    all uncatalogued has no candidates.
    """
    scope = current.join(F.broadcast(users.select("user_id")), "user_id")
    maxes = scope.groupBy("user_id").agg(F.max("rating").alias("max_stars"))
    top_starred = scope.join(F.broadcast(maxes), "user_id").where(F.col("rating") == F.col("max_stars"))
    return top_starred.join(catalogue(titles), "movie_id").select(*CANDIDATE_COLUMNS)


def _favourite_from_key(grouped: DataFrame, key: str = "fav") -> DataFrame:
    return grouped.select(
        "user_id",
        F.col(f"{key}.movie_id").alias("movie_id"),
        F.col(f"{key}.title").alias("title"),
        (-F.col(f"{key}.neg_year")).alias("release_year"),
        F.col(f"{key}.rating_date").alias("rating_date"),
    )


def favourite_movies(candidates: DataFrame) -> DataFrame:
    """One favourite per user: newest release, then title, then movie id."""
    grouped = candidates.groupBy("user_id").agg(F.min(favourite_key("rating_date")).alias("fav"))
    return _favourite_from_key(grouped)


def split_unique_and_tied(candidates: DataFrame) -> DataFrame:
    """Per user: n_candidates, is_tied and the sole candidate's movie id."""
    grouped = candidates.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_candidates"), F.min("movie_id").alias("first_movie")
    )
    return grouped.select(
        "user_id",
        "n_candidates",
        (F.col("n_candidates") > 1).alias("is_tied"),
        F.when(F.col("n_candidates") == 1, F.col("first_movie")).alias("sole_movie_id"),
    )


def _latest_year_candidates(candidates: DataFrame) -> DataFrame:
    """Candidates of tied users at their latest release year, with counts.

    The latest year is the highest known year, or null when every candidate's
    year is unknown; a null year matches only a null latest year.
    """
    per_user = candidates.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_candidates"), F.max("release_year").alias("latest_year")
    )
    tied = per_user.where(F.col("n_candidates") > 1)
    at_latest = candidates.join(tied, "user_id").where(
        F.col("release_year").eqNullSafe(F.col("latest_year"))
    )
    return at_latest


def tie_break_by_year(candidates: DataFrame) -> DataFrame:
    """Tied users with exactly one candidate at their latest release year."""
    at_latest = _latest_year_candidates(candidates)
    grouped = at_latest.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_at_latest"), F.min(favourite_key("rating_date")).alias("fav")
    )
    return _favourite_from_key(grouped.where(F.col("n_at_latest") == 1))


def tie_break_by_title(candidates: DataFrame) -> DataFrame:
    """Tied users with several candidates at their latest year: the first title."""
    at_latest = _latest_year_candidates(candidates)
    grouped = at_latest.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_at_latest"), F.min(favourite_key("rating_date")).alias("fav")
    )
    return _favourite_from_key(grouped.where(F.col("n_at_latest") > 1))


def contrarian_stages(
    ratings: DataFrame,
    titles: DataFrame,
    min_ratings: int = DEFAULT_R,
    n_movies: int = DEFAULT_M,
    n_users: int = DEFAULT_U,
) -> dict[str, DataFrame]:
    """All stages of the analysis over a raw rating history, keyed by name."""
    check_positive(min_ratings=min_ratings, n_movies=n_movies, n_users=n_users)
    current = current_ratings(ratings)
    top = top_movies(current, titles, min_ratings, n_movies)
    group = cohort(current, top)
    contrarians = contrarian_users(group, n_users)
    candidates = top_starred_candidates(current, titles, contrarians)
    favourites = favourites_of(current, titles, contrarians).select(*FAVOURITE_COLUMNS)
    return {
        "current": current,
        "top_movies": top,
        "cohort": group,
        "contrarians": contrarians,
        "candidates": candidates,
        "favourites": favourites,
    }


def contrarian_report(
    ratings: DataFrame,
    titles: DataFrame,
    min_ratings: int = DEFAULT_R,
    n_movies: int = DEFAULT_M,
    n_users: int = DEFAULT_U,
) -> DataFrame:
    """The report: user_id, title, release_year, rating_date; at most U rows."""
    stages = contrarian_stages(ratings, titles, min_ratings, n_movies, n_users)
    return stages["favourites"].select(*REPORT_COLUMNS)


def contrarian_report_sweep(
    ratings: DataFrame, titles: DataFrame, settings: list[tuple[int, int, int]]
) -> DataFrame:
    """The report for several (R, M, U) settings, tagged with r, m and u.

    All settings share one reduction of the history to current ratings; the
    plan reuses its shuffle output instead of recomputing it per setting.
    """
    if not settings:
        raise ValueError("settings must name at least one (R, M, U) triple")
    current = current_ratings(ratings)
    parts = []
    for r, m, u in settings:
        check_positive(min_ratings=r, n_movies=m, n_users=u)
        top = top_movies(current, titles, r, m)
        contrarians = contrarian_users(cohort(current, top), u)
        favourites = favourites_of(current, titles, contrarians)
        parts.append(
            favourites.select(
                F.lit(r).alias("r"), F.lit(m).alias("m"), F.lit(u).alias("u"), *REPORT_COLUMNS
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def contrarian_loved_movies(favourites: DataFrame) -> DataFrame:
    """Movies chosen as favourite, with how many contrarians chose each."""
    return favourites.groupBy("movie_id").agg(
        F.first("title").alias("title"),
        F.first("release_year").alias("release_year"),
        F.count(F.lit(1)).alias("n_contrarians"),
    )


def favourites_of(current: DataFrame, titles: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Each user's favourite with the project's tie rules, in one aggregation.

    One aggregation per user finds both the highest stars over every movie
    and the best catalogued candidate, keyed so that ``min`` prefers more
    stars, then the favourite order.  A user keeps a row only when that
    candidate carries their overall highest stars.  Partial aggregation keeps
    heavy users spread over many tasks.  ``users``, when given, is a bounded
    list (the contrarians) that restricts the ratings through a broadcast.

    Returns user_id, movie_id, title, release_year, rating, rating_date.
    """
    scope = current if users is None else current.join(F.broadcast(users.select("user_id")), "user_id")
    rated = scope.join(catalogue(titles), "movie_id", "left")
    key = F.struct(
        (-F.col("rating").cast("long")).alias("neg_rating"),
        F.col("release_year").isNull().alias("unknown_year"),
        (-F.col("release_year")).alias("neg_year"),
        F.col("title").alias("title"),
        F.col("movie_id").alias("movie_id"),
        F.col("rating_date").alias("rating_date"),
    )
    grouped = rated.groupBy("user_id").agg(
        F.max("rating").alias("max_stars"),
        F.min(F.when(F.col("title").isNotNull(), key)).alias("fav"),
    )
    kept = grouped.where(-F.col("fav.neg_rating") == F.col("max_stars"))
    return kept.select(
        "user_id",
        F.col("fav.movie_id").alias("movie_id"),
        F.col("fav.title").alias("title"),
        (-F.col("fav.neg_year")).alias("release_year"),
        F.col("max_stars").alias("rating"),
        F.col("fav.rating_date").alias("rating_date"),
    )


def all_user_favourites(current: DataFrame, titles: DataFrame) -> DataFrame:
    """Each user's favourite over the whole user base."""
    return favourites_of(current, titles)


def tied_average_groups(board: DataFrame) -> DataFrame:
    """Leaderboard movies sharing an exact average, numbered within each group.

    Grouping is by the double average, which is exact for equal fractions of
    integer sums and counts.
    """
    by_avg = Window.partitionBy("avg_rating")
    ordered = by_avg.orderBy(*movie_rank_order()[1:])
    sized = board.withColumn("group_size", F.count(F.lit(1)).over(by_avg))
    return sized.where(F.col("group_size") > 1).select(
        "movie_id",
        "avg_rating",
        "group_size",
        F.row_number().over(ordered).alias("pos_in_group"),
    )


def top_movie_cut_ties(ranked_board: DataFrame, n_movies: int = DEFAULT_M) -> DataFrame:
    """Movies whose average equals the M-th movie's, flagged when inside the cut."""
    check_positive(n_movies=n_movies)
    cut = ranked_board.where(F.col("rank_no") == n_movies).select(F.col("avg_rating").alias("cut_avg"))
    tied = ranked_board.join(F.broadcast(cut), F.col("avg_rating") == F.col("cut_avg"))
    return tied.select(
        "movie_id",
        "avg_rating",
        "release_year",
        "title",
        (F.col("rank_no") <= n_movies).alias("selected"),
    )


def contrarian_cut_ties(cohort_df: DataFrame, n_users: int = DEFAULT_U) -> DataFrame:
    """Cohort users whose average equals the U-th contrarian's, flagged when selected.

    The cut is read off the top-U list (bounded by U), so the cohort itself is
    never sorted globally; it is only filtered on the cut's exact average.
    """
    top = contrarian_users(cohort_df, n_users)
    cut = top.agg(F.max("avg_rating").alias("cut_avg"), F.count(F.lit(1)).alias("n_top")).where(
        F.col("n_top") == n_users
    )
    tied = cohort_df.join(F.broadcast(cut.select("cut_avg")), F.col("avg_rating") == F.col("cut_avg"))
    chosen = top.select("user_id", F.lit(True).alias("selected"))
    return tied.join(F.broadcast(chosen), "user_id", "left").select(
        "user_id", "avg_rating", F.coalesce("selected", F.lit(False)).alias("selected")
    )


def cohort_size_by_m(current: DataFrame, titles: DataFrame, min_ratings: int = DEFAULT_R, max_m: int = 10) -> DataFrame:
    """For m = 1..max_m: how many top movies exist (n_top) and how many users rated all of them.

    One pass over the ratings: each user's ratings of the first ``max_m``
    movies are folded into a bit mask of ranks, whose run of low one-bits is
    the longest prefix of the ranking the user fully rated.  A user counts
    for every m whose n_top is within that prefix.
    """
    check_positive(min_ratings=min_ratings, max_m=max_m)
    if max_m > 62:
        raise ValueError("max_m must be at most 62")
    top = top_k(leaderboard(current, titles, min_ratings), movie_rank_order(), max_m)
    rated = current.join(F.broadcast(top.select("movie_id", "rank_no")), "movie_id")
    masks = rated.groupBy("user_id").agg(
        F.sum(F.expr("shiftleft(1L, rank_no - 1)")).alias("mask")
    )
    prefix = masks.select(
        F.bit_count(F.expr("((mask + 1) & ~mask) - 1")).cast("int").alias("prefix")
    )
    per_prefix = prefix.groupBy("prefix").agg(F.count(F.lit(1)).alias("n"))
    # A user whose prefix is p rated all of the first k movies for every
    # k <= p; spreading the (at most max_m + 1) prefix counts over those k
    # gives the number of users per k without touching the users again.
    per_k = (
        per_prefix.where(F.col("prefix") >= 1)
        .select(F.explode(F.sequence(F.lit(1), F.col("prefix"))).alias("k"), "n")
        .groupBy("k")
        .agg(F.sum("n").alias("n_users"))
    )
    grid = top.agg(F.count(F.lit(1)).alias("n_board")).select(
        F.explode(F.sequence(F.lit(1), F.lit(max_m))).alias("m"), "n_board"
    )
    grid = grid.select("m", F.least("m", "n_board").cast("int").alias("n_top"))
    joined = grid.join(F.broadcast(per_k), F.col("k") == F.col("n_top"), "left")
    return joined.select(
        F.col("m").cast("int").alias("m"),
        "n_top",
        F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
    )


# ---------------------------------------------------------------------------
# Reference SQL over the tables movie_ratings and movie_titles, used by the
# tests to check the plans above.  ``contrarian_ctes`` states the analysis
# once; the constants below select from it.


def contrarian_ctes(r: int = DEFAULT_R, m: int = DEFAULT_M, u: int = DEFAULT_U, suffix: str = "") -> str:
    s = suffix
    return f"""
movie_stats{s} AS (
  SELECT movie_id, COUNT(*) AS n_ratings, CAST(SUM(rating) AS DOUBLE) / COUNT(*) AS avg_rating
  FROM current_ratings GROUP BY movie_id),
leaderboard{s} AS (
  SELECT s.movie_id, s.n_ratings, s.avg_rating, t.release_year, t.title,
         ROW_NUMBER() OVER (ORDER BY s.avg_rating DESC, t.release_year DESC NULLS LAST,
                                     t.title, s.movie_id) AS rank_no
  FROM movie_stats{s} s JOIN movie_titles t ON s.movie_id = t.movie_id
  WHERE s.n_ratings >= {r}),
top_movies{s} AS (SELECT * FROM leaderboard{s} WHERE rank_no <= {m}),
cohort{s} AS (
  SELECT c.user_id, COUNT(*) AS n_rated, CAST(SUM(c.rating) AS DOUBLE) / COUNT(*) AS avg_rating
  FROM current_ratings c JOIN top_movies{s} t ON c.movie_id = t.movie_id
  GROUP BY c.user_id HAVING COUNT(*) = (SELECT COUNT(*) FROM top_movies{s})),
contrarians{s} AS (
  SELECT * FROM (
    SELECT ROW_NUMBER() OVER (ORDER BY avg_rating, user_id) AS rank_no, user_id, avg_rating
    FROM cohort{s}) x
  WHERE rank_no <= {u}),
contrarian_ratings{s} AS (
  SELECT * FROM current_ratings WHERE user_id IN (SELECT user_id FROM contrarians{s})),
max_stars{s} AS (
  SELECT user_id, MAX(rating) AS max_stars FROM contrarian_ratings{s} GROUP BY user_id),
candidates{s} AS (
  SELECT r.user_id, r.movie_id, r.rating, t.title, t.release_year, r.rating_date
  FROM contrarian_ratings{s} r
  JOIN max_stars{s} x ON r.user_id = x.user_id AND r.rating = x.max_stars
  JOIN movie_titles t ON r.movie_id = t.movie_id),
favourites{s} AS (
  SELECT user_id, movie_id, title, release_year, rating_date FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
                                 ORDER BY release_year DESC NULLS LAST, title, movie_id) AS rn
    FROM candidates{s}) x
  WHERE rn = 1)"""


def _query(body: str, ctes: str | None = None) -> str:
    return f"WITH {CURRENT_RATINGS_SQL},{ctes if ctes is not None else contrarian_ctes()}\n{body}"


MOVIES_MIN_SUPPORT_SQL = _query(
    f"SELECT movie_id, n_ratings FROM movie_stats WHERE n_ratings >= {DEFAULT_R}"
)
MOVIE_LEADERBOARD_SQL = _query(
    "SELECT movie_id, n_ratings, avg_rating, release_year, title, rank_no FROM leaderboard"
)
TOP_MOVIES_SQL = _query(
    "SELECT rank_no, movie_id, title, release_year, avg_rating, n_ratings FROM top_movies"
)
USERS_RATED_ALL_SQL = _query("SELECT user_id, n_rated FROM cohort")
COHORT_AVERAGE_SQL = _query("SELECT user_id, avg_rating FROM cohort")
CONTRARIAN_USERS_SQL = _query("SELECT rank_no, user_id, avg_rating FROM contrarians")
MAX_RATED_MOVIES_SQL = _query(
    "SELECT user_id, movie_id, rating, title, release_year, rating_date FROM candidates"
)
SPLIT_UNIQUE_AND_TIED_SQL = _query(
    """SELECT user_id, COUNT(*) AS n_candidates, COUNT(*) > 1 AS is_tied,
       CASE WHEN COUNT(*) = 1 THEN MIN(movie_id) END AS sole_movie_id
FROM candidates GROUP BY user_id"""
)
_LATEST_YEAR_SQL = """
latest AS (
  SELECT user_id, COUNT(*) AS n_candidates, MAX(release_year) AS latest_year
  FROM candidates GROUP BY user_id HAVING COUNT(*) > 1),
at_latest AS (
  SELECT c.*, COUNT(*) OVER (PARTITION BY c.user_id) AS n_at_latest,
         ROW_NUMBER() OVER (PARTITION BY c.user_id ORDER BY c.title, c.movie_id) AS rn
  FROM candidates c JOIN latest l
    ON c.user_id = l.user_id AND c.release_year IS NOT DISTINCT FROM l.latest_year)"""
TIE_BREAK_BY_YEAR_SQL = _query(
    "SELECT user_id, movie_id, title, release_year, rating_date FROM at_latest WHERE n_at_latest = 1",
    contrarian_ctes() + "," + _LATEST_YEAR_SQL,
)
TIE_BREAK_BY_TITLE_SQL = _query(
    "SELECT user_id, movie_id, title, release_year, rating_date FROM at_latest "
    "WHERE n_at_latest > 1 AND rn = 1",
    contrarian_ctes() + "," + _LATEST_YEAR_SQL,
)
FAVOURITE_MOVIES_SQL = _query(
    "SELECT user_id, movie_id, title, release_year, rating_date FROM favourites"
)
CONTRARIAN_REPORT_SQL = _query("SELECT user_id, title, release_year, rating_date FROM favourites")
CONTRARIAN_LOVED_MOVIES_SQL = _query(
    """SELECT movie_id, MIN(title) AS title, MIN(release_year) AS release_year,
       COUNT(*) AS n_contrarians
FROM favourites GROUP BY movie_id"""
)
PARTIAL_TOP_RATERS_SQL = _query(
    """SELECT c.user_id, COUNT(*) AS n_rated
FROM current_ratings c JOIN top_movies t ON c.movie_id = t.movie_id
GROUP BY c.user_id HAVING COUNT(*) < (SELECT COUNT(*) FROM top_movies)"""
)
TIED_AVERAGE_GROUPS_SQL = _query(
    """SELECT movie_id, avg_rating, group_size, pos_in_group FROM (
  SELECT movie_id, avg_rating,
         COUNT(*) OVER (PARTITION BY avg_rating) AS group_size,
         ROW_NUMBER() OVER (PARTITION BY avg_rating
                            ORDER BY release_year DESC NULLS LAST, title, movie_id) AS pos_in_group
  FROM leaderboard) x
WHERE group_size > 1"""
)
TOP_MOVIE_CUT_TIES_SQL = _query(
    f"""SELECT movie_id, avg_rating, release_year, title, rank_no <= {DEFAULT_M} AS selected
FROM leaderboard
WHERE avg_rating = (SELECT avg_rating FROM leaderboard WHERE rank_no = {DEFAULT_M})"""
)
CONTRARIAN_CUT_TIES_SQL = _query(
    f"""SELECT user_id, avg_rating, pos <= {DEFAULT_U} AS selected FROM (
  SELECT user_id, avg_rating, ROW_NUMBER() OVER (ORDER BY avg_rating, user_id) AS pos
  FROM cohort) x
WHERE avg_rating = (SELECT avg_rating FROM (
  SELECT avg_rating, ROW_NUMBER() OVER (ORDER BY avg_rating, user_id) AS pos FROM cohort) y
  WHERE pos = {DEFAULT_U})"""
)
COHORT_SIZE_BY_M_SQL = _query(
    f"""SELECT CAST(g.m AS INTEGER) AS m, CAST(LEAST(g.m, n.n_board) AS INTEGER) AS n_top,
       (SELECT COUNT(*) FROM (
          SELECT c.user_id FROM current_ratings c
          JOIN leaderboard l ON c.movie_id = l.movie_id
          WHERE l.rank_no <= LEAST(g.m, n.n_board)
          GROUP BY c.user_id
          HAVING COUNT(*) = LEAST(g.m, n.n_board) AND LEAST(g.m, n.n_board) > 0) z) AS n_users
FROM range(1, 11) g(m), (SELECT COUNT(*) AS n_board FROM leaderboard) n"""
)
ALL_USER_FAVOURITES_SQL = f"""WITH {CURRENT_RATINGS_SQL},
max_stars AS (SELECT user_id, MAX(rating) AS max_stars FROM current_ratings GROUP BY user_id),
candidates AS (
  SELECT c.user_id, c.movie_id, t.title, t.release_year, c.rating, c.rating_date
  FROM current_ratings c
  JOIN max_stars m ON c.user_id = m.user_id AND c.rating = m.max_stars
  JOIN movie_titles t ON c.movie_id = t.movie_id)
SELECT user_id, movie_id, title, release_year, rating, rating_date FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
                               ORDER BY release_year DESC NULLS LAST, title, movie_id) AS rn
  FROM candidates) x
WHERE rn = 1"""

SWEEP_SETTINGS = [(50, 5, 25), (10, 3, 5), (100, 10, 25)]
CONTRARIAN_REPORT_SWEEP_SQL = (
    f"WITH {CURRENT_RATINGS_SQL},"
    + ",".join(contrarian_ctes(r, m, u, suffix=f"_{i}") for i, (r, m, u) in enumerate(SWEEP_SETTINGS))
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT {r} AS r, {m} AS m, {u} AS u, user_id, title, release_year, rating_date "
        f"FROM favourites_{i}"
        for i, (r, m, u) in enumerate(SWEEP_SETTINGS)
    )
)


SUPPORT_GRID = [5, 10, 20, 50, 100, 200, 500, 1000]


def support_size_by_r(current: DataFrame, titles: DataFrame, grid: list[int] | None = None) -> DataFrame:
    """For each R of a grid: how many catalogued movies reach R current ratings.

    Pairs with ``cohort_size_by_m`` to choose R: one aggregation gives each
    movie's count, and each count is spread over the grid values it reaches,
    so the ratings are read once whatever the grid size.
    """
    values = sorted(set(grid or SUPPORT_GRID))
    check_positive(**{f"r_{v}": v for v in values})
    counts = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    catalogued = counts.join(catalogue(titles).select("movie_id"), "movie_id", "left_semi")
    reached = catalogued.select(
        F.explode(F.filter(F.array(*[F.lit(v) for v in values]), lambda r: r <= F.col("n"))).alias("r")
    )
    per_r = reached.groupBy("r").agg(F.count(F.lit(1)).alias("n_movies"))
    grid_df = catalogued.sparkSession.createDataFrame([(v,) for v in values], "r int")
    return grid_df.join(F.broadcast(per_r), "r", "left").select(
        F.col("r").cast("int").alias("r"), F.coalesce("n_movies", F.lit(0)).cast("long").alias("n_movies")
    )


SUPPORT_SIZE_BY_R_SQL = f"""WITH {CURRENT_RATINGS_SQL},
counts AS (
  SELECT movie_id, COUNT(*) AS n FROM current_ratings
  WHERE movie_id IN (SELECT movie_id FROM movie_titles) GROUP BY movie_id)
SELECT CAST(g.r AS INTEGER) AS r, (SELECT COUNT(*) FROM counts WHERE n >= g.r) AS n_movies
FROM (SELECT unnest({SUPPORT_GRID}) AS r) g"""


def contrarian_report_history(
    ratings: DataFrame,
    titles: DataFrame,
    cutoffs: list,
    min_ratings: int = DEFAULT_R,
    n_movies: int = DEFAULT_M,
    n_users: int = DEFAULT_U,
) -> DataFrame:
    """The report as it stood at each cutoff: from ratings loaded before it.

    ``cutoffs`` are timestamps; each report sees the rows with ``loaded_at``
    before its cutoff (the filter reaches the Parquet scan), and its rows are
    tagged ``as_of``.  Columns: as_of, user_id, title, release_year,
    rating_date.
    """
    if not cutoffs:
        raise ValueError("cutoffs must name at least one time")
    parts = []
    for cutoff in sorted(cutoffs):
        loaded = ratings.where(F.col("loaded_at") < F.lit(cutoff))
        report = contrarian_report(loaded, titles, min_ratings, n_movies, n_users)
        parts.append(report.select(F.lit(cutoff).cast("timestamp").alias("as_of"), *REPORT_COLUMNS))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def year_end_cutoffs(ratings: DataFrame) -> list:
    """The first instant (UTC) of each year after a year in which rows were loaded.

    One small aggregation; the list grows with the span of load years, not
    with the data.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    years = ratings.agg(F.min(F.year(utc_day)).alias("lo"), F.max(F.year(utc_day)).alias("hi")).first()
    if years["lo"] is None:
        return []
    return [dt.datetime(y + 1, 1, 1, tzinfo=dt.timezone.utc) for y in range(years["lo"], years["hi"] + 1)]
