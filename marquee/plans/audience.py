"""What sets groups of users apart: contrarians among each other and against the rest, and how long raters stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.current import CURRENT_RATINGS_SQL
from marquee.plans.contrarian import CONTRARIAN_USERS_SQL, MAX_RATED_MOVIES_SQL, catalogue

# A title word: letters with their combining marks, and digits, at least four characters.
TITLE_WORD = r"[\p{L}\p{M}\p{Nd}]{4,}"


def contrarian_agreement(candidates: DataFrame) -> DataFrame:
    """For each two contrarians, how many pairs of their favourites share a release year or a title word.

    ``candidates`` lists every movie that a contrarian gave their own highest
    stars.  Contrarians are few by choice, but one may love very many movies, so
    movie pairs are not listed: matches are counted per year, and only pairs of
    titles with a word in common are formed.  Returns user_a below user_b,
    n_pairs, n_same_year, n_shared_word and n_either.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(f"({TITLE_WORD})"), 1))
    loved = candidates.select("user_id", "movie_id", "release_year", words.alias("words"))
    sizes = loved.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = sizes.alias("a").join(sizes.alias("b"), F.col("a.user_id") < F.col("b.user_id")).select(
        F.col("a.user_id").alias("user_a"), F.col("b.user_id").alias("user_b"), (F.col("a.n") * F.col("b.n")).alias("n_pairs"))

    years = loved.where("release_year IS NOT NULL").groupBy("release_year", "user_id").agg(F.count(F.lit(1)).alias("n"))
    by_year = years.alias("a").join(years.alias("b"), (F.col("a.release_year") == F.col("b.release_year")) & (F.col("a.user_id") < F.col("b.user_id")))
    same_year = by_year.groupBy(F.col("a.user_id").alias("user_a"), F.col("b.user_id").alias("user_b")).agg(
        F.sum(F.col("a.n") * F.col("b.n")).alias("n_same_year"))

    # Titles are compared once, however many contrarians love them.
    titles = loved.select("movie_id", "release_year", "words").dropDuplicates(["movie_id"])
    spread = titles.select("movie_id", "release_year", F.explode("words").alias("word"))
    alike = spread.alias("a").join(spread.alias("b"), "word").select(
        F.col("a.movie_id").alias("movie_a"), F.col("b.movie_id").alias("movie_b"),
        F.coalesce(F.col("a.release_year") == F.col("b.release_year"), F.lit(False)).alias("same_year")).distinct()
    loves = loved.select("user_id", "movie_id")
    linked = alike.join(loves.select(F.col("user_id").alias("user_a"), F.col("movie_id").alias("movie_a")), "movie_a").join(
        loves.select(F.col("user_id").alias("user_b"), F.col("movie_id").alias("movie_b")), "movie_b").where("user_a < user_b")
    shared = linked.groupBy("user_a", "user_b").agg(
        F.count(F.lit(1)).alias("n_shared_word"), F.count(F.when(F.col("same_year"), 1)).alias("n_both"))

    counted = pairs.join(same_year, ["user_a", "user_b"], "left").join(shared, ["user_a", "user_b"], "left").na.fill(0)
    return counted.select("user_a", "user_b", "n_pairs", "n_same_year", "n_shared_word",
                          (F.col("n_same_year") + F.col("n_shared_word") - F.col("n_both")).alias("n_either"))


def contrarian_taste_gap(current: DataFrame, titles: DataFrame, contrarians: DataFrame) -> DataFrame:
    """Each movie's average stars among contrarians against its average among everyone else.

    Contrarians are at most U users and are broadcast; one aggregation per movie
    then serves both groups.  Movies that only one group rated are left out.
    """
    marked = current.join(F.broadcast(contrarians.select("user_id", F.lit(True).alias("contrarian"))), "user_id", "left")
    is_in, is_out = F.col("contrarian").isNotNull(), F.col("contrarian").isNull()
    stats = marked.groupBy("movie_id").agg(
        F.count(F.when(is_in, 1)).alias("n_contrarians"), F.count(F.when(is_out, 1)).alias("n_others"),
        F.avg(F.when(is_in, F.col("rating"))).alias("contrarian_avg"), F.avg(F.when(is_out, F.col("rating"))).alias("other_avg"))
    both = stats.where("n_contrarians > 0 AND n_others > 0").join(catalogue(titles), "movie_id")
    return both.select("movie_id", "title", "release_year", "n_contrarians", "n_others", "contrarian_avg", "other_avg",
                       (F.col("contrarian_avg") - F.col("other_avg")).alias("gap"))


def rater_retention(ratings: DataFrame) -> DataFrame:
    """Of the users who began rating in a month, how many rated in each month after.

    Ratings are first reduced to one row per user and month, combined before
    the shuffle.  Returns cohort_month, months_since, n_cohort, n_active and
    share_active.
    """
    active = ratings.where("rating_date IS NOT NULL AND user_id IS NOT NULL").select(
        "user_id", F.trunc("rating_date", "month").alias("month")).distinct()
    months = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = months.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_active"))
    sizes = counts.where("months_since = 0").select("cohort_month", F.col("n_active").alias("n_cohort"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "n_cohort", "n_active", (F.col("n_active") / F.col("n_cohort")).alias("share_active"))


# Reference SQL over movie_ratings and movie_titles.
CONTRARIAN_AGREEMENT_SQL = rf"""
WITH loved AS (
  SELECT user_id, movie_id, release_year, regexp_extract_all(lower(title), '[\p{{L}}\p{{M}}\p{{Nd}}]{{4,}}') AS words
  FROM ({MAX_RATED_MOVIES_SQL})),
matches AS (
  SELECT a.user_id AS user_a, b.user_id AS user_b, COALESCE(a.release_year = b.release_year, FALSE) AS same_year,
         list_has_any(a.words, b.words) AS shared_word
  FROM loved a JOIN loved b ON a.user_id < b.user_id)
SELECT user_a, user_b, COUNT(*) AS n_pairs, COUNT(*) FILTER (WHERE same_year) AS n_same_year,
       COUNT(*) FILTER (WHERE shared_word) AS n_shared_word, COUNT(*) FILTER (WHERE same_year OR shared_word) AS n_either
FROM matches GROUP BY user_a, user_b"""

CONTRARIAN_TASTE_GAP_SQL = f"""
WITH contrarians AS ({CONTRARIAN_USERS_SQL}),{CURRENT_RATINGS_SQL},
marked AS (SELECT movie_id, rating, user_id IN (SELECT user_id FROM contrarians) AS inside FROM current_ratings),
stats AS (
  SELECT movie_id, COUNT(*) FILTER (WHERE inside) AS n_contrarians, COUNT(*) FILTER (WHERE NOT inside) AS n_others,
         SUM(rating) FILTER (WHERE inside) AS stars_in, SUM(rating) FILTER (WHERE NOT inside) AS stars_out
  FROM marked GROUP BY movie_id)
SELECT movie_id, title, release_year, n_contrarians, n_others,
       CAST(stars_in AS DOUBLE) / n_contrarians AS contrarian_avg, CAST(stars_out AS DOUBLE) / n_others AS other_avg,
       CAST(stars_in AS DOUBLE) / n_contrarians - CAST(stars_out AS DOUBLE) / n_others AS gap
FROM stats JOIN movie_titles USING (movie_id) WHERE n_contrarians > 0 AND n_others > 0"""

RATER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', rating_date) AS DATE) AS month FROM movie_ratings WHERE rating_date IS NOT NULL),
cohorts AS (SELECT user_id, MIN(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, COUNT(*) AS n_cohort FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, ANY_VALUE(n_cohort) AS n_cohort,
       COUNT(*) AS n_active, CAST(COUNT(*) AS DOUBLE) / ANY_VALUE(n_cohort) AS share_active
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since"""
