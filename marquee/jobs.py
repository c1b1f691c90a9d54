"""Runnable jobs: each takes a SparkSession and a data folder and returns a DataFrame.

The folder holds the Parquet tables ``movie_ratings``, ``movie_titles``,
``rating_lines``, ``delivery_files`` and ``title_lines``.  Parameters take the
project's defaults (R=50, M=5, U=25); the plan functions in
:mod:`marquee.plans` take any other values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import graph
from marquee.operators.current import current_ratings
from marquee.operators.upsert import read_bucketed
from marquee.plans import activity as act
from marquee.plans import approx as apx
from marquee.plans import audience
from marquee.plans import audits as aud
from marquee.plans import contrarian as con
from marquee.plans import delivery as dlv
from marquee.plans import leniency, models, refresh, versions
from marquee.plans import similarity as sim
from marquee.session import run_folder, stored
from marquee.sources import consolidated_text as ct
from marquee.sources import rating_files as rf
from marquee.sources import titles as tl
from marquee.sources import writers as wr
from marquee.sources.rating_table import create_rating_table, read_rating_table
from marquee.sources.tables import ratings, read_table, titles


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_ratings(ratings(spark, data_dir))


def _stages(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return con.contrarian_stages(ratings(spark, data_dir), titles(spark, data_dir))


def _top(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    current = _current(spark, data_dir)
    return current, con.top_movies(current, titles(spark, data_dir))


# -- the contrarian analysis -------------------------------------------------


def contrarian_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report: each contrarian user's favourite movie."""
    return con.contrarian_report(ratings(spark, data_dir), titles(spark, data_dir))


def movies_min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies with at least R current ratings, catalogued or not."""
    return con.movies_min_support(_current(spark, data_dir))


def movie_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued movies with at least R current ratings, ranked by the movie order."""
    return con.movie_leaderboard(_current(spark, data_dir), titles(spark, data_dir))


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The M best-rated catalogued movies with at least R current ratings."""
    return _top(spark, data_dir)[1]


def users_rated_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with a current rating for every top movie (relational division)."""
    return con.users_rated_all(*_top(spark, data_dir))


def cohort_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort user's average stars over the top movies only."""
    return con.cohort_average(*_top(spark, data_dir))


def partial_top_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who rated some but not all of the top movies."""
    return con.partial_top_raters(*_top(spark, data_dir))


def contrarian_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The U cohort users with the lowest average over the top movies."""
    return _stages(spark, data_dir)["contrarians"]


def max_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogued movie a contrarian gave their own highest stars, ties kept."""
    return _stages(spark, data_dir)["candidates"]


def split_unique_and_tied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contrarians with one top-starred candidate versus several."""
    return con.split_unique_and_tied(_stages(spark, data_dir)["candidates"])


def tie_break_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tied contrarians resolved by a single candidate in their latest release year."""
    return con.tie_break_by_year(_stages(spark, data_dir)["candidates"])


def tie_break_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tied contrarians resolved by the first title within their latest release year."""
    return con.tie_break_by_title(_stages(spark, data_dir)["candidates"])


def favourite_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One favourite movie per contrarian, with the project's tie rules."""
    return _stages(spark, data_dir)["favourites"]


def contrarian_loved_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies chosen as favourite by contrarians, with how many chose each."""
    return con.contrarian_loved_movies(_stages(spark, data_dir)["favourites"])


def contrarian_report_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report for several (R, M, U) settings in one job."""
    return con.contrarian_report_sweep(
        ratings(spark, data_dir), titles(spark, data_dir), con.SWEEP_SETTINGS
    )


def contrarian_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each two contrarians, how often their favourites share a release year or a title word."""
    return audience.contrarian_agreement(stored(_stages(spark, data_dir)["candidates"], "contrarian-favourites"))


def contrarian_taste_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's average stars among contrarians against everyone else's."""
    stages = _stages(spark, data_dir)
    return audience.contrarian_taste_gap(stages["current"], titles(spark, data_dir), stages["contrarians"])


def tied_average_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard movies that share an exact average, numbered within each group."""
    return con.tied_average_groups(con.leaderboard(_current(spark, data_dir), titles(spark, data_dir)))


def top_movie_cut_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies tied with the M-th top movie, flagged when inside the cut."""
    board = con.movie_leaderboard(_current(spark, data_dir), titles(spark, data_dir))
    return con.top_movie_cut_ties(board)


def contrarian_cut_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort users tied with the U-th contrarian, flagged when selected."""
    return con.contrarian_cut_ties(_stages(spark, data_dir)["cohort"])


def cohort_size_by_m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort size for each M from 1 to 10, to choose M."""
    return con.cohort_size_by_m(_current(spark, data_dir), titles(spark, data_dir))


def all_user_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's favourite movie over the whole user base."""
    return con.all_user_favourites(_current(spark, data_dir), titles(spark, data_dir))


# -- raw rating files and the raw catalogue ------------------------------------


def consolidate_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings parsed from the raw rating files, one row per accepted line."""
    return rf.consolidated_ratings(read_table(spark, data_dir, "rating_lines"))


def load_consolidated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings loaded from the consolidated text of the rating files, with rejected lines set aside."""
    run = run_folder(spark, "consolidated-text")
    ct.write_consolidated_text(read_table(spark, data_dir, "rating_lines"), f"{run}/text")
    return ct.load_consolidated_text(spark, f"{run}/text", f"{run}/ratings", f"{run}/rejects")


def rating_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected rating line with its reason."""
    return rf.rejected_lines(read_table(spark, data_dir, "rating_lines"))


def rating_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed rating file: header movie id, line counts and status."""
    return rf.file_inventory(
        read_table(spark, data_dir, "delivery_files"), read_table(spark, data_dir, "rating_lines")
    )


def propagate_header_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every later line of a headed rating file, tagged with the header's movie id."""
    return rf.header_keyed_lines(read_table(spark, data_dir, "rating_lines"))


def short_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of 7 characters or fewer, which consolidation drops silently."""
    return rf.short_lines(read_table(spark, data_dir, "rating_lines"))


def load_title_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed catalogue parsed from the raw catalogue lines, last line winning."""
    return tl.title_catalogue(read_table(spark, data_dir, "title_lines"))


def title_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue line that cannot be parsed, with its reason."""
    return tl.title_rejects(read_table(spark, data_dir, "title_lines"))


# -- profiles --------------------------------------------------------------------


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows and distinct raters per movie."""
    return act.ratings_per_movie(ratings(spark, data_dir))


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows and distinct movies per user."""
    return act.ratings_per_user(ratings(spark, data_dir))


def ratings_per_user_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current ratings per release year of the rated movies."""
    return act.ratings_per_user_release_year(_current(spark, data_dir), titles(spark, data_dir))


def user_average_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current ratings and mean stars."""
    return act.user_average_rating(_current(spark, data_dir))


def max_rating_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's highest stars and how many movies got them."""
    return act.max_rating_per_user(_current(spark, data_dir))


def latest_release_year_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's newest rated release year and how many movies share it."""
    return act.latest_release_year_per_user(_current(spark, data_dir), titles(spark, data_dir))


def movie_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings per movie and star value."""
    return act.movie_rating_histogram(_current(spark, data_dir))


def rating_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings per star value, with shares and a range flag."""
    return act.rating_value_distribution(_current(spark, data_dir))


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each joining month still rate in the months after."""
    return audience.rater_retention(ratings(spark, data_dir))


def monthly_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, active users and mean stars per calendar month."""
    return act.monthly_rating_volume(_current(spark, data_dir))


def movie_rating_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's current ratings and first and last rating dates."""
    return act.movie_rating_span(_current(spark, data_dir))


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's volume, generosity and active period."""
    return act.user_activity_profile(_current(spark, data_dir))


def top_movies_per_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-rated well-supported movies of each release year."""
    return act.top_movies_per_release_year(_current(spark, data_dir), titles(spark, data_dir))


def user_contrarian_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's mean departure from movie averages on well-supported movies."""
    return act.user_contrarian_score(_current(spark, data_dir), titles(spark, data_dir))


def movie_polarization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of stars and shares of lowest and highest ratings per supported movie."""
    return act.movie_polarization(_current(spark, data_dir), titles(spark, data_dir))


def movie_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count, mean stars and running count per well-supported movie."""
    return act.movie_monthly_trend(_current(spark, data_dir), titles(spark, data_dir))


def leniency_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-supported movies scored apart from how generous their raters are."""
    return leniency.leniency_adjusted_scores(_current(spark, data_dir), titles(spark, data_dir))


# -- audits ------------------------------------------------------------------------


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history reduced to one current rating per user and movie."""
    return aud.dedupe_ratings(ratings(spark, data_dir))


def rating_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each rating with the time in which it was current, stored as a table."""
    path = run_folder(spark, "rating-versions")
    versions.write_rating_versions(ratings(spark, data_dir), path)
    return spark.read.parquet(path).select(*versions.VERSION_COLUMNS)


def duplicate_rating_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs rated more than once: repeats versus re-ratings."""
    return aud.duplicate_rating_audit(ratings(spark, data_dir))


def late_loaded_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings loaded more than 7 days after their rating date."""
    return aud.late_loaded_ratings(ratings(spark, data_dir))


def uncatalogued_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movies missing from the catalogue."""
    return aud.uncatalogued_movies(ratings(spark, data_dir), titles(spark, data_dir))


def movies_never_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued movies without any rating row."""
    return aud.movies_never_rated(ratings(spark, data_dir), titles(spark, data_dir))


def ratings_before_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings dated before the movie's release year."""
    return aud.ratings_before_release(_current(spark, data_dir), titles(spark, data_dir))


def catalogue_title_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles held by more than one movie id."""
    return aud.catalogue_title_duplicates(titles(spark, data_dir))


def release_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue and rating totals per release year."""
    return aud.release_year_summary(_current(spark, data_dir), titles(spark, data_dir))


# -- deliveries ----------------------------------------------------------------------


def merge_rating_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rating table after the delivery was merged into it in place."""
    table = run_folder(spark, "rating-table")
    create_rating_table(ratings(spark, data_dir), table)
    dlv.apply_rating_delivery(spark, table, read_table(spark, data_dir, "rating_lines"), read_table(spark, data_dir, "delivery_files"))
    return read_rating_table(spark, table)


def merge_title_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored catalogue after the parsed re-delivery was merged into it in place."""
    table = run_folder(spark, "title-table")
    dlv.create_title_table(titles(spark, data_dir), table)
    dlv.apply_title_delivery(spark, table, read_table(spark, data_dir, "title_lines"))
    return read_bucketed(spark, table)


def contrarian_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a delivery of ratings and titles changes in the contrarian report."""
    run = run_folder(spark, "report-refresh")
    create_rating_table(ratings(spark, data_dir), f"{run}/ratings")
    dlv.create_title_table(titles(spark, data_dir), f"{run}/titles")
    given = (read_table(spark, data_dir, name) for name in ("rating_lines", "delivery_files", "title_lines"))
    return refresh.refresh_contrarian_report(spark, f"{run}/ratings", f"{run}/titles", *given, f"{run}/out")


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New movies and changed titles or years in the catalogue re-delivery."""
    return dlv.catalogue_changes(titles(spark, data_dir), read_table(spark, data_dir, "title_lines"))


def contrarian_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report computed end to end from raw rating files and catalogue lines."""
    return dlv.contrarian_report_from_files(
        read_table(spark, data_dir, "rating_lines"), read_table(spark, data_dir, "title_lines")
    )


# -- export ----------------------------------------------------------------------------


def export_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the per-movie export of current ratings (see ``write_rating_files``)."""
    return wr.rating_file_lines(_current(spark, data_dir))


# -- approximate statistics and samples ---------------------------------------------------


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per movie (HyperLogLog++)."""
    return apx.approx_distinct_raters_per_movie(ratings(spark, data_dir))


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of rating rows per user."""
    return apx.approx_user_activity_quantiles(ratings(spark, data_dir))


def approx_heavy_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies holding at least 1% of all rating rows."""
    return apx.approx_heavy_movies(ratings(spark, data_dir))


def approx_median_rating_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median stars per well-supported catalogued movie."""
    return apx.approx_median_rating_per_movie(_current(spark, data_dir), titles(spark, data_dir))


def sample_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 1% Bernoulli sample of the rating history."""
    return apx.sample_ratings(ratings(spark, data_dir))


# -- graph -----------------------------------------------------------------------------------


def co_rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies grouped into components linked by shared raters."""
    edges = ratings(spark, data_dir).select("user_id", "movie_id")
    components = graph.bipartite_components(edges, "user_id", "movie_id")
    return graph.with_component_size(components, "movie_id")


# -- learned models ----------------------------------------------------------------------------


def rating_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for later ratings from factors learned on earlier ones; factors are saved."""
    return models.rating_factor_model(_current(spark, data_dir), run_folder(spark, "rating_factor_model"))


def movie_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued movies clustered by star distribution and audience."""
    return models.movie_profile_clusters(_current(spark, data_dir), titles(spark, data_dir))


# -- similarity ----------------------------------------------------------------------------------


def movie_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity over common raters for pairs of well-supported movies."""
    return sim.movie_similarity(_current(spark, data_dir))


def user_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ten most similar users sharing at least five movies."""
    return sim.user_neighbours(_current(spark, data_dir))


def top_n_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unrated catalogued movies per user, scored by the learned model."""
    return models.top_n_recommendations(_current(spark, data_dir), titles(spark, data_dir))


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies that users later liked among earlier suggestions of the model and of plain popularity."""
    return models.recommendation_backtest(_current(spark, data_dir), titles(spark, data_dir))


# -- planning aids ---------------------------------------------------------------------------------


def delivery_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery folder: files, empty and rejected files, accepted, short and rejected lines."""
    return rf.delivery_load_summary(
        read_table(spark, data_dir, "delivery_files"), read_table(spark, data_dir, "rating_lines")
    )


def support_size_by_r(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many catalogued movies reach each R of a grid, to choose the support threshold."""
    return con.support_size_by_r(_current(spark, data_dir), titles(spark, data_dir))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each well-supported movie's ten most similar movies by cosine over common raters."""
    return sim.similar_movies(sim.movie_pairs(_current(spark, data_dir)))


def contrarian_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contrarian report as it stood at the end of each year of loading."""
    history = ratings(spark, data_dir)
    return con.contrarian_report_history(history, titles(spark, data_dir), con.year_end_cutoffs(history))


def rejected_line_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rating lines per delivery folder, arrival day and reason."""
    return rf.rejected_line_trend(
        read_table(spark, data_dir, "delivery_files"), read_table(spark, data_dir, "rating_lines")
    )
