"""Entry points: one function per job, taking a session and the folder that
holds the tables (``<folder>/<table>.parquet``), and returning the job's
result as a DataFrame.  Jobs that change tables write them below the
session's checkpoint folder (see ``reelcat.session.work_folder``) and return
results read back from what they wrote.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelcat.operators.aggregates import dealt_by
from reelcat.plans import (arrivals, careers, day, execs, history, keywords, lists, masking, movies, nested, payroll, portfolio,
                           quality, refresh, repairs, reports, search, sql_functions, starplays, stars, stats,
                           suggestions, title_index, titles)
from reelcat.plans.search import MovieSearch
from reelcat.session import materialize, temporary_results, work_folder
from reelcat.sources import jdbc, schemas, snapshot, store
from reelcat.sources.catalog import load_catalog, read_batch, table_path
from reelcat.streaming import feeds

#: Seed of the random draws when a caller gives none.
DEFAULT_SEED = 20260101

#: The studio that the single-studio pages show by default.
DEFAULT_STUDIO = "Lanternfield Pictures"

#: The star whose movies are listed by default.
DEFAULT_STAR = "Ysolde Marrowin"


def keeps_only_outputs(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For jobs whose result is read back from their outputs: their intermediate
    tables are removed at the end."""
    @functools.wraps(job)
    def run(spark: SparkSession, *args, **options) -> DataFrame:
        with temporary_results(spark):
            return job(spark, *args, **options)

    return run


def movie_cast_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every fully linked movie with producer, studio president, credit count and cast,
    youngest first."""
    return reports.movie_cast_report(load_catalog(spark, folder))


def studio_movie_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Movies per studio, for studios with at least one movie."""
    return reports.studio_movie_counts(load_catalog(spark, folder))


def studio_detail(spark: SparkSession, folder: str, studio_name: str = DEFAULT_STUDIO) -> DataFrame:
    """One studio and its president as labelled lines."""
    return reports.studio_detail(load_catalog(spark, folder), studio_name)


def studio_movies(spark: SparkSession, folder: str, studio_name: str = DEFAULT_STUDIO) -> DataFrame:
    """One studio's movies that have a known producer, with the producer's name."""
    return reports.studio_movies(load_catalog(spark, folder), studio_name)


def studio_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Every studio with a known president, with the president's address and formatted net
    worth."""
    return reports.studio_directory(load_catalog(spark, folder))


def search_movies(spark: SparkSession, folder: str, criteria: MovieSearch | None = None) -> DataFrame:
    """Multi-criteria movie search (title text, length range, young cast of a gender) with
    highlighting."""
    wanted = criteria or MovieSearch(title=" star ", mode="substring", case_sensitive=False,
                                     length_min=90, length_max=150, birth_year=1990, gender="F")
    return search.search_movies(load_catalog(spark, folder), wanted)


def search_title_substring(spark: SparkSession, folder: str, title: str = " ER_ ") -> DataFrame:
    """Linked movies whose title contains a literal text, ignoring case, every match
    highlighted."""
    return search.search_movies(load_catalog(spark, folder), MovieSearch(title=title))


def search_indexed_titles(spark: SparkSession, folder: str, title: str = " ER_ ") -> DataFrame:
    """What ``search_title_substring`` finds, read from a stored index of titles by
    letter groups.  The index is made by the first search after the movies change."""
    cat = load_catalog(spark, folder)
    index = _run_out(spark, "title_index", [cat.movie])
    title_index.write_title_index(cat.movie, index)
    return search.search_movies(cat, MovieSearch(title=title), index)


def search_title_case_sensitive(spark: SparkSession, folder: str, title: str = "Star") -> DataFrame:
    """Linked movies whose title contains a text with case significant, the first match
    highlighted."""
    return search.search_movies(load_catalog(spark, folder),
                                MovieSearch(title=title, case_sensitive=True))


def search_title_exact(spark: SparkSession, folder: str,
                       title: str = "  captain's last star ") -> DataFrame:
    """Linked movies whose whole title equals a text, ignoring case."""
    return search.search_movies(load_catalog(spark, folder), MovieSearch(title=title, mode="exact"))


def search_length_range(spark: SparkSession, folder: str, length_min: int | None = 100,
                        length_max: int | None = 120) -> DataFrame:
    """Linked movies whose length lies in an inclusive range."""
    return search.search_movies(load_catalog(spark, folder),
                                MovieSearch(length_min=length_min, length_max=length_max))


def search_star_born_after(spark: SparkSession, folder: str, birth_year: int = 1985,
                           gender: str | None = "m") -> DataFrame:
    """Linked movies crediting a star born after a year, optionally of a gender."""
    return search.search_movies(load_catalog(spark, folder),
                                MovieSearch(birth_year=birth_year, gender=gender))


def browse_movies(spark: SparkSession, folder: str, title: str | None = "St_r",
                  studioname: str | None = DEFAULT_STUDIO, year: int | None = None,
                  length: int | None = None, producerno: int | None = None) -> DataFrame:
    """Browse movies by optional criteria with a live-wildcard title pattern, keeping movies
    without a producer, with each row's key token."""
    return search.browse_movies(load_catalog(spark, folder), title=title, year=year, length=length,
                                producerno=producerno, studioname=studioname)


def exec_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """The executive portfolio grid: studios led, movies produced and acted in, as aligned
    lines with run spans."""
    return portfolio.exec_portfolio(load_catalog(spark, folder))


def exec_keyword_report(spark: SparkSession, folder: str,
                        words: list[str] | None = None) -> DataFrame:
    """Executives per address keyword, numbered by certno, with the keyword's mean net worth."""
    table = keywords.keyword_table(spark, words or keywords.DEFAULT_KEYWORDS)
    return keywords.exec_keyword_report(load_catalog(spark, folder), table)


def exec_role_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Studios led and movies produced per executive."""
    return stats.role_counts(load_catalog(spark, folder))


def exec_networth_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Table-wide count, sum, mean and maximum of executive net worth."""
    return stats.exec_networth_stats(load_catalog(spark, folder))


def movie_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Table-wide length statistics and the rounded mean that fills missing lengths."""
    return stats.movie_length_stats(load_catalog(spark, folder))


def most_prolific_producer(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The producer number on the most movies, ties at random."""
    return stats.most_prolific_producer(load_catalog(spark, folder), seed)


def least_busy_studio(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The studio with the fewest movies among those that have any, ties at random."""
    return stats.least_busy_studio(load_catalog(spark, folder), seed)


def youngest_star_gender(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The gender of the latest-born star, ties at random."""
    return stats.youngest_star_gender(load_catalog(spark, folder), seed)


def younger_star_votes(spark: SparkSession, folder: str) -> DataFrame:
    """For every star, how many stars are younger and their most common genders."""
    return stats.younger_star_votes(load_catalog(spark, folder))


def execs_who_act(spark: SparkSession, folder: str) -> DataFrame:
    """Executives credited in starsin under their exact name."""
    return quality.execs_who_act(load_catalog(spark, folder))


def movies_without_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Movies that no credit names."""
    return quality.movies_without_cast(load_catalog(spark, folder))


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog reference, the rows and distinct values whose parent does not exist."""
    return quality.dangling_references(load_catalog(spark, folder))


def duplicate_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Credits recorded in two or more starsin rows."""
    return quality.duplicate_credits(load_catalog(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and blank values in every column of the catalog tables."""
    return quality.null_profile(load_catalog(spark, folder))


def load_catalog_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the catalog by its declared schemas (failing on a mismatch),
    register the five tables as views, and report rows, NULL-key rows and
    repeated-key rows per table."""
    cat = load_catalog(spark, folder)
    cat.register()
    return quality.key_report(cat)


def producer_filmography(spark: SparkSession, folder: str) -> DataFrame:
    """Every executive with the ordered list of the movies they produce."""
    return lists.producer_filmography(load_catalog(spark, folder))


def star_filmography(spark: SparkSession, folder: str) -> DataFrame:
    """Every star with the ordered list of the movies they are credited in."""
    return lists.star_filmography(load_catalog(spark, folder))


def movie_cast_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Every credited movie with its credit count and its cast, youngest first."""
    return lists.movie_cast_lists(load_catalog(spark, folder))


# ---------------------------------------------------------------- changes --

#: Batch time of the change jobs when a caller gives none.
DEFAULT_NOW = dt.datetime(2026, 12, 31, 0, 0, 0)


def _out(spark: SparkSession, job: str) -> str:
    """The folder of a job's tables: ``<output root>/<job>``, so that other jobs find the newest
    version of each (``store.read_latest``)."""
    return work_folder(spark, job)


def _day_out(spark: SparkSession, cat, batches: dict, *parts) -> str:
    """The run folder of a day of changes.  It is named by the files of all
    tables that the day reads, so new data in the same folder is a new day."""
    state = [store.files_state(df) for df in (*cat.tables().values(), *batches.values())]
    return work_folder(spark, "catalog_change_day", day.run_id(*parts, state))


@keeps_only_outputs
def build_studio_info(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Build and write the nested studio table (a rerun writes a new version
    that replaces the previous one)."""
    built = nested.build_studio_info(load_catalog(spark, folder), seed)
    return store.replace_table(built, f"{_out(spark, 'studioinfo')}/studioinfo",
                               schemas.STUDIOINFO)


@keeps_only_outputs
def build_exec_info(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Build and write the nested executive table."""
    built = nested.build_exec_info(load_catalog(spark, folder), seed)
    return store.replace_table(built, f"{_out(spark, 'movieexecinfo')}/movieexecinfo",
                               schemas.MOVIEEXECINFO)


@keeps_only_outputs
def insert_stars(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Insert the new-star batch with the fill rules and write the new moviestar table."""
    cat = load_catalog(spark, folder)
    table = stars.insert_stars(cat.moviestar, read_batch(spark, folder, "star_batch"), now, seed)
    return store.replace_table(table, f"{_out(spark, 'insert_stars')}/moviestar")


@keeps_only_outputs
def insert_movies(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Insert the movie batch with the fill rules and write the new movie table."""
    cat = load_catalog(spark, folder)
    table = movies.insert_movies(cat, read_batch(spark, folder, "movie_changes"), seed)
    return store.replace_table(table, f"{_out(spark, 'insert_movies')}/movie")


@keeps_only_outputs
def update_execs(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Apply the executive updates; writes movieexec and the studio table with
    promoted presidents; returns movieexec with promoted_studio."""
    cat = load_catalog(spark, folder)
    new_execs, new_studio = execs.update_execs(cat, read_batch(spark, folder, "exec_changes"), seed)
    root = _out(spark, "update_execs")
    store.replace_table(new_studio, f"{root}/studio", schemas.STUDIO)
    return store.replace_table(new_execs, f"{root}/movieexec")


def promotion_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of the promotion rule: changes that would make an idle, newly rich executive a
    president."""
    return execs.promotion_candidates(load_catalog(spark, folder),
                                      read_batch(spark, folder, "exec_changes"))


def apply_checked_exec_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Validate executive updates: not_found for an unknown executive, NOT_NULL for a missing
    name."""
    return execs.check_exec_changes(load_catalog(spark, folder).movieexec,
                                    read_batch(spark, folder, "exec_changes"))


@keeps_only_outputs
def insert_starplays(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Insert the credit batch through the star-plays rules; writes movie,
    moviestar and starsin; returns one row per added row."""
    cat = load_catalog(spark, folder)
    added_movies, added_stars, added_credits, report = starplays.insert_starplays(
        cat, read_batch(spark, folder, "credit_batch"), now, seed)
    root = _out(spark, "insert_starplays")
    store.replace_table(cat.movie.unionByName(added_movies.select(*movies.MOVIE_COLUMNS)),
                        f"{root}/movie", schemas.MOVIE)
    store.replace_table(cat.moviestar.unionByName(added_stars.select(*stars.STAR_COLUMNS)),
                        f"{root}/moviestar", schemas.MOVIESTAR)
    store.replace_table(cat.starsin.unionByName(added_credits.select(*starplays.CREDIT_COLUMNS)),
                        f"{root}/starsin", schemas.STARSIN)
    return store.replace_table(report, f"{root}/report")


@keeps_only_outputs
def manage_movies(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Apply the movie form actions; writes the new movie table; returns the
    outcome of every action."""
    cat = load_catalog(spark, folder)
    table, outcomes = movies.manage_movies(cat, read_batch(spark, folder, "movie_changes"), seed)
    root = _out(spark, "manage_movies")
    store.replace_table(table, f"{root}/movie", schemas.MOVIE)
    return store.replace_table(outcomes, f"{root}/outcomes")


@keeps_only_outputs
def apply_checked_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the movie inserts as given, append the accepted ones to movie and return each
    row's outcome."""
    cat = load_catalog(spark, folder)
    table, outcomes = movies.apply_checked_movies(cat, read_batch(spark, folder, "movie_changes"))
    root = _out(spark, "apply_checked_movies")
    store.replace_table(table, f"{root}/movie", schemas.MOVIE)
    return store.replace_table(outcomes, f"{root}/outcomes")


@keeps_only_outputs
def apply_checked_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the new stars, append the accepted ones unfilled to moviestar and return each
    row's outcome."""
    cat = load_catalog(spark, folder)
    table, outcomes = stars.apply_checked_stars(cat.moviestar, read_batch(spark, folder, "star_batch"))
    root = _out(spark, "apply_checked_stars")
    store.replace_table(table, f"{root}/moviestar", schemas.MOVIESTAR)
    return store.replace_table(outcomes, f"{root}/outcomes")


@keeps_only_outputs
def apply_checked_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the credit batch (copies of a seq once), append the accepted credits to starsin
    and return each seq's outcome."""
    cat = load_catalog(spark, folder)
    table, outcomes = starplays.apply_checked_credits(cat, read_batch(spark, folder, "credit_batch"))
    root = _out(spark, "apply_checked_credits")
    store.replace_table(table, f"{root}/starsin", schemas.STARSIN)
    return store.replace_table(outcomes, f"{root}/outcomes")


@keeps_only_outputs
def catalog_change_day(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Run the day's changes as a restartable pipeline and report table sizes."""
    cat = load_catalog(spark, folder)
    batches = {b: read_batch(spark, folder, b)
               for b in ("exec_changes", "movie_changes", "star_batch", "credit_batch")}
    final = day.run_change_day(spark, cat, batches, _day_out(spark, cat, batches, folder, now, seed),
                               now, seed)
    return day.table_sizes(final)


@keeps_only_outputs
def nested_info_refresh(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Run the day's changes, then rebuild both nested tables from the
    changed catalog; reports rows and nested entries per table."""
    cat = load_catalog(spark, folder)
    batches = {b: read_batch(spark, folder, b)
               for b in ("exec_changes", "movie_changes", "star_batch", "credit_batch")}
    root = _day_out(spark, cat, batches, folder, now, seed)
    final = day.run_change_day(spark, cat, batches, root, now, seed)
    return day.refresh_nested(spark, final, f"{root}/nested", seed)


def _feed(spark: SparkSession, job: str, folder: str, table: str, source: str | None, sink: str | None,
          *parts) -> tuple[str, str]:
    """Source and sink of a feed.  A source that the caller names grows by new files
    and keeps its sink.  The batch table is replaced as a whole, so its sink is named by
    its files: a new batch is a new stream."""
    if source is not None:
        return source, sink or work_folder(spark, job, day.parts_id(folder, source, *parts))
    state = store.files_state(read_batch(spark, folder, table))
    return table_path(folder, table), sink or work_folder(spark, job, day.parts_id(folder, state, *parts))


def stream_insert_stars(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW,
                        seed: int = DEFAULT_SEED, source: str | None = None,
                        sink: str | None = None) -> DataFrame:
    """Apply the new-star feed (by default the star_batch table) as a stream."""
    src, out = _feed(spark, "stream_insert_stars", folder, "star_batch", source, sink, now, seed)
    return feeds.apply_star_feed(spark, load_catalog(spark, folder).moviestar, src, out, now, seed)


def stream_insert_starplays(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW,
                            seed: int = DEFAULT_SEED, source: str | None = None,
                            sink: str | None = None) -> DataFrame:
    """Apply the credit feed (by default the credit_batch table) as a stream."""
    src, out = _feed(spark, "stream_insert_starplays", folder, "credit_batch", source, sink, now, seed)
    return feeds.apply_credit_feed(spark, load_catalog(spark, folder), src, out, now, seed)


@keeps_only_outputs
def star_feed_by_submission(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW,
                            seed: int = DEFAULT_SEED, source: str | None = None,
                            sink: str | None = None) -> DataFrame:
    """Apply the new-star feed as a stream, each star taking effect when it was
    submitted, and write the new moviestar table."""
    src, out = _feed(spark, "star_feed_by_submission", folder, "star_batch", source, sink, now, seed)
    table = feeds.apply_star_feed_by_submission(spark, load_catalog(spark, folder).moviestar, src, out, now, seed)
    return store.replace_table(table, f"{out}/moviestar")


# ---------------------------------------------- nested tables and repairs --

def studio_roster_rows(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The star roster of every studio in the nested studio table, one row per draw."""
    return nested.studio_rosters(load_catalog(spark, folder), seed)


@keeps_only_outputs
def append_studio_movies(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Build the nested studio table, append the batch's accepted movies to their
    studios' lists and write it; returns it with the number of new entries."""
    cat = load_catalog(spark, folder)
    checked = movies.check_movie_rows(movies.movie_actions(read_batch(spark, folder, "movie_changes"), "insert"),
                                      cat.movie, cat.studio, cat.movieexec)
    root = _out(spark, "append_studio_movies")
    stored = store.replace_table(nested.build_studio_info(cat, seed), f"{root}/before", schemas.STUDIOINFO)
    grown = nested.append_studio_movies(stored, cat, checked.filter("outcome = 'accepted'"), seed)
    return store.replace_table(grown, f"{root}/studioinfo")


@keeps_only_outputs
def delete_movies_by_token(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the movies named by 'title|year' tokens, write the new movie table
    and return each token's outcome."""
    table, outcomes = movies.delete_movies_by_token(load_catalog(spark, folder), read_batch(spark, folder, "movie_changes"))
    root = _out(spark, "delete_movies_by_token")
    store.replace_table(table, f"{root}/movie", schemas.MOVIE)
    return store.replace_table(outcomes, f"{root}/outcomes")


@keeps_only_outputs
def repair_references(spark: SparkSession, folder: str) -> DataFrame:
    """Repair references that miss their studio or star only by case or blanks,
    write both tables and list every dangling value."""
    movie, starsin, found = repairs.repair_references(load_catalog(spark, folder))
    root = _out(spark, "repair_references")
    store.replace_table(movie, f"{root}/movie", schemas.MOVIE)
    store.replace_table(starsin, f"{root}/starsin", schemas.STARSIN)
    return store.replace_table(found, f"{root}/repairs")


@keeps_only_outputs
def enforce_catalog_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Load the catalog under its constraints: writes ``accepted/<table>`` and,
    with their codes, ``rejected/<table>``; returns the rows per table and outcome."""
    root = _out(spark, "enforce_catalog_constraints")

    def keep(name: str, rows: DataFrame) -> DataFrame:
        checked = materialize(rows)
        store.write_version(checked.filter("outcome = 'accepted'").drop("outcome"), f"{root}/accepted/{name}")
        store.write_version(checked.filter("outcome != 'accepted'"), f"{root}/rejected/{name}")
        return checked

    return store.replace_table(repairs.enforce_constraints(load_catalog(spark, folder), keep), f"{root}/outcomes")


def check_cast_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the credits that keep the age rule and, with their code, those that
    break it; returns the latter with their number."""
    checked = repairs.check_cast_ages(load_catalog(spark, folder))
    root = _out(spark, "check_cast_ages")
    store.write_version(checked.filter("outcome = 'accepted'").select(*schemas.STARSIN.names), f"{root}/starsin")
    rejected = store.replace_table(checked.filter("outcome != 'accepted'"), f"{root}/rejected")
    return dealt_by(rejected, rejected.count(), "movietitle", "movieyear").groupBy("movietitle", "movieyear", "starname", "age").count().withColumnRenamed("count", "copies")


def costar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Which stars work together: every pair credited in the same movie, how often and when."""
    return repairs.costar_pairs(load_catalog(spark, folder))


# ------------------------------------------------- kept up to date, history --

def _run_out(spark: SparkSession, job: str, tables: list[DataFrame], *parts) -> str:
    """The folder of a run that can be resumed: named by the files of its inputs, its
    parameters and the code."""
    return work_folder(spark, job, day.run_id(*parts, [store.files_state(df) for df in tables]))


@keeps_only_outputs
def refresh_movie_years(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Apply the movie form actions to a movie table stored by year, writing anew only
    the years that change; returns the movies and applied actions of every year."""
    cat, changes = load_catalog(spark, folder), read_batch(spark, folder, "movie_changes")
    root = _run_out(spark, "refresh_movie_years", [cat.movie, cat.studio, cat.movieexec, cat.starsin, changes], seed)
    return store.replace_table(refresh.refresh_movie_years(cat, changes, seed, root), f"{root}/years")


@keeps_only_outputs
def refresh_studio_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Bring stored movie counts and mean lengths per studio up to date after the movie
    form actions."""
    cat, changes = load_catalog(spark, folder), read_batch(spark, folder, "movie_changes")
    root = _run_out(spark, "refresh_studio_totals", [cat.movie, cat.studio, cat.movieexec, cat.starsin, changes])
    return refresh.refresh_studio_totals(cat, changes, root)


def exec_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of every executive's record and return its versions.  Further
    batches are added with ``history.extend_history``."""
    built = history.extend_history(history.start_history(load_catalog(spark, folder).movieexec),
                                   read_batch(spark, folder, "exec_changes"))
    return history.versions(store.replace_table(built, f"{_out(spark, 'exec_history')}/history"))


@keeps_only_outputs
def mask_catalog(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Write a copy of the catalog in which people's names and addresses are random text;
    returns each name with its mask, which is kept apart from the copy."""
    cat, root = load_catalog(spark, folder), _out(spark, "mask_catalog")
    names, masked = masking.mask_catalog(cat, seed)
    for name, table in masked.tables().items():
        store.write_version(table, f"{root}/copy/{name}")
    return store.replace_table(names, f"{root}/names")


# ---------------------------------------------------------------- titles --

def title_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every movie title that contains another movie's whole title."""
    return titles.title_series(load_catalog(spark, folder).movie)


def suggest_star_names(spark: SparkSession, folder: str) -> DataFrame:
    """For every credited name that is no known star, the stars with almost that name."""
    cat = load_catalog(spark, folder)
    return suggestions.suggest_star_names(cat.starsin, read_batch(spark, folder, "credit_batch"), cat.moviestar)


# --------------------------------------------------------------- careers --

def star_studio_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Each star's career as unbroken runs of movies for the same studio."""
    return careers.star_studio_spells(load_catalog(spark, folder))


@keeps_only_outputs
def star_separation(spark: SparkSession, folder: str, start: str | None = None) -> DataFrame:
    """The shortest chain of shared movies from one star (by default the first
    credited one) to every other star."""
    chains = careers.star_separation(load_catalog(spark, folder), start)
    return store.replace_table(chains, f"{_out(spark, 'star_separation')}/chains")


def studio_decade_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The studios of each decade by movies made, with their share and how they moved."""
    return stats.studio_decade_ranking(load_catalog(spark, folder))


# ------------------------------------------------------- sql and sources --

def star_movies_in_years(spark: SparkSession, folder: str, star: str | None = DEFAULT_STAR,
                         from_year: int | None = 1990, to_year: int | None = 1999,
                         sql: str = sql_functions.MOVIES_OF_STAR) -> DataFrame:
    """One star's movies in a span of years, by a SQL statement over the catalog
    tables with the values bound as ``:star``, ``:from_year`` and ``:to_year``."""
    load_catalog(spark, folder).register()
    return sql_functions.bound_query(spark, sql, {"star": star, "from_year": from_year, "to_year": to_year})


def starplays_view(spark: SparkSession, folder: str) -> DataFrame:
    """Who plays in which movie, for credits whose movie and star both exist;
    SQL callers of the session find it as the view ``starplays``."""
    view = starplays.starplays_view(load_catalog(spark, folder))
    view.createOrReplaceTempView("starplays")
    return view


def president_name_function(spark: SparkSession, folder: str) -> DataFrame:
    """Every studio's president name through the SQL-callable executive-name function."""
    cat = load_catalog(spark, folder)
    return sql_functions.president_names(spark, cat.studio, cat.movieexec)


def studio_movie_function(spark: SparkSession, folder: str) -> DataFrame:
    """Every studio with its movies through the SQL-callable lateral table function."""
    cat = load_catalog(spark, folder)
    return sql_functions.studio_movie_rows(spark, cat.studio, cat.movie)


def jdbc_copy_catalog(spark: SparkSession, folder: str, url: str | None = None,
                      partitions: int = 4) -> DataFrame:
    """Copy the movie table into a database table and read it back in
    ``partitions`` parallel ranges of year (an embedded in-process database
    when no URL is given)."""
    movie = load_catalog(spark, folder).movie
    return jdbc.copy_through_jdbc(movie, "year", url=url, partitions=partitions)


def snapshot_catalog(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Write the five tables to the snapshot folder (by default one below the
    checkpoint folder); a rerun replaces the snapshot."""
    out = out_folder or _out(spark, "snapshot")
    return snapshot.snapshot_catalog(spark, load_catalog(spark, folder), out)


# ---------------------------------------------------------------- payroll --

def employee_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The employee name of every payroll change naming an id, through the SQL lookup function."""
    return sql_functions.employee_names(spark, read_batch(spark, folder, "employees"),
                                        read_batch(spark, folder, "payroll_changes"))


def total_salary(spark: SparkSession, folder: str) -> DataFrame:
    """The number of employees and the exact sum of known salaries."""
    return payroll.total_salary(read_batch(spark, folder, "employees"))


def raise_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the raises per employee id and write the new employees table."""
    raised = payroll.raise_salaries(read_batch(spark, folder, "employees"),
                                    read_batch(spark, folder, "payroll_changes"))
    root = _out(spark, "raise_salaries")
    store.replace_table(raised.select(*payroll.EMPLOYEE_COLUMNS), f"{root}/employees",
                        schemas.EMPLOYEES)
    return raised.select("id", "name", "salary", "raises")


def hire_employees(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Give the hire rows the next ids and a creation time, and append them to the employees
    table."""
    employees = read_batch(spark, folder, "employees")
    hired = payroll.hire_employees(employees, read_batch(spark, folder, "payroll_changes"), now)
    root = _out(spark, "hire_employees")
    written = store.replace_table(hired, f"{root}/hires")
    store.replace_table(employees.unionByName(written.select(*payroll.EMPLOYEE_COLUMNS)),
                        f"{root}/employees", schemas.EMPLOYEES)
    return written


def apply_payroll_changes(spark: SparkSession, folder: str,
                          now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Apply the whole payroll batch, hires then raises, and write the new employees table."""
    table = payroll.apply_payroll_changes(read_batch(spark, folder, "employees"),
                                          read_batch(spark, folder, "payroll_changes"), now)
    return store.replace_table(table, f"{_out(spark, 'apply_payroll_changes')}/employees",
                               schemas.EMPLOYEES)


def stream_payroll_changes(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW,
                           source: str | None = None, sink: str | None = None) -> DataFrame:
    """Apply the payroll feed (by default the payroll_changes table) as a stream of hires
    and raises, and write the new employees table."""
    src, out = _feed(spark, "stream_payroll_changes", folder, "payroll_changes", source, sink, now)
    table = feeds.apply_payroll_feed(spark, read_batch(spark, folder, "employees"), src, out, now)
    return store.replace_table(table, f"{out}/employees")


# ------------------------------------------------------ batch pre-checks --

def check_movie_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the movie form's update actions before they are applied."""
    return arrivals.check_movie_updates(load_catalog(spark, folder),
                                        read_batch(spark, folder, "movie_changes"))


def late_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every change batch submitted before a lower-seq row."""
    return arrivals.late_changes({name: read_batch(spark, folder, name)
                                  for name in arrivals.BATCH_TIMES})


@keeps_only_outputs
def catalog_change_diff(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Run (or resume) the day's changes and report, per catalog table, the
    rows before and after and the rows added, removed and changed."""
    cat = load_catalog(spark, folder)
    batches = {b: read_batch(spark, folder, b)
               for b in ("exec_changes", "movie_changes", "star_batch", "credit_batch")}
    final = day.run_change_day(spark, cat, batches, _day_out(spark, cat, batches, folder, now, seed),
                               now, seed)
    return day.catalog_diff(cat, final)
