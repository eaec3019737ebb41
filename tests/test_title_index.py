"""Searches through the stored title index against searches of the whole table.
Titles are made up for the tests."""

from __future__ import annotations

import pytest

from reelcat.operators import windows
from reelcat.plans import search, title_index
from reelcat.plans.search import MovieSearch
from tests.catalogs import catalog

TITLES = ["The Oak Star", "the oak", "OAK_100%", "Oak", "ok", "Straße", "별이 빛나는 밤", "별이 뜬다", "aaaa", "a\\b_c", "", "Theatre of Stars"]


@pytest.fixture(scope="module")
def cat(spark):
    return catalog(spark, studio=[("Elm", "x", 1), ("Ash", "y", None)], movieexec=[(1, "Ann", None, 5)],
                   movie=[(t, 1990 + i % 2, 90, "t", "Elm" if i % 5 else "Ash", 1) for i, t in enumerate(TITLES * 2)])


@pytest.fixture(scope="module")
def index(cat, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("title-index"))
    title_index.write_title_index(cat.movie, folder)
    return folder


@pytest.mark.parametrize("text", ["oak", " THE ", "k_1", "0%", "SS", "strasse", "별이 ", "별이 빛", "aaa", "\\b_", "not there", "", None])
@pytest.mark.parametrize("case_sensitive", [False, True])
def test_the_index_finds_what_a_scan_finds(cat, index, text, case_sensitive):
    wanted = MovieSearch(title=text, case_sensitive=case_sensitive)
    assert search.search_movies(cat, wanted, index).collect() == search.search_movies(cat, wanted).collect()


def test_whole_titles_are_found_too(cat, index):
    wanted = MovieSearch(title="THE OAK", mode="exact")
    found = search.search_movies(cat, wanted, index).collect()
    assert found and found == search.search_movies(cat, wanted).collect()


def test_only_the_rarest_letters_are_read(spark, index):
    rows, n = title_index.movies_like(spark, index, "the oak star")
    assert {r.title for r in rows.collect()} == {"The Oak Star"} and n == rows.count() == 2
    assert "EqualTo(letters," in rows._jdf.queryExecution().toString()
    assert title_index.movies_like(spark, index, "zzz")[1] == 0
    assert title_index.movies_like(spark, index, "ok") is None


def test_many_rows_are_numbered_as_few_are(cat, monkeypatch):
    few = search.search_movies(cat, MovieSearch(title="a")).collect()
    monkeypatch.setattr(windows, "TASK_ROWS", 0)
    assert search.search_movies(cat, MovieSearch(title="a")).collect() == few


def test_an_empty_table_has_an_empty_index(spark, scratch):
    none = catalog(spark)
    title_index.write_title_index(none.movie, scratch)
    assert search.search_movies(none, MovieSearch(title="oak"), scratch).collect() == []
