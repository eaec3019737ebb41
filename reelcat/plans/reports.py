"""Multi-table reports: the cast report, studio counts, studio pages and the
studio directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.functions.text import format_whole
from reelcat.operators.aggregates import collect_ordered, group_count
from reelcat.operators.joins import child_count
from reelcat.operators.sorting import label_value_rows
from reelcat.operators.windows import number_rows
from reelcat.sources.catalog import Catalog

#: Shown instead of a cast list when a movie has no credit at all.
NO_CAST = "정보없음"


def youngest_first(birthdate: str = "birthdate", name: str = "name"):
    """Order keys for a cast: birthdate descending with unknown birthdates
    first, ties by name."""
    return [F.col(birthdate).isNotNull(), -F.unix_date(F.col(birthdate)), F.col(name)]


def cast_names(starsin: DataFrame, moviestar: DataFrame) -> DataFrame:
    """(movietitle, movieyear, names): the names of the stars matched through
    each movie's credits, one entry per credit row, youngest first.  Credits
    naming no star are skipped."""
    stars = moviestar.select("name", "birthdate")
    credited = starsin.join(stars, starsin["starname"] == stars["name"], "inner")
    return collect_ordered(credited, ["movietitle", "movieyear"], youngest_first(),
                           F.col("name"), "names")


def movie_cast_report(cat: Catalog) -> DataFrame:
    """Every fully linked movie (known producer, known studio, studio with a
    known president) with the producer's and president's names, its credit
    count and its cast, youngest first.  Ordered by year, length (NULL last)
    and title."""
    producer = cat.movieexec.select(F.col("certno").alias("_pcert"), F.col("name").alias("producer"))
    boss = cat.movieexec.select(F.col("certno").alias("_bcert"), F.col("name").alias("boss"))
    studio = cat.studio.select(F.col("name").alias("_sname"), F.col("presno").alias("_presno"))
    linked = (cat.movie.select("title", "year", "length", "studioname", "producerno")
              .join(producer, F.col("producerno") == F.col("_pcert"))
              .join(studio, F.col("studioname") == F.col("_sname"))
              .join(boss, F.col("_presno") == F.col("_bcert")))
    counted = child_count(linked, cat.starsin, [("title", "movietitle"), ("year", "movieyear")],
                          "actor_cnt")
    names = cast_names(cat.starsin, cat.moviestar)
    with_names = counted.join(names, (F.col("title") == names["movietitle"])
                              & (F.col("year") == names["movieyear"]), "left")
    actors = F.when(F.col("actor_cnt") == 0, F.lit(NO_CAST)) \
        .otherwise(F.coalesce(F.array_join(F.col("names"), ", "), F.lit("")))
    report = with_names.select("title", "year", "length", "producer", "boss", "actor_cnt",
                               actors.alias("actors"))
    order = [F.col("year").asc(), F.col("length").asc_nulls_last(), F.col("title").asc()]
    ranked = number_rows(report, order, at_most=cat.movie.count())
    return ranked.select("position", "title", "year", "length", "producer", "boss",
                         "actor_cnt", "actors").orderBy("position")


MOVIE_CAST_REPORT_SQL = """
with linked as (
  select m.title, m.year, m.length, p.name as producer, b.name as boss
  from movie m
  join movieexec p on m.producerno = p.certno
  join studio s on m.studioname = s.name
  join movieexec b on s.presno = b.certno
), cnt as (
  select movietitle, movieyear, count(*) as n from starsin group by 1, 2
), names as (
  select si.movietitle, si.movieyear,
         string_agg(ms.name, ', ' order by ms.birthdate desc nulls first, ms.name) as actors
  from starsin si join moviestar ms on si.starname = ms.name
  group by 1, 2
)
select row_number() over (order by l.year, l.length nulls last, l.title) as position,
       l.title, l.year, l.length, l.producer, l.boss,
       coalesce(c.n, 0) as actor_cnt,
       case when coalesce(c.n, 0) = 0 then '정보없음' else coalesce(n.actors, '') end as actors
from linked l
left join cnt c on c.movietitle = l.title and c.movieyear = l.year
left join names n on n.movietitle = l.title and n.movieyear = l.year
"""


def studio_movie_counts(cat: Catalog) -> DataFrame:
    """Movies per studio, for studios with at least one movie (exact name
    match), ordered by name."""
    studios = cat.studio.select("name")
    counts = group_count(cat.movie.filter(F.col("studioname").isNotNull()), ["studioname"])
    joined = studios.join(counts, studios["name"] == counts["studioname"]).select("name", "cnt")
    ranked = number_rows(joined, [F.col("name")], at_most=cat.studio.count())
    return ranked.select("position", "name", "cnt").orderBy("position")


STUDIO_MOVIE_COUNTS_SQL = """
select row_number() over (order by s.name) as position, s.name, count(*) as cnt
from studio s join movie m on m.studioname = s.name
group by s.name
"""

#: Labels of the studio page, in display order: studio name, address,
#: president, president's address, net worth.
STUDIO_LABELS = ["영화사 이름", "주소", "사장", "사장 주소", "재산액수"]


def studio_detail(cat: Catalog, studio_name: str) -> DataFrame:
    """One studio and its president as five labelled lines; no lines when the
    studio or its president is missing."""
    studio = cat.studio.filter(F.col("name") == F.lit(studio_name))
    boss = cat.movieexec.select(F.col("certno"), F.col("name").alias("boss"),
                                F.col("address").alias("boss_addr"), F.col("networth"))
    joined = studio.join(boss, studio["presno"] == boss["certno"]) \
        .withColumn("worth", format_whole("networth"))
    lines = label_value_rows(joined, [], dict(zip(["name", "address", "boss", "boss_addr", "worth"],
                                                  STUDIO_LABELS)))
    return lines.select(F.col("ord").cast("int"), "label", "value")


STUDIO_DETAIL_SQL = """
with d as (
  select s.name, s.address, e.name as boss, e.address as boss_addr,
         case when e.networth is null then null
              else format('{:,}', cast(round(e.networth, 0) as hugeint)) end as worth
  from studio s join movieexec e on s.presno = e.certno
  where s.name = 'Lanternfield Pictures'
)
select 1 as ord, '영화사 이름' as label, name as value from d
union all select 2, '주소', address from d
union all select 3, '사장', boss from d
union all select 4, '사장 주소', boss_addr from d
union all select 5, '재산액수', worth from d
"""


def produced_movies(cat: Catalog, studio_name: str) -> DataFrame:
    """One studio's movies that have a known producer, with the producer's name."""
    movies = cat.movie.filter(F.col("studioname") == F.lit(studio_name))
    producer = cat.movieexec.select("certno", F.col("name").alias("producer"))
    return movies.join(producer, movies["producerno"] == producer["certno"]) \
        .select("title", "year", "length", "producer")


def studio_movies(cat: Catalog, studio_name: str) -> DataFrame:
    """``produced_movies`` ordered by year then title."""
    ranked = number_rows(produced_movies(cat, studio_name), [F.col("year"), F.col("title")], at_most=cat.movie.count())
    return ranked.select("position", "title", "year", "length", "producer").orderBy("position")


STUDIO_MOVIES_SQL = """
select row_number() over (order by m.year, m.title) as position,
       m.title, m.year, m.length, e.name as producer
from movie m join movieexec e on m.producerno = e.certno
where m.studioname = 'Lanternfield Pictures'
"""


def studio_directory(cat: Catalog) -> DataFrame:
    """Every studio with a known president: the president's name, address and
    net worth, formatted as a whole amount."""
    boss = cat.movieexec.select(F.col("certno"), F.col("name").alias("boss"),
                                F.col("address").alias("boss_addr"), "networth")
    joined = cat.studio.join(boss, cat.studio["presno"] == boss["certno"])
    return joined.select("name", "address", "boss", "boss_addr", "networth",
                         format_whole("networth").alias("networth_text"))


STUDIO_DIRECTORY_SQL = """
select s.name, s.address, e.name as boss, e.address as boss_addr, e.networth,
       case when e.networth is null then null
            else format('{:,}', cast(round(e.networth, 0) as hugeint)) end as networth_text
from studio s join movieexec e on s.presno = e.certno
"""
