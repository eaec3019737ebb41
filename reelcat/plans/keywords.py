"""Executives per address keyword, with the keyword's mean net worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.functions.text import format_cents
from reelcat.operators.aggregates import exact_mean
from reelcat.operators.joins import join_keywords
from reelcat.operators.windows import number_in_group
from reelcat.sources.catalog import Catalog

#: Address keywords of the standard report, in report order.
DEFAULT_KEYWORDS = ["uk", "_", "california", "ZZZ", "new york", "texas", "chicago"]


def keyword_table(spark: SparkSession, keywords: list[str]) -> DataFrame:
    return spark.createDataFrame([(i + 1, k) for i, k in enumerate(keywords)],
                                 "keyword_no int, keyword string")


def exec_keyword_report(cat: Catalog, keywords: DataFrame) -> DataFrame:
    """For each keyword, the executives whose lower-cased address contains it
    literally (numbered by certno) and their mean net worth; a keyword with no
    match keeps one row of NULLs."""
    execs = cat.movieexec.select("certno", "name", "address", "networth")
    matches = number_in_group(join_keywords(execs, "address", keywords, "keyword"), ["keyword_no"],
                              [F.col("certno")], "n")
    means = matches.groupBy("keyword_no").agg(
        exact_mean(F.sum("networth"), F.count("networth"), 2).alias("avg_networth"))
    rows = matches.join(means, "keyword_no")
    misses = keywords.join(matches.select("keyword_no").distinct(), "keyword_no", "left_anti") \
        .select("keyword_no", "keyword", F.lit(None).cast("decimal(18,2)").alias("avg_networth"),
                F.lit(None).cast("int").alias("n"), F.lit(None).cast("bigint").alias("certno"),
                F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("address"),
                F.lit(None).cast("decimal(18,2)").alias("networth"))
    both = rows.select("keyword_no", "keyword", "avg_networth", F.col("n").cast("int"), "certno",
                       "name", "address", "networth").unionByName(misses)
    return both.select("keyword_no", "keyword", "avg_networth",
                       format_cents("avg_networth").alias("avg_text"), "n", "certno", "name",
                       "address", "networth", format_cents("networth").alias("networth_text"))


def _money_text(x: str) -> str:
    return (f"case when {x} is null then null else "
            f"regexp_replace(format('{{:,.2f}}', {x}), '^(-?)0\\.', '\\1.') end")


EXEC_KEYWORD_REPORT_SQL = f"""
with k(keyword_no, keyword) as (values (1, 'uk'), (2, '_'), (3, 'california'), (4, 'ZZZ'),
                                       (5, 'new york'), (6, 'texas'), (7, 'chicago')),
m as (
  select k.keyword_no, k.keyword, e.certno, e.name, e.address, e.networth
  from k join movieexec e on contains(lower(e.address), lower(k.keyword))
),
a as (select keyword_no, cast(round(avg(networth), 2) as decimal(18,2)) as avg_networth
      from m group by 1),
r as (
  select m.keyword_no, m.keyword, a.avg_networth,
         cast(row_number() over (partition by m.keyword_no order by m.certno) as integer) as n,
         m.certno, m.name, m.address, m.networth
  from m join a using (keyword_no)
  union all
  select k.keyword_no, k.keyword, null, null, null, null, null, null from k
  where not exists (select 1 from m where m.keyword_no = k.keyword_no)
)
select keyword_no, keyword, avg_networth, {_money_text('avg_networth')} as avg_text, n, certno,
       name, address, networth, {_money_text('networth')} as networth_text
from r
"""
