"""Plan shape and partitioning: no Python in the plans, no Cartesian
products, filters and column pruning reach the scans, and seeded random
results do not depend on how rows are partitioned."""

from __future__ import annotations

import pytest

from reelcat import jobs
from reelcat.operators import aggregates
from reelcat.plans import careers, reports
from reelcat.sources.catalog import load_catalog
from tests.compare import spark_rows

REPORTS = [
    jobs.movie_cast_report, jobs.studio_movie_counts, jobs.search_movies, jobs.browse_movies,
    jobs.exec_portfolio, jobs.exec_keyword_report, jobs.younger_star_votes, jobs.null_profile,
    jobs.dangling_references, jobs.star_filmography, jobs.movie_cast_lists, jobs.studio_detail,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian_product(spark, small, job):
    plan = plan_text(job(spark, small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"):
        assert marker not in plan


def test_studio_filter_and_columns_reach_the_scan(spark, small):
    plan = plan_text(reports.produced_movies(load_catalog(spark, small), jobs.DEFAULT_STUDIO))
    assert "PushedFilters: [IsNotNull(studioname), EqualTo(studioname,Lanternfield Pictures)" in plan
    assert "ReadSchema: struct<title:string,year:int,length:int,studioname:string,producerno:bigint>" \
        in plan or "ReadSchema: struct<title:string,year:int,length:int,studioname:string," in plan


@pytest.mark.parametrize("job", [jobs.build_studio_info, jobs.build_exec_info, jobs.insert_movies,
                                 jobs.insert_stars, jobs.update_execs],
                         ids=lambda j: j.__name__)
def test_random_results_survive_repartitioning(spark, small, job):
    before = spark_rows(job(spark, small))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        after = spark_rows(job(spark, small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert before == after


def test_zone_less_times_do_not_depend_on_the_session_zone(spark, small):
    def run():
        late = sorted((r.batch, r.seq, round(r.hours_early, 6))
                      for r in jobs.late_changes(spark, small).collect())
        hired = {r.created_date for r in jobs.hire_employees(spark, small).collect()}
        return late, hired

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        elsewhere = run()
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert run() == elsewhere
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_chains_start_from_casts_in_enough_tasks(spark, small, monkeypatch):
    monkeypatch.setattr(aggregates, "TASK_ROWS", 100)
    cat, plans, save = load_catalog(spark, small), [], careers.SavedSteps.save

    def seen(self, df):
        plans.append(plan_text(df))
        return save(self, df)

    monkeypatch.setattr(careers.SavedSteps, "save", seen)
    careers.star_separation(cat)
    assert f", {cat.starsin.count() // 100 + 1}), REPARTITION_BY_NUM" in plans[0]


def test_broken_ages_are_counted_in_enough_tasks(spark, small, monkeypatch):
    monkeypatch.setattr(aggregates, "TASK_ROWS", 100)
    found = jobs.check_cast_ages(spark, small)
    credits = found.agg({"copies": "sum"}).first()[0]
    assert credits and f", {credits // 100 + 1}), REPARTITION_BY_NUM" in plan_text(found)


def test_search_sorts_no_title_twice(spark, small):
    plan = plan_text(jobs.search_star_born_after(spark, small))
    assert plan.index("title_marked") < plan.index("Sort ") and "title_marked" not in plan[plan.index("Sort "):]


def test_careers_are_put_together_where_their_credits_are(spark, small):
    """Credits move by movie and by star; only those of the busiest stars move by year too."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(jobs.star_studio_spells(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    most, busiest = plan.split("\n   +- ")
    assert most.count("Exchange") == 3 and busiest.count("Exchange") > 3
