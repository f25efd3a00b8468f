"""Generated postings, category links, key assignment and audits."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from hirelens.operators import loading as L
from hirelens.plans.loading import run_load_generated_jobs
from hirelens.sources.tables import read_categories, read_jobs, read_table
from hirelens.sources.wordfiles import load_pools


def pools(spark, folder):
    return load_pools(read_table(spark, folder, "name_pools"))


def test_generated_postings_are_repeatable_and_in_range(spark, small_dir):
    a = L.generate_jobs(spark, pools(spark, small_dir), 3000, seed=7)
    b = L.generate_jobs(spark, pools(spark, small_dir), 3000, seed=7).repartition(5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = L.generate_jobs(spark, pools(spark, small_dir), 3000, seed=8)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))
    rows = a.collect()
    assert [r.row_index for r in sorted(rows, key=lambda r: r.row_index)] == list(range(3000))
    for r in rows:
        assert r.name == r.company_name1
        assert str(r.start_date) >= "2022-01-01" and str(r.start_date) <= "2023-12-01"
        assert r.start_date <= r.end_date <= r.start_date.replace(year=r.start_date.year + 1)
        assert r.created_at == r.updated_at and str(r.created_at) >= "2022-01-01"
        assert r.created_at <= r.start_date
        k = int(r.salary_from) // 1000
        assert 1 <= k <= 99 and k <= int(r.salary_to) // 1000 <= (3 * k) // 2
        assert 100 <= r.district_id <= 9999
        assert 22 <= r.lat <= 23 and 113 <= r.lon <= 115
    digits = Counter(len(str(int(r.salary_from) // 1000)) for r in rows)
    assert abs(digits[1] - digits[2]) < 300


def test_generated_names_cycle_through_whole_pools(spark, small_dir):
    p = {(r.pool, r.idx): r.value for r in pools(spark, small_dir).collect()}
    size = Counter(pool for pool, _ in p)
    rows = L.generate_jobs(spark, pools(spark, small_dir), 700, seed=1).collect()
    for r in rows:
        assert r.company_name1 == p[("company_cn", r.row_index % size["company_cn"])]
        assert r.company_name2 == p[("company_en", r.row_index % size["company_en"])]


def test_categories_are_drawn_uniformly_and_repeatably(spark, small_dir):
    jobs = spark.range(1000, 27000).withColumnRenamed("id", "job_id")
    cats = read_categories(spark, small_dir)
    a = L.assign_categories(jobs, cats, seed=7)
    b = L.assign_categories(jobs.repartition(3), cats, seed=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = Counter(r.category_id for r in a.collect())
    n_cats = cats.count()
    assert len(counts) == n_cats and set(r.type_id for r in a.collect()) == {1}
    expected = 26000 / n_cats
    assert all(abs(c - expected) < 6 * expected ** 0.5 for c in counts.values())


def test_generated_load_appends_after_existing_keys(spark, small_dir):
    out = run_load_generated_jobs(spark, small_dir, n=500, seed=3)
    top = read_jobs(spark, small_dir).agg(F.max("job_id")).first()[0]
    rows = out.collect()
    assert len(rows) == 500 and len({r.job_id for r in rows}) == 500
    assert sorted(r.job_id for r in rows) == list(range(top + 1, top + 501))
    assert all(r.job_id - top - 1 == r.row_index for r in rows)


def test_new_keys_start_at_1000_for_an_empty_table(spark, small_dir):
    jobs = read_jobs(spark, small_dir).limit(0)
    feed = spark.createDataFrame(
        [(5, "2024-01-02"), (3, "2024-01-01"), (5, "2023-12-01"), (9, "2024-01-01")],
        "job_id long, received_at string").withColumn(
        "received_at", F.col("received_at").cast("timestamp_ntz"))
    got = [tuple(r)[:2] for r in L.assign_ids(jobs, feed).orderBy("job_id").collect()]
    assert got == [(5, 1000), (3, 1001), (9, 1002)]


def test_violations_of_made_up_rows(spark):
    jobs = spark.createDataFrame(
        [(1, 1, "a", "b", "c"), (1, 2, "a", "b", "c"), (2, None, "x" * 256, "b", "c")],
        "job_id long, district_id int, name string, company_name1 string, company_name2 string")
    cats = spark.createDataFrame([(1, "x"), (2, None)], "category_id long, name string")
    links = spark.createDataFrame([(1, 1, 1), (1, 1, 1), (None, 2, 1)],
                                  "category_id long, job_id long, type_id int")
    got = {tuple(r) for r in L.constraint_violations(
        {"jobs": jobs, "categories": cats, "job_categories": links}).collect()}
    assert got == {("jobs", "duplicate_key", "1", 2), ("jobs", "null:district_id", "2", 1),
                   ("jobs", "too_long:name", "2", 1), ("categories", "null:name", "2", 1),
                   ("job_categories", "duplicate_key", "1|1|1", 2),
                   ("job_categories", "null:category_id", "|2|1", 1)}
