"""Loading postings: generated stand-in rows, new keys, category links,
category seeding, load reconciliation and constraint audits.

Random draws are hashes of (seed, purpose, row key), so results depend only
on the seed and the key, never on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.sizing import small_side
from hirelens.functions.text import trim_blank
from hirelens.operators.ordering import global_rank

FIRST_KEY = 1000
_TWO_53 = float(2 ** 53)


def uniform(seed: int, purpose: str, key: Column) -> Column:
    """A uniform draw in [0, 1) from (seed, purpose, key)."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), key)
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def draw_int(u: Column, low: Column | int, high: Column | int) -> Column:
    """An integer in [low, high], both ends included, from a draw ``u``."""
    low = F.lit(low) if isinstance(low, int) else low
    high = F.lit(high) if isinstance(high, int) else high
    return (F.floor(u * (high - low + 1)) + low).cast("long")


def timestamp_between(u: Column, start: Column, end: Column) -> Column:
    """A timestamp drawn uniformly in [start, end] (microseconds)."""
    span = F.timestamp_diff("MICROSECOND", start, end)
    return F.timestamp_add("MICROSECOND", F.floor(u * (span + 1)).cast("long"), start)


#: Value ranges of the stand-in posting generator.
GEN_START_FROM = "2022-01-01 00:00:00"
GEN_START_TO = "2023-12-01 00:00:00"
GEN_LAT = (22.0, 23.0)
GEN_LON = (113.0, 115.0)


def generate_jobs(spark: SparkSession, pools: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` stand-in postings, one per ``row_index`` 0..n-1.

    ``name`` and ``company_name1`` cycle through pool ``company_cn``,
    ``company_name2`` through ``company_en`` (the whole pool).  Dates,
    salaries, district and coordinates are seeded draws in the generator's
    ranges.  ``pools`` is the output of ``load_pools``.
    """
    rows = spark.range(n).withColumnRenamed("id", "row_index")
    key = F.col("row_index")

    def u(p):
        return uniform(seed, p, key)

    t0 = F.lit(GEN_START_FROM).cast("timestamp_ntz")
    t1 = F.lit(GEN_START_TO).cast("timestamp_ntz")
    start = timestamp_between(u("start"), t0, t1)
    rows = rows.withColumn("start_date", start)
    year_later = F.col("start_date") + F.expr("INTERVAL 1 YEAR")
    rows = (rows.withColumn("end_date", timestamp_between(u("end"), F.col("start_date"), year_later))
            .withColumn("created_at", timestamp_between(u("created"), t0, F.col("start_date"))))
    k = F.when(u("digits") < 0.5, draw_int(u("k"), 1, 9)).otherwise(draw_int(u("k"), 10, 99))
    rows = rows.withColumn("_k", k)
    top = F.floor(F.col("_k") * 1.5).cast("long")
    district = F.when(u("district_digits") < 0.5, draw_int(u("district"), 100, 999)).otherwise(
        draw_int(u("district"), 1000, 9999))

    def coord(p, lo, hi):
        return F.round(F.lit(lo) + u(p) * F.lit(hi - lo), 6).cast("decimal(10,6)")

    rows = rows.select(
        "row_index", district.cast("int").alias("district_id"),
        "start_date", "end_date",
        (F.col("_k") * 1000).cast("decimal(10,2)").alias("salary_from"),
        (draw_int(u("salary_to"), F.col("_k"), top) * 1000).cast("decimal(10,2)").alias("salary_to"),
        coord("lat", *GEN_LAT).alias("lat"), coord("lon", *GEN_LON).alias("lon"),
        "created_at", F.col("created_at").alias("updated_at"))

    def pool_lookup(pool: str, alias: str) -> DataFrame:
        p = small_side(pools.where(F.col("pool") == pool).select("idx", "value", "pool_size"))
        return p.select(F.col("idx").alias(f"_{alias}_idx"), F.col("value").alias(alias),
                        F.col("pool_size").alias(f"_{alias}_size"))

    cn = pool_lookup("company_cn", "company_name1")
    en = pool_lookup("company_en", "company_name2")
    cn_size = pools.where(F.col("pool") == "company_cn").count()
    en_size = pools.where(F.col("pool") == "company_en").count()
    if cn_size == 0 or en_size == 0:
        raise ValueError("name pools company_cn and company_en must not be empty")
    rows = (rows.withColumn("_cn", F.pmod(key, F.lit(cn_size)).cast("int"))
            .withColumn("_en", F.pmod(key, F.lit(en_size)).cast("int"))
            .join(cn, F.col("_cn") == F.col("_company_name1_idx"))
            .join(en, F.col("_en") == F.col("_company_name2_idx")))
    return rows.select("row_index", "district_id", F.col("company_name1").alias("name"),
                       "company_name1", "company_name2", "start_date", "end_date",
                       "salary_from", "salary_to", "lat", "lon", "created_at", "updated_at")


def assign_categories(jobs: DataFrame, categories: DataFrame, seed: int) -> DataFrame:
    """One link per posting to a category drawn uniformly from all category
    rows; the draw depends only on the seed and job_id."""
    cats = categories.select("category_id").orderBy("category_id")
    numbered = global_rank(cats, [F.col("category_id").asc()], "_n")
    n = numbered.count()
    if n == 0:
        raise ValueError("no categories to assign")
    pick = draw_int(uniform(seed, "category", F.col("job_id")), 1, n)
    return (jobs.select("job_id").withColumn("_n", pick)
            .join(small_side(numbered), "_n")
            .select(F.col("category_id").cast("long"), F.col("job_id").cast("long"),
                    F.lit(1).cast("int").alias("type_id")))


def next_key(existing: DataFrame, key: str) -> int:
    """The first free key after the table's largest (1000 for an empty one)."""
    top = existing.agg(F.max(key)).first()[0]
    return FIRST_KEY if top is None else int(top) + 1


def number_from(df: DataFrame, order: list[Column], first: int, col: str) -> DataFrame:
    """Contiguous keys ``first, first+1, ...`` in ``order`` (a total order)."""
    ranked = global_rank(df, order, "_rank")
    return ranked.withColumn(col, (F.col("_rank") + F.lit(first - 1)).cast("long")).drop("_rank")


def assign_ids(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """New keys for feed postings absent from the posting table, in order of
    first arrival, then feed id: ``(source_job_id, job_id, first_seen)``."""
    batch = (changes.join(jobs.select("job_id"), "job_id", "left_anti")
             .groupBy("job_id").agg(F.min("received_at").alias("first_seen"))
             .withColumnRenamed("job_id", "source_job_id"))
    keyed = number_from(batch, [F.col("first_seen").asc_nulls_last(), F.col("source_job_id").asc()],
                        next_key(jobs, "job_id"), "job_id")
    return keyed.select("source_job_id", "job_id", "first_seen")


JOB_DATA_COLUMNS = ["district_id", "name", "company_name1", "company_name2", "start_date",
                    "end_date", "salary_from", "salary_to", "lat", "lon"]


def append_jobs(jobs: DataFrame, changes: DataFrame, now) -> DataFrame:
    """The posting table after inserting feed postings it lacks.

    Each absent feed posting contributes its latest row (greatest
    updated_at, then received_at), keyed after the table's largest key in
    order of that row's received_at, then feed id.  Missing audit times
    default to ``now``.  Old rows are unchanged, with a null source_job_id.
    """
    absent = changes.join(jobs.select("job_id"), "job_id", "left_anti")
    latest = (absent.groupBy("job_id")
              .agg(F.max(F.struct(F.col("updated_at"), F.col("received_at"),
                                  F.struct(*[F.col(c) for c in absent.columns]).alias("row")))
                   .alias("m"))
              .select(*[F.col("m.row")[c].alias(c) for c in absent.columns])
              .withColumnRenamed("job_id", "source_job_id"))
    keyed = number_from(latest, [F.col("received_at").asc_nulls_last(),
                                 F.col("source_job_id").asc()], next_key(jobs, "job_id"), "job_id")
    now_col = F.lit(now).cast("timestamp_ntz")
    new_rows = keyed.select("job_id", "source_job_id", *JOB_DATA_COLUMNS,
                            F.coalesce("created_at", now_col).alias("created_at"),
                            F.coalesce("updated_at", now_col).alias("updated_at"))
    old_rows = jobs.select("job_id", F.lit(None).cast("long").alias("source_job_id"),
                           *JOB_DATA_COLUMNS, "created_at", "updated_at")
    return old_rows.unionByName(new_rows)


def missing_categories(categories: DataFrame, pools: DataFrame) -> DataFrame:
    """Trimmed distinct category-pool values no category name equals after
    trimming (case-sensitive), with the first pool idx of each."""
    wanted = (pools.where(F.col("pool") == "category")
              .select(trim_blank(F.col("value")).alias("name"), "idx")
              .where(F.col("name").isNotNull())
              .groupBy("name").agg(F.min("idx").alias("first_idx")))
    have = categories.select(trim_blank(F.col("name")).alias("name"))
    return wanted.join(have, "name", "left_anti")


def seed_categories(categories: DataFrame, pools: DataFrame, now) -> tuple[DataFrame, int]:
    """The category table with missing pool names appended (keys after the
    largest, in pool order, audit times ``now``), and the inserted count."""
    missing = missing_categories(categories, pools)
    keyed = number_from(missing, [F.col("first_idx").asc(), F.col("name").asc()],
                        next_key(categories, "category_id"), "category_id")
    now_col = F.lit(now).cast("timestamp_ntz")
    new_rows = keyed.select("category_id", "name", now_col.alias("created_at"),
                            now_col.alias("updated_at"))
    out = categories.select(F.col("category_id").cast("long"), "name", "created_at",
                            "updated_at").unionByName(new_rows)
    return out, missing.count()


def reconcile_load(expected_rows: DataFrame, loaded_rows: DataFrame, key: str = "job_id") -> DataFrame:
    """One row comparing a load with its source: expected (distinct source
    keys), loaded (rows read back), missing, extra, ok.

    Both sides are counted per key and outer-joined on it, so one
    aggregation over the joined keys gives all four figures."""
    src = expected_rows.select(key).distinct().withColumn("_src", F.lit(True))
    dst = loaded_rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    both = src.join(dst, key, "full_outer")
    counts = both.agg(
        F.count(F.when(F.col("_src"), True)).cast("long").alias("expected"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("loaded"),
        F.count(F.when(F.col("_src") & F.col("_n").isNull(), True)).cast("long").alias("missing"),
        F.count(F.when(F.col("_src").isNull(), True)).cast("long").alias("extra"))
    return counts.select(
        "expected", "loaded", "missing", "extra",
        ((F.col("missing") == 0) & (F.col("extra") == 0)
         & (F.col("expected") == F.col("loaded"))).alias("ok"))


#: Relational rules: table -> (key columns, NOT NULL columns, length-limited columns).
TABLE_RULES = {
    "jobs": (["job_id"], ["job_id", "district_id", "name", "company_name1", "company_name2"],
             ["name", "company_name1", "company_name2"]),
    "categories": (["category_id"], ["category_id", "name"], ["name"]),
    "job_categories": (["category_id", "job_id", "type_id"],
                       ["category_id", "job_id", "type_id"], []),
}
LENGTH_LIMIT = 255


def _key_text(keys: list[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def table_violations(table: DataFrame, name: str, keys: list[str], required: list[str],
                     limited: list[str]) -> DataFrame:
    """``(table_name, rule, key_text, rows)`` for one table."""
    key_text = _key_text(keys)
    dup = (table.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
           .select(F.lit("duplicate_key").alias("rule"), key_text.alias("key_text"), "rows"))
    checks = [(F.col(c).isNull(), f"null:{c}") for c in required]
    checks += [(F.length(c) > LENGTH_LIMIT, f"too_long:{c}") for c in limited]
    flagged = table.select(key_text.alias("key_text"), F.explode(F.array(*[
        F.when(cond, F.lit(rule)) for cond, rule in checks])).alias("rule")).where(
        F.col("rule").isNotNull())
    per_row = flagged.groupBy("rule", "key_text").agg(F.count(F.lit(1)).alias("rows"))
    return dup.unionByName(per_row).select(F.lit(name).alias("table_name"), "rule", "key_text",
                                           F.col("rows").cast("long"))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, NOT NULL and length violations of the relational tables."""
    out = None
    for name, df in tables.items():
        keys, required, limited = TABLE_RULES[name]
        v = table_violations(df, name, keys, required, limited)
        out = v if out is None else out.unionByName(v)
    return out
