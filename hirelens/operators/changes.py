"""Change-feed work: windows of changed postings, key batches, feed
compaction and the newest-version-wins merge used by sync jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.sources.catalog import latest_version_row


def changed_jobs(jobs: DataFrame, until, since=None) -> DataFrame:
    """Postings with ``since < updated_at <= until`` (``since`` optional)."""
    pred = F.col("updated_at") <= F.lit(until).cast("timestamp_ntz")
    if since is not None:
        pred = pred & (F.col("updated_at") > F.lit(since).cast("timestamp_ntz"))
    return jobs.where(pred)


def job_id_batch(jobs: DataFrame, last_id: int, n: int) -> DataFrame:
    """The ``n`` smallest keys not above ``last_id``, ranked from 1 (a
    bounded top-k)."""
    top = jobs.select("job_id").where(F.col("job_id") <= last_id).orderBy("job_id").limit(n)
    return top.select(F.row_number().over(Window.orderBy("job_id")).cast("int").alias("rank"),
                      "job_id")


def dedupe_change_feed(changes: DataFrame) -> DataFrame:
    """Per posting: latest version time, deliveries, distinct versions
    (received_at ignored), late deliveries, first and last arrival.

    A delivery is late when an earlier-received row of the same posting
    carries a newer version.  The running maximum of versions by arrival is
    computed per (posting, arrival day) and per posting over days, so a hot
    posting is spread over its days instead of one task.
    """
    content = F.struct(*[F.col(c) for c in schemas.JOB_COLUMNS])
    summary = changes.groupBy("job_id").agg(
        F.max("updated_at").alias("latest_updated_at"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(content).alias("versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))

    arrivals = (changes.groupBy("job_id", "received_at")
                .agg(F.max("updated_at").alias("mu"))
                .withColumn("day", F.to_date("received_at")))
    per_day = arrivals.groupBy("job_id", "day").agg(F.max("mu").alias("day_mu"))
    before_day = per_day.withColumn("prior_days", F.max("day_mu").over(
        Window.partitionBy("job_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)))
    within = arrivals.withColumn("prior_same_day", F.max("mu").over(
        Window.partitionBy("job_id", "day").orderBy("received_at")
        .rowsBetween(Window.unboundedPreceding, -1)))
    prior = (within.join(before_day.select("job_id", "day", "prior_days"), ["job_id", "day"])
             .select("job_id", "received_at",
                     F.greatest("prior_days", "prior_same_day").alias("prior_max")))
    late = (changes.select("job_id", "received_at", "updated_at")
            .join(prior, ["job_id", "received_at"])
            .groupBy("job_id")
            .agg(F.sum(F.when(F.col("updated_at") < F.col("prior_max"), 1).otherwise(0))
                 .alias("late")))
    return summary.join(late, "job_id", "left").select(
        "job_id", "latest_updated_at", F.col("deliveries").cast("long"),
        F.col("versions").cast("long"), F.coalesce("late", F.lit(0)).cast("long").alias("late"),
        "first_received", "last_received")


def latest_rows(rows: DataFrame) -> DataFrame:
    """Newest posting row per job_id among ``rows`` (posting columns)."""
    return latest_version_row(rows.select(*schemas.JOB_COLUMNS), "job_id", ["updated_at"])


def latest_postings(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """Newest posting row per job_id among table rows and feed rows (a null
    version time loses to any value; equal times pick one row whole)."""
    feed = changes.select(*schemas.JOB_COLUMNS)
    return latest_version_row(jobs.select(*schemas.JOB_COLUMNS).unionByName(feed),
                              "job_id", ["updated_at"])


def newer_than_stored(candidates: DataFrame, stored_docs: DataFrame) -> DataFrame:
    """Candidate documents that beat the stored document of their job_id:
    none stored, or the stored one has an older or null version time."""
    stored = stored_docs.select("job_id", F.col("updated_at").alias("_stored_at"),
                                F.lit(True).alias("_stored"))
    new_at, old_at = F.col("updated_at"), F.col("_stored_at")
    wins = (F.col("_stored").isNull()
            | (old_at.isNull() & new_at.isNotNull())
            | (new_at > old_at))
    return (candidates.join(stored, "job_id", "left").where(wins)
            .drop("_stored_at", "_stored"))
