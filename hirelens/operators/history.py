"""Every version of each posting with the time in which it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.schemas import JOB_COLUMNS
from hirelens.session import materialise

#: Stands for the day of a version without a time, before all others.
_NO_DAY = -(2**31)


def posting_versions(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per posting and version time, from the posting table and the
    change feed.

    Of several rows with equal times the last one received wins whole; rows of
    the posting table count as received first.  If that ties too, the row that
    is greater in the first column where they differ wins, so the result does
    not depend on the order or number of deliveries."""
    stored = jobs.select(*JOB_COLUMNS, F.lit(False).alias("_fed"), F.lit(None).cast("timestamp_ntz").alias("received_at"))
    fed = changes.select(*JOB_COLUMNS, F.lit(True).alias("_fed"), "received_at")
    newest = F.max(F.struct("_fed", "received_at", *JOB_COLUMNS)).alias("v")
    return stored.unionByName(fed).groupBy("job_id", "updated_at").agg(newest).select("v.*").select(*JOB_COLUMNS)


def posting_history(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """The versions of each posting, numbered from 1 by their time, with
    ``valid_from`` (null for a version without a time) and ``valid_to``, the
    begin of the next version.

    Versions are put in order within each day of a posting; what came on
    earlier days and what follows on later ones is taken from one row a day.
    So a posting that changes all the time is spread over its days."""
    day = F.coalesce(F.unix_date(F.to_date("updated_at")), F.lit(_NO_DAY))
    versions = materialise(posting_versions(jobs, changes).withColumn("_day", day), "posting-versions")
    over_days = Window.partitionBy("job_id").orderBy("_day")
    days = (versions.groupBy("job_id", "_day").agg(F.count(F.lit(1)).alias("_n"), F.min("updated_at").alias("_first"))
            .select("job_id", "_day", F.lead("_first").over(over_days).alias("_next_day"),
                    (F.sum("_n").over(over_days) - F.col("_n")).alias("_before")))
    in_day = Window.partitionBy("job_id", "_day").orderBy("updated_at")
    ordered = (versions.withColumn("_place", F.row_number().over(in_day))
               .withColumn("_next", F.lead("updated_at").over(in_day)).join(days, ["job_id", "_day"]))
    kept = [c for c in JOB_COLUMNS if c not in ("job_id", "updated_at")]
    return ordered.select("job_id", (F.col("_before") + F.col("_place")).cast("int").alias("version"),
                          F.col("updated_at").alias("valid_from"), F.coalesce("_next", "_next_day").alias("valid_to"), *kept)


def postings_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The version of each posting that was valid at ``moment``."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= at))
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
