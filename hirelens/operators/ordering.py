"""Orders, pages and global ranks of job documents.

Pages are top-k queries (``orderBy`` + ``offset`` + ``limit`` plan as a
bounded ``TakeOrderedAndProject``).  A rank over a whole table uses a range
sort and per-partition offsets, so no partition ever holds the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.session import materialise

def date_order() -> list[Column]:
    """Newest start date first, missing dates last, ties by job id."""
    return [F.col("start_date").desc_nulls_last(), F.col("job_id").asc()]


def relevance_order() -> list[Column]:
    """Best score first (rounded to 6 places so float noise cannot reorder
    equal scores), ties by job id."""
    return [F.round("score", 6).desc(), F.col("job_id").asc()]


#: Bits of ``monotonically_increasing_id`` that hold the row number inside a
#: partition; the partition index sits above them.
_ROW_BITS = 33


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based rank over the whole DataFrame in ``order``.

    ``order`` must be a total order (end with a unique key), so the range
    partitioner of the sort splits even a hot sort value across tasks.  The
    sorted rows are tagged with ``monotonically_increasing_id`` (partition
    index and row number packed into one long) and written to the shared
    folder, which fixes the tags and cuts the lineage; the rank is
    then the row number plus the sizes of all earlier partitions, taken from
    a table with one row per partition.  No step holds more than one sorted
    partition, and no row passes through Python.
    """
    tagged = materialise(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()),
                         "ranked")
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    row = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (tagged.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(rank_col, (F.col("_off") + row + F.lit(1)).cast("long"))
            .drop("_mid", "_part", "_off"))


def order_by_date(docs: DataFrame) -> DataFrame:
    """``(rank, job_id, start_date)`` for every document, newest first."""
    return global_rank(docs.select("job_id", "start_date"), date_order()).select(
        "rank", "job_id", "start_date")


def check_paging(start_at: int, rows: int) -> None:
    if start_at is None or rows is None or start_at < 0 or rows < 0:
        raise ValueError(f"paging values must be non-negative: start_at={start_at}, rows={rows}")


def page(df: DataFrame, order: list[Column], start_at: int = 0, rows: int = 20,
         rank_col: str = "rank") -> DataFrame:
    """Rows ranked ``start_at+1 .. start_at+rows`` in ``order``, with rank.

    Negative values are rejected, not clamped; ``rows = 0`` gives no rows.
    """
    check_paging(start_at, rows)
    top = df.orderBy(*order).offset(start_at).limit(rows) if rows > 0 else df.limit(0)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, (F.row_number().over(w) + F.lit(start_at)).cast("long"))


def after_cursor(start_date, job_id) -> Column:
    """Rows after a cursor (start_date, job_id) in date order; null dates
    sort last, so they follow any dated cursor."""
    d, j = F.col("start_date"), F.col("job_id")
    if start_date is None:
        return d.isNull() & (j > F.lit(job_id))
    cd = F.lit(start_date).cast("timestamp_ntz")
    return (d < cd) | ((d == cd) & (j > F.lit(job_id))) | d.isNull()


def page_after(docs: DataFrame, cursor_start_date, cursor_job_id: int, rows: int = 20) -> DataFrame:
    """The ``rows`` documents that follow the cursor, with ``position``."""
    check_paging(0, rows)
    nxt = docs.select("job_id", "start_date").where(after_cursor(cursor_start_date, cursor_job_id))
    out = page(nxt, date_order(), 0, rows, rank_col="position")
    return out.select(F.col("position").cast("int").alias("position"), "job_id", "start_date")


def with_total(page_rows: DataFrame, total: DataFrame, columns: list[str]) -> DataFrame:
    """Attach the one-row ``total`` to every page row; an empty page gives a
    single row of nulls that still carries the total."""
    return total.join(page_rows, F.lit(True), "left").select(*columns, "total")


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column],
                    k: Column, salt_col: str, salt_buckets: int = 64,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered.

    Two steps so that a hot group never sorts in a single task: rows are
    first cut to their top ``k`` inside (group, salt) sub-groups, spread by a
    hash of ``salt_col``; only those survivors are ranked per group.
    ``k`` may be a per-row column (a request's own page end).
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_col), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    local = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return (local.drop("_salt", "_r")
            .withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k))
