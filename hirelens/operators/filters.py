"""Search criteria as DataFrame predicates over job documents.

A criterion is absent when it is ``None`` or an empty list; ``0`` and the
empty string are present values.  Present criteria are ANDed.  A null field
fails any predicate on it.  Id filters compare the decimal text of job_id.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.geo import EARTH_RADIUS_KM, haversine_km

_CANONICAL_ID = re.compile(r"0|[1-9][0-9]*", re.ASCII)


def present(value) -> bool:
    """True when a request value counts as a criterion."""
    if value is None:
        return False
    if isinstance(value, (list, tuple, set)):
        return len(value) > 0
    return True


def canonical_ids(ids: Sequence[str]) -> list[int]:
    """Ids whose text equals the decimal text of some integer exactly.

    ``' 1002'``, ``'01003'`` and ``'abc'`` equal no id's text, so they drop
    out; the rest become integers so the predicate reaches the Parquet scan.
    """
    found = {int(s) for s in ids if s is not None and len(s) < 20 and _CANONICAL_ID.fullmatch(s)}
    return sorted(i for i in found if i < 1 << 63)


def ids_predicate(ids: Sequence[str]) -> Column:
    wanted = canonical_ids(ids)
    return F.col("job_id").isin(wanted) if wanted else F.lit(False)


def districts_predicate(ids: Sequence[int]) -> Column:
    return F.col("district_id").isin([int(i) for i in ids if i is not None])


def functions_predicate(ids: Sequence[int]) -> Column:
    wanted = sorted({int(i) for i in ids if i is not None})
    return F.coalesce(F.arrays_overlap("function_ids",
                                       F.array(*[F.lit(i).cast("bigint") for i in wanted])),
                      F.lit(False))


def salary_floor_predicate(low) -> Column:
    return F.col("salary_from") >= F.lit(low)


def salary_ceiling_predicate(high) -> Column:
    return F.col("salary_to") <= F.lit(high)


def filter_ids(docs: DataFrame, ids: Sequence[str]) -> DataFrame:
    return docs.where(ids_predicate(ids)) if present(ids) else docs


def filter_districts(docs: DataFrame, ids: Sequence[int]) -> DataFrame:
    return docs.where(districts_predicate(ids)) if present(ids) else docs


def filter_functions(docs: DataFrame, ids: Sequence[int]) -> DataFrame:
    """Documents sharing a category id with ``ids``, with ``n_shared``, the
    number of distinct list values they share."""
    if not present(ids):
        return docs.withColumn("n_shared", F.lit(0))
    wanted = F.array(*[F.lit(int(i)).cast("bigint") for i in sorted({i for i in ids if i is not None})])
    return (docs.where(functions_predicate(ids))
            .withColumn("n_shared", F.size(F.array_intersect("function_ids", wanted)).cast("int")))


def filter_salary_floor(docs: DataFrame, low) -> DataFrame:
    return docs.where(salary_floor_predicate(low)) if present(low) else docs


def filter_salary_ceiling(docs: DataFrame, high) -> DataFrame:
    return docs.where(salary_ceiling_predicate(high)) if present(high) else docs


def criteria_predicate(within_ids=None, district_ids=None, function_ids=None,
                       salary_from=None, salary_to=None) -> Column:
    """AND of the present criteria; ``lit(True)`` when none is present."""
    parts = []
    if present(within_ids):
        parts.append(ids_predicate(within_ids))
    if present(district_ids):
        parts.append(districts_predicate(district_ids))
    if present(function_ids):
        parts.append(functions_predicate(function_ids))
    if present(salary_from):
        parts.append(salary_floor_predicate(salary_from))
    if present(salary_to):
        parts.append(salary_ceiling_predicate(salary_to))
    pred = F.lit(True)
    for p in parts:
        pred = pred & p
    return pred


def filter_jobs(docs: DataFrame, within_ids=None, district_ids=None, function_ids=None,
                salary_from=None, salary_to=None) -> DataFrame:
    """Documents meeting every present criterion (salary containment)."""
    return docs.where(criteria_predicate(within_ids, district_ids, function_ids,
                                         salary_from, salary_to))


def filter_near(docs: DataFrame, lat: float, lon: float, radius_km: float) -> DataFrame:
    """Documents within ``radius_km`` of (lat, lon), with ``distance_km``.

    A latitude band (one degree of latitude is at least 110.5 km) prunes rows
    cheaply before the haversine expression.
    """
    band = radius_km / (EARTH_RADIUS_KM * 3.141592653589793 / 180.0) + 1e-6
    g_lat, g_lon = F.col("geo.lat"), F.col("geo.lon")
    return (docs.where(F.col("geo").isNotNull()
                       & g_lat.between(lat - band, lat + band))
            .withColumn("distance_km", haversine_km(F.lit(lat), F.lit(lon), g_lat, g_lon))
            .where(F.col("distance_km") <= F.lit(radius_km)))
