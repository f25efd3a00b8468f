"""Tables whose column names may clash with those that operators work with."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def on_numbered_columns(docs: DataFrame, operate: Callable[..., DataFrame], added: tuple[str, ...] = (),
                        **roles: str) -> DataFrame:
    """``operate`` on ``docs`` with numbered columns; the result has the old
    names again, then the columns ``added``, which replace old ones of their
    names.  ``roles`` maps parameters of ``operate`` to columns of ``docs``."""
    names = {column: f"column{i}" for i, column in enumerate(docs.columns)}
    result = operate(docs.toDF(*names.values()), **{role: names[column] for role, column in roles.items()})
    return result.select(*[F.col(new).alias(old) for old, new in names.items() if old not in added], *added)
