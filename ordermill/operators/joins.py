"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of ``scalars``, a global aggregate, to every row of ``df``.

    A global aggregate has exactly one row, so broadcasting it is bounded;
    the join is a nested loop over that single row, never a Cartesian
    product, whatever the session's broadcast threshold.
    """
    return df.crossJoin(F.broadcast(scalars))


def join_on_values(rows: DataFrame, per_value: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``per_value`` (one row per distinct key combination) back to ``rows``.

    Keys are compared NULL-safely, so a NULL list text finds its own entry;
    the key columns of ``per_value`` are not in the result.
    """
    side = per_value.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [rows[k].eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(side, same, how).drop(*[f"_{k}" for k in keys])
