"""Null-aware column helpers.

The analysis is stated with three-valued logic: a comparison with a missing value
is unknown, and an unknown condition yields an unknown result rather than the
"else" branch.  Spark's ``when(c, a).otherwise(b)`` returns ``b`` for an unknown
``c``; :func:`ifelse` keeps the result NULL instead.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ifelse(cond: Column, yes, no) -> Column:
    """``yes`` where ``cond`` is true, ``no`` where it is false, NULL where it is NULL."""
    yes = yes if isinstance(yes, Column) else F.lit(yes)
    no = no if isinstance(no, Column) else F.lit(no)
    return F.when(cond, yes).when(~cond, no)


def any_known(pred: Column) -> Column:
    """Aggregate: TRUE if ``pred`` holds on some row, else NULL if it is unknown on some row, else FALSE."""
    return (F.when(F.bool_or(pred), F.lit(True))
            .when(F.bool_or(pred.isNull()), F.lit(None).cast("boolean"))
            .otherwise(F.lit(False)))


def least_strict(a: Column, b: Column) -> Column:
    """The smaller of two values, NULL when either is NULL (``least`` skips NULLs)."""
    return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b))


def max_or_neg_inf(c: Column) -> Column:
    """Aggregate maximum that is minus infinity over no values."""
    return F.coalesce(F.max(c), F.lit(float("-inf")))


def replace_first_literal(text: Column, old: str, new: str) -> Column:
    """Replace only the first occurrence of the literal ``old`` in ``text`` (Spark's
    ``replace``/``regexp_replace`` replace every occurrence)."""
    pos = F.locate(old, text)
    head = text.substr(F.lit(1), pos - 1)
    tail = text.substr(pos + len(old), F.length(text) + 1)
    return F.when(pos > 0, F.concat(head, F.lit(new), tail)).otherwise(text)


def glue_text(c: Column) -> Column:
    """Text of a value for templates: NULL prints as ``NA``."""
    return F.coalesce(c.cast("string"), F.lit("NA"))


@F.pandas_udf(T.StringType())
def format_sig3(values: pd.Series) -> pd.Series:
    """Format doubles with three significant digits in C ``%.3g`` form; NULL stays NULL."""
    return values.map(lambda v: None if v is None or pd.isna(v) else "%.3g" % v)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise if any of ``names`` is not a column of ``df``."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def drop_strict(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop named columns, failing when one is absent (``DataFrame.drop`` is silent)."""
    names = list(names)
    require_columns(df, names)
    return df.drop(*names)


def drop_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Drop every column whose name starts with ``prefix``, ignoring case."""
    p = prefix.lower()
    return df.drop(*[c for c in df.columns if c.lower().startswith(p)])


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL (the ball's NULL nflId is one entity).

    Spark plans a null-safe equality as an ordinary equi-join, so this costs no more
    than ``join(on=keys)``, which would drop NULL-keyed rows from matching.
    """
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
