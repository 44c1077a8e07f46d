"""Reusable metric expressions: ratios, growth, ranks, min-max scores and bands.

All are built from Spark's own expressions so they stay inside whole-stage
code generation; nothing here collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_or_zero(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as a double when ``b > 0``, otherwise 0."""
    a, b = col_(a).cast("double"), col_(b).cast("double")
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def ratio_nonzero(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as a double when ``b != 0``, otherwise 0 (also for a NULL divisor)."""
    a, b = col_(a).cast("double"), col_(b).cast("double")
    return F.when(b.isNotNull() & (b != 0), a / b).otherwise(F.lit(0.0))


def ratio_or_null(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as a double, NULL when ``b`` is 0 or NULL."""
    a, b = col_(a).cast("double"), col_(b).cast("double")
    return F.when(b != 0, a / b)


def growth_or_null(v: str | Column, prev: str | Column) -> Column:
    """``(v - prev) / prev``; NULL when there is no previous value or it is 0."""
    v, prev = col_(v).cast("double"), col_(prev).cast("double")
    return F.when(prev != 0, (v - prev) / prev)


def growth_or_zero(v: str | Column, prev: str | Column) -> Column:
    """``(v - prev) / prev``; 0 when there is no previous value or it is 0."""
    return F.coalesce(growth_or_null(v, prev), F.lit(0.0))


def mean_of(c: str | Column) -> Column:
    """Mean as a double from the exact (decimal) sum, so results do not depend on summation order."""
    c = col_(c)
    return (F.sum(c).cast("double") / F.count(c)).cast("double")


def mean_exact(c: str | Column) -> Column:
    """Mean of a double column summed in decimal, so that rounding the mean does not depend on row order."""
    c = col_(c)
    return F.sum(c.cast("decimal(38,12)")).cast("double") / F.count(c)


def rnd(c: str | Column, places: int) -> Column:
    """Round a double half away from zero."""
    return F.round(col_(c).cast("double"), places)


def row_growth(df: DataFrame, keys: Sequence[str], value: str, order: str = "dt",
               prefix: str = "") -> DataFrame:
    """Growth on the entity's previous row and on the row 365 rows back.

    ``mom_rate``/``yoy_rate`` are ``(v - prev) / prev``: 0 when there is no such
    row, NULL when the previous value is 0. Rows are the entity's own rows in
    ``order``; on sparse data 365 rows back is not a calendar year.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    v = F.col(value).cast("double")
    prev1 = F.lag(v, 1).over(w)
    prev365 = F.lag(v, 365).over(w)

    def rate(prev: Column) -> Column:
        return F.when(prev.isNull(), F.lit(0.0)).when(prev == 0, F.lit(None).cast("double")).otherwise((v - prev) / prev)

    return df.withColumn(prefix + "mom_rate", rate(prev1)).withColumn(prefix + "yoy_rate", rate(prev365))


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a frame holding exactly one row (a global total) to every row of ``df``.

    The one-row side is broadcast; this is how a scalar aggregate is combined
    with detail rows without a window over the whole table.
    """
    return df.join(F.broadcast(one_row), how="inner")


def month_index(c: str | Column) -> Column:
    """Months since year 0, so that calendar neighbours differ by one."""
    c = col_(c)
    return F.year(c) * 12 + F.month(c) - 1


def period_value(df: DataFrame, keys: Sequence[str], index: str, value: str, back: int) -> Column:
    """The entity's ``value`` exactly ``back`` periods before, by calendar index."""
    w = Window.partitionBy(*keys).orderBy(F.col(index)).rangeBetween(-back, -back)
    return F.max(F.col(value)).over(w)


def minmax_score(df: DataFrame, weights: dict[str, float], within: Sequence[str], out: str,
                 invert: Sequence[str] = ()) -> DataFrame:
    """Weighted sum of ``(x - min) / (max - min)`` within each ``within`` group.

    Minima and maxima come from a grouped aggregate joined back (one row per group,
    so the join side is bounded by the number of groups). ``df`` is read twice, so it should
    be a written or checkpointed result. If any input is
    constant in a group the whole score is NULL there. Columns in ``invert`` enter
    as ``1 - norm(x)``.
    """
    aggs = []
    for c in weights:
        aggs += [F.min(F.col(c).cast("double")).alias(f"__min_{c}"), F.max(F.col(c).cast("double")).alias(f"__max_{c}")]
    bounds = df.groupBy(*within).agg(*aggs)
    joined = df.join(F.broadcast(bounds), list(within), "left") if within else attach_row(df, bounds)
    score = None
    for c, wgt in weights.items():
        lo, hi = F.col(f"__min_{c}"), F.col(f"__max_{c}")
        norm = F.when(hi != lo, (F.col(c).cast("double") - lo) / (hi - lo))
        if c in invert:
            norm = 1 - norm
        term = F.lit(float(wgt)) * norm
        score = term if score is None else score + term
    drop = [f"__min_{c}" for c in weights] + [f"__max_{c}" for c in weights]
    return joined.withColumn(out, score).drop(*drop)


def band(c: str | Column, bounds: Sequence[tuple[str, Column | None]], default: str | None = None) -> Column:
    """First-match ladder: ``bounds`` is a list of ``(label, condition)``; NULL conditions never match."""
    expr = None
    for label, cond in bounds:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def ladder(conds: Sequence[tuple[Column, Column | float | int]], otherwise) -> Column:
    """First-match numeric ladder: ``[(condition, value), ...]``."""
    expr = None
    for cond, val in conds:
        v = val if isinstance(val, Column) else F.lit(val)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    other = otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
    return expr.otherwise(other)


def share_of_total(value: str | Column, within: Sequence[str]) -> Column:
    """Each row's part of its group's total (0 when the total is not above 0).

    Meant for already-aggregated rows, where the group total is small.
    """
    total = F.sum(col_(value)).over(Window.partitionBy(*within)) if within else F.sum(col_(value)).over(Window.partitionBy())
    return ratio_or_zero(col_(value), total)
