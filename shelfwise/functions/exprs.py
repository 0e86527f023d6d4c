"""Column expressions shared across operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact arithmetic on money-like figures: a double is taken at its shortest
# decimal form and carried as DECIMAL with this many places, so sums do not
# depend on the order in which Spark adds partial results.
FIGURE_DECIMAL = "DECIMAL(24,8)"

# Sales regions in tie-break priority order, as (label, column).  The labels
# are the report's spelling of the four regional sales columns.
REGIONS: tuple[tuple[str, str], ...] = (
    ("Na", "na_sales"),
    ("EU", "eu_sales"),
    ("JP", "jp_sales"),
    ("Other", "other_sales"),
)

# Age bands as (band, lower bound exclusive, upper bound inclusive).
AGE_BANDS: tuple[tuple[int, int, int], ...] = ((1, 0, 20), (2, 20, 40), (3, 40, 200))

# The text a reader export uses for an unknown age; it belongs to every band.
UNKNOWN_AGE = "NULL"


def as_decimal(c: Column | str) -> Column:
    """A double figure as an exact decimal (its shortest decimal form)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(FIGURE_DECIMAL)


def round_half_up(c: Column, places: int) -> Column:
    """Round an exact decimal half up and return it as a double."""
    return F.round(c, places).cast("double")


def exact_sum(cols: Sequence[str]) -> Column:
    """Exact decimal sum of several double columns; null if any is null."""
    total = as_decimal(cols[0])
    for c in cols[1:]:
        total = total + as_decimal(c)
    return total


def seeded_hash32(*parts: Column | str) -> Column:
    """Unsigned 32-bit value of the first 8 hex digits of md5(parts joined by '|').

    Deterministic across runs, partitionings and engines, so it can drive
    repeatable splits and pseudo-random fills.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    text = F.concat_ws("|", *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def leader(values: Sequence[tuple[str, Column]], fallback: str) -> tuple[Column, Column]:
    """Largest non-null value among labelled columns and the first label holding it.

    Returns ``(best, label)``.  ``best`` is null when all values are null, in
    which case the label is ``fallback``.
    """
    best = F.greatest(*[v for _, v in values])
    label = None
    for name, v in values:
        cond = v == best
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return best, label.otherwise(F.lit(fallback))


def region_leader(prefix: str = "") -> tuple[Column, Column]:
    """``(best_sales, best_region)`` over the four regional columns."""
    vals = [(label, F.col(prefix + col)) for label, col in REGIONS]
    return leader(vals, REGIONS[-1][0])


def age_years(age: Column | str) -> Column:
    """Whole years from a free-text age: trimmed, read as a decimal, floored.

    Text that is not a number (including the unknown-age token) gives null.
    """
    age = F.col(age) if isinstance(age, str) else age
    trimmed = F.regexp_replace(age, r"^\s+|\s+$", "")
    num = F.when(trimmed.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), trimmed)
    return F.floor(num.try_cast("decimal(38,10)"))


def in_age_band(age: Column | str, band: int) -> Column:
    """True when a reader's age text places them in ``band`` (1, 2 or 3)."""
    bounds = {b: (lo, hi) for b, lo, hi in AGE_BANDS}
    if band not in bounds:
        raise ValueError(f"age band must be one of {sorted(bounds)}, got {band!r}")
    lo, hi = bounds[band]
    age = F.col(age) if isinstance(age, str) else age
    years = age_years(age)
    return F.coalesce((age == F.lit(UNKNOWN_AGE)) | ((years > lo) & (years <= hi)), F.lit(False))


def age_band_of(age: Column | str) -> Column:
    """The one band (1..3) a numeric age falls in, else null (unknown or out of range)."""
    years = age_years(age)
    out = None
    for band, lo, hi in AGE_BANDS:
        cond = (years > lo) & (years <= hi)
        out = F.when(cond, F.lit(band)) if out is None else out.when(cond, F.lit(band))
    return out
