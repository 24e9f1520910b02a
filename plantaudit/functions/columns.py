"""Column-level helpers: JVM-side expressions reused by many operators."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_upper(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, newlines) and upper-case; NULL stays NULL."""
    return F.upper(strip(c))


def strip(c: str | Column) -> Column:
    """Remove surrounding white space, keeping inner text and Unicode unchanged."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def nan_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def among(c: str | Column, values: list) -> Column:
    """Whether the column has one of the values, a null counting as a value like any other."""
    found = col(c).isin([v for v in values if v is not None]) & col(c).isNotNull()
    return found | col(c).isNull() if None in values else found


def safe_div(num: Column, den: Column) -> Column:
    """num / den as double, with 0 for a zero or NULL denominator."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def round_half_up(x: Column, places: int) -> Column:
    """Round half up on the decimal digits, as printed reports do (0.125 -> 0.13).

    The double is first snapped to 9 decimals to absorb binary representation
    error (2.675 is stored as 2.67499...), then rounded in DECIMAL arithmetic,
    which rounds half up.
    """
    snapped = F.round(x.cast("double"), 9).cast("decimal(38,9)")
    return F.round(snapped, places)


def fixed(x: Column, places: int) -> Column:
    """Text of x rounded half up with exactly ``places`` decimals."""
    return round_half_up(x, places).cast(f"decimal(38,{places})").cast("string")


def percent_text(x: Column, places: int = 2) -> Column:
    """'12.34%' for a share 0.1234, rounded half up."""
    return F.concat(fixed(x.cast("double") * F.lit(100.0), places), F.lit("%"))


def kolmogorov_q(lam: Column, terms: int = 100) -> Column:
    """Limiting Kolmogorov survival function Q(lambda), clipped to [0, 1].

    For lambda >= 1 the alternating series 2 * sum (-1)^(k-1) exp(-2 k^2 l^2)
    converges in a few terms. Below 1 it converges slowly, so the equivalent
    theta-function form 1 - sqrt(2 pi)/l * sum exp(-(2k-1)^2 pi^2 / (8 l^2)) is
    used there. Lambda 0 gives 1.
    """
    ks = F.sequence(F.lit(1), F.lit(terms))
    alt = F.aggregate(
        ks, F.lit(0.0),
        lambda acc, k: acc + F.when(k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.exp(F.lit(-2.0) * k * k * lam * lam),
    )
    theta = F.aggregate(
        ks, F.lit(0.0),
        lambda acc, k: acc + F.exp(-((k * 2 - 1) * (k * 2 - 1)) * F.lit(math.pi ** 2) / (F.lit(8.0) * lam * lam)),
    )
    raw = (
        F.when(lam <= 0, F.lit(1.0))
        .when(lam < 1.0, F.lit(1.0) - F.lit(math.sqrt(2 * math.pi)) / lam * theta)
        .otherwise(F.lit(2.0) * alt)
    )
    return F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0))


def band(parity: Column) -> Column:
    """Demographic-parity band: perfect at 0, good below 0.05, significant above 0.10, else watch."""
    return (
        F.when(parity == 0, "perfect")
        .when(parity < 0.05, "good")
        .when(parity > 0.10, "significant")
        .otherwise("watch")
    )


def type_position(c: str | Column, order: list[str] | None = None) -> Column:
    """Display position of a machine type: L 1, M 2, H 3, then others (sorted by the caller)."""
    order = order or ["L", "M", "H"]
    return F.array_position(F.array(*[F.lit(v) for v in order]), col(c))
