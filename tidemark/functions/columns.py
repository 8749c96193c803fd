"""Column-expression helpers that stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Round a double half to even at ``digits`` places by scaling and ``rint`` (NumPy's rule)."""
    scale = 10.0 ** digits
    return F.rint(col_(c).cast("double") * F.lit(scale)) / F.lit(scale)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den as double, NULL when the denominator is 0 or NULL."""
    d = col_(den).cast("double")
    return F.when(d != 0, col_(num).cast("double") / d)


def nan_to_null(c: str | Column) -> Column:
    x = col_(c)
    return F.when(~F.isnan(x), x)


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(col_(lat1)), F.radians(col_(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col_(lon2)) - F.radians(col_(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def result_points(goals_for: str | Column, goals_against: str | Column) -> Column:
    """League points of one side: 3 for a win, 1 for a draw, 0 for a loss."""
    gf, ga = col_(goals_for), col_(goals_against)
    return F.when(gf > ga, 3).when(gf == ga, 1).otherwise(0)


def result_letter(goals_for: str | Column, goals_against: str | Column) -> Column:
    gf, ga = col_(goals_for), col_(goals_against)
    return F.when(gf > ga, "W").when(gf == ga, "D").otherwise("L")


def season_start_year(season: str | Column) -> Column:
    """2019 for season text '2019-20'."""
    return F.substring(col_(season), 1, 4).cast("int")


def season_index(season: str | Column, first_year: int = 2014) -> Column:
    """0-based index of a season text against the first season of the panel."""
    return season_start_year(season) - F.lit(first_year)


def season_text(start_year: Column) -> Column:
    """'2019-20' from a start year column."""
    return F.concat(start_year.cast("string"), F.lit("-"),
                    F.lpad(((start_year + 1) % 100).cast("string"), 2, "0"))


def trimmed_type(c: str | Column = "event_type") -> Column:
    """Event type compared without surrounding spaces and case."""
    return F.lower(F.trim(col_(c)))


def per_exposure(count: str | Column, exposure: str | Column, per: float = 90.0) -> Column:
    """A count per ``per`` units of exposure (per 90 minutes by default); NULL on zero exposure."""
    e = col_(exposure).cast("double")
    return F.when(e != 0, col_(count).cast("double") / e * F.lit(per))
