"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PITCH_LENGTH = 120.0
PITCH_WIDTH = 80.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_or_null(text: Column, to: str = "bigint") -> Column:
    """``text`` as an integer when it is all ASCII digits, else NULL (never an error)."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast(to))


def file_stem_id(path: str | Column, to: str = "bigint") -> Column:
    """The integer file name before ``.json`` (``.../events/123.json`` gives 123)."""
    stem = F.regexp_extract(_col(path), r"(?:^|/)([^/]*)\.json$", 1)
    return digits_or_null(stem, to)


def competition_id_from_path(path: str | Column) -> Column:
    """The integer folder after ``matches/`` (``matches/11/150.json`` gives 11)."""
    part = F.regexp_extract(_col(path), r"matches/([^/]*)/", 1)
    return digits_or_null(part, "int")


def result_code(goals_for: str | Column, goals_against: str | Column,
                win: str = "W", draw: str = "D", loss: str = "L") -> Column:
    """Three-way comparison of two scores; NULL when either score is NULL."""
    gf, ga = _col(goals_for), _col(goals_against)
    return (F.when(gf > ga, F.lit(win))
            .when(gf == ga, F.lit(draw))
            .when(gf < ga, F.lit(loss)))


def final_outcome(home_score: str | Column, away_score: str | Column) -> Column:
    """``home_win``, ``draw`` or ``away_win`` from the official score."""
    return result_code(home_score, away_score, "home_win", "draw", "away_win")


def points(result: str | Column) -> Column:
    """League points of a ``W``/``D``/``L`` result: 3, 1, 0."""
    r = _col(result)
    return F.when(r == "W", 3).when(r == "D", 1).otherwise(0)


def round_half_away(x: str | Column, digits: int) -> Column:
    """Round half away from zero at ``digits`` decimals, as a double."""
    return F.round(_col(x), digits).cast("double")


def ratio(numerator: str | Column, denominator: str | Column, scale: float = 1.0) -> Column:
    """``scale * numerator / denominator`` as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double") * F.lit(scale), _col(denominator).cast("double"))


def element(arr: str | Column, i: int) -> Column:
    """0-based array element, NULL when the array is NULL or too short."""
    return F.get(_col(arr), i)


def located(arr: str | Column) -> Column:
    """True when a location array has at least an x and a y."""
    return F.coalesce(F.size(_col(arr)) >= 2, F.lit(False))


def last_token(name: str | Column) -> Column:
    """Last whitespace-separated token of the trimmed text."""
    return F.try_element_at(F.split(F.trim(_col(name)), r"\s+"), F.lit(-1))


def hex_cell(x: str | Column, y: str | Column, nx: int = 15, ny: int = 15) -> tuple[Column, Column]:
    """Centre of the hexagonal cell holding ``(x, y)`` on the 120 x 80 pitch.

    With ``u = x / (120 / nx)`` and ``v = y / (80 / ny)`` the two candidate
    centres come from two offset rectangular lattices; the nearer one in the
    hexagonal metric ``du^2 + 3 dv^2`` wins, the first lattice on a tie.
    """
    u = _col(x) / F.lit(PITCH_LENGTH / nx)
    v = _col(y) / F.lit(PITCH_WIDTH / ny)
    u1, v1 = F.floor(u + 0.5).cast("double"), F.floor(v + 0.5).cast("double")
    u2, v2 = F.floor(u).cast("double") + 0.5, F.floor(v).cast("double") + 0.5
    d1 = (u - u1) * (u - u1) + 3.0 * (v - v1) * (v - v1)
    d2 = (u - u2) * (u - u2) + 3.0 * (v - v2) * (v - v2)
    first = d1 <= d2
    return F.when(first, u1).otherwise(u2), F.when(first, v1).otherwise(v2)
