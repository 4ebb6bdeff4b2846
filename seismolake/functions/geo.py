"""Great-circle distance and a 3-D grid for distance-bounded joins.

Epicentres are placed on a sphere as Cartesian points. A straight-line
(chord) distance is monotonic in the great-circle distance, so two
epicentres within ``d`` km along the surface lie within chord(d) of each
other, hence in the same or adjacent cells of a grid whose cell edge is
chord(d). Joining on cell ids turns a distance join into an equi-join
with 27 neighbour cells per probe, with no pole or date-line special cases.

A finer grid whose cube diagonal is just under chord(d) has the opposite
property: any two epicentres in one of its cells are within ``d`` km, so a
cell is a clique of the "within d km" relation. Axis-aligned bounds of the
points in a cell give cheap lower and upper limits on the distance between
cells, which settle most cell pairs without looking at their points.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from seismolake.rules import EARTH_RADIUS_KM


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two (lat, lon) points in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def chord_km(surface_km: float, radius: float = EARTH_RADIUS_KM) -> float:
    """Straight-line distance between two points ``surface_km`` apart on the sphere."""
    return 2 * radius * math.sin(min(surface_km / (2 * radius), math.pi / 2))


def cartesian(lat: Column, lon: Column, radius: float = EARTH_RADIUS_KM) -> tuple[Column, Column, Column]:
    """Cartesian (x, y, z) in km of a (lat, lon) point in degrees on the sphere."""
    phi, lam = F.radians(lat), F.radians(lon)
    return (
        F.lit(radius) * F.cos(phi) * F.cos(lam),
        F.lit(radius) * F.cos(phi) * F.sin(lam),
        F.lit(radius) * F.sin(phi),
    )


def cell_struct(lat: Column, lon: Column, edge_km: float, radius: float = EARTH_RADIUS_KM) -> Column:
    """Grid cell (cx, cy, cz) of a point for a cell edge of ``edge_km``."""
    x, y, z = cartesian(lat, lon, radius)
    return F.struct(
        F.floor(x / edge_km).alias("cx"), F.floor(y / edge_km).alias("cy"), F.floor(z / edge_km).alias("cz")
    )


def neighbour_cells(cell: Column) -> Column:
    """Array of the 27 cells at offsets -1..1 around ``cell`` (itself included)."""
    cells = [
        F.struct(
            (cell["cx"] + dx).alias("cx"), (cell["cy"] + dy).alias("cy"), (cell["cz"] + dz).alias("cz")
        )
        for dx, dy, dz in itertools.product((-1, 0, 1), repeat=3)
    ]
    return F.array(*cells)


def grid_edge(surface_km: float, radius: float = EARTH_RADIUS_KM) -> float:
    """Cell edge for a distance bound, widened slightly against rounding at cell borders."""
    return chord_km(surface_km, radius) * 1.001


# Relative slack that keeps the clique grid and the box bounds on the safe
# side of floating-point rounding; pairs inside the slack are measured exactly.
BOUND_SLACK = 1e-6


def clique_edge(surface_km: float, radius: float = EARTH_RADIUS_KM) -> float:
    """Cell edge whose cube diagonal is just under chord(``surface_km``).

    Two points in one such cell are less than ``surface_km`` apart along the
    surface, and two points within ``surface_km`` lie at most two cells apart
    on every axis.
    """
    return chord_km(surface_km, radius) / math.sqrt(3) * (1 - BOUND_SLACK)


def _sq(c: Column) -> Column:
    return c * c


def box_gap_km(lo1: list[Column], hi1: list[Column], lo2: list[Column], hi2: list[Column]) -> Column:
    """Smallest straight-line distance between two axis-aligned boxes (0 when they overlap)."""
    parts = [_sq(F.greatest(F.lit(0.0), b_lo - a_hi, a_lo - b_hi)) for a_lo, a_hi, b_lo, b_hi in zip(lo1, hi1, lo2, hi2)]
    return F.sqrt(parts[0] + parts[1] + parts[2])


def box_span_km(lo1: list[Column], hi1: list[Column], lo2: list[Column], hi2: list[Column]) -> Column:
    """Largest straight-line distance between a point of one box and a point of the other."""
    parts = [_sq(F.greatest(b_hi - a_lo, a_hi - b_lo)) for a_lo, a_hi, b_lo, b_hi in zip(lo1, hi1, lo2, hi2)]
    return F.sqrt(parts[0] + parts[1] + parts[2])
