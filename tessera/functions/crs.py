"""Coordinate reference systems as column expressions.

Supported systems: WGS84 longitude/latitude (``EPSG:4326``, also written as
CRS84), WGS84 UTM north and south zones (``EPSG:326zz`` / ``EPSG:327zz`` or
the equivalent PROJ strings) and Web Mercator (``EPSG:3857``).  Anything else
normalises to NULL, so a job can report it instead of guessing.

The transverse Mercator projection uses the Krüger series in the third
flattening ``n`` (Karney, "Transverse Mercator with an accuracy of a few
nanometers", 2011), truncated after ``n**6``; within a UTM zone and its usual
overlap it is accurate far below a millimetre.  All formulas are built-in
Spark math, so projection runs inside the JVM.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid and UTM constants.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0
WEB_MERCATOR_R = 6378137.0

_N = WGS84_F / (2 - WGS84_F)
_E = 2 * math.sqrt(_N) / (1 + _N)  # first eccentricity
_A = WGS84_A / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64 + _N**6 / 256)

# Series coefficients (Krüger, as given by Karney 2011), each a polynomial in n.
_ALPHA = [
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180 - 127 * _N**5 / 288 + 7891 * _N**6 / 37800,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440 + 281 * _N**5 / 630 - 1983433 * _N**6 / 1935360,
    61 * _N**3 / 240 - 103 * _N**4 / 140 + 15061 * _N**5 / 26880 + 167603 * _N**6 / 181440,
    49561 * _N**4 / 161280 - 179 * _N**5 / 168 + 6601661 * _N**6 / 7257600,
    34729 * _N**5 / 80640 - 3418889 * _N**6 / 1995840,
    212378941 * _N**6 / 319334400,
]
_BETA = [
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360 - 81 * _N**5 / 512 + 96199 * _N**6 / 604800,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440 + 46 * _N**5 / 105 - 1118711 * _N**6 / 3870720,
    17 * _N**3 / 480 - 37 * _N**4 / 840 - 209 * _N**5 / 4480 + 5569 * _N**6 / 90720,
    4397 * _N**4 / 161280 - 11 * _N**5 / 504 - 830251 * _N**6 / 7257600,
    4583 * _N**5 / 161280 - 108847 * _N**6 / 3991680,
    20648693 * _N**6 / 638668800,
]
# Conformal latitude back to geodetic latitude.
_DELTA = [
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45 + 26 * _N**5 / 45 - 2854 * _N**6 / 675,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45 + 2704 * _N**5 / 315 + 2323 * _N**6 / 945,
    56 * _N**3 / 15 - 136 * _N**4 / 35 - 1262 * _N**5 / 105 + 73814 * _N**6 / 2835,
    4279 * _N**4 / 630 - 332 * _N**5 / 35 - 399572 * _N**6 / 14175,
    4174 * _N**5 / 315 - 144838 * _N**6 / 6237,
    601676 * _N**6 / 22275,
]

LONLAT = "EPSG:4326"
WEB_MERCATOR = "EPSG:3857"
# Spellings of WGS84 longitude/latitude accepted in declared CRS fields.
LONLAT_NAMES = ("urn:ogc:def:crs:ogc:1.3:crs84", "epsg:4326", "crs84", "ogc:crs84", "urn:ogc:def:crs:epsg::4326")


def normalise_crs(crs: Column) -> Column:
    """Normalise a CRS string to ``EPSG:n``; NULL when not recognised.

    Accepts ``EPSG:n`` (any case, surrounding space), OGC URNs, CRS84 and WGS84
    UTM PROJ strings (``+proj=utm +zone=Z [+south] +datum=WGS84 ...`` in any
    parameter order and case).
    """
    s = F.lower(F.trim(crs))
    code = F.regexp_extract(s, r"^(?:epsg:|urn:ogc:def:crs:epsg:[0-9.]*:)\s*(\d+)$", 1)
    is_proj = s.rlike(r"(^|\s)\+proj=utm(\s|$)")
    zone = F.regexp_extract(s, r"(^|\s)\+zone=(\d{1,2})(\s|$)", 2)
    south = s.rlike(r"(^|\s)\+south(\s|$)")
    wgs84 = s.rlike(r"(^|\s)\+(datum|ellps)=wgs84(\s|$)")
    utm_code = F.when(south, F.lit(32700)).otherwise(F.lit(32600)) + zone.cast("int")
    return (
        F.when(s.isin(*LONLAT_NAMES), F.lit(LONLAT))
        .when(code != "", F.concat(F.lit("EPSG:"), code.cast("int").cast("string")))
        .when(is_proj & wgs84 & (zone != "") & zone.cast("int").between(1, 60),
              F.concat(F.lit("EPSG:"), utm_code.cast("string")))
        .otherwise(F.lit(None).cast("string"))
    )


def is_lonlat(crs: Column) -> Column:
    return F.lower(F.trim(crs)).isin(*LONLAT_NAMES)


def _epsg_number(epsg: Column) -> Column:
    return F.regexp_extract(epsg, r"^EPSG:(\d+)$", 1).cast("int")


def utm_zone_of(epsg: Column) -> Column:
    """UTM zone number of a normalised ``EPSG:326zz``/``EPSG:327zz`` code, else NULL."""
    n = _epsg_number(epsg)
    return (
        F.when(n.between(32601, 32660), n - 32600)
        .when(n.between(32701, 32760), n - 32700)
        .otherwise(F.lit(None).cast("int"))
    )


def utm_south_of(epsg: Column) -> Column:
    n = _epsg_number(epsg)
    return F.when(n.between(32701, 32760), F.lit(True)).when(n.between(32601, 32660), F.lit(False))


def central_meridian(zone: Column) -> Column:
    return zone * 6 - 183


# ---------------------------------------------------------------------------
# Transverse Mercator over arrays of points, written as Spark SQL text.  Each
# step is its own ``transform`` so intermediate quantities are lambda
# variables and every formula appears once in the plan; building the text in
# Python and parsing it once in the JVM keeps plan construction cheap.
# ---------------------------------------------------------------------------

def lit(x: float) -> str:
    """A double literal in Spark SQL syntax."""
    return f"({float(x)!r}D)"


def _false_northing_sql(south: str | None) -> str:
    return "0.0D" if south is None else f"(CASE WHEN {south} THEN {lit(UTM_FALSE_NORTHING_SOUTH)} ELSE 0.0D END)"


def project_points_sql(points: str, zone: str, south: str | None = None) -> str:
    """SQL projecting ``array<struct<x:lon, y:lat>>`` (degrees) into a UTM zone."""
    e = lit(_E)
    s0 = (f"transform({points}, q0 -> named_struct("
          f"'lam', radians(q0.x - ({zone} * 6 - 183)), "
          f"'tau', sinh(atanh(sin(radians(q0.y))) - {e} * atanh({e} * sin(radians(q0.y))))))")
    s1 = (f"transform({s0}, q1 -> named_struct('xi', atan2(q1.tau, cos(q1.lam)), "
          f"'eta', atanh(sin(q1.lam) / sqrt(1.0D + q1.tau * q1.tau))))")
    xs = " + ".join(f"{lit(a)} * cos({2 * j}.0D * q2.xi) * sinh({2 * j}.0D * q2.eta)" for j, a in enumerate(_ALPHA, 1))
    ys = " + ".join(f"{lit(a)} * sin({2 * j}.0D * q2.xi) * cosh({2 * j}.0D * q2.eta)" for j, a in enumerate(_ALPHA, 1))
    k0a = lit(UTM_K0 * _A)
    return (f"transform({s1}, q2 -> named_struct("
            f"'x', {lit(UTM_FALSE_EASTING)} + {k0a} * (q2.eta + {xs}), "
            f"'y', {k0a} * (q2.xi + {ys}) + {_false_northing_sql(south)}))")


def unproject_points_sql(points: str, zone: str, south: str | None = None) -> str:
    """SQL taking UTM ``array<struct<x, y>>`` back to ``struct<x:lon, y:lat>`` degrees."""
    k0a = lit(UTM_K0 * _A)
    s0 = (f"transform({points}, r0 -> named_struct("
          f"'xi', (r0.y - {_false_northing_sql(south)}) / {k0a}, "
          f"'eta', (r0.x - {lit(UTM_FALSE_EASTING)}) / {k0a}))")
    xi = " - ".join(["r1.xi"] + [f"{lit(b)} * sin({2 * j}.0D * r1.xi) * cosh({2 * j}.0D * r1.eta)"
                                for j, b in enumerate(_BETA, 1)])
    eta = " - ".join(["r1.eta"] + [f"{lit(b)} * cos({2 * j}.0D * r1.xi) * sinh({2 * j}.0D * r1.eta)"
                                  for j, b in enumerate(_BETA, 1)])
    s1 = f"transform({s0}, r1 -> named_struct('xi', {xi}, 'eta', {eta}))"
    s2 = (f"transform({s1}, r2 -> named_struct('chi', asin(sin(r2.xi) / cosh(r2.eta)), "
          f"'lam', atan2(sinh(r2.eta), cos(r2.xi))))")
    phi = " + ".join(["r3.chi"] + [f"{lit(d)} * sin({2 * j}.0D * r3.chi)" for j, d in enumerate(_DELTA, 1)])
    return (f"transform({s2}, r3 -> named_struct('x', ({zone} * 6 - 183) + degrees(r3.lam), "
            f"'y', degrees({phi})))")


def project_points(points: str, zone: str, south: str | None = None) -> Column:
    """Project the SQL expression ``points`` (lon/lat structs) into UTM ``zone``."""
    return F.expr(project_points_sql(points, zone, south))


def unproject_points(points: str, zone: str, south: str | None = None) -> Column:
    return F.expr(unproject_points_sql(points, zone, south))


def lonlat_to_utm(lon: str, lat: str, zone: str, south: str | None = None) -> Column:
    """One position projected to UTM, as ``struct<x, y>`` (for few rows; see :func:`with_utm`)."""
    return F.expr(f"get({project_points_sql(f'array(named_struct({chr(39)}x{chr(39)}, {lon}, {chr(39)}y{chr(39)}, {lat}))', zone, south)}, 0)")


def utm_to_lonlat(x: str, y: str, zone: str, south: str | None = None) -> Column:
    """One UTM position back to longitude/latitude, as ``struct<x:lon, y:lat>``."""
    return F.expr(f"get({unproject_points_sql(f'array(named_struct({chr(39)}x{chr(39)}, {x}, {chr(39)}y{chr(39)}, {y}))', zone, south)}, 0)")


def with_utm(df, lon: str, lat: str, zone: str, south: str | None, x_out: str, y_out: str):
    """Add UTM ``x_out``/``y_out`` for per-row positions, as plain column stages.

    Unlike the array forms, these stages contain no lambdas, so they compile
    into whole-stage code; use them when every row carries its own position.
    """
    e = lit(_E)
    df = df.withColumns({
        "_tm_lam": F.expr(f"radians({lon} - ({zone} * 6 - 183))"),
        "_tm_tau": F.expr(f"sinh(atanh(sin(radians({lat}))) - {e} * atanh({e} * sin(radians({lat}))))"),
    })
    df = df.withColumns({
        "_tm_xi": F.expr("atan2(_tm_tau, cos(_tm_lam))"),
        "_tm_eta": F.expr("atanh(sin(_tm_lam) / sqrt(1.0D + _tm_tau * _tm_tau))"),
    })
    xs = " + ".join(f"{lit(a)} * cos({2 * j}.0D * _tm_xi) * sinh({2 * j}.0D * _tm_eta)" for j, a in enumerate(_ALPHA, 1))
    ys = " + ".join(f"{lit(a)} * sin({2 * j}.0D * _tm_xi) * cosh({2 * j}.0D * _tm_eta)" for j, a in enumerate(_ALPHA, 1))
    k0a = lit(UTM_K0 * _A)
    return df.withColumns({
        x_out: F.expr(f"{lit(UTM_FALSE_EASTING)} + {k0a} * (_tm_eta + {xs})"),
        y_out: F.expr(f"{k0a} * (_tm_xi + {ys}) + {_false_northing_sql(south)}"),
    }).drop("_tm_lam", "_tm_tau", "_tm_xi", "_tm_eta")


def lonlat_to_web_mercator(lon: Column, lat: Column) -> tuple[Column, Column]:
    x = F.lit(WEB_MERCATOR_R) * F.radians(lon)
    y = F.lit(WEB_MERCATOR_R) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))
    return x, y


# ---------------------------------------------------------------------------
# The same projection for arrays of positions, inside Arrow stages.
# ---------------------------------------------------------------------------

def utm_of_arrays(lon: np.ndarray, lat: np.ndarray, zone: int, south: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """UTM x and y of longitudes and latitudes in degrees."""
    lam, sine = np.radians(lon - (6 * zone - 183)), np.sin(np.radians(lat))
    tau = np.sinh(np.arctanh(sine) - _E * np.arctanh(_E * sine))
    xi0 = np.arctan2(tau, np.cos(lam))
    eta0 = np.arctanh(np.sin(lam) / np.sqrt(1 + tau * tau))
    xi, eta = xi0.copy(), eta0.copy()
    for j, a in enumerate(_ALPHA, start=1):
        xi += a * np.sin(2 * j * xi0) * np.cosh(2 * j * eta0)
        eta += a * np.cos(2 * j * xi0) * np.sinh(2 * j * eta0)
    return UTM_FALSE_EASTING + UTM_K0 * _A * eta, UTM_K0 * _A * xi + (UTM_FALSE_NORTHING_SOUTH if south else 0.0)


def lonlat_of_arrays(x: np.ndarray, y: np.ndarray, zone: int, south: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Longitudes and latitudes in degrees of UTM positions."""
    xi0 = (y - (UTM_FALSE_NORTHING_SOUTH if south else 0.0)) / (UTM_K0 * _A)
    eta0 = (x - UTM_FALSE_EASTING) / (UTM_K0 * _A)
    xi, eta = xi0.copy(), eta0.copy()
    for j, b in enumerate(_BETA, start=1):
        xi -= b * np.sin(2 * j * xi0) * np.cosh(2 * j * eta0)
        eta -= b * np.cos(2 * j * xi0) * np.sinh(2 * j * eta0)
    chi = np.arcsin(np.sin(xi) / np.cosh(eta))
    phi = chi + sum(d * np.sin(2 * j * chi) for j, d in enumerate(_DELTA, start=1))
    return 6 * zone - 183 + np.degrees(np.arctan2(np.sinh(eta), np.cos(xi))), np.degrees(phi)


# ---------------------------------------------------------------------------
# Plain-Python versions for small driver-side values (tests, file headers).
# ---------------------------------------------------------------------------

def lonlat_to_utm_py(lon: float, lat: float, zone: int, south: bool = False) -> tuple[float, float]:
    phi = math.radians(lat)
    lam = math.radians(lon - (6 * zone - 183))
    sphi = math.sin(phi)
    tau = math.sinh(math.atanh(sphi) - _E * math.atanh(_E * sphi))
    xi_p = math.atan2(tau, math.cos(lam))
    eta_p = math.atanh(math.sin(lam) / math.sqrt(1 + tau * tau))
    xi, eta = xi_p, eta_p
    for j, a in enumerate(_ALPHA, start=1):
        xi += a * math.sin(2 * j * xi_p) * math.cosh(2 * j * eta_p)
        eta += a * math.cos(2 * j * xi_p) * math.sinh(2 * j * eta_p)
    return UTM_FALSE_EASTING + UTM_K0 * _A * eta, UTM_K0 * _A * xi + (UTM_FALSE_NORTHING_SOUTH if south else 0.0)
