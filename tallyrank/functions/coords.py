"""Coordinate parsing and validation for photo records.

Coordinates arrive as text.  A value is numeric when, after trimming spaces, it
is a decimal number (optionally with an exponent) or one of the special names
``NaN``, ``Infinity``, ``+Infinity`` and ``-Infinity``.  ``'1e400'`` parses to
infinity and ``'NaN'`` to NaN; both are kept by the parser and match no region.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a plain decimal number may use, and the special names accepted.
DECIMAL_CHARACTERS = "0123456789+-.eE"
SPECIAL_NAMES = ["NaN", "Infinity", "+Infinity", "-Infinity"]

INFINITY = float("inf")


def parse_coordinate(col: Column) -> Column:
    """Double value of a coordinate string, or null when it is not numeric.

    The cast rejects malformed numbers; the character check rejects the other
    spellings a cast accepts (``inf``, hexadecimal, ``d``/``f`` suffixes).
    """
    trimmed = F.trim(col)
    plain = F.translate(trimmed, DECIMAL_CHARACTERS, "") == ""
    return F.when(plain | trimmed.isin(*SPECIAL_NAMES), trimmed.try_cast("double"))


def is_finite(col: Column) -> Column:
    """True for finite doubles; false for NaN and infinities (Spark orders NaN last)."""
    return F.abs(col) < F.lit(INFINITY)


def coordinate_problem(longitude: Column, latitude: Column) -> Column:
    """Why a (longitude, latitude) text pair is not a valid position, else null.

    The first reason that applies is given: ``missing`` (a field is empty),
    ``unparseable``, ``not_finite`` (NaN or infinite), ``out_of_range``.
    """
    lon = parse_coordinate(longitude)
    lat = parse_coordinate(latitude)
    return (
        F.when((longitude == "") | (latitude == "") | longitude.isNull() | latitude.isNull(),
               F.lit("missing"))
        .when(lon.isNull() | lat.isNull(), F.lit("unparseable"))
        .when(~is_finite(lon) | ~is_finite(lat), F.lit("not_finite"))
        .when((lon < -180) | (lon > 180) | (lat < -90) | (lat > 90), F.lit("out_of_range"))
    )
