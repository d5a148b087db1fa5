"""Reading coordinates out of WKT text with Spark column expressions.

A geometry is plain WKT text. Its coordinates are found with one regular
expression for a coordinate pair, so keywords, letter case, separators and
a third ordinate do not matter, and a text cut off in the middle still gives
the pairs it holds. The casts are array-level ``try_cast``: bad text becomes
NULL instead of failing the job, and on a literal geometry Catalyst folds the
whole expression into constants that reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional minus, digits, optionally a point and digits,
# optionally e or E with an optional sign and digits.
NUMBER = r"-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?"
# A coordinate pair: two numbers split by white space (of x y z only x y count).
PAIR = rf"({NUMBER})\s+({NUMBER})"

ENVELOPE_FIELDS = ("xmin", "ymin", "xmax", "ymax")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coord_xs(geom: Column | str) -> Column:
    """All x values of a WKT text in text order, as array<double>."""
    return F.regexp_extract_all(_col(geom), F.lit(PAIR), 1).try_cast("array<double>")


def coord_ys(geom: Column | str) -> Column:
    """All y values of a WKT text in text order, aligned with ``coord_xs``."""
    return F.regexp_extract_all(_col(geom), F.lit(PAIR), 2).try_cast("array<double>")


def extract_coords(geom: Column | str) -> Column:
    """Map with keys ``x`` and ``y`` holding the coordinate arrays of a text."""
    return F.create_map(F.lit("x"), coord_xs(geom), F.lit("y"), coord_ys(geom))


def envelope_from_arrays(xs: Column, ys: Column) -> Column:
    """Envelope struct (xmin, ymin, xmax, ymax) of coordinate arrays; NULLs when empty."""
    return F.struct(
        F.array_min(xs).alias("xmin"),
        F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"),
        F.array_max(ys).alias("ymax"),
    )


def envelope(geom: Column | str) -> Column:
    """Envelope struct of a WKT text: NULL fields for a null, blank or pair-less text."""
    return envelope_from_arrays(coord_xs(geom), coord_ys(geom))


def envelope_map(geom: Column | str) -> Column:
    """Envelope as map<string, double> with keys xmin, ymin, xmax, ymax; NULL without pairs."""
    xs, ys = coord_xs(geom), coord_ys(geom)
    return F.when(
        F.size(xs) > 0,
        F.create_map(
            F.lit("xmin"), F.array_min(xs),
            F.lit("ymin"), F.array_min(ys),
            F.lit("xmax"), F.array_max(xs),
            F.lit("ymax"), F.array_max(ys),
        ),
    )


def with_envelope(df, geom: str, prefix: str = ""):
    """Add xmin, ymin, xmax, ymax columns for the text column ``geom``.

    The regular expression runs once per text (arrays are materialised in a
    first projection), which matters for outlines of hundreds of kilobytes.
    """
    xs, ys = f"__{prefix}xs", f"__{prefix}ys"
    out = df.withColumns({xs: coord_xs(geom), ys: coord_ys(geom)})
    return out.withColumns(
        {
            f"{prefix}xmin": F.array_min(xs),
            f"{prefix}ymin": F.array_min(ys),
            f"{prefix}xmax": F.array_max(xs),
            f"{prefix}ymax": F.array_max(ys),
        }
    ).drop(xs, ys)


def plain7(value: Column) -> Column:
    """A double as text rounded half away from zero to exactly 7 decimals, plain notation."""
    rounded = value.try_cast("decimal(38,7)")
    # With ANSI mode off, decimals below 0.000001 would come with an exponent.
    last_digit = F.round(F.abs(rounded) * 10_000_000).cast("int").cast("string")
    tiny = F.concat(F.when(rounded < 0, "-0.000000").otherwise("0.000000"), last_digit)
    return F.when(F.abs(rounded) < 0.000001, tiny).otherwise(rounded.cast("string"))


def rectangle_wkt(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Closed rectangle ring as WKT POLYGON text; NULL when any bound is NULL.

    Ring order: (xmin ymin), (xmin ymax), (xmax ymax), (xmax ymin), (xmin ymin).
    """
    x0, y0, x1, y1 = plain7(xmin), plain7(ymin), plain7(xmax), plain7(ymax)
    return F.concat(
        F.lit("POLYGON (("),
        x0, F.lit(" "), y0, F.lit(", "),
        x0, F.lit(" "), y1, F.lit(", "),
        x1, F.lit(" "), y1, F.lit(", "),
        x1, F.lit(" "), y0, F.lit(", "),
        x0, F.lit(" "), y0,
        F.lit("))"),
    )


def bbox_wkt(geom: Column | str) -> Column:
    """Bounding rectangle of a WKT text as 7-decimal POLYGON text."""
    e = envelope(geom)
    return rectangle_wkt(e["xmin"], e["ymin"], e["xmax"], e["ymax"])


# Nothing but the parentheses of a POLYGON, and of a MULTIPOLYGON.
_POLYGON_SHAPE = r"^\((?:\(\))++\)$"
_MULTIPOLYGON_SHAPE = r"^\((?:\((?:\(\))++\))++\)$"


def polygon_rings(geom: Column | str) -> Column:
    """The polygons of a WKT text as arrays of rings, each ring as text; the first ring is the outline, others are holes.

    NULL for a null text, for other types than POLYGON and MULTIPOLYGON and for unbalanced parentheses. Keyword case and
    spacing don't matter.
    """
    geom = _col(geom)
    nesting = F.regexp_replace(geom, "[^()]+", "")
    named = lambda name: geom.rlike(rf"(?i)^\s*{name}\s*(?:Z|M|ZM)?\s*\(")
    fits = (named("POLYGON") & nesting.rlike(_POLYGON_SHAPE)) | (named("MULTIPOLYGON") & nesting.rlike(_MULTIPOLYGON_SHAPE))
    polygons = F.split(geom, r"\)\s*\)\s*,\s*\(\s*\(")
    return F.when(fits, F.transform(polygons, lambda p: F.split(p, r"\)\s*,\s*\(")))
