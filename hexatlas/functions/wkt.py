"""WKT polygon text <-> nested arrays, with built-in Spark expressions only.

A polygon geometry is held as ``array<array<array<struct<x:double,y:double>>>>``:
parts (polygons of a multipolygon, in text order) -> rings (0 = outer, others
holes) -> vertices (closing repeat included).  Parsing is a chain of
``regexp_replace`` / ``split`` / ``transform`` calls, so it runs inside the
JVM with no Python in the loop.  Supported text: ``POLYGON`` and
``MULTIPOLYGON``, optionally tagged ``Z`` (the third number is dropped),
``EMPTY`` (-> empty array) and NULL (-> NULL).  Other types give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Element type of a parsed geometry.
POINT_TYPE = "struct<x:double,y:double>"
PARTS_TYPE = f"array<array<array<{POINT_TYPE}>>>"

_TYPE_RE = r"^\s*([A-Za-z]+)"
_TAG_RE = r"^\s*[A-Za-z]+((\s+[ZzMm]+)?)\s*"
_BODY_RE = r"^\s*[A-Za-z]+(\s+[ZzMm]+)?\s*(.*)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def geometry_type(wkt: Column | str) -> Column:
    """Upper-case type word of a WKT text (``POLYGON``, ``MULTIPOLYGON``...)."""
    return F.upper(F.regexp_extract(_col(wkt), _TYPE_RE, 1))


def has_z(wkt: Column | str) -> Column:
    """True when the type word is followed by a ``Z`` tag."""
    return F.upper(F.trim(F.regexp_extract(_col(wkt), _TAG_RE, 1))).contains("Z")


#: Separators of the normalised text: between parts, between rings.
PART_SEPARATOR = r"\)\),\(\("
RING_SEPARATOR = r"\),\("


def part_texts(wkt: Column | str) -> Column:
    """The polygon parts of a WKT text as ``array<string>``, one element per
    part, each ``"x y,x y,...),(x y,..."`` (rings joined by ``"),("``).

    Blanks around brackets and commas are removed and runs of blanks become
    one, so coordinates read ``"x y"`` or ``"x y z"``.  EMPTY gives an empty
    array; NULL and other geometry types give NULL.
    """
    wkt = _col(wkt)
    kind = geometry_type(wkt)
    body = F.regexp_extract(wkt, _BODY_RE, 2)
    tight = F.regexp_replace(F.regexp_replace(body, r"\s*([(),])\s*", "$1"), r"\s+", " ")
    as_multi = F.when(kind == "POLYGON", F.concat(F.lit("("), tight, F.lit(")"))).otherwise(tight)
    inner = F.regexp_replace(as_multi, r"^\(\(\(|\)\)\)$", "")
    return (
        F.when(wkt.isNull(), F.lit(None).cast("array<string>"))
        .when(F.upper(F.trim(tight)) == "EMPTY", F.array().cast("array<string>"))
        .when(kind.isin("POLYGON", "MULTIPOLYGON"), F.split(inner, PART_SEPARATOR))
        .otherwise(F.lit(None).cast("array<string>"))
    )


def coordinate_x(coord: Column) -> Column:
    """x of a ``"x y[ z]"`` coordinate text, as the nearest double (NULL when
    the text is not a number, instead of failing the job)."""
    return F.get(F.split(coord, " "), 0).try_cast("double")


def coordinate_y(coord: Column) -> Column:
    """y of a ``"x y[ z]"`` coordinate text, as the nearest double (NULL when
    missing or not a number)."""
    return F.get(F.split(coord, " "), 1).try_cast("double")


def parse_polygons(wkt: Column | str) -> Column:
    """Parse POLYGON / MULTIPOLYGON WKT into parts -> rings -> (x, y) points.

    Row-at-a-time nested arrays, for jobs that must rebuild a geometry in
    place (reprojection).  Jobs that only need vertices, edges or bounds
    explode :func:`part_texts` instead, which stays in generated code.
    """

    def point(text: Column) -> Column:
        return F.struct(coordinate_x(text).alias("x"), coordinate_y(text).alias("y"))

    def ring(text: Column) -> Column:
        return F.transform(F.split(text, ","), point)

    def part(text: Column) -> Column:
        return F.transform(F.split(text, RING_SEPARATOR), ring)

    return F.transform(part_texts(wkt), part)


def force_2d(wkt: Column | str) -> Column:
    """Drop the ``Z`` tag and every third coordinate number, keeping all other
    characters (including the written digits of x and y) unchanged."""
    wkt = _col(wkt)
    untagged = F.regexp_replace(wkt, r"^(\s*[A-Za-z]+)\s+[Zz](?=[\s(]|$)", "$1")
    number = r"[^\s,()]+"
    two_d = F.regexp_replace(untagged, rf"({number}\s+{number})\s+{number}(?=\s*[,)])", "$1")
    return F.when(has_z(wkt), two_d).otherwise(wkt)


def _fmt(value: Column, decimals: int) -> Column:
    return F.format_string(f"%.{decimals}f", value)


def format_polygons(parts: Column | str, multi: Column | bool, decimals: int = 9) -> Column:
    """Write nested parts back as WKT (``MULTIPOLYGON`` when ``multi``).

    An empty array gives ``POLYGON EMPTY``; NULL gives NULL.
    """
    parts = _col(parts)
    multi = F.lit(multi) if isinstance(multi, bool) else multi

    def point(p: Column) -> Column:
        return F.concat(_fmt(p["x"], decimals), F.lit(" "), _fmt(p["y"], decimals))

    def ring(r: Column) -> Column:
        return F.concat(F.lit("("), F.array_join(F.transform(r, point), ", "), F.lit(")"))

    def part(p: Column) -> Column:
        return F.concat(F.lit("("), F.array_join(F.transform(p, ring), ", "), F.lit(")"))

    texts = F.transform(parts, part)
    return (
        F.when(parts.isNull(), F.lit(None).cast("string"))
        .when(F.size(parts) == 0, F.lit("POLYGON EMPTY"))
        .when(multi, F.concat(F.lit("MULTIPOLYGON ("), F.array_join(texts, ", "), F.lit(")")))
        .otherwise(F.concat(F.lit("POLYGON "), texts[0]))
    )
