"""Generated WKT texts: parsing and Z removal agree with plain Python."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from hexatlas.functions import wkt
from hexatlas.operators import geometry as geo

from brute import parse_wkt

SPACE = st.sampled_from(["", " ", "  "])
NUMBER = st.one_of(
    st.integers(-3_000_000, 3_000_000).map(str),
    st.floats(-3e6, 3e6, allow_nan=False, allow_infinity=False).map(lambda v: f"{v:.3f}"),
)


@st.composite
def coordinate(draw, with_z):
    xs = f"{draw(NUMBER)} {draw(NUMBER)}"
    return xs + (f" {draw(NUMBER)}" if with_z else ""), xs


@st.composite
def ring(draw, with_z):
    n = draw(st.integers(3, 7))
    coords = [draw(coordinate(with_z)) for _ in range(n)]
    coords.append(coords[0])
    sep, before, after = draw(SPACE), draw(SPACE), draw(SPACE)
    full = "(" + before + ("," + sep).join(c for c, _ in coords) + after + ")"
    flat = "(" + before + ("," + sep).join(c for _, c in coords) + after + ")"
    return full, flat


@st.composite
def geometry(draw):
    with_z = draw(st.booleans())
    parts = []
    for _ in range(draw(st.integers(1, 3))):
        rings = [draw(ring(with_z)) for _ in range(draw(st.integers(1, 3)))]
        parts.append(rings)
    multi = len(parts) > 1 or draw(st.booleans())
    tag = " Z" if with_z else ""

    def body(index):
        texts = ["(" + ", ".join(r[index] for r in p) + ")" for p in parts]
        return "(" + ", ".join(texts) + ")" if multi else texts[0]

    kind = "MULTIPOLYGON" if multi else "POLYGON"
    return f"{kind}{tag} {body(0)}", with_z, f"{kind} {body(1)}" if with_z else None


@settings(max_examples=8, deadline=None)
@given(st.lists(geometry(), min_size=1, max_size=12))
def test_generated_wkt(spark, geoms):
    rows = [(i, g) for i, (g, _, _) in enumerate(geoms)]
    df = spark.createDataFrame(rows, "row_n bigint, geom string")
    got = {}
    for r in geo.vertex_rows(df, ["row_n"]).collect():
        got[(r.row_n, r.part_index, r.ring_index, r.vertex_index)] = (r.x, r.y)
    want = {}
    for i, g in rows:
        for pi, part in enumerate(parse_wkt(g)):
            for ri, rg in enumerate(part):
                for vi, p in enumerate(rg):
                    want[(i, pi, ri, vi)] = p
    assert got == want
    flat = {r.row_n: r.t for r in df.select("row_n", wkt.force_2d("geom").alias("t")).collect()}
    for i, (g, with_z, expected) in enumerate(geoms):
        assert flat[i] == (expected if with_z else g)
