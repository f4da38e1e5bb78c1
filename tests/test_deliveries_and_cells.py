"""Faulty CSV deliveries, cells of mixed resolution and sketched quartiles; all rows are made up."""

import random

import numpy as np
import pytest
from pyspark.sql.types import StructType

from hexatlas.operators import boxstats
from hexatlas.sources.ballots import load_ballot_delivery, sift_csv


def test_records_that_do_not_fit_are_set_aside_with_the_reason(spark, tmp_path):
    schema = StructType.fromDDL("id bigint, name string, share double, day timestamp, status string")
    lines = [
        "id,name,share,day,status",
        '1," a, ""b""\nc ",0.5,2020-01-02T00:00:00Z,Pass',
        "2,plain,n/a,2020-01-02T00:00:00Z,Pass",
        "3,short,0.5,2020-01-02T00:00:00Z",
        "4,,,,",
        "5,both wrong,x",
        "6,late,0.5,yesterday,Pass",
        "7,long,0.5,2020-01-02T00:00:00Z,Pass,more",
        'eight,"é",1,2020-01-02T00:00:00Z,Pass',
        "9,empty then short,,2020-01-02T00:00:00Z",
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines) + "\n")
    got = sift_csv(spark, f"{tmp_path}/in.csv", schema).collect()
    assert [r.rejected for r in got] == [None, "share", "status", None, "share", "day", "surplus", "id", "status"]
    assert got[0].name == ' a, "b"\nc ' and got[0].share == 0.5 and got[0].record is None
    assert got[2].record.strip() == lines[3] and '"n/a"' in got[1].record
    rows = load_ballot_delivery(spark, f"{tmp_path}/in.csv", schema, "id", "test_measures").collect()
    assert len(rows) == 9 and all(r.status is None for r in rows if r.rejected)
    assert spark.table("test_measures").count() == 2
    assert spark.table("test_measures_rejected").count() == 7


def cell(res, digits):
    """A 15-digit id of base cell 5 with the given resolution digits."""
    value = 1 << 59 | res << 52 | 5 << 45
    for k in range(1, 16):
        value |= (digits[k - 1] if k <= len(digits) else 7) << (45 - 3 * k)
    return f"{value:015x}"


@pytest.mark.parametrize("n", [1, 2, 7, 300, 40_000])
def test_sketched_quartiles_stay_within_a_hundredth_of_the_rows(spark, n):
    rng = np.random.default_rng(n)
    values, weights = rng.random(n).round(5).tolist(), (rng.zipf(1.6, n) % 5000 + 1).tolist()
    rows = [("a", v, w) for v, w in zip(values, weights)] + [("a", None, 9), ("a", 5.0, 0), (None, 0.25, 3)]
    got = {r.cls: r for r in boxstats.sketched_quartiles(spark.createDataFrame(rows, "c string, v double, w long"), "c", "v", "w").collect()}
    every = np.sort(np.repeat(values, weights))
    assert got["a"].n == len(every)
    for p, v in zip((0.25, 0.5, 0.75), (got["a"].q1, got["a"].median, got["a"].q3)):
        low, high = np.quantile(every, [p - 0.01, p + 0.01])
        assert low - 1e-12 <= v <= high + 1e-12
    assert tuple(got[None]) == (None, 3, 0.25, 0.25, 0.25)
