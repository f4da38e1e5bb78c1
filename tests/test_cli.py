"""The command-line runner."""

from __future__ import annotations

import tempfile

import pytest

from hexatlas.__main__ import main, parse_params, resolve
from hexatlas.plans import dashboard

from support import same_rows


def test_resolve_and_params():
    assert resolve("category_summary") is dashboard.category_summary
    with pytest.raises(SystemExit):
        resolve("no_such_query")
    assert parse_params(["state=Nueva Montaña", 'codes=["1","2"]', "k=5"]) == {
        "state": "Nueva Montaña",
        "codes": ["1", "2"],
        "k": 5,
    }


def test_cli_writes_the_query_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-") + "/shares"
    main(["selected_share_by_state", "--base-dir", sf0001, "--param", 'codes=["1","2"]', "--out", out])
    same_rows(spark.read.parquet(out).collect(), dashboard.selected_share_by_state(spark, sf0001, ["1", "2"]).collect())
