"""Intermediate tables are removed once the result that needed them is written."""

from __future__ import annotations

import os

import pytest

from quarry.llm.work import stored, stored_alone
from quarry.session import checkpoint_root


def _tables(spark) -> set[str]:
    root = checkpoint_root(spark).removeprefix("file:")
    return set(os.listdir(root)) if os.path.isdir(root) else set()


def test_only_the_result_stays(spark):
    before = _tables(spark)

    def inner():
        return stored(spark.range(5), "inner-step").where("id > 1")

    def outer():
        return stored_alone(spark, inner, "inner-result").where("id > 2")

    result = stored_alone(spark, outer, "outer-result")
    assert [name.rsplit("-", 1)[0] for name in _tables(spark) - before] == ["outer-result"]
    assert sorted(r.id for r in result.collect()) == [3, 4]


def test_tables_of_a_failed_build_go_and_others_stay(spark):
    kept = stored(spark.range(3), "kept")
    before = _tables(spark)

    def build():
        stored(spark.range(5), "step")
        raise ValueError("stop")

    with pytest.raises(ValueError, match="stop"):
        stored_alone(spark, build, "result")
    assert _tables(spark) == before
    assert kept.count() == 3
