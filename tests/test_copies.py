"""Exact copies of rows: found by a hash, told apart in full."""

from __future__ import annotations

import pytest

from tallyspark.operators.copies import copy_counts, drop_exact_duplicates, split_by_copies

ROWS = [(i, f"text {i}", None) for i in range(50)] + [(7, "text 7", None)] * 2 + [
    (None, "a", None), (None, "a", None), (1, None, 0.0), (1, None, -0.0), (1, None, None)]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "id int, text string, value double")


@pytest.mark.parametrize("max_sent", [0, 1000])
def test_copies_are_dropped_and_counted(rows, max_sent):
    kept = drop_exact_duplicates(rows, max_sent)
    assert kept.columns == rows.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, rows.distinct().collect()))
    counted = {tuple(r)[:2]: r["count"] for r in copy_counts(rows, max_sent).collect() if r["count"] > 1}
    assert counted == {(7, "text 7"): 3, (None, "a"): 2, (1, None): 2}


def test_only_likely_copies_are_compared_in_full(rows):
    alone, others = split_by_copies(rows)
    assert alone.count() == len(ROWS) - 7 and others.count() == 7
