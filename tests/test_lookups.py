"""Tests that a lookup table is broadcast only if its total size is within the threshold."""

import pytest

from spokeflow.scaling.joins import Lookup
from spokeflow.settings import MAX_BROADCAST_BYTES


@pytest.mark.parametrize(
    "value",
    [
        "repeat('x', {n})",
        "sequence(1, {n})",
        "named_struct('a.`b', binary(repeat('x', {n})))",
        "map('key', array(array(NULL, repeat('x', {n})), NULL))",
    ],
)
def test_size_estimate_includes_nested_values(spark, value):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES.key, 1_000)

    def is_broadcastable(n: int) -> bool:
        df = session.range(2).selectExpr(
            "id", f"if(id = 0, {value.format(n=n)}, NULL) AS item"
        )
        return Lookup.of(df).small

    assert is_broadcastable(10) and not is_broadcastable(1_000)
