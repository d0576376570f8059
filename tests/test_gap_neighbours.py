"""Test that interpolation fills gaps across blocks without joining to neighbouring blocks."""

from __future__ import annotations

from airshed.operators.series import SeriesSpec, interpolate
from tests.helpers import at, make_df


def test_interpolates_columns_independently_without_join(spark, capsys):
    readings = [
        (0, 0.0, None),
        (2, None, 10.0),
        (4, None, None),
        (6, None, 30.0),
        (8, 8.0, None),
    ]
    schema = "key string, time timestamp_ntz, a double, b double"
    df = make_df(spark, schema, [(None, at(days=day), a, b) for day, a, b in readings])
    filled_df = interpolate(df, SeriesSpec(("key",), "time"), ["a", "b"], "filled")
    filled_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert [row[2:] for row in filled_df.orderBy("time").collect()] == [
        (0, None, []),
        (2, 10, ["a"]),
        (4, 20, ["a", "b"]),
        (6, 30, ["a"]),
        (8, None, []),
    ]
