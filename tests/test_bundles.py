"""Tests for bundling packed strings by key."""

from itertools import product

from grantbook.functions.bundles import bundle_by_key, split_bundle
from grantbook.functions.expressions import pack_columns
from tests.checks import rows


def test_bundle_round_trip_preserves_bytes(spark):
    # Synthetic names containing bundle delimiters and escape sequences, plus invalid UTF-8 bytes.
    texts = [
        None,
        b"",
        b"",
        b"r",
        b"\x1b",
        b"\x1br",
        b"\x1f",
        b"\n",
        "é ".encode(),
        b"",
    ]
    input_rows = [
        *product([None, 1, 2], texts),
        (2, b"\xff"),
        (2, b"\xf0\x1b"),
        (2, b"\xc3"),
        (3, b""),
    ]
    names = spark.createDataFrame(input_rows, "key long, name binary").coalesce(1)
    items = names.selectExpr("key", f"{pack_columns(['name'])} AS item")
    bundles = bundle_by_key(items, "key", "item")
    assert rows(bundles, "key") == [(None,), (1,), (2,), (3,)]
    exploded = bundles.selectExpr("key", f"explode({split_bundle('item')}) AS item")
    assert rows(exploded, "key", "binary(item)") == rows(items, "key", "binary(item)")
