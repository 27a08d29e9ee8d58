"""Tests for resolving IDs to names with both inline lookups and joins."""

import pytest

from shelfpulse.operators.names import (
    MAX_INLINE_NAMES,
    ORGANIZATION,
    TAG,
    TOPIC,
    NameResolver,
)
from tests.building import make_df, oid
from tests.comparing import sorted_rows

CRYPTO, NAMELESS, A_TAG, COLLEGE = (oid(n) for n in range(4))


@pytest.fixture(params=[MAX_INLINE_NAMES, 1], ids=["inline", "joined"])
def names(spark, request):
    rows = [
        ("topic", CRYPTO, "Crypto"),
        ("topic", NAMELESS, None),
        ("tag", A_TAG, "Lab"),
        ("organization", COLLEGE, "College"),
    ]
    return NameResolver(
        make_df(spark, "kind string, id string, name string", rows), request.param
    )


def resolve_values(spark, resolve, data_type, values, vocabulary):
    df = make_df(spark, f"n int, ids {data_type}", list(enumerate(values)))
    return [value for _, value in sorted_rows(resolve(df, "ids", vocabulary))]


def test_resolves_topic_lists(spark, names):
    id_lists = [
        [CRYPTO, "zz", CRYPTO],
        [CRYPTO, "zz", CRYPTO],
        [NAMELESS, None, A_TAG],
        [],
        None,
    ]
    assert resolve_values(
        spark, names.resolve_list, "array<string>", id_lists, TOPIC
    ) == [
        ["Crypto", "Unknown Topic (zz)", "Crypto"],
        ["Crypto", "Unknown Topic (zz)", "Crypto"],
        [None, "Unknown Topic (None)", f"Unknown Topic ({A_TAG})"],
        ["No Topic"],
        None,
    ]


def test_preserves_empty_tag_lists_and_resolves_binary_ids(spark, names):
    id_lists = [[], [bytes.fromhex(A_TAG)]]
    assert resolve_values(
        spark, names.resolve_list, "array<binary>", id_lists, TAG
    ) == [[], ["Lab"]]


def test_resolves_scalar_ids(spark, names):
    ids = [COLLEGE, COLLEGE.upper(), "", None]
    assert resolve_values(spark, names.resolve_one, "string", ids, ORGANIZATION) == [
        "College",
        f"Unknown Organization ({COLLEGE.upper()})",
        "Unknown Organization ()",
        None,
    ]


def test_dataframe_without_facet_columns_is_unchanged(spark, names):
    assert sorted_rows(names.resolve_facets(spark.range(1))) == [(0,)]
