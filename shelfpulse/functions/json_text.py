"""Normalize valid JSON strings that Spark's parser rejects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    concat,
    get,
    lit,
    regexp_extract_all,
    reverse,
    size,
    to_json,
    try_parse_json,
    when,
)

from shelfpulse.functions.columns import ColumnOrName

# Matches a string (including the colon if it is a key), a brace, or the text between them.
_TOKEN = r'"(?:[^"\\]++|\\.)*+"(?:\s*:)?|[{}]|[^"{}]+'


def deduplicate_json_keys(text: ColumnOrName) -> Column:
    """Remove duplicate keys from each JSON object, keeping the last occurrence.

    Folds the tokens into a stack of open objects, each a list of serialized members. The innermost
    object and its latest member come first. This is slow and intended only for rare records.
    """

    def tail(items: Column) -> Column:
        return F.slice(items, 2, size(items))

    def push(item: Column, stack: Column) -> Column:
        return concat(array(item), stack)

    def append_to_member(stack: Column, suffix: Column) -> Column:
        members = get(stack, 0)
        return push(push(concat(get(members, 0), suffix), tail(members)), tail(stack))

    def consume_token(stack: Column, token: Column) -> Column:
        members = get(stack, 0)
        key = concat(to_json(try_parse_json(btrim(token, lit(":")))), lit(":"))
        other_members = F.filter(members, lambda member: ~member.startswith(key))
        object_json = concat(array_join(reverse(members), ""), token)
        return (
            when(token == "{", push(array(token), stack))
            .when(token == "}", append_to_member(tail(stack), object_json))
            .when(token.endswith(":"), push(push(key, other_members), tail(stack)))
            .otherwise(append_to_member(stack, token))
        )

    tokens = regexp_extract_all(text, lit(_TOKEN), 0)
    return get(get(aggregate(tokens, array(array(lit(""))), consume_token), 0), 0)
