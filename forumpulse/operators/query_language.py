"""Compile dashboard search queries into Spark predicates.

======================================  ==========================================================
``lost``, ``"lost cat"``                a field contains these tokens consecutively
``kitt*``                               a field contains a token with this prefix
``*``                                   a field is not null
``author:ann``                          restricts the condition to this field
``created_utc >= "2024-10-21 06:00"``   timestamp comparison, in UTC unless an offset is given
``not``, ``and``, ``or``, ``( )``       operators in descending precedence, and grouping
======================================  ==========================================================

Queries are case-insensitive. A condition on a null field is false, so its negation is true.
"""

from __future__ import annotations

import operator
import re
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.text import tokens

TIME_FIELD = "created_utc"

_QUERY_TOKEN_PATTERN = re.compile(r'"[^"]*"|[<>]=?|[():"]|[^\s():<>"]+')
_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
_RESERVED = {"and", "or", "not", "(", ")", ":", '"', *_COMPARISONS}


class QueryError(ValueError):
    """Raised when a query is malformed or references an unknown field."""


def match_queries(
    documents: DataFrame, fields: Sequence[str], queries: Sequence[str]
) -> DataFrame:
    """Return one row per document and matching query, with a 1-based ``query_no``.

    All queries are evaluated in one pass, without a shuffle. ``created_utc`` must be in epoch seconds.
    """
    # Pad each token with spaces so that phrase and prefix queries become substring matches.
    padded = {
        f"_spaced_{field}": F.when(
            F.col(field).isNotNull(),
            F.concat_ws(" ", F.lit(""), tokens(field), F.lit("")),
        )
        for field in fields
    }
    columns = dict(zip(fields, map(F.col, padded), strict=True))
    hits = [
        F.when(_Parser(query, columns).parse(), number).otherwise(0)
        for number, query in enumerate(queries, 1)
    ]
    query_no = F.explode(F.array_remove(F.array(*hits), 0)).alias("query_no")
    return documents.withColumns(padded).select(query_no, *documents.columns)


class _Parser:
    def __init__(self, query: str, fields: Mapping[str, Column]):
        self._query = query
        self._fields = fields
        self._parts = deque(_QUERY_TOKEN_PATTERN.findall(query))

    def parse(self) -> Column:
        condition = self._either()
        if self._parts:
            raise self._expected("'and', 'or' or the end")
        return condition

    def _either(self) -> Column:
        return self._series(
            "or", operator.or_, lambda: self._series("and", operator.and_, self._single)
        )

    def _series(
        self,
        token: str,
        op: Callable[[Column, Column], Column],
        parse_operand: Callable[[], Column],
    ) -> Column:
        condition = parse_operand()
        while self._accept(token):
            condition = op(condition, parse_operand())
        return condition

    def _single(self) -> Column:
        if self._accept("not"):
            return ~self._single()
        if self._accept("("):
            condition = self._either()
            if not self._accept(")"):
                raise self._expected("')'")
            return condition

        value = self._value()
        if self._accept(":"):
            if value.lower() not in self._fields:
                raise QueryError(
                    f"unknown field {value!r} in {self._query!r}; use one of {', '.join(self._fields)}"
                )
            return _contains_tokens(self._fields[value.lower()], self._value())
        if self._parts and self._parts[0] in _COMPARISONS:
            return self._comparison(
                value, _COMPARISONS[self._parts.popleft()], self._value()
            )
        return reduce(
            operator.or_,
            [_contains_tokens(field, value) for field in self._fields.values()],
        )

    def _comparison(
        self, field: str, compare: Callable[[Column, float], Column], value: str
    ) -> Column:
        if field.lower() != TIME_FIELD:
            raise QueryError(
                f"unknown time field {field!r} in {self._query!r}; only {TIME_FIELD} can be compared"
            )
        try:
            dt = datetime.fromisoformat(
                value[1:-1].upper() if value.startswith('"') else ""
            )
        except ValueError:
            raise QueryError(
                f"expected a quoted time, not {value}, in {self._query!r}"
            ) from None
        return compare(
            F.col(TIME_FIELD), dt.replace(tzinfo=dt.tzinfo or UTC).timestamp()
        ).eqNullSafe(True)

    def _accept(self, token: str) -> bool:
        return bool(
            self._parts and self._parts[0].lower() == token and self._parts.popleft()
        )

    def _value(self) -> str:
        if not self._parts or self._parts[0].lower() in _RESERVED:
            raise self._expected("a word or a quoted phrase")
        return self._parts.popleft()

    def _expected(self, expected: str) -> QueryError:
        found = repr(self._parts[0]) if self._parts else "the end"
        return QueryError(f"expected {expected}, not {found}, in {self._query!r}")


def _contains_tokens(padded_field: Column, value: str) -> Column:
    """Build a predicate matching a field against a word, prefix or phrase. A value with no tokens matches nothing."""
    if value == "*":
        return padded_field.isNotNull()
    query_tokens = tokens(F.lit(value))
    substring = F.concat(
        F.lit(" "),
        F.array_join(query_tokens, " "),
        F.lit("" if value.endswith("*") else " "),
    )
    return ((F.size(query_tokens) > 0) & padded_field.contains(substring)).eqNullSafe(
        True
    )
