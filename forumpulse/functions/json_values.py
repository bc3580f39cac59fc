"""Strict access to schemaless JSON through Spark's VARIANT type.

Unlike ``from_json``, these functions avoid type coercion and distinguish missing keys from explicit nulls.
They take column names and build SQL strings, which keeps plans with dozens of fields cheap to construct.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each target SQL type to the ``schema_of_variant`` type it accepts.
_VARIANT_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "bigint": "BIGINT",
    "int": "BIGINT",
}


def with_parsed_json(
    df: DataFrame, text_col: str, keys: Collection[str] = ()
) -> DataFrame:
    """Parse a text column once, adding the parsed ``json`` and ``is_json`` (true for exactly one well-formed value).

    For objects, also adds ``members``: a struct of the given keys, or a map of all members if no keys are given.
    Missing members are SQL NULL, while explicit JSON nulls are VARIANT nulls.

    Objects with duplicate keys are valid only if the plan runs under ``session.JSON_SETTINGS``. Spark's parser
    also rejects nesting deeper than 1,000 levels and numbers longer than 1,000 digits.
    """
    members_schema = (
        f"struct<{', '.join(f'{key}: variant' for key in keys)}>"
        if keys
        else "map<string, variant>"
    )
    # The parser ignores trailing content after the first value. To detect it, parse [text, hash(text)]:
    # the input is a single complete value only if the second element equals the hash.
    wrapped_sql = (
        f"try_parse_json(concat('[', {text_col}, ',', xxhash64({text_col}), ']'))"
    )
    validated_sql = f"if(try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64({text_col}), _sealed, NULL)"
    # The generator blocks predicate pushdown, so downstream filters cannot re-evaluate the parse.
    barrier_sql = f"inline(array(struct(_whole, try_variant_get(_whole, '$[0]', '{members_schema}'))))"
    return (
        df.selectExpr("*", f"{wrapped_sql} AS _sealed")
        .selectExpr("* EXCEPT (_sealed)", f"{validated_sql} AS _whole")
        .selectExpr("* EXCEPT (_whole)", f"{barrier_sql} AS (_kept, members)")
        .selectExpr(
            "* EXCEPT (_kept)",
            "_kept IS NOT NULL AS is_json",
            "variant_get(_kept, '$[0]') AS json",
        )
    )


def variant_cast_sql(variant_col: str, sql_type: str) -> str:
    """Build SQL that casts a VARIANT to ``sql_type``, returning null on type mismatch or overflow."""
    return f"if(schema_of_variant({variant_col}) = '{_VARIANT_TYPES[sql_type]}', try_cast({variant_col} AS {sql_type}), NULL)"


def is_not_null_sql(variant_col: str) -> str:
    """Build a SQL predicate that checks a member is present and not an explicit JSON null."""
    return f"({variant_col} IS NOT NULL AND NOT is_variant_null({variant_col}))"


def json_type(variant_col: str) -> Column:
    """Return the JSON type name: null, boolean, string, array, object or number."""
    type_map_sql = "map('VOID', 'null', 'BOOL', 'boolean', 'STRI', 'string', 'ARRA', 'array', 'OBJE', 'object')"
    return F.expr(
        f"coalesce(try_element_at({type_map_sql}, left(schema_of_variant({variant_col}), 4)), 'number')"
    )
