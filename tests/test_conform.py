from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from dealmill.operators.conform import (
    SchemaError,
    conform,
    convert_decimals,
    lossy_cast_columns,
    require_schema,
)
from dealmill.schemas import MEMBER_OFFERS
from tests.tables import make_df, rows_of


def test_error_lists_all_missing_columns_and_type_mismatches(spark):
    with pytest.raises(
        SchemaError,
        match="grants .* offer_id is string, not bigint; column membership_id is missing",
    ):
        require_schema(make_df(spark, "offer_id string", []), MEMBER_OFFERS, "grants")


def test_accepts_narrower_types_case_differences_and_extra_columns(spark):
    df = make_df(
        spark, "note string, MEMBERSHIP_ID string, OFFER_ID int", [("x", "m", 1)]
    )
    validated_df = require_schema(df, MEMBER_OFFERS, "grants")
    assert validated_df.schema == MEMBER_OFFERS
    assert rows_of(validated_df) == [(1, "m")]


def test_rejects_lossy_decimal_cast(spark):
    with pytest.raises(SchemaError):
        require_schema(
            make_df(spark, "price decimal(10,3)", []),
            StructType.fromDDL("price decimal(18,2)"),
            "prices",
        )


def test_nested_fields_are_matched_by_name(spark):
    df = make_df(
        spark,
        "entries array<struct<b: string, a: string>>",
        [([{"a": "1", "b": "2"}, None],)],
    )
    conformed_df = conform(
        df, StructType.fromDDL("entries array<struct<a: int, b: string>>")
    )
    assert conformed_df.first().asDict(recursive=True) == {
        "entries": [{"a": 1, "b": "2"}, None]
    }
    with pytest.raises(SchemaError, match=r"entries\[\]\.c is missing"):
        conform(df, StructType.fromDDL("entries array<struct<c: int>>"))


def test_reports_lossy_cast_columns_per_row(spark):
    rows = [
        (1, "9999999999.99", [{"id": 2**31 - 1}]),
        (2, "10000000000.00", [{"id": 1}]),
        (3, "0.0000001", [{"id": 1}, {"id": 2**31}]),
        (4, None, None),
    ]
    df = make_df(spark, "n int, price string, entries array<struct<id: bigint>>", rows)
    narrow_schema = StructType.fromDDL(
        "price decimal(16,6), entries array<struct<id: int>>"
    )
    lossy_columns = rows_of(df.select("n", lossy_cast_columns(df, narrow_schema)))
    assert lossy_columns == [
        (1, []),
        (2, ["price"]),
        (3, ["price", "entries"]),
        (4, []),
    ]


def test_decimals_are_converted_at_any_depth(spark):
    schema = "`a.b` decimal(5,2), n int, deep map<string, array<struct<price: decimal(5,2), note: string>>>"
    nested = {"k": [{"price": Decimal("0.10"), "note": "x"}, None]}
    converted_df = convert_decimals(
        make_df(spark, schema, [(Decimal("1.25"), 3, nested)])
    )
    assert "decimal" not in converted_df.schema.simpleString()
    expected = {"a.b": 1.25, "n": 3, "deep": {"k": [{"price": 0.1, "note": "x"}, None]}}
    assert converted_df.first().asDict(recursive=True) == expected
