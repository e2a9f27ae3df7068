"""Builders for small source tables. All members, products and prices are synthetic test data."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealmill.queries.defaults import RUN_DATE, RUN_TIME, STORE
from dealmill.schemas import SOURCE_TABLES
from dealmill.sources.tables import Sources

JUNE_1 = datetime(2025, 6, 1)
JUNE_30 = datetime(2025, 6, 30, 23, 59, 59)


def offer(
    offer_id,
    source="BROADREACH",
    start=JUNE_1,
    end=JUNE_30,
    zone="CST",
    kind="AMOUNT_OFF",
    value=2.5,
    channels=("ALL",),
    stores=(7, STORE),
    labels=None,
):
    return offer_id, source, start, end, zone, kind, value, channels, stores, labels


def action(
    kind, item, amount, store=STORE, start=date(2025, 6, 1), end=date(2025, 6, 30)
):
    return item, store, kind, None if amount is None else Decimal(amount), start, end


def member(number: int) -> str:
    return str(10_000_000_000 + number)


def make_extract_line(**overrides: str) -> str:
    defaults = {
        "offer_id": "1",
        "offer_source": "TIO",
        "start_datetime": "2025-03-09 02:30:00",
        "end_datetime": "2025-06-30 23:59:59",
        "time_zone": "",
        "discount_type": "NULL",
        "discount_value": "-1.5",
        "applicable_channel": "{}",
        "club_list": "{7,NULL,-3}",
        "labels": "{a,,NULL, b}",
        "item_number": "",
        "product_id": " ",
        "item_type": "",
        "membership_id": member(1),
        "exclusive_club_number": "7",
        "exclusive_club_startdate": "2024-02-29 13:05:59",
        "exclusive_club_enddate": "NULL",
    }
    return "\t".join((defaults | overrides).values())


def _make_arrow_table(schema: StructType, rows: Sequence[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is either a source table name or a DDL string."""
    resolved_schema = SOURCE_TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(
        _make_arrow_table(resolved_schema, rows), resolved_schema
    )


def make_sources(spark: SparkSession, **rows: Sequence[tuple]) -> Sources:
    """Create source tables from rows keyed by table name. Omitted tables are empty."""
    return Sources(lambda name: make_df(spark, name, rows.get(name, [])))


def write_tables(
    output_dir: Path,
    *row_sets: Mapping[str, Sequence[tuple]],
    beside: str | None = None,
) -> str:
    """Write all source tables to Parquet with the given rows, prepending rows from the ``beside`` directory if set."""
    for name, schema in SOURCE_TABLES.items():
        table = _make_arrow_table(
            schema, [row for rows in row_sets for row in rows.get(name, [])]
        )
        if beside:
            table = pa.concat_tables(
                [pq.read_table(f"{beside}/{name}.parquet").cast(table.schema), table]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, sorted by all columns in ascending order with nulls first."""
    return [tuple(row) for row in df.orderBy(*range(1, len(df.columns) + 1)).collect()]


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows_of(df.select(column))]


# Intentionally malformed lines, each paired with its expected rejection reason.
MALFORMED_LINES = [
    (None, "blank"),
    ("", "blank"),
    ("offer_id", "header"),
    (" ", "field_count"),
    (make_extract_line() + "\t", "field_count"),
    (make_extract_line(offer_id="9223372036854775808"), "offer_id"),
    (make_extract_line(offer_id=" 1", club_list="{"), "offer_id"),
    (make_extract_line(offer_id="+1"), "offer_id"),
    (make_extract_line(offer_id="١٢"), "offer_id"),
    (make_extract_line(start_datetime="2025-02-30 00:00:00"), "start_datetime"),
    (make_extract_line(start_datetime="2025-06-01 24:00:00"), "start_datetime"),
    (make_extract_line(start_datetime="0000-01-01 00:00:00"), "start_datetime"),
    (make_extract_line(end_datetime="2025-06-30 23:59:60"), "end_datetime"),
    (make_extract_line(end_datetime="2025-06-30T23:59:59"), "end_datetime"),
    (make_extract_line(discount_value="1e3"), "discount_value"),
    (make_extract_line(discount_value="1."), "discount_value"),
    (make_extract_line(discount_value="nan"), "discount_value"),
    (make_extract_line(applicable_channel="ALL"), "applicable_channel"),
    (make_extract_line(club_list="{1,,2}"), "club_list"),
    (make_extract_line(club_list="{1,2147483648}"), "club_list"),
    (make_extract_line(club_list="{1, 2}"), "club_list"),
    (make_extract_line(labels="{"), "labels"),
    (make_extract_line(exclusive_club_number="2147483648"), "exclusive_club_number"),
    (
        make_extract_line(exclusive_club_enddate="2025-06-30 23:59:59\n"),
        "exclusive_club_enddate",
    ),
]
VALID_LINES = [
    make_extract_line(),
    make_extract_line(
        discount_value="NaN",
        club_list="{-2147483648,00000000007}",
        labels="",
        offer_id="NULL",
    ),
    make_extract_line(club_list="{" + ",".join(map(str, range(20_000))) + "}"),
]

EDGE_CASE_ROWS = {
    "offers": [
        offer(1, labels=["ISB", None, "event"], stores=[7, 7, None, STORE]),
        offer(
            2,
            start=RUN_TIME,
            end=RUN_TIME,
            zone=" est ",
            value=0.0000000005,
            channels=None,
            stores=None,
        ),
        offer(3, value=1e30, labels=["isb"], kind="PERCENT_OFF"),
        offer(
            4,
            value=float("inf"),
            start=datetime(2025, 3, 9, 2, 30, 0, 500_000),
            stores=[],
        ),
        offer(5, value=float("nan")),
        offer(6, end=datetime(2025, 6, 15, 11, 59, 59, 999_999)),
        offer(7, start=datetime(2025, 6, 15, 12, 0, 0, 1), zone=None),
        offer(8, start=JUNE_30, end=JUNE_1),
        offer(9, start=None, kind=None, value=None),
        offer(10, source="BROADREACH "),
        offer(11, source="TIO"),
        offer(12, source="Tetris", stores=[99_999]),
        offer(13, source="TIO"),
        offer(14, source="TIO", end=datetime(9999, 12, 31)),
        offer(15),
        offer(-16, source=None, end=None),
    ],
    "member_offers": [
        *[(1, member(1))] * 2,
        (1, None),
        (11, None),
        *[
            (13, id_)
            for id_ in (
                member(1),
                f" {member(1)} ",
                f"{member(2)}\n",
                "",
                "é",
                "Z",
                "😀",
                "～",
                "0" * 11,
            )
        ],
        *[(offer_id, member(number)) for offer_id in (13, 14) for number in range(12)],
        (14, f"0{member(20)}"),
        (404, member(1)),
    ],
    "offer_items": [
        *[(offer_id, 1, None, None) for offer_id in range(1, 15)],
        *[(1, 2, "", "")] * 2,
        (1, 3, " ", " "),
        (1, 3, None, "discountedItems"),
        (1, 4, "pRetired", None),
        (2, 2, "pUnknown", None),
        (2, 1, "prod9", None),
        (13, 2, "", None),
        (15, None, "pA", None),
        (404, 1, "pA", None),
    ],
    "club_overrides": [
        *[(1, 7, datetime(2025, 6, 2), datetime(2025, 6, 3, 23, 59, 59))] * 2,
        (1, 7, None, datetime(2025, 7, 3, 12, 5)),
        (1, STORE, datetime(2025, 6, 20), datetime(2025, 3, 9, 2, 30)),
        (1, None, None, None),
        (1, 8, JUNE_1, None),
        (2, 7, RUN_TIME, RUN_TIME),
        (13, 0, None, None),
        (404, 7, JUNE_1, JUNE_30),
    ],
    "retail_actions": [
        *[
            action("BP", item, "10.00", start=None, end=None)
            for item in (1, 2, 3, 4, 2**31, -(2**31))
        ],
        *[action("MD", item, "9.50") for item in (1, 1, 2, 3, 4, 2**31, -(2**31))],
        action("BP", 1, "10.00"),
        action("BP", 1, "12.00"),
        action("BP", 1, "9.50", start=date(2025, 6, 10)),
        action("MD", 1, "10.00", start=RUN_DATE, end=RUN_DATE),
        action("MD", 1, "-1.00", start=date(2025, 6, 16)),
        action("MD", 1, None),
        action("MD", 1, "1.00", end=None),
        action("MD", 1, "1.00", start=date(2025, 6, 15), end=date(2025, 6, 13)),
        action("md ", 1, "1.00"),
        action(None, 1, "1.00"),
        action("BP", 2, "10000000000.00"),
        action("BP", 5, "0.00", store=1),
        action("MD", 5, "-2.00", store=1),
        action("BP", 345, "5.00", store=12),
        action("MD", 45, "4.00", store=123),
        *[
            action(kind, None, amount)
            for kind, amount in (("BP", "5.00"), ("MD", "4.00"))
        ],
        *[
            action(kind, 1, amount, store=None)
            for kind, amount in (("BP", "5.00"), ("MD", "4.00"))
        ],
    ],
    "item_products": [
        *[("pA", 1)] * 2,
        ("prod9", 2),
        ("prod10", 2),
        ("pRetired", 3),
        (None, 4),
        ("pA", None),
        ("prod9", 2**31),
        ("pA", -(2**31)),
    ],
    "products": [
        *[("pA", "ACTIVE")] * 2,
        ("pA", "RETIRED"),
        ("prod9", "ACTIVE"),
        ("prod10", "ACTIVE"),
        ("pRetired", "active"),
        ("pRetired", None),
        (None, "ACTIVE"),
    ],
    "recommendations": [
        *[(int(member(1)), "prod10, pA,,pA ,pRetired,")] * 2,
        (int(member(1)), "pA"),
        (int(member(2)), '"pA",back\\slash,春,😀,\n{,},\t,<product>'),
        (int(member(3)), ""),
        (int(member(4)), None),
        (int(member(20)), "pA,prod10"),
        (None, "pA,prod10"),
        (None, None),
    ],
    "offer_extract": [
        (-index, line)
        for index, line in enumerate(
            [*VALID_LINES, *(line for line, _ in MALFORMED_LINES)], 1
        )
    ],
}


def generate_colliding_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate random low-cardinality rows to cover combinations of ties, duplicates, nulls and shared keys."""
    rng = random.Random(seed)
    offer_ids = range(100, 180)
    items = [*range(100, 112), None]
    stores = [STORE, 7, 71, None]
    products = [*(f"q{number}" for number in range(6, 22)), "", None]
    members = [*map(member, range(100, 116)), f" {member(100)}", "", None]
    starts, ends = (
        [RUN_TIME + timedelta(hours=sign * n) for n in (-24, 0, 1, 24, 48, 99)]
        for sign in (-1, 1)
    )
    start_dates, end_dates = (
        [*(ts.date() for ts in timestamps), None] for timestamps in (starts, ends)
    )
    amounts = [
        *(Decimal(cents) / 100 for cents in (-50, 0, 1, 99, 100, 250, 999)),
        None,
    ]

    def sample_lists(values: Sequence) -> list:
        return [*(rng.choices(values, k=rng.randrange(7)) for _ in range(20)), None]

    def sample_rows(count: int, *column_values: Sequence) -> list[tuple]:
        return [tuple(map(rng.choice, column_values)) for _ in range(count)]

    offer_attributes = sample_rows(
        len(offer_ids),
        ["BROADREACH", "TIO", "Tetris"],
        starts,
        ends,
        ["PST", "utc", "CET"],
        ["AMOUNT_OFF", "PERCENT_OFF", "DOLLAR_OFF_EACH", "FREE_ITEM"],
        [1 / 3, 2.0, 5.0, 0.0],
        sample_lists(["ALL", None]),
        sample_lists(stores),
        sample_lists(["event", "ISB", "x", None]),
    )
    product_lists = [
        ids if ids is None else ",".join(ids)
        for ids in sample_lists([*products[:-1], " q7"])
    ]
    change_types = ["GRANT", "GRANT", "GRANT", "REVOKE", "REVOKE", "grant", None]
    timestamps = [
        RUN_TIME + timedelta(days=days, seconds=seconds)
        for days in range(-1, 3)
        for seconds in range(-2, 3)
    ]
    return {
        "offers": [
            (offer_id, *attributes)
            for offer_id, attributes in zip(offer_ids, offer_attributes, strict=True)
        ],
        "member_offers": sample_rows(1200, offer_ids[:40], members)
        + sample_rows(30, offer_ids, members),
        "offer_items": sample_rows(
            200, offer_ids, items, products + [None] * 20, ["", "qualifyingItems", None]
        ),
        "club_overrides": sample_rows(
            70, offer_ids, stores, [*starts, None], [*ends, None]
        ),
        "retail_actions": sample_rows(
            500,
            items,
            stores,
            ["BP", "MD", "MD", "TP"],
            amounts,
            start_dates,
            end_dates,
        ),
        "item_products": sample_rows(20, products, items),
        "products": sample_rows(22, products, ["ACTIVE", "ACTIVE", "DRAFT"]),
        "recommendations": sample_rows(
            40, [int(member(number)) for number in range(100, 120)], product_lists
        ),
        "grant_log": sample_rows(
            3000,
            offer_ids[:30],
            members[-6:],
            change_types,
            [*timestamps, None],
            range(9),
            [RUN_TIME],
        ),
    }
