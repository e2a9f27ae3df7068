"""Tests for the output written by the export and intake validation jobs."""

from datetime import datetime

from dealmill.plans.exports import (
    export_clearance_by_product,
    export_offer_headers,
    export_typed_clearance,
)
from dealmill.plans.intake import load_offer_extract, validate_price_actions
from dealmill.queries.defaults import RUN_DATE, RUN_TIME, STORE
from dealmill.schemas import CLEARANCE_TYPED_EXPORT
from dealmill.sources.tables import Sources
from tests.tables import (
    MALFORMED_LINES,
    action,
    collect_column,
    make_extract_line,
    make_df,
    member,
    offer,
    rows_of,
    make_sources,
)

STAGES = ["counts", "final", "links", "source", "with_counts", "with_products"]
CATALOG = {
    "item_products": [("pA", 1), ("pB", 1), ("pA", 2), ("pA", 2), ("pA", 2**31)],
    "products": [("pA", "ACTIVE"), ("pB", "ACTIVE")],
}


def _make_price_actions(*item_ids: int) -> list[tuple]:
    return [
        action(retail_type, item_id, amount)
        for item_id in item_ids
        for retail_type, amount in (("BP", "10.00"), ("MD", "9.50"))
    ]


def test_clearance_export_repeats_multi_product_items_and_drops_unmapped_items(
    spark, tmp_path
):
    sources = make_sources(
        spark, retail_actions=_make_price_actions(1, 2, 3), **CATALOG
    )
    export = export_clearance_by_product(sources, tmp_path, [STORE], RUN_DATE)
    assert sorted(path.name for path in tmp_path.iterdir()) == STAGES
    assert rows_of(
        export.records.select("itemId", "productId", "ProductCount", "discountValue")
    ) == [
        (1, "pA", 2, "0.50"),
        (1, "pB", 2, "0.50"),
        (2, "pA", 1, "0.50"),
    ]
    assert export.counts == {"multi_product": 2, "no_product": 0}


def test_header_export_counts_duplicate_links_and_ignores_offer_product_ids(
    spark, tmp_path
):
    offers = [offer(1, labels=["event"]), offer(2)]
    sources = make_sources(
        spark,
        offers=offers,
        offer_items=[(1, 2, None, None), (2, 3, "own", None)],
        **CATALOG,
    )
    export = export_offer_headers(sources, tmp_path, RUN_TIME)
    assert sorted(path.name for path in (tmp_path / "2025-06-15").iterdir()) == STAGES
    assert rows_of(export.records.select("savingsId", "eventTag")) == [("1", 0)]
    assert export.counts["multi_product"] == 1


def test_typed_export_quarantines_out_of_range_records_unchanged(spark, tmp_path):
    prices = [*_make_price_actions(2, 2**31), action("BP", 2, "10000000000.00")]
    sources = make_sources(spark, retail_actions=prices, **CATALOG)
    accepted_df, rejected_df = export_typed_clearance(
        sources, tmp_path / "out", tmp_path / "rejects", [STORE], RUN_DATE
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/2025-06-15").schema
        == CLEARANCE_TYPED_EXPORT
    )
    assert collect_column(accepted_df, "itemId") == [2]
    assert rows_of(rejected_df.select("itemId", "basePrice", "misfits")) == [
        (2, "10000000000.00", ["basePrice"]),
        (2**31, "10.00", ["items", "itemId"]),
    ]


def test_union_of_accepted_and_quarantined_prices_equals_input(
    spark, awkward_dir, tmp_path
):
    actions_df = Sources.in_folder(spark, awkward_dir).retail_actions
    accepted_df, rejected_df = validate_price_actions(
        actions_df, tmp_path / "clean", tmp_path / "quarantine"
    )
    assert rows_of(accepted_df.union(rejected_df.drop("reason"))) == rows_of(actions_df)
    assert "TP" in collect_column(accepted_df, "retailtype")


def test_malformed_lines_are_quarantined_with_raw_text_and_reason(spark, tmp_path):
    malformed_rows = [
        (line_number, line, reason)
        for line_number, (line, reason) in enumerate(MALFORMED_LINES, 1)
    ]
    lines_df = make_df(
        spark,
        "offer_extract",
        [(0, make_extract_line()), *(row[:2] for row in malformed_rows)],
    )
    parsed_df, quarantine_df = load_offer_extract(
        lines_df, tmp_path / "table", tmp_path / "quarantine"
    )
    assert rows_of(quarantine_df) == malformed_rows
    header_fields = (
        1,
        "TIO",
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 6, 30, 23, 59, 59),
        "",
        None,
        -1.5,
    )
    array_fields = ([], [7, None, -3], ["a", "", None, " b"])
    child_fields = (None, " ", "", member(1), 7, datetime(2024, 2, 29, 13, 5, 59), None)
    assert rows_of(parsed_df) == [(0, *header_fields, *array_fields, *child_fields)]
