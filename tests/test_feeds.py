"""Tests for the savings feeds, using handwritten offers and prices."""

from decimal import Decimal

import pytest

from dealmill.operators import record_parts
from dealmill.plans.feeds import (
    SavingsFeeds,
    publish_clearance,
    publish_offer_parts,
    publish_offers,
    read_offer_parts,
)
from dealmill.queries.defaults import RUN_DATE, RUN_TIME, STORE
from dealmill.schemas import SAVINGS
from dealmill.sources.tables import Sources
from tests.tables import JUNE_1, JUNE_30, action, member, offer, rows_of, make_sources

CATALOG = {
    "item_products": [("pB", 1), ("pA", 1), ("pC", 2), ("pC", 2), ("pGone", 3)],
    "products": [
        ("pA", "ACTIVE"),
        ("pB", "ACTIVE"),
        ("pC", "ACTIVE"),
        ("pGone", "INACTIVE"),
    ],
}


def test_clearance_record_has_expected_fields(spark, tmp_path):
    prices = [
        action("BP", 1, "10.00"),
        *(action("MD", 1, amount) for amount in ("7.50", "10.00", "12.00")),
    ]
    other_store_markdown = action("MD", 1, "1.00", store=7)
    sources = make_sources(
        spark, retail_actions=[*prices, other_store_markdown], **CATALOG
    )
    (record,) = publish_clearance(
        sources, tmp_path, [STORE], RUN_DATE
    ).savings.collect()
    assert record.asDict(recursive=True) == {
        "savingsId": f"{STORE}1",
        "savingsType": "Clearance",
        "startDate": "2025-06-01",
        "endDate": "2025-06-30",
        "timeZone": "UTC",
        "discountType": "AMOUNT_OFF",
        "basePrice": Decimal(10),
        "discountValue": Decimal("2.5"),
        "applicableChannels": [],
        "clubs": [STORE],
        "eventTag": 0,
        "members": [],
        "items": [
            {
                "itemId": 1,
                "productId": "pA",
                "itemType": "DiscountedItem",
                "productItemMappingStatus": "1-to-multiple",
            }
        ],
        "clubOverrides": [{"clubNumber": 0, "clubStartDate": "", "clubEndDate": ""}],
    }


def test_clearance_rerun_appends_and_counts_only_current_run(spark, tmp_path):
    amounts = [("BP", "10.00"), ("BP", "11.00"), ("MD", "7.00"), ("MD", "8.00")]
    prices = [
        action(retail_type, item_id, amount)
        for item_id in (1, 2, 3)
        for retail_type, amount in amounts
    ]
    sources = make_sources(spark, retail_actions=prices, **CATALOG)
    for _ in range(2):
        published = publish_clearance(sources, tmp_path, [STORE], RUN_DATE)
        assert published.counts == {
            "records": 12,
            "item_entries": 12,
            "multi_product": 4,
            "no_product": 4,
        }
        assert published.records.count() == 12
    assert spark.read.parquet(f"{tmp_path}/2025-06-15").count() == 24


def _make_single_offer_sources(spark, members, item_ids, store_ids):
    return make_sources(
        spark,
        offers=[offer(1)],
        member_offers=[(1, member_id) for member_id in members],
        offer_items=[(1, item_id, None, None) for item_id in item_ids],
        club_overrides=[(1, store_id, JUNE_1, JUNE_30) for store_id in store_ids],
        **CATALOG,
    )


def _collect_array_columns(records_df) -> list[tuple[list, list, list]]:
    return rows_of(
        records_df.select("members", "items.itemId", "clubOverrides.clubNumber")
    )


def test_arrays_fan_out_and_audit_counts_include_repeated_entries(spark, tmp_path):
    published = publish_offers(
        _make_single_offer_sources(spark, ["b", "a", None], [3, 1, None], [8, 7]),
        tmp_path,
        RUN_TIME,
    )
    assert _collect_array_columns(published.records) == [
        (["a"] * 4 + ["b"] * 4, [1] * 6 + [3] * 6, [7] * 6 + [8] * 6)
    ]
    assert published.counts == {
        "records": 1,
        "item_entries": 12,
        "multi_product": 6,
        "no_product": 6,
    }


@pytest.mark.parametrize(
    ("full_clock", "start", "end"),
    [(False, "12:00", "11:59"), (True, "00:00", "23:59")],
)
def test_override_times_use_configured_12_or_24_hour_format(
    spark, full_clock, start, end
):
    savings = SavingsFeeds(
        _make_single_offer_sources(spark, [], [1], [7]), RUN_TIME, full_clock=full_clock
    )
    assert savings.records(["broadreach"]).first().clubOverrides == [
        (7, f"2025-06-01 {start}", f"2025-06-30 {end}")
    ]


def _make_large_offer_sources(spark, members: int, item_count: int) -> Sources:
    sources = _make_single_offer_sources(spark, [], range(item_count), [])
    descending_id_expr = "string(99999999999 - id) AS membership_id"
    sources.member_offers = spark.range(members).selectExpr(
        "1L AS offer_id", descending_id_expr
    )
    return sources


def test_offer_with_millions_of_entries_produces_one_record(spark, tmp_path):
    records_df = publish_offers(
        _make_large_offer_sources(spark, 80_346, 50), tmp_path, RUN_TIME
    ).records
    assert rows_of(
        records_df.selectExpr("size(members)", "members = sort_array(members)")
    ) == [(4_017_300, True)]
    assert records_df.selectExpr(
        "size(items.itemId)", "size(clubOverrides.clubNumber)"
    ).collect() == [(4_017_300,) * 2]


def test_offer_exceeding_row_size_limit_raises_with_offer_id(spark, tmp_path):
    with pytest.raises(Exception, match="offer 1 cannot fit one row"):
        publish_offers(
            _make_large_offer_sources(spark, 50_000, 600), tmp_path, RUN_TIME
        )
    assert not list(tmp_path.rglob("*.parquet"))


@pytest.mark.parametrize("compact", [False, True])
def test_records_are_independent_of_input_partitioning(spark, as_if_large, compact):
    results = []
    for num_partitions in (2, 3):
        sources = _make_single_offer_sources(
            spark, [member(n // 2) for n in range(400)], [1, 1, 2], [7]
        )
        sources.member_offers = sources.member_offers.repartition(num_partitions)
        results.append(
            SavingsFeeds(sources, RUN_TIME, compact=compact)
            .records(["broadreach"])
            .collect()
        )
    assert len(results[0]) == 1 and results[0] == results[1]


@pytest.mark.parametrize("part_size", [1, 5, 1000])
def test_parts_are_contiguous_slices_and_reassemble_into_original_record(
    spark, tmp_path, monkeypatch, part_size
):
    monkeypatch.setattr(record_parts, "ENTRIES_PER_BLOCK", 7)
    savings = SavingsFeeds(
        _make_single_offer_sources(spark, ["b", "a", None, "b"], [3, 1, 3], [8, 7]),
        RUN_TIME,
    )
    records_df = savings.records(["broadreach"]).select(*SAVINGS.names)
    (arrays,), parts_df = _collect_array_columns(records_df), publish_offer_parts(
        savings, tmp_path, part_size
    )
    offsets = range(0, 24, part_size)
    assert rows_of(
        parts_df.select(
            "partNumber",
            "partCount",
            "members",
            "items.itemId",
            "clubOverrides.clubNumber",
        )
    ) == [
        (
            part_number,
            len(offsets),
            *(entries[offset : offset + part_size] for entries in arrays),
        )
        for part_number, offset in enumerate(offsets, 1)
    ]
    assert read_offer_parts(spark, tmp_path, RUN_DATE).collect() == records_df.collect()


def test_missing_or_duplicate_part_raises_with_offer_id(spark, tmp_path):
    parts_df = publish_offer_parts(
        SavingsFeeds(_make_single_offer_sources(spark, [], [1, 2, 3], []), RUN_TIME),
        tmp_path,
        1,
    )
    incomplete_df = parts_df.where("partNumber != 2")
    first_part_df = parts_df.where("partNumber = 1")
    for invalid_df in (
        incomplete_df,
        parts_df.union(first_part_df),
        incomplete_df.union(first_part_df),
    ):
        with pytest.raises(ValueError, match="for offers 1$"):
            record_parts.join_parts(invalid_df)


def test_audience_threshold_changes_batches_but_not_records(spark, tmp_path):
    sources = make_sources(
        spark,
        offers=[offer(offer_id, "TIO") for offer_id in (1, 2, 3)],
        member_offers=[(1, None), (2, member(1)), (2, member(1))],
        offer_items=[(offer_id, 1, None, None) for offer_id in (1, 2, 3)],
    )
    batches_by_threshold = {
        0: ["large_1", "large_2"],
        1: ["large_2", "small"],
        2: ["small"],
    }
    results = []
    for threshold, expected in batches_by_threshold.items():
        output_root = tmp_path / str(threshold)
        results.append(
            rows_of(
                publish_offers(
                    sources, output_root, RUN_TIME, audience_threshold=threshold
                ).savings
            )
        )
        partition_dirs = (output_root / "2025-06-15" / "feed=personalized").iterdir()
        assert sorted(path.name for path in partition_dirs) == [
            f"batch={name}" for name in expected
        ]
    assert [record[0] for record in results[0]] == ["1", "2"]
    assert results[0] == results[1] == results[2]


def test_publish_offers_rejects_missing_or_invalid_settings(spark, tmp_path):
    with pytest.raises(ValueError, match="source settings"):
        publish_offers(None, tmp_path, RUN_TIME)
    with pytest.raises(ValueError, match="output root"):
        publish_offers(make_sources(spark), "", RUN_TIME)
    with pytest.raises(ValueError, match="feeds must be among"):
        publish_offers(make_sources(spark), tmp_path, RUN_TIME, ["affiliate"])
