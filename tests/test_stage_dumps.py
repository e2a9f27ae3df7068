"""Tests for the storage size and join plans of stage dumps in the all-products exports."""

import gzip
import json

from dealmill.plans.exports import export_offer_headers
from dealmill.queries.defaults import RUN_TIME
from tests.tables import member, offer, make_sources


def _make_single_offer_sources(spark, members: int, products: int):
    return make_sources(
        spark,
        offers=[offer(1, zone=None)],
        member_offers=[(1, member(i)) for i in range(members)],
        offer_items=[(1, 0, None, None)],
        item_products=[(f"p{i}", i) for i in range(products)],
        products=[(f"p{i}", "ACTIVE") for i in range(products)],
    )


def test_stage_dumps_compress_duplicate_headers_without_dropping_rows(spark, tmp_path):
    export = export_offer_headers(
        _make_single_offer_sources(spark, members=5000, products=1), tmp_path, RUN_TIME
    )
    for stage in ("source", "with_products", "with_counts"):
        compressed = b"".join(
            file.read_bytes()
            for file in (tmp_path / "2025-06-15" / stage).glob("part-*")
        )
        decompressed = gzip.decompress(compressed)
        assert [json.loads(line)["timeZone"] for line in decompressed.splitlines()] == [
            None
        ] * 5000
        assert export.stages[stage].count() == 5000 and 10 * len(compressed) < len(
            decompressed
        )


def test_dumped_offer_rows_are_not_broadcast_when_joined_to_larger_catalog(
    spark, tmp_path, configure, written_plans
):
    configure("spark.sql.autoBroadcastJoinThreshold", "30k")
    export = export_offer_headers(
        _make_single_offer_sources(spark, members=20, products=3000), tmp_path, RUN_TIME
    )
    join_plans = [
        plan for plan in written_plans if "FileScan json" in plan and "Join" in plan
    ]
    assert len(join_plans) == 2 and "Broadcast" not in "".join(join_plans)
    assert export.stages["with_counts"].count() == 20
