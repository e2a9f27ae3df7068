"""Smoke tests for every CLI command."""

import json
import shlex

import pytest

from dealmill import cli
from dealmill.plans.flat_tables import ENTRY_TABLES
from dealmill.queries.defaults import STORE
from tests.tables import action, make_extract_line, member, offer, write_tables

DATA_ARGS = "--data-dir {data} --output {work}/out"
DATED_ARGS = f"{DATA_ARGS} --run-time 2025-06-15T12:00"
RECOMMENDATION_ARGS = "--input {data}/recommendations.parquet --output {work}/out"
REJECTS_ARGS = "--rejects {work}/rejects"
CLEAN_ENTRY_COUNTS = {"item_entries": 1, "multi_product": 0, "no_product": 0}
CLEAN_RECORD_COUNTS = {"records": 1, **CLEAN_ENTRY_COUNTS}
ALL_FEEDS = ["clearance", "broadreach", "personalized"]

EXPECTED_BY_COMMAND = {
    f"clearance {DATED_ARGS} --stores {STORE}": CLEAN_RECORD_COUNTS,
    f"offers {DATED_ARGS} --feeds personalized --compact": CLEAN_RECORD_COUNTS,
    f"savings {DATED_ARGS} --stores {STORE}": dict.fromkeys(
        ALL_FEEDS, CLEAN_RECORD_COUNTS
    ),
    f"source-report {DATED_ARGS} --all-stores": dict.fromkeys(
        ALL_FEEDS, CLEAN_ENTRY_COUNTS
    ),
    f"offer-parts {DATED_ARGS} --part-size 5": {"parts": 2},
    "flatten-day --input {work}/savings --output {work}/out": dict.fromkeys(
        ["headers", *ENTRY_TABLES], 0
    ),
    f"daily {DATED_ARGS} --all-stores": {"written": ALL_FEEDS},
    f"backfill {DATED_ARGS} --all-stores --first 2025-06-14 --last 2025-06-15": {
        "days": 2,
        "written": ALL_FEEDS,
    },
    "compact-day --output {work}/out": {},
    f"export-clearance {DATED_ARGS} --stores {STORE}": {
        "multi_product": 0,
        "no_product": 0,
    },
    f"export-typed-clearance {DATED_ARGS} --all-stores {REJECTS_ARGS}": {
        "accepted": 1,
        "rejected": 0,
    },
    f"export-offer-headers {DATED_ARGS}": {"multi_product": 0, "no_product": 0},
    f"export-flat-offers {DATED_ARGS}": {"rows": 1},
    f"export-audiences {DATED_ARGS} --page-size 5": {"pages": 1},
    f"member-cids {RECOMMENDATION_ARGS} --seed 3": {"rows": 1},
    f"payloads {RECOMMENDATION_ARGS}": {"documents": 1},
    f"payload-file {RECOMMENDATION_ARGS}": {},
    f"payload-files {RECOMMENDATION_ARGS}": {},
    "read-payloads --input {data}/delivered.json --output {work}/out "
    + REJECTS_ARGS: {"accepted": 2, "rejected": 0},
    f"validate-prices {DATA_ARGS} {REJECTS_ARGS}": {"accepted": 2, "rejected": 0},
    f"load-extract {DATA_ARGS} {REJECTS_ARGS}": {"accepted": 1, "rejected": 1},
    f"merge-grants {DATA_ARGS} --load-id first": {"applied": True},
    f"merge-grant-log {DATA_ARGS}": {"applied": False},
    "unused-parts --input {work}/out": {"unused": []},
    f"merge-prices {DATED_ARGS} --load-id first": {"applied": True},
    f"merge-offers {DATED_ARGS}": {"applied": True},
    f"assign-cids {DATA_ARGS}": {"members": 1},
    f"report audience_tiers {DATED_ARGS}": {"rows": 1},
    f"report mapping_quality_counts {DATED_ARGS} --stores {STORE}": {"rows": 3},
    **{
        f"stream {name} {DATED_ARGS} --input {{data}}/{table}*": {}
        for name, (_, table) in cli.STREAMS.items()
    },
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("cli")
    (tables_dir / "delivered.json").write_text('{\n "CID": 1\n},\n{\n "CID": 2\n}')
    rows = {
        "offers": [offer(1), offer(2, "TIO")],
        "member_offers": [(2, member(1))],
        "offer_items": [(1, 1, None, None), (2, 1, None, None)],
        "retail_actions": [action("BP", 1, "2.00"), action("MD", 1, "1.00")],
        "item_products": [("p", 1)],
        "products": [("p", "ACTIVE")],
        "recommendations": [(1, "p")],
        "offer_extract": [(1, make_extract_line()), (2, "")],
    }
    return write_tables(tables_dir, rows)


def test_all_commands_are_covered():
    assert {line.split()[0] for line in EXPECTED_BY_COMMAND} | {"join-parts"} == set(
        cli.COMMANDS
    )


@pytest.mark.parametrize(
    "line", EXPECTED_BY_COMMAND, ids=lambda line: line.split(" --")[0]
)
def test_command(spark, data_dir, tmp_path, capsys, line):
    cli.main(shlex.split(line.format(data=data_dir, work=tmp_path)))
    assert json.loads(capsys.readouterr().out) == EXPECTED_BY_COMMAND[line]


@pytest.mark.parametrize(
    ("line", "complaint"),
    [("offers --output x", "--sources"), ("offers --data-dir x", "--output")],
)
def test_error_names_missing_option(capsys, line, complaint):
    with pytest.raises(SystemExit):
        cli.parse_arguments(line.split())
    assert complaint in capsys.readouterr().err.splitlines()[-1]


def test_source_config_resolves_environment_variables(
    spark, data_dir, tmp_path, capsys, monkeypatch
):
    config_path = tmp_path / "sources.json"
    config_path.write_text(
        json.dumps(
            {"recommendations": {"reader": "parquet", "path": {"env": "LISTS_PATH"}}}
        )
    )
    argv = [
        "assign-cids",
        "--sources",
        str(config_path),
        "--output",
        str(tmp_path / "cids"),
    ]
    with pytest.raises(ValueError, match="LISTS_PATH"):
        cli.main(argv)
    monkeypatch.setenv("LISTS_PATH", f"{data_dir}/recommendations.parquet")
    cli.main(argv)
    assert json.loads(capsys.readouterr().out) == {"members": 1}


def test_join_parts_reassembles_offers(spark, data_dir, tmp_path, capsys):
    cli.main(f"offer-parts {DATED_ARGS}".format(data=data_dir, work=tmp_path).split())
    cli.main(
        f"join-parts --input {tmp_path}/out --output {tmp_path}/whole --run-time 2025-06-15".split()
    )
    assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {"records": 2}


def test_reports_accept_source_config(spark, data_dir, tmp_path, capsys):
    queries = {
        name: f"SELECT * FROM parquet.`{data_dir}/{name}.parquet`"
        for name in ("offers", "member_offers")
    }
    config_path = tmp_path / "sources.json"
    config_path.write_text(
        json.dumps(
            {
                name: {"reader": "warehouse", "query": sql}
                for name, sql in queries.items()
            }
        )
    )
    cli.main(
        f"report audience_tiers --sources {config_path} --output {tmp_path}/out --run-time 2025-06-15".split()
    )
    assert json.loads(capsys.readouterr().out) == {"rows": 1}
