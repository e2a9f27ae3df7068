"""Command-line interface with one subcommand per job. Each prints its metrics as a single line of JSON."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from dealmill.functions.offers import AUDIENCE_THRESHOLD, FEEDS, OFFER_FEEDS
from dealmill.operators.audiences import PAGE_SIZE
from dealmill.operators.catalog import item_product_lookup
from dealmill.operators.record_parts import PART_SIZE
from dealmill.operators.savings import build_batch_report
from dealmill.plans import daily, exports, intake, payloads, upserts
from dealmill.plans.feeds import (
    SavingsFeeds,
    publish_clearance,
    publish_feeds,
    publish_offer_parts,
    read_offer_parts,
    build_source_report,
)
from dealmill.plans.flat_tables import flatten_day
from dealmill.queries import (
    audiences,
    audits,
    catalog,
    clearance,
    offers,
    prices,
    recommendations,
)
from dealmill.queries import daily as daily_reports
from dealmill.session import build_session
from dealmill.sources.daily_folder import DailyFolder
from dealmill.sources.merge_table import unused_parts
from dealmill.sources.parquet import write_parquet
from dealmill.sources.tables import Sources
from dealmill.streaming import jobs
from dealmill.streaming.runner import read_table_stream

REPORTS = {
    name: function
    for module in (
        audiences,
        audits,
        catalog,
        clearance,
        daily_reports,
        offers,
        prices,
        recommendations,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
# Maps each stream name to its job class and source table.
STREAMS = {
    "audience-tiers": (jobs.AudienceTiersStream, "member_offers"),
    "offer-items": (jobs.OfferItemsStream, "offer_items"),
    "weekly-markdowns": (jobs.WeeklyMarkdownsStream, "retail_actions"),
    "clearance-pairs": (jobs.ClearancePairsStream, "retail_actions"),
    "payloads": (jobs.PayloadsStream, "recommendations"),
}

OPTIONS = {
    "--data-dir": {"help": "folder that holds each source table as NAME.parquet"},
    "--sources": {"help": "JSON file that says where each source table is read from"},
    "--stores": {
        "type": int,
        "nargs": "+",
        "help": "stores whose clearance is published",
    },
    "--all-stores": {
        "action": "store_true",
        "help": "publish the clearance of the whole chain",
    },
    "--input": {"required": True, "help": "path to read"},
    "--output": {
        "required": True,
        "help": "path to write, or the root of the dated folders",
    },
    "--rejects": {
        "required": True,
        "help": "where to keep the rows that are set aside",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "instant to publish, without a zone; default: now, UTC",
    },
    "--first": {"type": date.fromisoformat, "required": True, "help": "first run date"},
    "--last": {"type": date.fromisoformat, "required": True, "help": "last run date"},
    "--feeds": {
        "nargs": "+",
        "choices": OFFER_FEEDS,
        "default": OFFER_FEEDS,
        "help": "default: both",
    },
    "--threshold": {
        "type": int,
        "default": AUDIENCE_THRESHOLD,
        "help": "most grant rows of a small audience",
    },
    "--compact": {
        "action": "store_true",
        "help": "list members, items and overrides once, not multiplied",
    },
    "--full-clock": {
        "action": "store_true",
        "help": "show override times on the 24-hour clock",
    },
    "--part-size": {
        "type": int,
        "default": PART_SIZE,
        "help": "entries of each list per part",
    },
    "--page-size": {"type": int, "default": PAGE_SIZE, "help": "members per page"},
    "--seed": {"type": int, "default": 0, "help": "seed of the random cids"},
    "--as-array": {
        "action": "store_true",
        "help": "put the documents between square brackets",
    },
    "--load-id": {
        "required": True,
        "help": "name of this load; a name is applied only once",
    },
    "--interval": {
        "help": "keep running with a batch every interval, such as '1 minute'"
    },
    "--state-partitions": {
        "type": int,
        "help": "partitions of the stream's state; fixed by its first start",
    },
    "stream": {"choices": STREAMS},
    "report": {
        "choices": sorted(REPORTS),
        "metavar": "REPORT",
        "help": "one of: %(choices)s",
    },
}
# Mutually exclusive option groups; exactly one option from each is required.
SOURCES = ("--data-dir", "--sources")
STORES = ("--stores", "--all-stores")
# Options that control the layout of offer records and their output files.
LAYOUT = ["--threshold", "--compact", "--full-clock"]
STREAMING = ["--run-time", "--threshold", "--seed", "--interval", "--state-partitions"]

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], dict | None]
COMMANDS: dict[str, tuple[Job, tuple]] = {}


def command(name: str, *options: str | tuple[str, ...]) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        COMMANDS[name] = job, options
        return job

    return register


def _from_environment(entry: dict) -> dict | str:
    """Resolve ``{"env": "NAME"}`` from the environment, so passwords stay out of config files."""
    if set(entry) != {"env"}:
        return entry
    if entry["env"] not in os.environ:
        raise ValueError(
            f"the source settings need the environment variable {entry['env']}"
        )
    return os.environ[entry["env"]]


def _build_sources(spark: SparkSession, args: Arguments) -> Sources:
    if args.sources:
        return Sources.from_settings(
            spark,
            json.loads(Path(args.sources).read_text(), object_hook=_from_environment),
        )
    return Sources.in_folder(spark, args.data_dir)


def _build_feeds(spark: SparkSession, args: Arguments) -> SavingsFeeds:
    return SavingsFeeds(
        _build_sources(spark, args),
        args.run_time,
        args.stores,
        audience_threshold=args.threshold,
        compact=args.compact,
        full_clock=args.full_clock,
    )


def _select_kwargs(
    function: Callable, args: Arguments, **extra_factories: Callable[[], object]
) -> dict:
    """Build the kwargs that ``function`` accepts from the run time, the run date and ``extra_factories``."""
    factories = {
        "run_time": lambda: args.run_time,
        "run_date": args.run_time.date,
        **extra_factories,
    }
    return {
        name: factories[name]()
        for name in inspect.signature(function).parameters
        if name in factories
    }


def _validation_counts(result: intake.Screened) -> dict:
    return {"accepted": result.accepted.count(), "rejected": result.rejected.count()}


@command("clearance", SOURCES, STORES, "--output", "--run-time")
def _clearance(spark: SparkSession, args: Arguments) -> dict:
    """Append the clearance feed to the run date's folder."""
    return publish_clearance(
        _build_sources(spark, args), args.output, args.stores, args.run_time.date()
    ).counts


@command("offers", SOURCES, "--output", "--run-time", "--feeds", *LAYOUT)
def _offers(spark: SparkSession, args: Arguments) -> dict:
    """Append the broad-reach and personalized feeds to the run date's folder."""
    published = publish_feeds(_build_feeds(spark, args), args.output, args.feeds)
    for batch in build_batch_report(published.records).toLocalIterator():
        logging.getLogger(__name__).info("batch %s", batch.asDict())
    return published.counts


@command("savings", SOURCES, STORES, "--output", "--run-time", *LAYOUT)
def _savings(spark: SparkSession, args: Arguments) -> dict:
    """Append all three feeds to the run date's folder."""
    return publish_feeds(_build_feeds(spark, args), args.output).counts_by_feed


@command("source-report", SOURCES, STORES, "--output", "--run-time", "--threshold")
def _source_report(spark: SparkSession, args: Arguments) -> dict:
    """Report audience sizes and mapping issues for the run date without publishing the feeds."""
    savings = SavingsFeeds(
        _build_sources(spark, args),
        args.run_time,
        args.stores,
        audience_threshold=args.threshold,
    )
    report, totals = build_source_report(savings)
    write_parquet(report, args.output)
    return totals


@command("offer-parts", SOURCES, "--output", "--run-time", "--part-size")
def _offer_parts(spark: SparkSession, args: Arguments) -> dict:
    """Write both offer feeds, splitting records into numbered parts to support offers of any size."""
    savings = SavingsFeeds(_build_sources(spark, args), args.run_time)
    return {"parts": publish_offer_parts(savings, args.output, args.part_size).count()}


@command("join-parts", "--input", "--output", "--run-time")
def _join_parts(spark: SparkSession, args: Arguments) -> dict:
    """Reassemble the run date's parts into complete records."""
    return {
        "records": write_parquet(
            read_offer_parts(spark, args.input, args.run_time.date()), args.output
        ).count()
    }


@command("flatten-day", "--input", "--output", "--run-time")
def _flatten_day(spark: SparkSession, args: Arguments) -> dict:
    """Flatten the run date's savings into header, store, member, item and override tables."""
    tables = flatten_day(
        DailyFolder(spark, args.input, args.run_time.date()), args.output
    )
    return {name: df.count() for name, df in tables.items()}


@command("daily", SOURCES, STORES, "--output", "--run-time", *LAYOUT)
def _daily(spark: SparkSession, args: Arguments) -> dict:
    """Write the run date's pending feeds. Safe to restart."""
    return {
        "written": daily.write_pending_feeds(
            _build_feeds(spark, args),
            DailyFolder(spark, args.output, args.run_time.date()),
        )
    }


@command(
    "backfill", SOURCES, STORES, "--output", "--first", "--last", "--run-time", *LAYOUT
)
def _backfill(spark: SparkSession, args: Arguments) -> dict:
    """Backfill a date range, rebuilding each date at the time of day given by the run time."""
    daily.backfill(_build_feeds(spark, args), args.output, args.first, args.last)
    return {"days": len(daily.get_run_dates(args.first, args.last)), "written": FEEDS}


@command("compact-day", "--output", "--run-time")
def _compact_day(spark: SparkSession, args: Arguments) -> dict:
    """Deduplicate and rewrite the records in the run date's folder."""
    counts = daily.compact_day(DailyFolder(spark, args.output, args.run_time.date()))
    return {
        kind: {"before": before, "after": after}
        for kind, before, after in counts.collect()
    }


@command("export-clearance", SOURCES, STORES, "--output", "--run-time")
def _export_clearance(spark: SparkSession, args: Arguments) -> dict:
    """Export clearance records per active product, including all stage outputs."""
    sources = _build_sources(spark, args)
    run_date = args.run_time.date()
    return exports.export_clearance_by_product(
        sources, args.output, args.stores, run_date
    ).counts


@command(
    "export-typed-clearance", SOURCES, STORES, "--output", "--rejects", "--run-time"
)
def _export_typed_clearance(spark: SparkSession, args: Arguments) -> dict:
    """Export clearance records per active product using the narrow Parquet schema."""
    sources = _build_sources(spark, args)
    run_date = args.run_time.date()
    return _validation_counts(
        exports.export_typed_clearance(
            sources, args.output, args.rejects, args.stores, run_date
        )
    )


@command("export-offer-headers", SOURCES, "--output", "--run-time")
def _export_offer_headers(spark: SparkSession, args: Arguments) -> dict:
    """Export the headers of broad-reach offers that have a mapped item, including all stage outputs."""
    return exports.export_offer_headers(
        _build_sources(spark, args), args.output, args.run_time
    ).counts


@command("export-flat-offers", SOURCES, "--output", "--run-time")
def _export_flat_offers(spark: SparkSession, args: Arguments) -> dict:
    """Export broad-reach offers as flattened rows."""
    return {
        "rows": exports.export_flat_offers(
            _build_sources(spark, args), args.output, args.run_time
        ).count()
    }


@command("export-audiences", SOURCES, "--output", "--run-time", "--page-size")
def _export_audiences(spark: SparkSession, args: Arguments) -> dict:
    """Export paginated audiences for personalized offers."""
    pages = exports.export_audience_pages(
        _build_sources(spark, args), args.output, args.run_time, args.page_size
    )
    return {"pages": pages.count()}


@command("member-cids", "--input", "--output", "--seed")
def _member_cids(spark: SparkSession, args: Arguments) -> dict:
    """Rewrite the member table with a random four-digit cid on every row."""
    return {
        "rows": payloads.write_member_cids(
            spark, args.input, args.output, args.seed
        ).count()
    }


@command("payloads", "--input", "--output", "--seed")
def _payloads(spark: SparkSession, args: Arguments) -> dict:
    """Write one recommendation document per line."""
    return {
        "documents": payloads.write_payloads(
            spark, args.input, args.output, args.seed
        ).count()
    }


@command("payload-files", "--input", "--output", "--seed")
def _payload_files(spark: SparkSession, args: Arguments) -> None:
    """Write all recommendation documents to a folder of comma-separated files."""
    payloads.write_payload_files(spark, args.input, args.output, args.seed)


@command("payload-file", "--input", "--output", "--seed", "--as-array")
def _payload_file(spark: SparkSession, args: Arguments) -> None:
    """Write all recommendation documents to a single comma-separated file."""
    payloads.write_payload_file(
        spark, args.input, args.output, args.seed, as_array=args.as_array
    )


@command("read-payloads", "--input", "--output", "--rejects")
def _read_payloads(spark: SparkSession, args: Arguments) -> dict:
    """Parse recommendation payload files into a Parquet table."""
    documents, malformed = payloads.read_payload_files(spark, args.input)
    result = intake.Screened(
        write_parquet(documents, args.output), write_parquet(malformed, args.rejects)
    )
    return _validation_counts(result)


@command("validate-prices", SOURCES, "--output", "--rejects")
def _validate_prices(spark: SparkSession, args: Arguments) -> dict:
    """Validate price actions, writing valid rows to the output and quarantining the rest."""
    actions = _build_sources(spark, args).retail_actions
    return _validation_counts(
        intake.validate_price_actions(actions, args.output, args.rejects)
    )


@command("load-extract", SOURCES, "--output", "--rejects")
def _load_extract(spark: SparkSession, args: Arguments) -> dict:
    """Load the text extract of offer rows into a typed table."""
    return _validation_counts(
        intake.load_offer_extract(
            _build_sources(spark, args).offer_extract, args.output, args.rejects
        )
    )


@command("merge-grants", SOURCES, "--output", "--load-id")
def _merge_grants(spark: SparkSession, args: Arguments) -> dict:
    """Merge a batch of grants into the audience table."""
    sources = _build_sources(spark, args)
    table = upserts.AudienceTable(spark, args.output)
    return {"applied": table.merge(args.load_id, sources.member_offers, sources.offers)}


@command("merge-grant-log", SOURCES, "--output")
def _merge_grant_log(spark: SparkSession, args: Arguments) -> dict:
    """Merge a batch of grants and revocations into the audience history."""
    return {
        "applied": upserts.AudienceHistory(spark, args.output).merge(
            _build_sources(spark, args).grant_log
        )
    }


@command("merge-prices", SOURCES, "--output", "--load-id", "--run-time")
def _merge_prices(spark: SparkSession, args: Arguments) -> dict:
    """Merge a batch of price actions into the current prices table."""
    table = upserts.CurrentPrices(spark, args.output)
    return {
        "applied": table.merge(
            args.load_id,
            _build_sources(spark, args).retail_actions,
            args.run_time.date(),
        )
    }


@command("merge-offers", SOURCES, "--output", "--run-time")
def _merge_offers(spark: SparkSession, args: Arguments) -> dict:
    """Merge the run date's published offers into the offer history."""
    headers = SavingsFeeds(_build_sources(spark, args), args.run_time).offer_headers()
    return {
        "applied": upserts.OfferHistory(spark, args.output).merge(
            args.run_time.date(), headers
        )
    }


@command("assign-cids", SOURCES, "--output")
def _assign_cids(spark: SparkSession, args: Arguments) -> dict:
    """Assign a stable, unique cid to each member who does not have one."""
    cids = upserts.MemberCids(spark, args.output)
    cids.extend(_build_sources(spark, args).recommendations)
    return {"members": cids.read().count()}


@command("unused-parts", "--input")
def _unused_parts(spark: SparkSession, args: Arguments) -> dict:
    """List a merge table's superseded folders, which the table owner can delete."""
    return {"unused": unused_parts(spark, args.input)}


@command("stream", "stream", "--input", "--output", *SOURCES, *STREAMING)
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over the Parquet files that land in the input folder."""
    job_class, table = STREAMS[args.stream]
    job = job_class(spark, args.output, args.state_partitions)
    start_kwargs = _select_kwargs(
        job.start,
        args,
        offers=lambda: _build_sources(spark, args).offers,
        lookup=lambda: item_product_lookup(*_build_sources(spark, args).catalog),
        threshold=lambda: args.threshold,
        seed=lambda: args.seed,
        interval=lambda: args.interval,
    )
    job.start(
        read_table_stream(spark, table, args.input), **start_kwargs
    ).awaitTermination()


@command("report", "report", SOURCES, "--output", "--run-time", "--stores")
def _report(spark: SparkSession, args: Arguments) -> dict:
    """Run a predefined report query and write the result as Parquet."""

    def require_single_store() -> int:
        if len(args.stores or ()) != 1:
            raise ValueError(f"{args.report} covers one store; name it with --stores")
        return args.stores[0]

    query = REPORTS[args.report]
    result = query(
        spark,
        args.data_dir or _build_sources(spark, args),
        **_select_kwargs(query, args, store=require_single_store),
    )
    return {"rows": write_parquet(result, args.output).count()}


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    """Parse command-line arguments. The default run time is resolved once here so all job steps share it."""
    parser = argparse.ArgumentParser(
        prog="dealmill", description="Retail savings jobs on Spark."
    )
    parser.set_defaults(stores=None, run_time=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            if isinstance(option, str):
                subparser.add_argument(option, **OPTIONS[option])
            else:
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for flag in option:
                    exclusive_group.add_argument(flag, **OPTIONS[flag])
    args = parser.parse_args(argv)
    args.run_time = args.run_time or datetime.now(UTC).replace(tzinfo=None)
    return args


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dealmill").setLevel(logging.INFO)
    print(json.dumps(args.job(build_session("dealmill"), args) or {}))
