"""Exports for consumers that need a schema other than the savings record.

The two all-products exports emit one row per active product of an item and drop unmapped items. Each
stage is saved as JSON Lines to help trace where rows are dropped or fan out. Stages that repeat the
full header on every line are gzipped.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, lit, size

from dealmill.functions.offers import BROADREACH_SOURCES, PERSONALIZED_SOURCES
from dealmill.operators.audiences import PAGE_SIZE, audience_pages
from dealmill.operators.catalog import (
    count_active_links,
    join_all_products,
    join_product_count,
    summarize_links,
    with_mapping_status,
)
from dealmill.operators.clearance import (
    clearance_rows,
    with_clearance_lists,
    with_money_as_text,
)
from dealmill.operators.conform import conform, lossy_cast_columns
from dealmill.operators.mapping_audits import is_multi_mapped, is_unmapped
from dealmill.operators.offer_children import OfferChildren, join_offer_children
from dealmill.operators.offers import (
    filter_discount_offers,
    distinct_offer_headers,
    project_flat_offer,
    project_header_rows,
    running_offers,
)
from dealmill.operators.prices import build_price_pairs
from dealmill.operators.skew import fits_broadcast
from dealmill.plans.intake import Screened
from dealmill.schemas import (
    CLEARANCE_BY_PRODUCT,
    CLEARANCE_TYPED_EXPORT,
    FLAT_OFFER_EXPORT,
    OFFER_HEADER_EXPORT,
)
from dealmill.sources.json_files import write_stage_dump
from dealmill.sources.parquet import (
    get_dated_path,
    write_parquet,
    write_parquet_with_schema,
)
from dealmill.sources.run_scope import RunScope
from dealmill.sources.tables import Sources
from dealmill.sources.workspace import materialize

log = logging.getLogger(__name__)

REPETITIVE_STAGES = ("source", "with_products", "with_counts")
CATALOG_STAGES = ("links", "counts")


class StagedExport(NamedTuple):
    """An export's six stages, keyed by name and read back from their dumps, and its mapping counts."""

    stages: dict[str, DataFrame]
    counts: dict[str, int]

    @property
    def records(self) -> DataFrame:
        return self.stages["final"]

    def stage_sizes(self) -> DataFrame:
        """Return the number of ``records`` written for each ``stage``."""
        record_count = count("*").alias("records")
        stage_counts = (
            df.agg(lit(name).alias("stage"), record_count)
            for name, df in self.stages.items()
        )
        return reduce(DataFrame.unionByName, stage_counts)


class AllProductsExport(NamedTuple):
    """An all-products export that joins ``source`` to ``links`` and ``counts``, then applies ``finish``."""

    source: DataFrame
    links: DataFrame
    counts: DataFrame
    finish: Callable[[DataFrame], DataFrame]

    def records(
        self, stage_hook: Callable[[str, DataFrame], DataFrame] = lambda name, df: df
    ) -> DataFrame:
        """Build the final records. ``stage_hook`` receives each stage and returns the DataFrame to use downstream."""
        with_products = join_all_products(
            stage_hook("source", self.source), stage_hook("links", self.links)
        )
        with_counts = join_product_count(
            stage_hook("with_products", with_products),
            stage_hook("counts", self.counts),
            "inner",
        )
        return stage_hook("final", self.finish(stage_hook("with_counts", with_counts)))

    def export(self, output_path: str) -> StagedExport:
        """Write each stage to ``output_path/STAGE``. Later stages read earlier output to avoid recomputation."""
        stages, observation = {}, Observation()
        metrics = count_if(is_multi_mapped()).alias("multi_product"), count_if(
            is_unmapped()
        ).alias("no_product")

        def write_stage(name: str, df: DataFrame) -> DataFrame:
            observed_df = (
                df.observe(observation, *metrics) if name == "with_counts" else df
            )
            stages[name] = write_stage_dump(
                observed_df,
                f"{output_path}/{name}",
                compressed=name in REPETITIVE_STAGES,
            )
            if name in CATALOG_STAGES:
                # The planner estimates from file sizes, so without a hint it could broadcast the gzipped side of the join.
                return stages[name].hint(
                    "broadcast" if fits_broadcast(stages[name]) else "merge"
                )
            return stages[name]

        self.records(write_stage)
        log.info("exported all stages to %s: %s", output_path, observation.get)
        return StagedExport(stages, observation.get)


def build_joined_offer_rows(
    sources: Sources, offer_sources: Sequence[str], run_time: datetime
) -> DataFrame:
    """Return active discount offers from ``offer_sources`` as raw rows, one per member, item and store override."""
    sources = sources.within(RunScope(run_time, run_time, offer_sources=offer_sources))
    offers = filter_discount_offers(sources.offers, offer_sources, run_time)
    return join_offer_children(offers, OfferChildren(*sources.offer_children))


def _build_links_and_counts(sources: Sources, count_col: str) -> dict[str, DataFrame]:
    """Return each item's distinct products and its ``count_col`` as ``ProductCount``, joining the catalog once."""
    active_links = materialize(count_active_links(*sources.catalog), "active-links")
    counts_df = summarize_links(active_links).select(
        "item_nbr", col(count_col).alias("ProductCount")
    )
    return {"links": active_links.select("item_nbr", "prod_id"), "counts": counts_df}


def clearance_by_product(
    sources: Sources, stores: Sequence[int] | None, run_date: date
) -> AllProductsExport:
    """Build the clearance export: one record per price pair and active product, with monetary values as strings."""
    midnight = datetime.combine(run_date, time.min)
    sources = sources.within(RunScope(midnight, midnight, stores))
    return AllProductsExport(
        source=with_money_as_text(
            clearance_rows(build_price_pairs(sources.retail_actions, run_date, stores))
        ),
        **_build_links_and_counts(sources, "product_count"),
        finish=lambda df: conform(
            with_clearance_lists(with_mapping_status(df)), CLEARANCE_BY_PRODUCT
        ),
    )


def build_mapped_offer_headers(
    sources: Sources, run_time: datetime
) -> AllProductsExport:
    """Build the header export for broad-reach offers with a mapped item. Per-item link counts include duplicates."""
    return AllProductsExport(
        source=project_header_rows(
            build_joined_offer_rows(sources, BROADREACH_SOURCES, run_time)
        ),
        **_build_links_and_counts(sources, "link_count"),
        finish=lambda df: conform(distinct_offer_headers(df), OFFER_HEADER_EXPORT),
    )


def export_clearance_by_product(
    sources: Sources, output_path: str, stores: Sequence[int] | None, run_date: date
) -> StagedExport:
    """Write the ``clearance_by_product`` export and its stages under ``output_path``."""
    return clearance_by_product(sources, stores, run_date).export(output_path)


def export_offer_headers(
    sources: Sources, output_root: str, run_time: datetime
) -> StagedExport:
    """Write the ``build_mapped_offer_headers`` export and its stages under the run date's path."""
    return build_mapped_offer_headers(sources, run_time).export(
        get_dated_path(output_root, run_time.date())
    )


def export_typed_clearance(
    sources: Sources,
    output_root: str,
    reject_root: str,
    stores: Sequence[int] | None,
    run_date: date,
) -> Screened:
    """Write the ``clearance_by_product`` records using the narrow export schema.

    Records that cannot be cast without loss are written unchanged to the reject folder, with the
    affected columns listed in ``misfits``.
    """
    records = materialize(
        clearance_by_product(sources, stores, run_date).records(),
        "clearance-by-product",
    )
    validated_df = records.select(
        "*", lossy_cast_columns(records, CLEARANCE_TYPED_EXPORT)
    )
    is_valid = size("misfits") == 0
    return Screened(
        write_parquet_with_schema(
            validated_df.where(is_valid),
            get_dated_path(output_root, run_date),
            CLEARANCE_TYPED_EXPORT,
        ),
        write_parquet(
            validated_df.where(~is_valid), get_dated_path(reject_root, run_date)
        ),
    )


def export_flat_offers(
    sources: Sources, output_root: str, run_time: datetime
) -> DataFrame:
    """Write active broad-reach offers as flattened rows to the run date's path, and return the written rows."""
    flat_offers = project_flat_offer(
        build_joined_offer_rows(sources, BROADREACH_SOURCES, run_time)
    )
    return write_parquet_with_schema(
        flat_offers, get_dated_path(output_root, run_time.date()), FLAT_OFFER_EXPORT
    )


def export_audience_pages(
    sources: Sources, output_root: str, run_time: datetime, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Write the paginated audiences of active personalized offers, and return the written rows."""
    sources = sources.within(
        RunScope(run_time, run_time, offer_sources=PERSONALIZED_SOURCES)
    )
    offers = running_offers(sources.offers, PERSONALIZED_SOURCES, run_time)
    pages = audience_pages(sources.member_offers, offers, page_size)
    return write_parquet(pages, get_dated_path(output_root, run_time.date()))
