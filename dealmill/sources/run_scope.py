"""SQL predicates that push a run's source filters down to a database or warehouse."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from dealmill.functions.offers import PUBLISHED_SOURCES
from dealmill.operators.prices import BASE_PRICE, MARKDOWN

OFFER_CHILD_TABLES = ("member_offers", "offer_items", "club_overrides", "grant_log")
# Timestamp and date literal formats per reader: portable JDBC escapes, or strings that a warehouse coerces.
DATETIME_LITERAL_FORMATS = {
    "jdbc": ("{{ts '{}'}}", "{{d '{}'}}"),
    "warehouse": ("'{}'", "'{}'"),
}


def _build_exact_match_predicate(column: str, codes: Sequence[str]) -> str:
    """Match any of ``codes`` exactly. Uses LIKE because some databases ignore trailing spaces with ``=``."""
    if not all(code.isalnum() for code in codes):
        raise ValueError(f"codes must be letters and digits: {list(codes)}")
    return "(" + " OR ".join(f"{column} LIKE '{code}'" for code in codes) + ")"


@dataclass(frozen=True)
class RunScope:
    """Selects offers and markdowns active at any time from ``first`` to ``last``. ``stores=None`` means all stores."""

    first: datetime
    last: datetime
    stores: Sequence[int] | None = None
    offer_sources: Sequence[str] = PUBLISHED_SOURCES

    def narrow(
        self, table: str, reader: str, query: str, offers_query: str | None = None
    ) -> str:
        """Wrap ``query`` in a filter that selects only the rows of ``table`` needed by this run.

        Offer child tables can be filtered only if their source can also execute ``offers_query``.
        """
        format_timestamp, format_date = (
            template.format for template in DATETIME_LITERAL_FORMATS[reader]
        )
        if table == "offers":
            active_predicate = f"start_datetime <= {format_timestamp(self.last)} AND end_datetime >= {format_timestamp(self.first)}"
            predicate = f"{_build_exact_match_predicate('offer_source', self.offer_sources)} AND {active_predicate}"
        elif table in OFFER_CHILD_TABLES and offers_query:
            predicate = f"offer_id IN (SELECT offer_id FROM ({self.narrow('offers', reader, offers_query)}) running)"
        elif table == "retail_actions":
            active_predicate = f"effectivedate <= {format_date(self.last.date())} AND expirationdate >= {format_date(self.first.date())}"
            predicate = f"({_build_exact_match_predicate('retailtype', [BASE_PRICE])} OR {_build_exact_match_predicate('retailtype', [MARKDOWN])} AND {active_predicate})"
            if self.stores is not None:
                predicate += f" AND clubnbr IN ({', '.join(str(int(store)) for store in self.stores) or 'NULL'})"
        else:
            return query
        return f"SELECT * FROM ({query}) every_row WHERE {predicate}"
