"""The store override audit must not require the offers table to fit in a single process's memory."""

from dealmill.queries import audits
from tests.tables import JUNE_1, JUNE_30, offer, rows_of, write_tables


def test_offers_are_not_broadcast_even_when_small_on_disk(spark, tmp_path, capsys):
    tables = {
        "offers": [offer(1)],
        "club_overrides": [(1, -1, JUNE_1, JUNE_30), (2, -1, JUNE_1, JUNE_30)],
    }
    audit_df = audits.club_override_audit(spark, write_tables(tmp_path, tables))
    audit_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert rows_of(audit_df.select("offer_id", "problems")) == [
        (1, ["store_not_listed"]),
        (2, ["unknown_offer"]),
    ]
