"""Delivered CSV files are loaded once, and each of their records is accounted for."""

from __future__ import annotations

from tierwise.sources.schemas import LEAD_FACT_COLUMNS
from tierwise.streaming.intake import intake_report, loaded_fact, rejected_records, start_intake

HEADER = ",".join(LEAD_FACT_COLUMNS)


def record(lead_id, cost="12.5", date="2024-06-01 10:00:00", provider="P1", last="0.0") -> str:
    """A made-up record; columns not named are empty."""
    values = {"lead_id": lead_id, "acquisition_cost": cost, "lead_date": date, "LeadProvider": provider, "total_fees_paid": last}
    return ",".join(str(values.get(c, "")) for c in LEAD_FACT_COLUMNS)


def test_files_load_once_and_records_add_up(spark, tmp_path):
    incoming = tmp_path / "in"
    incoming.mkdir()
    short = record(3).rsplit(",", 1)[0]
    text = '"a, ""b""\nc"'
    first = [HEADER, record(1), record(1), record(2, provider=text), short, record(4, cost="free"), record(5, date="junk"), record(6, date="")]
    (incoming / "2024-06.csv").write_text("\n".join(first) + "\n")

    def load():
        start_intake(spark, str(incoming), str(tmp_path / "fact"), str(tmp_path / "checkpoint")).awaitTermination()
        return {tuple(r) for r in intake_report(spark, str(tmp_path / "fact")).collect()}

    assert load() == {("2024-06.csv", 7, 3, 1, 1, 2)}
    (incoming / "2024-06.csv").write_text("\n".join(first) + "\n")
    (incoming / "2024-07.csv").write_text("\n".join([HEADER, record(9, cost="free", date="junk"), record(8, cost="", last="")]))
    for _ in range(2):
        assert load() == {("2024-06.csv", 7, 3, 1, 1, 2), ("2024-07.csv", 2, 1, 0, 1, 0)}
    fact = loaded_fact(spark, str(tmp_path / "fact"))
    assert fact.columns == LEAD_FACT_COLUMNS
    assert sorted((r.lead_id, r.LeadProvider, r.acquisition_cost) for r in fact.collect()) == [
        (1, "P1", 12.5), (1, "P1", 12.5), (2, 'a, "b"\nc', 12.5), (8, "P1", None)]
    aside = {(r.file, r.reason): r.text for r in rejected_records(spark, str(tmp_path / "fact")).collect()}
    assert aside[("2024-06.csv", "cut_short")] == short
    assert aside[("2024-06.csv", "bad_number")] == record(4, cost="free")
    assert aside[("2024-07.csv", "bad_number")] == record(9, cost="free", date="junk")
