"""From landing folders to live tables. All files and their contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid
import zipfile

from pyspark.sql import functions as F

from secmaster import schemas
from secmaster.plans import live

RUN = "2024-02-01 00:00:00"
OPEN = "9999-12-31 00:00:00"


def contents(day: str, quotes: int) -> dict[str, list[dict]]:
    """One issuer with one instrument and ``quotes`` listings whose symbols name the day."""
    return {
        "EANORGANIZATION": [{"OrganizationID": 1, "PreferredID": 1, "MainQuoteId": 10, "AdminStatus": "Published", "OrganizationStatusCode": "Act"}],
        "EANINSTRUMENT": [{"InstrumentID": 5, "PreferredID": 5, "PrefIssuedByOrganizationID": 1, "MainQuoteId": 10, "RCSAssetClass": "ORD"}],
        "EANQUOTE": [{"QuoteID": 10 + i, "PrefIsQuoteOfInstrumentID": 5, "TickerSymbol": f"S{day}", "MIC": "XAAA", "AssetState": "AC"} for i in range(quotes)],
        "EANFMMIDENTIFIER": [{"IdentifierEntityID": 7, "IdentifierValue": "XAAA", "IdentifierTypeID": 320556,
                              "EffectiveFrom": "2020-01-01 00:00:00", "EffectiveTo": OPEN}],
        "EANFMMSOURCENAME": [{"SourceID": 7, "SourceName": "Made-up Market", "NameType": "Short Name"}],
    }


def deliver(folder: str, day: str, quotes: int = 1, damaged: str | None = None) -> None:
    """Write a day's archives and ready markers; the archive of table ``damaged`` is no ZIP file."""
    os.makedirs(folder, exist_ok=True)
    for table, rows in contents(day, quotes).items():
        columns = schemas.declared_schema(table).fieldNames()
        records = [columns, *([str(row.get(c, "")) for c in columns] for row in rows), ["too", "short"]]
        stem = f"{table}_{day}_0500"
        if table == damaged:
            with open(f"{folder}/{stem}.zip", "wb") as file:
                file.write(b"damaged")
        else:
            with zipfile.ZipFile(f"{folder}/{stem}.zip", "w") as archive:
                archive.writestr(f"{stem}.bcp", "\n".join("|^|".join(r) + "|!|" for r in records))
        open(f"{folder}/{stem}.txt", "w").close()


def files_under(path) -> set[str]:
    return {os.path.join(root, name) for root, _, names in os.walk(path) for name in names}


def events(spark, work, topic) -> list:
    path = f"{work}/topics"
    return spark.read.parquet(path).where(F.col("topic") == topic).collect() if os.path.exists(path) else []


def test_live_tables_follow_their_newest_sound_delivery(spark, tmp_path):
    db, work = f"live_{uuid.uuid4().hex[:8]}", str(tmp_path / "work")
    first, second = str(tmp_path / "in" / "a b"), str(tmp_path / "in" / "a-b")

    def refresh():
        rows = live.refresh_from_folders(spark, [first, second], db, work, RUN, db_location=str(tmp_path / "db")).collect()
        return sorted((os.path.basename(r.folder), r.run_date.day, r.TickerSymbol, r.SourceName) for r in rows)

    assert refresh() == []  # nothing has landed
    deliver(first, "20240110")
    deliver(first, "20240111", quotes=2)
    deliver(second, "20240110")
    deliver(second, "20240112", damaged="EANQUOTE")
    want = [("a b", 11, "S20240111", "Made-up Market")] * 2 + [("a-b", 10, "S20240110", "Made-up Market")]
    assert refresh() == want
    assert len(events(spark, work, "refdata.control")) == 3 and len(events(spark, work, "refdata.errors")) == 1
    assert "EANQUOTE_20240112" in events(spark, work, "refdata.errors")[0].value
    bad = spark.read.parquet(f"{work}/quarantine")
    assert bad.count() == 15 and bad.where("archive IS NULL OR line_no IS NULL").isEmpty()

    before = files_under(work) - files_under(f"{work}/publisher")
    assert refresh() == want  # a second run over the same files changes nothing
    assert files_under(work) - files_under(f"{work}/publisher") == before

    deliver(first, "20240109")  # late: built, but the table stays on the newer day
    deliver(second, "20240112")  # mended
    deliver(first, "20240113", quotes=0)  # no tickers: older ones don't show
    assert refresh() == [("a-b", 12, "S20240112", "Made-up Market")]
    assert len(events(spark, work, "refdata.control")) == 6
    built = live.read_ledger(spark, work).where("state = 'built'")
    assert {r.run_date for r in built.where(F.col("folder") == first).collect()} == {dt.date(2024, 1, d) for d in (9, 10, 11, 13)}


def test_a_run_takes_up_where_a_crash_stopped_it(spark, tmp_path, monkeypatch):
    db, work, folder = f"live_{uuid.uuid4().hex[:8]}", str(tmp_path / "work"), str(tmp_path / "in")
    deliver(folder, "20240110")
    write = live._record

    def crash(entries, work_dir, state):
        if state == crash_at:
            raise RuntimeError("stopped")
        write(entries, work_dir, state)

    monkeypatch.setattr(live, "_record", crash)
    for crash_at in (live.BUILT, live.ANNOUNCED, None):
        try:
            rows = live.refresh_from_folders(spark, [folder], db, work, RUN, db_location=str(tmp_path / "db")).collect()
        except RuntimeError:
            assert crash_at
    assert [r.TickerSymbol for r in rows] == ["S20240110"]
