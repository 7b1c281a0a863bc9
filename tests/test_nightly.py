"""End-to-end ingest-to-forecast tests, covering crashes and incremental loads. The malformed lines are synthetic."""

from datetime import date

import pytest

from tests import brute_force as plain
from tests.builders import LEDGER_HEADER, record, write_tables
from tests.compare import assert_same_rows
from tests.stops import SimulatedCrash, crash_before_commit
from tidebook import Inputs, NothingToTrainOn
from tidebook.defaults import DAILY_TRAINING, HORIZON
from tidebook.functions.flows import FLOWS
from tidebook.plans.loading.ledger_files import LedgerStore
from tidebook.plans.loading.nightly import run_delivery_to_forecast
from tidebook.sources.schemas import YIELD_COLUMN
from tidebook.storage.stored_table import VersionedTable

STORED_RECORDS = [
    record(1, f"201408{day:02d}", purchase=day * day % 17, redeem=day % 5)
    for day in range(1, 32)
]
YIELDS = {f"201408{day:02d}": day % 7 / 4 for day in range(1, 32)}


def tables(data_dir, ledger, yields):
    return write_tables(
        data_dir,
        ledger=ledger,
        fund_yields=[{"mfd_date": day, YIELD_COLUMN: y} for day, y in yields.items()],
    )


def test_rerun_after_crash_with_new_files_has_no_data_loss_or_duplicates(
    spark, tmp_path
):
    ledger_dir = tmp_path / "from branches"
    quotes_dir = tmp_path / "feed"
    out_dir = tmp_path / "out"
    ledger_dir.mkdir()
    quotes_dir.mkdir()
    inputs = Inputs(
        {"ledger_lines": ledger_dir, "rate_lines": quotes_dir},
        tables(tmp_path / "stored", STORED_RECORDS, YIELDS),
    )
    (ledger_dir / "a.csv").write_text(
        f"{LEDGER_HEADER}\n2,20140901,,,40,,,,,\nx,20140901,,,1,,,,1,\n"
    )
    (quotes_dir / "yields_2.csv").write_text(
        "mfd_date,mfd_daily_yield\n20140901,2.5\n20140902,n/a\n"
    )
    with crash_before_commit("merged/ledger", 2), pytest.raises(SimulatedCrash):
        run_delivery_to_forecast(spark, inputs, out_dir)

    (ledger_dir / "b.csv").write_text(
        f"{LEDGER_HEADER}\n2,20140815,,,30,,,,3,\n2,20140902,,,7,,,,1,\n"
    )
    (quotes_dir / "yields_2.csv").unlink()
    (quotes_dir / "yields_1.csv").write_text(
        "mfd_date,mfd_daily_yield\n20140901,9\n20140810,3\n"
    )
    result_df = run_delivery_to_forecast(spark, inputs, out_dir)

    new_records = [
        record(2, "20140901", 0, 40, 0),
        record(2, "20140815", 0, 30, 3),
        record(2, "20140902", 0, 7, 1),
    ]
    reference_dir = tables(
        tmp_path / "all",
        STORED_RECORDS + new_records,
        YIELDS | {"20140901": 2.5, "20140810": 3},
    )
    series = plain.fund(reference_dir).series()
    models = plain.fit_flow_models(series, DAILY_TRAINING)
    expected = [
        (
            row["day"],
            row["purchase"],
            row["redeem"],
            *[plain.predict(models[flow], row["features"]) for flow in FLOWS],
        )
        for row in plain.filter_by_period(series, HORIZON)
    ]
    assert [row[0] for row in expected] == [date(2014, 9, 1), date(2014, 9, 2)]
    assert_same_rows(result_df, expected, 1e-7)
    expected_lines = [
        f"{day:%Y%m%d},{int(purchase)},{int(redeem)}"
        for day, _, _, purchase, redeem in expected
    ]
    assert (out_dir / "forecast.csv").read_text().splitlines() == [
        "report_date,purchase,redeem",
        *expected_lines,
    ]
    assert LedgerStore(spark, out_dir / "ledger").quarantine().drop(
        "line_text"
    ).collect() == [("a.csv", 3, "bad_user")]
    rejected_df = VersionedTable(spark, out_dir / "quarantine" / "fund_yields").read()
    assert rejected_df.collect() == [("yields_2.csv", 3, "20140902,n/a", "bad_rate")]


def test_empty_ledger_raises(spark, tmp_path):
    with pytest.raises(NothingToTrainOn):
        run_delivery_to_forecast(spark, write_tables(tmp_path))
