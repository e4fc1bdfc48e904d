"""Raw API payloads; all texts are made up for the tests."""

import datetime as dt

import pytest

from tablesync.config import shared_dir
from tablesync.sources.payloads import FETCH_SCHEMA, UnreadablePages, land_payloads, landed_appointments

T = dt.datetime(2025, 1, 1)
WHOLE = "<Appointments><AppointmentData><ID> 7 </ID><ResourceName1>O&amp;M &lt;é&gt;</ResourceName1><PatientID></PatientID></AppointmentData></Appointments>"


def test_pages_land_once_from_their_first_readable_fetch(spark):
    out = shared_dir(spark, "test-payloads")

    def arrive(*fetches):
        spark.createDataFrame(fetches, FETCH_SCHEMA).write.mode("append").parquet(f"{out}/arrived")

    arrive((1, 1, "01/01/2025", 1, T, WHOLE[:90]), (2, 1, "01/01/2025", 1, T + dt.timedelta(seconds=1), WHOLE), (3, 1, "01/01/2025", 2, T, "<Appointments/>"))
    pages, unreadable = land_payloads(spark, f"{out}/arrived", f"{out}/landed")
    assert [r.request_id for r in unreadable.collect()] == [1]
    arrive((4, 1, "01/01/2025", 1, T + dt.timedelta(seconds=2), WHOLE))
    pages, _ = land_payloads(spark, f"{out}/arrived", f"{out}/landed")
    assert sorted(r.request_id for r in pages.collect()) == [2, 3]
    (row,) = landed_appointments(pages).collect()
    assert (row.page, row.ID, row.Provider, row.PatientID, row.StartDate) == (1, " 7 ", "O&M <é>", "", None)

    arrive((5, 1, "01/01/2025", 3, T, "no markup"))
    with pytest.raises(UnreadablePages, match="page 3"):
        land_payloads(spark, f"{out}/arrived", f"{out}/landed")
