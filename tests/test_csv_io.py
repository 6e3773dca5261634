"""CSV forms of the model sheet and of written tables."""

import datetime as dt
import os
import tempfile

from moistura.operators import dataset
from moistura.schemas import PROBE_DAILY
from moistura.sources.exports import read_training_csv, read_written, write_table


def test_training_sheet_from_csv_keeps_only_strict_day_first_dates(spark):
    # Made-up sheet rows, some with malformed dates.
    folder = tempfile.mkdtemp(prefix="moistura-sheet-")
    with open(os.path.join(folder, "sheet.csv"), "w", encoding="utf-8") as fh:
        fh.write("Date,ID,soil_moisture,TS,TA,P,VV,VH,NDVI,NDWI\n"
                 "28/02/2019,Zarón,21.5,10,8,0,,,0.3,0.1\n"
                 "31/02/2019,Zarón,22.0,10,8,0,,,0.3,0.1\n"
                 "2019-03-01,Zarón,22.0,10,8,0,,,0.3,0.1\n"
                 " 1/03/2019,Zarón,22.0,10,8,0,,,0.3,0.1\n"
                 "n/a,Zarón,22.0,10,8,0,,,0.3,0.1\n"
                 "01/03/2019,Zarón,,11,9,1.5,-9.1,-15.2,0.31,0.12\n")
    raw = read_training_csv(spark, folder)
    rows = dataset.valid_rows(dataset.parse_training_rows(raw)).orderBy("date").collect()
    assert [r["date"] for r in rows] == [dt.date(2019, 2, 28), dt.date(2019, 3, 1)]
    assert rows[0]["site"] == "Zarón" and rows[0]["VV"] is None and rows[1]["SWC"] is None
    assert dataset.quarantined_rows(raw).count() == 4


def test_station_table_csv_round_trip_keeps_nulls_and_names(spark):
    table = spark.createDataFrame(
        [("Valdecañas del Páramo", dt.date(2020, 1, 1), None, 4.5),
         ("Valdecañas del Páramo", dt.date(2020, 1, 2), 21.25, None)], PROBE_DAILY)
    path = tempfile.mkdtemp(prefix="moistura-csv-") + "/table"
    write_table(table, path, fmt="csv")
    write_table(table, path, fmt="csv")
    back = read_written(spark, path, PROBE_DAILY, fmt="csv").orderBy("date").collect()
    assert len(back) == 2
    assert back[0]["SWC"] is None and back[0]["TS"] == 4.5
    assert back[1]["TS"] is None and back[1]["site"] == "Valdecañas del Páramo"
