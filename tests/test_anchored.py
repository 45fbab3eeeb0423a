"""Trade prices laid over grain history, and the submission's order and file."""

import datetime as dt
import glob

from harvestcast.plans.anchored import anchored_series, submission
from harvestcast.plans.forecast import write_export_csv


def week(n):
    return dt.date(2024, 1, 1) + dt.timedelta(weeks=n)


ANCHOR = "county string, week date, prediction double"


def test_anchors_replace_and_end_the_history(spark):
    history = spark.createDataFrame(
        [("A", week(w), 10.0 + w, 1.0) for w in range(6)] + [("C", week(9), 30.0, None)],
        "county string, week date, price_mean double, price_std double")
    anchors = spark.createDataFrame([("A", week(2), 50.0), ("A", week(4), 60.0), ("B", week(7), 70.0)], ANCHOR)
    got = {(r.county, r.week): r.price_mean for r in anchored_series(history, anchors).collect()}
    assert got == {("A", week(0)): 10.0, ("A", week(1)): 11.0, ("A", week(2)): 50.0, ("A", week(3)): 13.0,
                   ("A", week(4)): 60.0, ("B", week(7)): 70.0, ("C", week(9)): 30.0}


def test_submission_order_rounding_and_file(spark, tmp_out):
    anchors = spark.createDataFrame([("B", week(1), 1.23456), ("A", week(1), 2.0), ("A", week(0), 3.0)], ANCHOR)
    forecasts = spark.createDataFrame([("B", week(2), 0.125), ("A", week(3), 0.375), ("A", week(2), 7.0)], ANCHOR)
    out = submission(anchors, forecasts)
    assert [(r.position, r.ID, r.is_forecast, r.Target_MAE) for r in out.orderBy("position").collect()] == [
        (0, "A_Week_1", False, 3.0), (1, "A_Week_2", False, 2.0), (2, "B_Week_2", False, 1.23456),
        (3, "A_Week_3", True, 7.0), (4, "A_Week_4", True, 0.38), (5, "B_Week_3", True, 0.12)]
    write_export_csv(out, f"{tmp_out}/csv", index=True)
    (path,) = glob.glob(f"{tmp_out}/csv/*.csv")
    with open(path) as f:
        assert f.read().splitlines()[:2] == [",ID,Target_RMSE,Target_MAE", "0,A_Week_1,3.0,3.0"]
