"""Small hand-built tables for tests. All rows are made up for the tests."""

import datetime as dt

from pickcast.schemas import CASE_HISTORY, WORKDAYS

D = dt.date
LOADED = dt.datetime(2018, 1, 1, 20, 0, tzinfo=dt.timezone.utc)


def history(spark, rows):
    """Rows as dicts with defaults for every column not given."""
    defaults = dict(case_id=1, warehouse=3, building=2, equip="PALLETJACK", avail_date=D(2018, 1, 2),
                    avail_hour=8, two_day=0, cube_inch=100, cutoff_group="PARCEL", loaded_at=LOADED)
    data = []
    for i, r in enumerate(rows):
        row = dict(defaults, case_id=i + 1)
        row.update(r)
        data.append(tuple(row[f.name] for f in CASE_HISTORY.fields))
    return spark.createDataFrame(data, CASE_HISTORY)


def workdays(spark, dates):
    rows = [(d, 1, 1, d.isoweekday() + 1, d.day, d.month, 0, 0, 0, 0) for d in dates]
    return spark.createDataFrame(rows, WORKDAYS)
