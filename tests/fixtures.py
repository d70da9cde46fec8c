"""Small hand-checkable inputs; expected values follow from arithmetic.

All rows here are made up for the tests, including the deliberately malformed
years and rates.
"""

from __future__ import annotations

# A curved yearly series, 2010-2020.
CURVED = [
    (2010, 400.0), (2011, 396.0), (2012, 393.0), (2013, 391.0), (2014, 390.0), (2015, 390.0),
    (2016, 391.0), (2017, 393.0), (2018, 396.0), (2019, 400.0), (2020, 416.0),
]

# Dirty observation lines, made up for the tests: text years and rates in the
# malformed forms release files can carry.
DIRTY_COLUMNS = ["year", "location_abbr", "stratification1", "data_value", "note"]
DIRTY = [
    ("2009", "AA", "Men", "999", "before the window"),
    ("2010", "AA", "Men", "10", "lower bound"),
    ("2010", "AA", "Women", "20", None),
    ("2010", "BB", "Men", "60", None),
    ("2015.0", "BB", None, "30", "decimal year"),
    ("2015", None, "Women", "50", "no location"),
    ("2020", "AA", "Women", "45", "upper bound"),
    ("2021", "AA", "Men", "999", "after the window"),
    ("2010 - 2019", "AA", "Men", "999", "span of years"),
    ("2012", "BB", "Men", None, "no value"),
    ("2013", "BB", "Men", "NA", "malformed value"),
    ("2014", "BB", "Men", "NaN", "not a number"),
]

# Group guards: (location_abbr, year, value).
GUARDS = [
    ("AA", 2010, 10.0), ("AA", 2011, 12.0), ("AA", 2012, 14.0),
    ("BB", 2010, 10.0), ("BB", 2011, 20.0),
    ("CC", 2015, 1.0), ("CC", 2015, 2.0), ("CC", 2015, 3.0),
    ("DD", 2010, 10.0), ("DD", 2010, 30.0), ("DD", 2020, 10.0),
    ("EE", 2010, 0.0), ("EE", 2010, 0.0), ("EE", 2010, 0.0), ("EE", 2011, 6.0), ("EE", 2012, 6.0),
    ("FF", 2010, 30.0), ("FF", 2011, 20.0), ("FF", 2012, 10.0),
    (None, 2010, 1.0), (None, 2011, 2.0), (None, 2012, 3.0),
]
GUARD_FORECASTS_2030 = {"AA": 50.0, "DD": 0.0, "EE": 61.0, "FF": -170.0}
