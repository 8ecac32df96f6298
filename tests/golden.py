"""A hand-worked day of reads, visits and catalog lines, written as raw text tables.

All rows are made up for the tests; the expected results in the tests were
worked out by hand from the business rules.
"""

from __future__ import annotations

import datetime as dt
import os

DAY = dt.date(2024, 1, 30)

HEADERS = ["android", "u2", "6.0", "", "pkg", "KA", "2.1", "cp0", "wifi", "read", "imei", "apn",
           "udid", "10.0.0.1", "mac", "imsi", "city", "src", "s01", "1706601600000", "read_chapter"]

# (uid, appudid, gid, appid, sort, usertype, booktype, flag, userarea)
READS = [
    ("7", "d7", "1", "10001", "1", "", "按章计费", "no", "2"),
    ("7", "d7", "1", "10001", "2", "", "按章计费", "YES", "2"),
    ("7", "d7", "1", "10001", "2", "", "按章计费", "YES", "2"),
    ("-1", "d8", "1", "", "2", "", "按章计费", "yes", "10"),
    ("7", "d7", "2", "10001", "2", "包月", "包月", "no", "0"),
    ("9", "d9", "2", "10001", "x", "", "包月", "", ""),
    ("9", "d9", "3", "10001", "1", "", "免费互联网书", "yes", "3"),
    ("9", "d9", "4", "20001", "1", "", "按章计费", "限免", "3"),
    ("0", "", "1", "10001", "3", "", "按章计费", "yes", "5"),
    ("7", "d7", "0", "10001", "1", "", "按章计费", "yes", "2"),
    ("7", "d7", "99", "10001", "1", "", "赠书", "yes", "2"),
    ("7", "d7", "200000000", "10001", "1", "", "按章计费", "no", "2"),
]
KEYS = ["uid", "appudid", "gid", "appid", "sort", "usertype", "booktype", "ischapterincharged", "userarea"]


def read_line(values) -> str:
    bag = "\x02".join(f"{k}\x03{v}" for k, v in zip(KEYS, values))
    return "\x01".join(HEADERS + [bag, "2024-01-30 12:00:00"])


def catalog_line(book: str, ncp: str | None) -> str:
    fields = [book, "name", f"name of {book}", "author", f"author of {book}"]
    if ncp is not None:
        fields += ["ncp", ncp]
    return "\t".join(fields)


def write_golden(spark, folder: str) -> str:
    """Write the golden day as a data folder and return its path."""
    reads = [(DAY, read_line(r)) for r in READS]
    visits = [(DAY, "\x01".join([key, "ios", "6.0", device, "100", "home"]))
              for key, device in [("KA", "d7"), ("KA", "d7"), ("KA", "d8"), ("KA", ""), ("KB", "d9"), ("KX", "d5"), ("KU", "d6")]]
    snapshot = dt.date(2024, 1, 20)
    catalog = [(snapshot, catalog_line(b, n)) for b, n in
               [("i_1", "1"), ("i_2", "1"), ("i_200000000", "1"), ("i_3", "777"), ("i_4", None)]]
    tables = {
        "read_log": (reads, "ds date, line string"),
        "visit_log": (visits, "ds date, line string"),
        "book_catalog": (catalog, "snapshot date, line string"),
        "provider_names": ([("1", "P1")], "provider_id string, provider string"),
        "app_keys": ([("KA", "10001"), ("KB", "20001"), ("KX", "")], "app_key string, app_id string"),
        "app_labels": ([("10001", "Lantern"), ("20001", "")], "app_id string, app_name string"),
        "earn_history": ([("1-1-20240129", 1, 1, "12", 20240129)],
                         "id string, app int, value_type int, value string, time_stamp int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
