"""Shareable copies of the logs, against a plain restatement."""

from __future__ import annotations

import hashlib
import hmac

import pytest

from chapterlens.plans import exchange

# A secret made up for the test.
SECRET = "made-up secret" * 6


def hidden(value, secret=SECRET):
    return hmac.new(secret.encode(), value.encode(), hashlib.sha256).hexdigest() if value else ""


def plain_read(line):
    fields = line.split("\x01")
    if len(fields) < 23:
        return None
    for place in (1, 10, 12, 14, 15):
        fields[place] = hidden(fields[place])
    fields[13] = ""
    entries = fields[21].split("\x02")
    for i, entry in enumerate(entries):
        key, *values = entry.split("\x03")
        name = key.strip("".join(map(chr, range(33))))
        if values and name in ("uid", "appudid"):
            entries[i] = f"{key}\x03{values[0] if name == 'uid' and values[0] in ('-1', '0') else hidden(values[0])}"
    fields[21] = "\x02".join(entries)
    return "\x01".join(fields)


def plain_visit(line):
    fields = line.split("\x01")
    return "\x01".join([*fields[:3], hidden(fields[3]), *fields[4:]]) if len(fields) >= 4 else None


@pytest.mark.parametrize("folder", ["odd_dir", "sf0001"])
def test_logs_equal_a_plain_restatement(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for log, change in ("read", plain_read), ("visit", plain_visit):
        rows = spark.read.parquet(f"{data_dir}/{log}_log.parquet").collect()
        expected += [(log, row.ds, line) for row in rows if (line := change(row.line)) is not None]
    found = exchange.shareable_logs(spark, data_dir, SECRET).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_a_run_without_a_secret_makes_up_its_own(spark, sf0001):
    lines = [{row.line for row in exchange.shareable_logs(spark, sf0001).where("log = 'visit'").collect()} for _ in range(2)]
    assert len(lines[0]) == len(lines[1]) and lines[0] != lines[1]
