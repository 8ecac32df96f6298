"""Randomised parameter bags: the Spark parsers agree with a plain statement of the rule."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chapterlens.functions.text import bag_keys, bag_values, param_map, param_value, pick_param

KEYS = ["uid", "gid", "sort", "u id", ""]
PIECES = st.sampled_from(["uid", "gid", "sort", "7", "x", " ", "\t", "\x03", "\x02", "a", "包月", "0"])
BAGS = st.lists(st.lists(PIECES, max_size=8).map("".join), min_size=1, max_size=60)


def expected(bag: str) -> dict[str, str]:
    """The rule, stated plainly: entries split on \\x02, key before the first \\x03
    with control characters and spaces trimmed, value up to the second \\x03, last wins."""
    result = {}
    for entry in bag.split("\x02"):
        parts = entry.split("\x03")
        key = parts[0].strip("".join(chr(i) for i in range(0x21)))
        result[key] = parts[1] if len(parts) > 1 else ""
    return result


@settings(max_examples=6, deadline=None)
@given(BAGS)
def test_parsers_follow_the_rule(spark, bags):
    df = spark.createDataFrame([(b,) for b in bags], "bag string")
    ks, vs = bag_keys(F.col("bag")), bag_values(F.col("bag"))
    rows = df.select(
        "bag",
        param_map(F.col("bag")).alias("m"),
        *[pick_param(ks, vs, k).alias(f"p{i}") for i, k in enumerate(KEYS)],
        *[param_value(F.col("bag"), k).alias(f"r{i}") for i, k in enumerate(KEYS) if k.strip() == k and k],
    ).collect()
    for row in rows:
        want = expected(row.bag)
        assert row.m == want, repr(row.bag)
        for i, k in enumerate(KEYS):
            assert row[f"p{i}"] == want.get(k, ""), (repr(row.bag), k)
        for i, k in enumerate(KEYS):
            if k.strip() == k and k:
                assert row[f"r{i}"] == want.get(k, ""), (repr(row.bag), k)


CATALOG_PIECES = st.sampled_from(["name", "ncp", "author", " name ", "A", "B", "", "1", "包月"])
LINES = st.lists(st.lists(CATALOG_PIECES, min_size=1, max_size=9).map("\t".join), min_size=1, max_size=60)


def expected_attrs(line: str) -> dict[str, str]:
    """Catalog rule, stated plainly: id first, then key/value pairs; keys trimmed;
    a final key without a value is ignored; the last value of a key wins."""
    fields = line.split("\t")
    result = {}
    for j in range(1, (len(fields) - 1) // 2 + 1):
        result[fields[2 * j - 1].strip("".join(chr(i) for i in range(0x21)))] = fields[2 * j]
    return result


@settings(max_examples=6, deadline=None)
@given(LINES)
def test_catalog_attributes_follow_the_rule(spark, lines):
    from chapterlens.functions.text import attribute_map

    df = spark.createDataFrame([(line,) for line in lines], "line string")
    rows = df.select("line", attribute_map(F.split("line", "\t", -1)).alias("m")).collect()
    for row in rows:
        assert row.m == expected_attrs(row.line), repr(row.line)


NUMBER_TEXT = st.lists(st.sampled_from(["+", "-", "0", "7", "9", "2147483648", " ", ".", "x", "７"]), max_size=4).map("".join)


def expected_int(text: str) -> int:
    """Lenient integer, stated plainly: optional sign, ASCII digits, 32-bit range, else 0."""
    body = text[1:] if text[:1] in "+-" else text
    if not body or any(c not in "0123456789" for c in body):
        return 0
    value = int(text)
    return value if -(2**31) <= value < 2**31 else 0


@settings(max_examples=6, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=80))
def test_lenient_integers_follow_the_rule(spark, texts):
    from chapterlens.functions.text import lenient_int

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.select("t", lenient_int(F.col("t")).alias("i")).collect():
        assert row.i == expected_int(row.t), repr(row.t)
