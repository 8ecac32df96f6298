"""Copies of the raw logs in which accounts and devices can be followed but not recognised.

Each identifier is replaced by its keyed digest (HMAC with SHA-256), so equal ones stay
equal across both logs and all fields, and only who knows the secret can compute them.
The digest is made of built-in functions; lines never leave the JVM.  The secret
becomes part of the query's plan: keep plans and event logs of such a run to yourself.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chapterlens import config as C
from chapterlens.functions.text import split_keep_empty, trim_key

DEVICE_HEADERS = ("phone_udid2", "phone_imei", "phone_udid", "phone_mac", "phone_imsi")
PERSON_PARAMETERS = ("uid", "appudid")
#: Account values that stand for no account.
NO_ACCOUNT = ("-1", "0")
VISIT_DEVICE = 3
HASH_BLOCK = 64


def keyed_digest(value: Column, secret: str) -> Column:
    """64 hexadecimal digits for a text, which stays empty if it is."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > HASH_BLOCK else key).ljust(HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)
    return F.when(value == "", "").otherwise(digest)


def _without_persons(bag: Column, secret: str) -> Column:
    """A parameter bag with the values of accounts and devices replaced."""

    def entry(text: Column) -> Column:
        parts = split_keep_empty(text, C.PARAM_KV_SEP)
        key, value = trim_key(parts[0]), F.get(parts, 1)
        kept = (key == "uid") & value.isin(*NO_ACCOUNT)
        hidden = F.when(kept, value).otherwise(keyed_digest(value, secret))
        return F.when(key.isin(*PERSON_PARAMETERS) & (F.size(parts) > 1), F.concat(parts[0], F.lit(C.PARAM_KV_SEP), hidden)).otherwise(text)

    return F.array_join(F.transform(split_keep_empty(bag, C.PARAM_ENTRY_SEP), entry), C.PARAM_ENTRY_SEP)


def shareable_reads(read_log: DataFrame, secret: str) -> DataFrame:
    """``ds`` and the changed ``line`` of each read line with enough fields."""
    devices = [C.READ_LOG_HEADERS.index(name) for name in DEVICE_HEADERS]

    def field(text: Column, place: Column) -> Column:
        return (
            F.when(place.isin(*devices), keyed_digest(text, secret))
            .when(place == C.READ_LOG_HEADERS.index("gatewayip"), "")
            .when(place == C.PARAMS_POSITION, _without_persons(text, secret))
            .otherwise(text)
        )

    return _changed(read_log, C.READ_LOG_MIN_FIELDS, field)


def shareable_visits(visit_log: DataFrame, secret: str) -> DataFrame:
    """``ds`` and the changed ``line`` of each visit line with enough fields."""
    return _changed(visit_log, VISIT_DEVICE + 1, lambda text, place: F.when(place == VISIT_DEVICE, keyed_digest(text, secret)).otherwise(text))


def _changed(log: DataFrame, least: int, field) -> DataFrame:
    fields = log.select("ds", split_keep_empty(F.col("line"), C.FIELD_SEP).alias("fields")).where(F.size("fields") >= least)
    return fields.select("ds", F.array_join(F.transform("fields", field), C.FIELD_SEP).alias("line"))
