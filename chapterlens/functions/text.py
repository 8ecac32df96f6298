"""Column expressions for the text formats of the logs and the catalog.

All helpers return :class:`pyspark.sql.Column` objects built from Spark's
built-in functions, so they run inside whole-stage code generation (regular
expressions) or as higher-order functions on the JVM; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from the ends of a key inside a whole parameter bag: everything
# up to the space character except the bag's own separators.
_BAG_TRIM_CLASS = r"[\x00\x01\x04-\x20]"

_INT_PATTERN = r"^[+-]?[0-9]+\z"

# Every character up to the space character, removed from the ends of keys.
_KEY_TRIM_CHARS = "".join(chr(i) for i in range(0x21))


def literal_regex(text: str) -> str:
    """A Java regular expression that matches ``text`` literally."""
    return r"\Q" + text + r"\E"


_REGEX_META = set(".$|()[{^?*+\\")


def split_keep_empty(col: Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty and trailing fields.

    A single ordinary character is passed as is: the JVM splits on it without
    compiling a regular expression for every row.
    """
    pattern = sep if len(sep) == 1 and sep not in _REGEX_META else literal_regex(sep)
    return F.split(col, pattern, -1)


def trim_key(col: Column) -> Column:
    """Remove control characters and spaces from both ends of a key."""
    return F.btrim(col, F.lit(_KEY_TRIM_CHARS))


def is_blank(col: Column) -> Column:
    """True when the text is empty or holds only spaces and control characters."""
    return F.btrim(col, F.lit(_KEY_TRIM_CHARS)) == ""


def lenient_int(col: Column) -> Column:
    """Parse text as a 32-bit integer: an optional sign and ASCII digits, else 0.

    Padding, fractions, non-ASCII digits and values outside the 32-bit range all
    give 0, so ``'007'`` and ``'7'`` are the same number while ``' 7'`` is 0.
    """
    return F.coalesce(F.when(col.rlike(_INT_PATTERN), col.try_cast("int")), F.lit(0))


def _param_pattern(key: str) -> str:
    # The last entry (greedy prefix up to an entry separator) whose trimmed key is
    # ``key``; group 1 is the text between the first and second key-value separator.
    ws = _BAG_TRIM_CLASS
    return (
        r"(?s)^(?:.*\x02)?" + ws + "*" + literal_regex(key) + ws + "*"
        + r"(?:\x03([^\x03\x02]*)[^\x02]*)?(?:\x02|\z)"
    )


def param_value(bag: Column, key: str) -> Column:
    """Value of ``key`` in a parameter bag, '' when the key is absent or bare.

    A bag is ``key\\x03value`` entries joined by ``\\x02``.  Keys are compared
    after trimming, the last entry of a repeated key wins, and text after a second
    ``\\x03`` is not part of the value.
    """
    return F.regexp_extract(bag, _param_pattern(key), 1)


def bag_keys(bag: Column) -> Column:
    """Trimmed keys of a parameter bag's entries, last entry first."""
    entries = F.split(bag, "\x02", -1)
    return F.reverse(F.transform(entries, lambda e: F.btrim(F.substring_index(e, "\x03", 1), F.lit(_KEY_TRIM_CHARS))))


def bag_values(bag: Column) -> Column:
    """Values of a parameter bag's entries, last entry first.

    The value is the text between the first and second ``\x03`` of an entry,
    or '' when the entry has no ``\x03``.
    """
    entries = F.split(bag, "\x02", -1)

    def value(e: Column) -> Column:
        after = F.substr(e, F.instr(e, "\x03") + 1)
        return F.when(F.instr(e, "\x03") > 0, F.substring_index(after, "\x03", 1)).otherwise(F.lit(""))

    return F.reverse(F.transform(entries, value))


def pick_param(keys_last_first: Column, values_last_first: Column, key: str) -> Column:
    """Value of the last entry whose key is ``key``; '' when there is none."""
    position = F.array_position(keys_last_first, F.lit(key)).cast("int")
    # Position 0 (absent key) gives index -1, which ``get`` turns into null.
    return F.coalesce(F.get(values_last_first, position - 1), F.lit(""))


def has_key(keys_last_first: Column, key: str) -> Column:
    """True when some entry has the key."""
    return F.array_position(keys_last_first, F.lit(key)) > 0


def param_map(bag: Column) -> Column:
    """Parse a whole parameter bag into a ``map<string,string>`` (last entry of a key wins)."""
    keys = bag_keys(bag)
    pairs = F.arrays_zip(keys.alias("k"), bag_values(bag).alias("v"))
    # Entries are last-first, so the first occurrence of a key is the one that wins.
    winners = F.filter(pairs, lambda p, i: F.array_position(keys, p["k"]) == i + 1)
    return F.map_from_entries(winners)


def attribute_map(fields: Column) -> Column:
    """Parse catalog fields after the id (alternating key, value) into a map.

    ``fields`` is the whole split line; position 1 holds the first key.  A final
    key with no value is ignored and the last value of a repeated key wins.
    """
    keys, values = attribute_arrays(fields)
    return last_first_map(keys, values)


def last_first_map(keys_last_first: Column, values_last_first: Column) -> Column:
    """Map from parallel key and value arrays ordered last pair first.

    The first occurrence of a key in this order is the last one of the line,
    which is the one that wins.
    """
    pairs = F.arrays_zip(keys_last_first.alias("k"), values_last_first.alias("v"))
    winners = F.filter(pairs, lambda p, i: F.array_position(keys_last_first, p["k"]) == i + 1)
    return F.map_from_entries(winners)


def attribute_arrays(fields: Column) -> tuple[Column, Column]:
    """Trimmed keys and their values of a split catalog line, last pair first."""
    n = F.size(fields)
    keys = F.transform(
        F.filter(fields, lambda x, i: (i % 2 == 1) & (i + 1 < n)),
        lambda k: F.btrim(k, F.lit(_KEY_TRIM_CHARS)),
    )
    values = F.filter(fields, lambda x, i: (i % 2 == 0) & (i > 0))
    return F.reverse(keys), F.reverse(values)
