"""Column rules that turn raw read fields into reader, book, app, chapter and area."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chapterlens.config import DEFAULT_RULES, Rules
from chapterlens.functions.text import lenient_int

# Reader ids that mean "no logged-in reader"; the device id stands in for them.
MISSING_READER_IDS = ("", "-1", "0")
# Book ids that mean "no book" (compared as text, so '00' is a book).
MISSING_BOOK_IDS = ("", "0")


def resolve_reader(uid: Column, appudid: Column) -> Column:
    """The reader: the user id, or the device id when the user id is missing."""
    return F.when(uid.isin(*MISSING_READER_IDS), appudid).otherwise(uid)


def normalize_book_id(gid: Column) -> Column:
    """Catalog book id ``i_<gid>``; '' when the log names no book."""
    return F.when(gid.isin(*MISSING_BOOK_IDS), F.lit("")).otherwise(F.concat(F.lit("i_"), gid))


def route_app(appid: Column, gid: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The app of a read: '' means the default app; comic book ids go to the comic app."""
    app = F.when(appid == "", F.lit(rules.default_app)).otherwise(appid)
    return F.when(lenient_int(gid) >= rules.comic_threshold, F.lit(rules.comic_app)).otherwise(app)


def coerce_int(text: Column) -> Column:
    """Chapter or area number: a lenient 32-bit integer, 0 when unparsable."""
    return lenient_int(text)
