"""Business rules of the reading analytics workload, gathered in one place.

Every rule that defines a reported number lives here as plain data: the apps
that are reported, the payment categories with their report labels and revenue
weights, the book and user type strings found in the logs, the audience bands
and the per-read prices used by book valuation.  Operators read these values
from a :class:`Rules` instance so a caller can override any of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

# Field, entry and key-value separators of a raw read-log line.
FIELD_SEP = "\x01"
PARAM_ENTRY_SEP = "\x02"
PARAM_KV_SEP = "\x03"

# The 21 header fields of a read-log line, by position.
READ_LOG_HEADERS = (
    "os", "phone_udid2", "phone_softversion", "last_cpid", "package_name",
    "appkey", "sdk_version", "cpid", "currentnetworktype", "type",
    "phone_imei", "phone_apn", "phone_udid", "gatewayip", "phone_mac",
    "phone_imsi", "phone_city", "src_code", "status", "time", "event_id",
)
# A read-log line carries the headers, a parameter bag and the server time.
READ_LOG_MIN_FIELDS = 23
PARAMS_POSITION = 21
SERVER_TIME_POSITION = 22

# The parameters the daily and valuation jobs read from each line.
EVENT_KEYS = (
    "uid", "appudid", "sort", "usertype", "booktype", "gid", "appid",
    "ischapterincharged", "userarea",
)

# The catalog attributes requested for every book, in output order.
BOOK_ATTRIBUTES = (
    "name", "author", "mask_level", "fee_flag", "ncp", "by", "tf", "fc", "ii", "ci",
)

# Column order of the documented wide book profile.
BOOK_PROFILE_ATTRS = (
    "name", "author", "ncp", "mask_level", "fee_flag", "by", "tf", "fc", "ii", "ci",
)

# Book type values as they appear in the log (exact strings).
BOOK_TYPE_PAY_PER_CHAPTER = "按章计费"
BOOK_TYPE_SUBSCRIPTION = "包月"
BOOK_TYPE_FREE_PROVIDER = "免费CP书"
BOOK_TYPE_GIFT = "赠书"
BOOK_TYPE_DISCONTINUED = "断更"
BOOK_TYPE_FREE_WEB = "免费互联网书"
# Book types whose reads are free whatever the charge flag says.
FREE_BOOK_TYPES = (BOOK_TYPE_FREE_PROVIDER, BOOK_TYPE_GIFT, BOOK_TYPE_DISCONTINUED)

# User type of a subscriber.
USER_TYPE_SUBSCRIBER = "包月"

# Charge flag values that mean "free" besides the empty flag and "no".
FLAG_FREE = "免费"
# Charge flag values that bill a read as paid for valuation besides "yes".
BILLING_PAID_FLAGS = ("付费", "包月")

# Payment categories in report order: (code, report label, revenue weight, component).
# The label is the text used in exchanged summaries; a charge flag equal to a label
# is read as that category.  Components: "paid", "ad" or None (not revenue).
CATEGORIES = (
    ("paid", "付费", 5, "paid"),
    ("limited_free", "限免", 1, "ad"),
    ("subscription", "包月", 5, "paid"),
    ("free_provider", "免费(免费cp)", 1, "ad"),
    ("free_subscription_book", "免费(包月书)", 0, None),
    ("free_preview", "免费(按章计费)", 0, None),
    ("web", "互联网", 1, "ad"),
)

# Audience bands by daily readers per book: (band, label, lowest, highest), upper bound inclusive.
AUDIENCE_BANDS = (
    (1, "1-10", 1, 10),
    (2, "11-100", 11, 100),
    (3, "101-1000", 101, 1000),
    (4, "1001-10000", 1001, 10000),
    (5, ">10000", 10001, None),
)

# History codes: app code -> app id, value type -> metric name.
HISTORY_APP_CODES = (("10001", 1), ("20001", 2))
HISTORY_METRICS = (("earn_sum", 1), ("earn_aver", 2))


@dataclass(frozen=True)
class Rules:
    """Configurable rules; the defaults are the production values."""

    reading_apps: tuple[str, ...] = ("10001", "20001")
    comic_app: str = "20001_1"
    default_app: str = "10001"
    value_apps: tuple[str, ...] = ("10001", "20001", "10003", "20001_1")
    comic_threshold: int = 200000000
    paid_rate: Decimal = Decimal("0.0225")
    free_rate: Decimal = Decimal("0.0025")
    categories: tuple = CATEGORIES
    bands: tuple = AUDIENCE_BANDS
    top_books: int = 10
    top_providers: int = 9
    top_values: int = 100
    value_window_days: int = 30
    trend_days: int = 8
    summary_names: tuple[tuple[str, str], ...] = field(
        default=(("10001", "lantern"), ("20001", "quill"), ("20001_1", "comic"))
    )

    @property
    def summary_apps(self) -> tuple[str, ...]:
        """Apps with a headline row: the reading apps plus comics."""
        return self.reading_apps + (self.comic_app,)

    def weight(self, code: str) -> int:
        for c, _, w, _ in self.categories:
            if c == code:
                return w
        return 0

    def category_codes(self) -> tuple[str, ...]:
        return tuple(c for c, _, _, _ in self.categories)


DEFAULT_RULES = Rules()
