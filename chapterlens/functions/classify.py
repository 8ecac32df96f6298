"""Payment classification of a read, as column expressions.

Two classifiers exist and they deliberately differ:

* :func:`category` assigns the payment category used by audience and revenue
  reports.  A free web book is always ``web``.
* :func:`is_paid` bills a read as paid or free for book valuation.  It applies
  the free-web-book rule only through the flag, so a web book read with a paid
  flag is billed as paid although its category is ``web``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chapterlens import config as C
from chapterlens.config import DEFAULT_RULES, Rules


def base_category(flag: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Category implied by the charge flag alone.

    An empty flag, ``no`` in any case and the free flag mean the provider gives
    the chapter away; ``yes`` in any case means paid; a flag equal to a report
    label is that category; any other flag is kept as its own open category.
    """
    lowered = F.lower(flag)
    expr = F.when((flag == "") | (lowered == "no") | (flag == C.FLAG_FREE), F.lit("free_provider"))
    expr = expr.when(lowered == "yes", F.lit("paid"))
    for code, label, _, _ in rules.categories:
        expr = expr.when(flag == label, F.lit(code))
    return expr.otherwise(flag)


def category(booktype: Column, usertype: Column, flag: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Payment category of a read for audience and revenue reports (first rule wins)."""
    base = base_category(flag, rules)
    subscription_book = booktype == C.BOOK_TYPE_SUBSCRIPTION
    return (
        F.when(booktype == C.BOOK_TYPE_FREE_WEB, F.lit("web"))
        .when(subscription_book & (usertype == C.USER_TYPE_SUBSCRIBER), F.lit("subscription"))
        .when(booktype.isin(*C.FREE_BOOK_TYPES), F.lit("free_provider"))
        .when(subscription_book & (base == "free_provider"), F.lit("free_subscription_book"))
        .when((booktype == C.BOOK_TYPE_PAY_PER_CHAPTER) & (base == "free_provider"), F.lit("free_preview"))
        .otherwise(base)
    )


def is_paid(booktype: Column, usertype: Column, flag: Column) -> Column:
    """Whether valuation bills the read as paid."""
    subscriber_read = (usertype == C.USER_TYPE_SUBSCRIBER) & (booktype == C.BOOK_TYPE_SUBSCRIPTION)
    paid_flag = (F.lower(flag) == "yes") | flag.isin(*C.BILLING_PAID_FLAGS)
    return subscriber_read | (paid_flag & ~booktype.isin(*C.FREE_BOOK_TYPES))


def category_weight(cat: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Revenue weight of a category; categories outside the report set weigh 0."""
    expr = None
    for code, _, weight, _ in rules.categories:
        expr = (F.when if expr is None else expr.when)(cat == code, F.lit(weight))
    return expr.otherwise(F.lit(0))


def category_label(cat: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Report label of a category; an open category is shown as itself."""
    expr = None
    for code, label, _, _ in rules.categories:
        expr = (F.when if expr is None else expr.when)(cat == code, F.lit(label))
    return expr.otherwise(cat)


def codes_with_component(component: str, rules: Rules = DEFAULT_RULES) -> list[str]:
    """Category codes that feed a revenue component ('paid' or 'ad')."""
    return [code for code, _, _, comp in rules.categories if comp == component]
