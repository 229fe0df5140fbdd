"""Business rules of the cable-TV and broadband subscriber tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer grades and owner codes of internal, test and special accounts.
INTERNAL_GRADES = ("EA级", "EB级", "EC级", "ED级", "EE级")
INTERNAL_CODES = ("02", "09", "10")
# Account statuses worth analysing: normal, paused by the customer, closed by the customer, paused for arrears.
USABLE_STATUSES = ("正常", "主动暂停", "主动销号", "欠费暂停")
NORMAL_STATUS = "正常"
# Known service brands: broadband, then the three TV brands.
BROADBAND_BRAND = "珠江宽频"
KNOWN_BRANDS = ("珠江宽频", "互动电视", "甜果电视", "数字电视")
# Fragments that mark a TV brand in the subscriber records.
TV_BRAND_FRAGMENTS = ("互动", "甜果", "数字")


def owner_ok(owner_name: str = "owner_name", owner_code: str = "owner_code") -> Column:
    """Not an internal or test customer. A NULL grade or code fails (NULL, not false)."""
    return ~F.col(owner_name).isin(*INTERNAL_GRADES) & ~F.col(owner_code).isin(*INTERNAL_CODES)


def status_ok(run_name: str = "run_name") -> Column:
    return F.col(run_name).isin(*USABLE_STATUSES)


def brand_ok(sm_name: str = "sm_name") -> Column:
    return F.col(sm_name).isin(*KNOWN_BRANDS)


def is_broadband(sm_name: str = "sm_name") -> Column:
    """Broadband rows: the brand contains the broadband name. NULL is neither broadband nor TV."""
    return F.col(sm_name).contains(BROADBAND_BRAND)


def is_tv(sm_name: str = "sm_name") -> Column:
    return ~F.col(sm_name).contains(BROADBAND_BRAND)


def is_idle_session(res_type: str = "res_type", origin_time: str = "origin_time",
                    end_time: str = "end_time") -> Column:
    """A live-TV row whose start and end both fall on whole minutes: a set-top box left on."""
    return F.coalesce(
        (F.col(res_type) == 0) & F.col(origin_time).endswith("00") & F.col(end_time).endswith("00"),
        F.lit(False))


# Fee code groups and the content label each stands for.
FEE_CODE_LABELS = (
    (("0J", "0B", "0Y"), "直播"),
    (("0X",), "应用"),
    (("0T",), "付费频道"),
    (("0W", "0L", "0Z", "0K"), "宽带"),
    (("0D",), "点播"),
    (("0H",), "回看"),
    (("0U",), "有线电视收费"),
)
MISSING_LABEL = "NULL"


def fee_code_label(fee_code: str = "fee_code") -> Column:
    expr = None
    for codes, label in FEE_CODE_LABELS:
        cond = F.col(fee_code).isin(*codes)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(MISSING_LABEL)


def band(value: Column, bands, otherwise: str | None = MISSING_LABEL) -> Column:
    """Label ``value`` by the first matching ``(predicate(value), label)``; NULL stays NULL."""
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for predicate, label in bands:
        expr = expr.when(predicate(value), label)
    return expr.otherwise(F.lit(otherwise).cast("string"))


# TV spend levels by average monthly bill: ultra-low, low, medium, high. 26.5 exactly falls in none.
TV_SPEND_BANDS = (
    (lambda v: (v > -26.5) & (v < 26.5), "电视超低消费"),
    (lambda v: (v > 26.5) & (v < 46.5), "电视低消费"),
    (lambda v: (v >= 46.5) & (v < 66.5), "电视中等消费"),
    (lambda v: v >= 66.5, "电视高消费"),
)
# Broadband spend levels: the middle band repeats the low label.
BROADBAND_SPEND_BANDS = (
    (lambda v: v <= 20, "宽带低消费"),
    (lambda v: (v > 20) & (v <= 50), "宽带低消费"),
    (lambda v: v > 50, "宽带高消费"),
)
NEW_USER, MIDDLE_USER, OLD_USER = "新用户", "中等用户", "老用户"


def tenure_bands(new_up_to: float, middle_up_to: float):
    return (
        (lambda v: v <= new_up_to, NEW_USER),
        (lambda v: v <= middle_up_to, MIDDLE_USER),
        (lambda v: v > middle_up_to, OLD_USER),
    )


# Offer names that are not real paid offers: void, empty package, gift, free trial, speed-up,
# price-up, transfer discount, test, virtual.
NON_PAID_OFFER_FRAGMENTS = ("废", "空包", "赠送", "免费体验", "提速", "提价", "转网优惠", "测试", "虚拟")
EMPTY_PACKAGE = "空包"

# Label classes of the shared subscriber label table.
CLASS_CONSUME_CONTENT = "消费内容"
CLASS_TV_SPEND = "电视消费水平"
CLASS_BROADBAND_SPEND = "宽带消费水平"
CLASS_OFFER_NAME = "销售品名称"
CLASS_BROADBAND_PRODUCT = "宽带产品带宽"
CLASS_SERVICE_BRAND = "业务品牌"
CLASS_TV_TENURE = "电视入网程度"
CLASS_BROADBAND_TENURE = "宽带入网程度"
