"""URL rules of the visit-log jobs: pagination, canonical first pages and query strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARTICLE_TYPE = "107001"
OTHER_TYPE = "1999001"
# One or two digits between the last '_' and the last '.' of a URL.
PAGE_NUMBER_SUFFIX = r"_[0-9]{1,2}\.[^_.]*$"
# Page-number rewrites of the cleaning job, applied in this order; dots are unescaped on purpose.
PAGE_REWRITES = (r"_[0-9]{1,2}.html", r"_[0-9]+_p[0-9]+.html")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_paginated(url: str | Column = "fullurl", page_type: str | Column = "fullurlid",
                 article_type: str = ARTICLE_TYPE) -> Column:
    """True for second and later pages of an article; NULL inputs are not paginated."""
    u, t = _col(url), _col(page_type)
    return F.coalesce(
        (t == F.lit(article_type)) & u.contains(".html") & u.rlike(PAGE_NUMBER_SUFFIX), F.lit(False))


def first_page_url(url: str | Column = "fullurl", paginated: str | Column = "paginated") -> Column:
    """For a paginated URL, the text before its last '_' followed by '.html'; otherwise the URL."""
    u = _col(url)
    return F.when(_col(paginated), F.regexp_replace(u, r"_[^_]*$", ".html")).otherwise(u)


def strip_query(url: str | Column, page_type: str | Column = "fullurlid", keep_type: str = OTHER_TYPE) -> Column:
    """Cut the URL before its first '?', except for the page type whose query carries the page."""
    u, t = _col(url), _col(page_type)
    return F.when(t.eqNullSafe(F.lit(keep_type)), u).otherwise(F.substring_index(u, "?", 1))


def collapse_page_numbers(url: str | Column = "fullurl", patterns=PAGE_REWRITES) -> Column:
    """Replace every page-number suffix by '.html', one pattern after the other."""
    u = _col(url)
    for pattern in patterns:
        u = F.regexp_replace(u, pattern, ".html")
    return u


def ip_prefix(ip: str | Column, octets: int) -> Column:
    """The text of an IP before its ``octets``-th dot, or the whole IP when it has fewer dots."""
    return F.substring_index(_col(ip), ".", octets)
