"""Landing-path normalization and page typing for the store's own URLs.

``strip_site_origin`` removes one leading ``http://`` or ``https://``, an optional ``www.``
or ``shop.`` and the store's domain, as a single anchored, case-sensitive match. Nothing
is required after the domain, so ``:443/a`` or ``.other.test/a`` remainders stay, and URLs
of other hosts are left whole.

``normalize_path`` maps NULL, ``''`` and a remainder of ``''`` or ``/`` to ``/`` and strips
trailing slashes from everything else. Query strings, fragments, case and inner double
slashes survive; a remainder of ``//`` becomes ``''`` (it is neither root test), so the
normalization is deliberately not idempotent.

``page_type`` classifies a normalized path, cut at the first ``?`` or ``#``, with an
ordered list of (type, regex) rules; the first match wins and anything else is OTHER.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STORE_DOMAIN = "example.com"
STORE_SUBDOMAINS = ("www", "shop")
# The store's own host, as it appears as a traffic source.
OWN_HOST = "shop.example.com"

# Page types of the store, first match wins; the path is cut at '?' or '#' before matching.
PAGE_RULES: tuple[tuple[str, str], ...] = (
    ("HOME", r"^/*\z"),
    ("CATEGORY", r"^/category(/|\z)"),
    ("PRODUCT", r"^/product(/|\z)"),
    ("SEARCH", r"^/search(/|\z)"),
    ("CHECKOUT", r"^/(cart|checkout)(/|\z)"),
)
OTHER_TYPE = "OTHER"
EXIT = "(exit)"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def origin_pattern(domain: str = STORE_DOMAIN, subdomains: Sequence[str] = STORE_SUBDOMAINS) -> str:
    subs = "|".join(re.escape(s) + r"\." for s in subdomains)
    optional = f"({subs})?" if subs else ""
    return rf"^https?://{optional}{re.escape(domain)}"


def strip_site_origin(url, domain: str = STORE_DOMAIN, subdomains: Sequence[str] = STORE_SUBDOMAINS) -> Column:
    """The URL without the store's scheme and host (one anchored match)."""
    return F.regexp_replace(_c(url), origin_pattern(domain, subdomains), "")


def normalize_path(url, domain: str = STORE_DOMAIN, subdomains: Sequence[str] = STORE_SUBDOMAINS) -> Column:
    """Site-relative path: '/' for NULL, '' or a bare origin, else trailing slashes removed."""
    u = _c(url)
    cleaned = strip_site_origin(u, domain, subdomains)
    return (
        F.when(u.isNull() | (u == F.lit("")), F.lit("/"))
        .when((cleaned == F.lit("")) | (cleaned == F.lit("/")), F.lit("/"))
        .otherwise(F.regexp_replace(cleaned, r"/+\z", ""))
    )


def path_before_query(path) -> Column:
    """The path up to the first '?' or '#'."""
    return F.regexp_extract(_c(path), r"^[^?#]*", 0)


def page_type(path, rules: Sequence[tuple[str, str]] = PAGE_RULES, other: str = OTHER_TYPE) -> Column:
    """Page type of a normalized path by ordered regex rules; NULL path gives NULL."""
    base = path_before_query(path)
    expr = None
    for name, pattern in rules:
        cond = base.rlike(pattern)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    typed = F.lit(other) if expr is None else expr.otherwise(F.lit(other))
    return F.when(_c(path).isNotNull(), typed)


def search_term_key(term) -> Column:
    """Site search term compared loosely: white-space runs made one space, trimmed, lower-cased."""
    collapsed = F.regexp_replace(_c(term), r"(?U)\s+", " ")
    return F.lower(F.trim(collapsed))
