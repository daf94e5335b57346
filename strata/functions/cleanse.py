"""Column-level cleansing rules of the cleaned layer.

Each rule is a pure ``Column -> Column`` function built only from Spark's
built-in expressions, so it stays inside whole-stage code generation and can be
reused on any table.  Mappings and bounds are parameters with the warehouse's
values as defaults.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import _col, code, fold, starts_with_ci

# Code tables of the cleaned layer: raw code (after trim and upper-case) -> spelled-out value.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
CRM_GENDER = {"M": "Male", "F": "Female"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"F": "Female", "M": "Male"}
UNKNOWN = "Unknown"
UNKNOWN_PRODUCT_LINE = "unknown"

# Country synonyms (compared trimmed and case-insensitively) -> standard name.
COUNTRY_SYNONYMS = {
    "US": "United States",
    "USA": "United States",
    "United States": "United States",
    "DE": "Germany",
    "Germany": "Germany",
}

# Bounds used when cleaning and when checking.
EARLIEST_BIRTHDATE = _dt.date(1900, 1, 1)
EARLIEST_PLAUSIBLE_BIRTHDATE = _dt.date(1924, 1, 1)
SMALLEST_YYYYMMDD = 10000101
DUE_DATE_RANGE = (19000101, 20500101)
ERP_ID_PREFIX = "NAS"


def decode(c: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Spell out a code: trim spaces, upper-case, look up; anything else gives ``default``."""
    key = code(c)
    out = None
    for raw, value in mapping.items():
        out = (F.when(key == raw, F.lit(value)) if out is None
               else out.when(key == raw, F.lit(value)))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def decode_marital_status(c: Column | str) -> Column:
    """``M`` -> Married, ``S`` -> Single, anything else or NULL -> Unknown."""
    return decode(c, MARITAL_STATUS)


def decode_crm_gender(c: Column | str) -> Column:
    """``M`` -> Male, ``F`` -> Female, else Unknown (the word ``Male`` itself gives Unknown)."""
    return decode(c, CRM_GENDER)


def decode_product_line(c: Column | str) -> Column:
    """``M``/``R``/``S``/``T`` -> Mountain/Road/Other Sales/Touring, else lower-case ``unknown``."""
    return decode(c, PRODUCT_LINE, UNKNOWN_PRODUCT_LINE)


def category_id_from_key(c: Column | str) -> Column:
    """First five characters of the raw product key with ``-`` turned into ``_``."""
    return F.translate(F.substring(_col(c), 1, 5), "-", "_")


def product_number_from_key(c: Column | str) -> Column:
    """Raw product key from character 7 on; a shorter key gives an empty string."""
    return F.substring(_col(c), 7, 1 << 30)


def default_value(c: Column | str, value, data_type: str = "decimal(18,2)") -> Column:
    """Replace NULL with a default (``ISNULL``); other values, negatives included, stay."""
    return F.coalesce(_col(c), F.lit(value).cast(data_type)).cast(data_type)


def int_to_date(c: Column | str, smallest: int = SMALLEST_YYYYMMDD, strict: bool = True) -> Column:
    """Read a ``yyyymmdd`` integer as a date.

    Values below ``smallest`` and NULL give NULL.  With ``strict`` an impossible
    date that passes the guard (``20230230``) fails the job, as the warehouse
    load does; otherwise it gives NULL.
    """
    c = _col(c)
    year, month, day = F.floor(c / 10000), F.floor(c / 100) % 100, c % 100
    if strict:
        # An impossible month or day, or more than eight digits, fails the job whether
        # or not the session runs in ANSI mode (where make_date itself would raise).
        failure = F.raise_error(F.concat(F.lit("not a yyyymmdd date: "), c.cast("string")))
        parsed = F.when(c > 99991231, failure).otherwise(F.coalesce(F.make_date(year, month, day), failure))
    else:
        parsed = F.try_to_date(c.cast("string"), "yyyyMMdd")
    return F.when(c >= smallest, parsed)


def repair_price(price: Column | str, sales: Column | str, quantity: Column | str | None = None,
                 per_unit: bool = False) -> Column:
    """Price repair: a NULL or zero price takes the raw sales amount when that is
    positive, else 0; any other price loses its sign.

    By default there is no division by quantity, so a missing price becomes the
    whole line amount (the warehouse's established rule).  With ``per_unit`` the
    amount is divided by a non-zero ``quantity`` instead.
    """
    price, sales = _col(price), _col(sales)
    recovered = sales
    if per_unit:
        q = _col(quantity)
        recovered = F.when(q.isNotNull() & (q != 0), sales / F.abs(q))
    from_sales = F.when(sales > 0, recovered).otherwise(F.lit(0).cast("decimal(18,2)"))
    return (F.when(price.isNull() | (price == 0), from_sales)
            .otherwise(F.abs(price))
            .cast("decimal(18,2)"))


def recompute_sales(quantity: Column | str, repaired_price: Column) -> Column:
    """Line amount recomputed as quantity times the repaired price, kept at two decimals."""
    return (_col(quantity) * repaired_price).cast("decimal(18,2)")


def strip_id_prefix(c: Column | str, prefix: str = ERP_ID_PREFIX) -> Column:
    """Remove one leading ``prefix`` (any case); a leading space prevents the match."""
    c = _col(c)
    return F.when(starts_with_ci(c, prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def bound_date(c: Column | str, earliest, latest) -> Column:
    """Keep a date within ``[earliest, latest]`` (both kept); NULL outside."""
    c = _col(c)
    return F.when(c.between(F.lit(earliest), F.lit(latest)), c)


def normalize_erp_gender(c: Column | str) -> Column:
    """Blank or NULL -> Unknown; ``F``/``M`` spelled out; other values kept untrimmed."""
    c = _col(c)
    key = code(c)
    out = F.when(key.isNull() | (key == ""), F.lit(UNKNOWN))
    for raw, value in ERP_GENDER.items():
        out = out.when(key == raw, F.lit(value))
    return out.otherwise(c)


def strip_char(c: Column | str, char: str = "-") -> Column:
    """Remove every occurrence of ``char``."""
    return F.replace(_col(c), F.lit(char), F.lit(""))


def normalize_country(c: Column | str, synonyms: Mapping[str, str] = COUNTRY_SYNONYMS) -> Column:
    """Blank or NULL -> Unknown; synonyms (trimmed, any case) -> standard name;
    any other value trimmed of spaces with its case kept."""
    c = _col(c)
    key = code(c)
    out = F.when(key.isNull() | (key == ""), F.lit(UNKNOWN))
    by_value: dict[str, list[str]] = {}
    for raw, value in synonyms.items():
        by_value.setdefault(value, []).append(raw.upper())
    for value, raws in by_value.items():
        out = out.when(key.isin(*raws), F.lit(value))
    return out.otherwise(F.trim(c))


def resolve_gender(primary: Column | str, fallback: Column | str,
                   known: Iterable[str] = ("Male", "Female")) -> Column:
    """CRM gender wins when known; when it is Unknown a known ERP value is used as
    stored; otherwise Unknown.  Values are compared case-insensitively without
    trailing spaces."""
    primary, fallback = _col(primary), _col(fallback)
    known_folded = [k.upper() for k in known]
    return (F.when(fold(primary).isin(*known_folded), primary)
            .when((fold(primary) == UNKNOWN.upper()) & fold(fallback).isin(*known_folded), fallback)
            .otherwise(F.lit(UNKNOWN)))
