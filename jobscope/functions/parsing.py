"""Parsing of salaries, dates and urls as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobscope import rules
from jobscope.functions.text import WS, strip_ws


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_salary_range(col: Column | str, join_digit_groups: bool = False) -> Column:
    """Salary bounds from free text, as ``struct(salary_min, salary_max)``.

    Only digits, hyphens and whitespace are kept; the first ``a - b`` gives the
    bounds as written (not reordered), else the first number gives both, else
    NULL. Spaces inside numbers split them (``3 000 - 4 000`` gives 0 and 4)
    unless ``join_digit_groups`` glues ``3 000`` into ``3000`` first.
    """
    low, high = salary_bounds(col, join_digit_groups)
    return F.struct(low.alias("salary_min"), high.alias("salary_max"))


def _to_long(col: Column) -> Column:
    """Digits text to BIGINT; '' or overflow gives NULL."""
    return F.when(col == "", F.lit(None).cast("bigint")).otherwise(col.try_cast("bigint"))


def salary_bounds(col: Column | str, join_digit_groups: bool = False) -> tuple[Column, Column]:
    """``(salary_min, salary_max)`` columns of :func:`parse_salary_range`."""
    s = _c(col)
    if join_digit_groups:
        s = F.regexp_replace(s, f"(?<=\\d)[{WS}](?=\\d{{3}}(?!\\d))", "")
    kept = F.regexp_replace(s, f"[^0-9\\-{WS}]", "")
    pair = f"([0-9]+)[{WS}]*-[{WS}]*([0-9]+)"
    has_pair = kept.rlike(pair)
    single = F.regexp_extract(kept, "([0-9]+)", 1)
    low = F.when(has_pair, F.regexp_extract(kept, pair, 1)).otherwise(single)
    high = F.when(has_pair, F.regexp_extract(kept, pair, 2)).otherwise(single)
    return _to_long(low), _to_long(high)


def digit_runs(col: Column | str) -> Column:
    """All maximal runs of decimal digits, as an array of strings."""
    return F.regexp_extract_all(F.coalesce(_c(col), F.lit("")), F.lit("([0-9]+)"), 1)


def first_two_numbers(col: Column | str) -> tuple[Column, Column, Column]:
    """``(low, high, first_number)``: first and second digit run (one run gives
    both), and the first run alone; NULL when there is none."""
    runs = digit_runs(col)
    first = _to_long(F.coalesce(F.get(runs, 0), F.lit("")))
    second = _to_long(F.coalesce(F.get(runs, 1), F.get(runs, 0), F.lit("")))
    return first, second, first


def salary_avg(low: Column | str, high: Column | str) -> Column:
    """Mean of the two bounds; with one bound NULL, the other."""
    lo, hi = _c(low).cast("double"), _c(high).cast("double")
    return F.when(lo.isNull(), hi).when(hi.isNull(), lo).otherwise((lo + hi) / 2.0)


def salary_category(avg: Column | str) -> Column:
    """Five salary bands closed on the right; NULL or negative gives NULL."""
    a = _c(avg)
    expr = F.when(a.isNull() | (a < 0), F.lit(None).cast("string"))
    for upper, label in rules.SALARY_BANDS:
        expr = expr.when(a <= upper, F.lit(label))
    return expr.otherwise(F.lit(rules.SALARY_TOP_BAND))


def salary_tier(salary_min: Column | str) -> Column:
    """Four tiers of the stored minimum salary."""
    s = _c(salary_min)
    return (F.when(s.isNull() | (s <= 0), "Not Specified")
            .when(s < 3000, "Low (< 3k)")
            .when(s < 6000, "Medium (3k-6k)")
            .otherwise("High (> 6k)"))


def parse_posting_date(col: Column | str, formats: list[str] | None = None) -> Column:
    """Raw date text to DATE: the first format that reads the whole trimmed
    text wins, then an ISO date or timestamp; anything else (and ``nan``,
    ``none``, ``null``, '') is NULL. Impossible dates are NULL."""
    text = strip_ws(_c(col))
    fmts = formats or rules.DATE_FORMATS
    parsed = F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in fmts])
    iso = F.regexp_extract(
        text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
              r"(?:Z|[+-][0-9]{2}:?[0-9]{2})?)?$", 1)
    iso_date = F.when(iso == "", F.lit(None).cast("date")).otherwise(iso.try_cast("date"))
    blank = text.isNull() | F.lower(text).isin(*rules.NULL_DATE_WORDS)
    return F.when(blank, F.lit(None).cast("date")).otherwise(F.coalesce(F.to_date(parsed), iso_date))


def url_valid(col: Column | str) -> Column:
    """Whether a url is http(s), then a known kind of host, an optional port,
    and nothing, ``/``, or ``/`` or ``?`` with more after it. NULL or '' is false."""
    u = _c(col)
    parts = r"(?is)\Ahttps?://([^/?:]*)(:[^/?]*)?(.*)\z"
    host, port, rest = (F.regexp_extract(u, parts, n) for n in (1, 2, 3))
    known = F.lit(False)
    for kind in rules.URL_HOSTS.values():
        known = known | host.rlike(rf"(?i)\A(?:{kind})\z")
    return F.coalesce(known & port.rlike(r"\A(:[0-9]+)?\z") & rest.rlike(r"\A(/?|[/?]\S+)\z"), F.lit(False))
