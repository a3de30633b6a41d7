"""Keyword rules, exact lookups, skills and language markers as column expressions.

Matching is by substring of the lower-cased text, so ``java`` is found in
``javascript`` and ``git`` in ``digital``; that is the documented behaviour of
these rules. ``match="word"`` switches to whole-word matching.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobscope import rules


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _found(text: Column, keyword: str, match: str = "substring") -> Column:
    if match == "word":
        return text.rlike(r"(?<![\p{L}\p{N}_])" + re.escape(keyword) + r"(?![\p{L}\p{N}_])")
    return text.contains(keyword)


def first_match(col: Column | str, rule_table: list[tuple[str, list[str]]],
                default: str | Column, blank: str | None = None,
                lowercase: bool = True, match: str = "substring") -> Column:
    """Label of the first rule with any keyword found in the text.

    ``blank`` (if given) is returned for NULL or '' text; otherwise those
    fall through to ``default``.
    """
    raw = _c(col)
    text = F.lower(raw) if lowercase else raw
    default_col = default if isinstance(default, Column) else F.lit(default)
    expr = None
    for label, keywords in rule_table:
        cond = None
        for kw in keywords:
            hit = _found(text, kw, match)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(default_col)
    if blank is not None:
        expr = F.when(raw.isNull() | (raw == ""), F.lit(blank)).otherwise(expr)
    return expr


def experience_category(col, table=None) -> Column:
    return first_match(col, table or rules.EXPERIENCE_RULES, "Unknown", blank="Unknown")


def education_category(col, table=None) -> Column:
    return first_match(col, table or rules.EDUCATION_RULES, "Other", blank="Unknown")


def contract_category(col, table=None) -> Column:
    return first_match(col, table or rules.CONTRACT_RULES, "Other", blank="Unknown")


def company_size_category(col, table=None) -> Column:
    return first_match(col, table or rules.COMPANY_SIZE_RULES, "Unknown", blank="Unknown")


def lookup_or_keep(col: Column | str, table: dict[str, str]) -> Column:
    """Exact lookup of the lower-cased value; unmatched values are returned unchanged."""
    c = _c(col)
    mapping = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, F.lower(c)), c)


def found_keywords(col: Column | str, keywords: list[str], match: str = "substring") -> Column:
    """Keywords found in the lower-cased text, in list order, each once.
    NULL text gives an empty list."""
    return _of_lowered(col, lambda text: F.array(*[F.when(_found(text, k, match), F.lit(k)) for k in keywords]))


def _of_lowered(col: Column | str, found: Callable[[Column], Column]) -> Column:
    """The non-null elements of an array made from the lower-cased text. The text
    is bound as a lambda's argument, so it is lowered once, not for every element."""
    lowered = F.array(F.lower(F.coalesce(_c(col), F.lit(""))))
    return F.transform(lowered, lambda text: F.array_compact(found(text)))[0]


def extract_skills(col: Column | str, skills: list[str] | None = None,
                   match: str = "substring") -> Column:
    """Default skill keywords found in the text (array, list order)."""
    return found_keywords(col, skills or rules.DEFAULT_SKILLS, match)


def taxonomy_entries(taxonomy=None) -> list[tuple[int, str, str]]:
    """``(position, skill, category)`` of the taxonomy in order, from 1."""
    out = []
    for category, skills in (taxonomy or rules.SKILL_TAXONOMY):
        for skill in skills:
            out.append((len(out) + 1, skill, category))
    return out


def taxonomy_skills(col: Column | str, taxonomy=None) -> Column:
    """Taxonomy skills found in the text, as ``array<struct<position, skill, category>>``."""
    return _of_lowered(col, lambda text: F.array(*[
        F.when(text.contains(s), F.struct(F.lit(p).alias("position"), F.lit(s).alias("skill"), F.lit(c).alias("category")))
        for p, s, c in taxonomy_entries(taxonomy)]))


def marker_count(col: Column | str, markers: list[str]) -> Column:
    """How many of the markers occur as substrings of the lower-cased text."""
    return F.size(found_keywords(col, markers)).cast("int")


def language_tag(col: Column | str) -> tuple[Column, Column, Column]:
    """``(french_count, english_count, language)`` by marker substrings."""
    fr = marker_count(col, rules.FRENCH_MARKERS)
    en = marker_count(col, rules.ENGLISH_MARKERS)
    lang = F.when(fr > en, "french").when(en > fr, "english").otherwise("unknown")
    return fr, en, lang
