"""Text cleaning as column expressions.

Four cleaned forms serve different analyses:

- ``normalize_text``: compatibility decomposition (NFKD), whitespace collapsed,
  then everything but letters, digits, ``_``, whitespace and ``.,;:!?-()``
  deleted. Accents vanish, case is kept. This is the form stored postings use.
- ``ascii_text``: lower case, only ASCII letters and whitespace kept.
- ``plain_text``: lower case, HTML tags and punctuation turned into spaces,
  accents kept.
- ``topic_text``: lower case, e-mails, links and digit-only words removed,
  punctuation other than ``+`` and ``-`` turned into spaces.

All but NFKD run as JVM regular expressions. Spark has no Unicode
normalization function, so NFKD is one vectorized pandas UDF.
Java's ``\\w`` and ``\\s`` are ASCII-only, hence the explicit Unicode classes.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

WS = r"\p{IsWhite_Space}"
WORD = r"\p{L}\p{N}_"


@pandas_udf(T.StringType())
def nfkd(texts: pd.Series) -> pd.Series:
    """Unicode NFKD of each value; NULL stays NULL."""
    return texts.map(lambda t: unicodedata.normalize("NFKD", t) if isinstance(t, str) else t)


def collapse_ws(col: Column) -> Column:
    """Whitespace runs to one space, ends trimmed (Unicode whitespace)."""
    return F.trim(F.regexp_replace(col, f"[{WS}]+", " "))


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(col, f"^[{WS}]+|[{WS}]+$", "")


def normalize_text(col: Column | str) -> Column:
    """NULL to ''; NFKD; collapse whitespace; delete all but letters, digits,
    ``_``, whitespace and ``.,;:!?-()``. Deletion comes last, so double spaces
    can remain (``a / b`` gives ``a  b``)."""
    c = F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))
    c = collapse_ws(nfkd(c))
    return F.regexp_replace(c, f"[^{WORD}{WS}.,;:!?\\-()]", "")


def normalize_min_length(col: Column | str, min_length: int = 3) -> Column:
    """``normalize_text``, with results shorter than ``min_length`` made ''."""
    c = normalize_text(col)
    return F.when(F.length(c) < min_length, F.lit("")).otherwise(c)


def ascii_text(col: Column | str) -> Column:
    """Lower case; delete all but ASCII letters and whitespace; collapse."""
    c = F.lower(F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit("")))
    c = F.regexp_replace(c, f"[^a-zA-Z{WS}]", "")
    return collapse_ws(c)


def plain_text(col: Column | str, strip_tags: bool = True) -> Column:
    """Lower case; HTML tags (optionally) and non-word characters to spaces;
    collapse. Accents are kept."""
    c = F.lower(F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit("")))
    if strip_tags:
        c = F.regexp_replace(c, r"<[^>]+>", " ")
    c = F.regexp_replace(c, f"[^{WORD}{WS}]", " ")
    return collapse_ws(c)


def topic_text(col: Column | str) -> Column:
    """Lower case; delete e-mail-like tokens, links from ``http`` to the next
    whitespace and digit-only words; punctuation but ``+`` and ``-`` to spaces;
    collapse."""
    c = F.lower(F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit("")))
    # the token regexes only run on texts that can match them
    c = F.when(F.instr(c, "@") > 0, F.regexp_replace(c, f"[^{WS}]*@[^{WS}]*", "")).otherwise(c)
    c = F.when(F.instr(c, "http") > 0, F.regexp_replace(c, f"http[^{WS}]*", "")).otherwise(c)
    c = F.regexp_replace(c, f"(?<![{WORD}])\\p{{Nd}}+(?![{WORD}])", "")
    c = F.regexp_replace(c, f"[^{WORD}{WS}+\\-]", " ")
    return collapse_ws(c)


def word_count(col: Column | str) -> Column:
    """Runs of non-whitespace characters; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_count(c, F.lit(f"[^{WS}]+")).cast("int")
