"""Text normalisations for grouping and matching records."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.coordinates import strip_space
from strata.schemas import UNKNOWN_STATE


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_state(c: str | Column = "state_province") -> Column:
    """NULL state_province becomes 'UNKNOWN'; an empty string stays empty."""
    return F.coalesce(_col(c), F.lit(UNKNOWN_STATE))


def phone_digits(c: str | Column = "phone") -> Column:
    """The phone with every character other than ASCII 0-9 removed."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def canonical_type(c: str | Column = "brewery_type") -> Column:
    """brewery_type trimmed of surrounding white space and lower-cased; NULL stays NULL."""
    return F.lower(strip_space(_col(c)))


def website_host(c: str | Column = "website_url") -> Column:
    """Host of a website URL: trimmed, lower-cased, scheme, path, query, port and 'www.' removed.

    An empty result is returned as NULL so that callers can skip it.
    """
    s = F.lower(strip_space(_col(c)))
    s = F.regexp_replace(s, r"^https?://", "")
    s = F.regexp_extract(s, r"^([^/?#:]*)", 1)
    s = F.regexp_replace(s, r"^www\.", "")
    return F.when(s != "", s)


def _normalize_one(v):
    if v is None:
        return None
    v = unicodedata.normalize("NFKC", v).casefold()
    return " ".join(v.split())


def _normalize_series(s: pd.Series) -> pd.Series:
    return s.map(_normalize_one, na_action="ignore")


def _spell(v: str | None) -> str | None:
    return None if v is None else " ".join(unicodedata.normalize("NFKC", v).split()) or None


def spelling(c: str | Column) -> Column:
    """Unicode NFKC with surrounding white space removed and inner runs of it made one space; blank
    text becomes NULL. A helper for distinct values, as normalize_text is."""
    from strata.session import ship_package

    ship_package()
    return F.pandas_udf(lambda s: s.map(_spell, na_action="ignore"), T.StringType())(_col(c))


def normalize_text(c: str | Column) -> Column:
    """Unicode NFKC, full case folding, trimmed, inner white-space runs collapsed to one space.

    Spark has no built-in Unicode normalisation or full case folding, so this is a vectorised
    pandas UDF; it is a per-value helper and all grouping around it stays in Spark.
    """
    from strata.session import ship_package

    ship_package()
    return F.pandas_udf(_normalize_series, T.StringType())(_col(c))
