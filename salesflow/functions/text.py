"""Text normalisation for grouping names that differ only in case or blanks.

Unicode full case folding (``str.casefold``) has no JVM built-in, so it runs
as an Arrow-batched pandas UDF. Callers apply it to distinct strings only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_name(name: str) -> str:
    """The form that names share if they differ in letter case and blanks only."""
    return " ".join(unicodedata.normalize("NFC", name).split()).casefold()


def _fold(s: str | None, squeeze_inner: bool) -> str | None:
    if s is None:
        return None
    return normal_name(s) if squeeze_inner else s.strip().casefold()


@F.pandas_udf(T.StringType())
def _fold_title(titles: pd.Series) -> pd.Series:
    return titles.map(lambda s: _fold(s, False))


@F.pandas_udf(T.StringType())
def _fold_name(names: pd.Series) -> pd.Series:
    return names.map(lambda s: _fold(s, True))


def fold_title(col: Column) -> Column:
    """Outer white space removed, Unicode full case folding."""
    return _fold_title(col)


def fold_name(col: Column) -> Column:
    """NFC, outer white space removed, inner runs of white space made one space, case folded."""
    return _fold_name(col)
