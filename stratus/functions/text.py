"""Keys for comparing names loosely."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Leading and trailing white space, Unicode white space included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _fold(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value.strip()).casefold()


@F.pandas_udf(StringType())
def _fold_udf(values: pd.Series) -> pd.Series:
    return values.map(_fold, na_action="ignore")


def fold_key(text: Column | str) -> Column:
    """Trim white space, compose to Unicode NFC and apply full case folding,
    so spellings that differ only in case, spacing or composition match.

    Spark has no Unicode normalisation function, so this is the one
    vectorised Python helper; it runs on Arrow batches inside the tasks.
    """
    t = F.col(text) if isinstance(text, str) else text
    return _fold_udf(t)


def lower_key(text: Column | str) -> Column:
    """Trim white space and lower-case (Unicode case mapping)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.lower(F.regexp_replace(t, _EDGE_SPACE, ""))
