"""Name normalisation for finding look-alike accounts.

Spark has no Unicode normalisation function, so this one step runs in
Python, as an Arrow-batched pandas UDF over whole column batches.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_form(text: str | None) -> str | None:
    """Unicode NFC, leading and trailing white space removed, then lower-cased
    with the Unicode default case mapping."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", text).strip().lower()


@F.pandas_udf(T.StringType())
def normal_name(names: pd.Series) -> pd.Series:
    return names.map(normal_form, na_action="ignore")
