"""Comparison keys of company names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Comparison key of a company name: NFKC form, stripped, inner spaces collapsed, case-folded.

    Spark SQL has no Unicode normalisation or full case folding, so this one
    small per-value helper runs in Arrow batches on the executors.
    """

    def key(name):
        if name is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", name).split()).casefold()

    return names.map(key)
