"""Text normalisation for category spellings.

Spark has no Unicode normalisation function, so NFC is applied by a small
Arrow-batched pandas UDF; trimming and lower-casing stay native.
"""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def normalize_category(category: Column) -> Column:
    """NFC, then leading and trailing white space removed, then lower case."""
    return F.lower(F.regexp_replace(nfc(category), r"(?U)^\s+|\s+$", ""))
