"""Name folding used to suggest matches for location names typed differently.

Unicode normalisation has no built-in Spark expression, so these run as vectorised
pandas UDFs. Callers apply them to distinct names only, never per rental row.
"""

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# These functions run in Python workers; ship them by value so workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_APOSTROPHES = "'’‘ʼ"
_SPACES = re.compile(r" +")


def fold_text(name):
    """NFKD, drop combining marks and apostrophes, lower-case, trim, collapse spaces."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", name)
    kept = "".join(ch for ch in decomposed if not unicodedata.combining(ch) and ch not in _APOSTROPHES)
    return _SPACES.sub(" ", kept.lower().strip(" "))


def fold_apostrophe_nfc_text(name):
    """NFC, lower-case, trim, remove apostrophes: a light fold that keeps accents."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFC", name).lower().strip(" ")
    return "".join(ch for ch in folded if ch not in _APOSTROPHES)


@F.pandas_udf(T.StringType())
def fold_location_name(names: pd.Series) -> pd.Series:
    return names.map(fold_text, na_action="ignore")


@F.pandas_udf(T.StringType())
def fold_apostrophe_nfc(names: pd.Series) -> pd.Series:
    return names.map(fold_apostrophe_nfc_text, na_action="ignore")
