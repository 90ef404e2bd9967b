"""String formatting and normalization helpers."""

import string
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.columns import ColumnOrName, as_column


def format_id(prefix: str, number: ColumnOrName, width: int = 1) -> Column:
    """Zero-pad a non-negative number to ``width``, without truncating, and prepend ``prefix``."""
    digits = as_column(number).cast("string")
    return F.concat(
        F.lit(prefix), F.repeat(F.lit("0"), width - F.length(digits)), digits
    )


def fold_ascii(text: ColumnOrName) -> Column:
    """Trim spaces and lowercase A-Z. Non-ASCII letters keep their case."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name to Unicode NFC, lowercase it, and collapse and trim ASCII whitespace.

    Spark has no Unicode normalization, so that step runs in a pandas UDF. Apply this to distinct
    names rather than to every order row.
    """

    @F.pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFC", text), na_action="ignore"
        )

    return F.trim(F.regexp_replace(F.lower(normalize_nfc(name)), r"\s+", " "))
