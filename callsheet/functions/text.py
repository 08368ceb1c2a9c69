"""Normalize case, accents and whitespace in text columns."""

import string
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only spaces."""
    return F.trim(text) == ""


def fold_label(text: Column) -> Column:
    """Trim and collapse spaces, and lowercase ASCII letters only."""
    collapsed = F.regexp_replace(F.trim(text), " +", " ")
    return F.translate(collapsed, string.ascii_uppercase, string.ascii_lowercase)


def fold_name(name: Column) -> Column:
    """Strip accents, lowercase and normalize whitespace in any Unicode script.

    Spark has no Unicode decomposition and the JVM does not recognize newer combining marks, so those
    steps run in a pandas UDF. Apply this to distinct names rather than to every row.
    """

    @F.pandas_udf("string")
    def unaccent_and_lower(names: pd.Series) -> pd.Series:
        decomposed = names.str.normalize("NFD")
        combining_marks = (
            ord(char)
            for char in set(decomposed.str.cat())
            if unicodedata.category(char) == "Mn"
        )
        return decomposed.str.translate(dict.fromkeys(combining_marks)).str.lower()

    return F.trim(
        F.regexp_replace(unaccent_and_lower(name), r"\p{IsWhite_Space}+", " ")
    )
