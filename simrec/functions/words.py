"""Words as keys: one spelling for all the ways in which a word was received."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# the characters with the Unicode property White_Space
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


@F.pandas_udf(StringType())
def folded_word(terms: pd.Series) -> pd.Series:
    """A term without outer white space, in full case folding (ß equals ss) and composed normal form."""
    return terms.map(lambda term: unicodedata.normalize("NFC", term.strip(WHITE_SPACE).casefold()), na_action="ignore")
