"""Column expressions for review text and scores."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
STAR_RATINGS = (1, 2, 3, 4, 5)


def strip_whitespace(text_col: str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return btrim(text_col, lit(WHITE_SPACE))


def has_text(text_col: str) -> Column:
    """Check whether the text contains a non-whitespace character; null for null input."""
    return col(text_col).rlike(r"\P{IsWhite_Space}")


def parse_star_rating(text_col: str | Column) -> Column:
    """Parse a single digit from 1 to 5, ignoring surrounding spaces; return null if invalid."""
    digit = trim(text_col)
    return when(digit.isin(*map(str, STAR_RATINGS)), digit.try_cast("int"))


def words(text_col: str) -> Column:
    """Tokenise text into lowercase runs of letters and digits, with accents removed."""
    text = coalesce(text_col, lit(""))
    # Spark SQL has no built-in Unicode normalisation, so use its bundled ICU library for NFD.
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), lower(text), lit(False)
    )
    when_ascii = when(length(text) == octet_length(text), lower(text))
    unaccented = when_ascii.otherwise(regexp_replace(decomposed, r"\p{Mn}", ""))
    return regexp_extract_all(unaccented, lit(r"[\p{L}\p{Nd}]+"), 0)
