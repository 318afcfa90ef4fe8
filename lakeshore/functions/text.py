"""Text helpers: white-space trimming, JSON checks and the search analyser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token pattern of the search analyser: maximal runs of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Separator pattern of the word counts: every character that is not an ASCII letter, digit or
# underscore splits words, so non-ASCII letters separate words too.
NON_WORD_PATTERN = r"[^A-Za-z0-9_]+"
# White space of any kind: the characters that the pattern [\s\p{Z}] matches.
WHITE_SPACE = ("\t\n\x0b\f\r \xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(number: Column) -> Column:
    """A double as its shortest decimal text: no exponent, at least one digit after the point."""
    text = number.cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(digits, text)).otherwise(text)


def strip_ws(c) -> Column:
    """Trim leading and trailing white space of any kind (tabs, line breaks, Unicode spaces)."""
    return F.regexp_replace(_c(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def braced(c) -> Column:
    """True when the white-space-trimmed text begins with '{' and ends with '}'."""
    t = strip_ws(c)
    return t.startswith("{") & t.endswith("}")


def json_object(c) -> Column:
    """Parse text holding a single JSON object into a VARIANT; anything else gives null.

    Only the ends of the text are looked at for white space: a pattern would try every character.
    """
    t = F.trim(_c(c), F.lit(WHITE_SPACE))
    return F.when(t.startswith("{") & t.endswith("}"), F.try_parse_json(t))


def json_type(v: Column) -> Column:
    """The JSON type of a VARIANT value: 'OBJECT', 'ARRAY', 'STRING', 'BIGINT', 'DOUBLE', ..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_json_number(v: Column) -> Column:
    return json_type(v).isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def analyse(c) -> Column:
    """Search analyser: lower-cased maximal runs of Unicode letters and digits, in order."""
    return F.regexp_extract_all(F.lower(_c(c)), F.lit(TOKEN_PATTERN), 0)


def word_tokens(c) -> Column:
    """Case-kept words split at every non-word character; empty pieces dropped."""
    return F.filter(F.split(_c(c), NON_WORD_PATTERN), lambda x: x != "")
