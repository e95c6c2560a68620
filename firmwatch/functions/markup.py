"""Plain-text extraction from accounts markup. Runs in Python because Spark cannot decode character references."""

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from firmwatch.functions.text import UNICODE_WHITESPACE

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""

# Matches all non-text markup. An unclosed construct extends to the end of the document.
NON_TEXT_PATTERN = re.compile(
    rf"""<(?:
        script(?=[\s/>]) {_ATTRIBUTES} (?<!/)> .*? (?:</script(?=[\s/>])[^>]*+>?|\Z)
      | style(?=[\s/>]) {_ATTRIBUTES} (?<!/)> .*? (?:</style(?=[\s/>])[^>]*+>?|\Z)
      | /?[a-z] {_ATTRIBUTES} >?
      | !-- .*? (?:-->|\Z)
      | !\[CDATA\[ .*? (?:\]\]>|\Z)
      | [!?/] [^>]*+ >?
    )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)

# Python rejects very long digit strings when parsing ints. Eight significant digits already exceed the Unicode range.
_LONG_NUMERIC_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def decode_char_refs(text: str) -> str:
    """Decode the HTML character references in ``text``."""
    return (
        html.unescape(_LONG_NUMERIC_REF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def strip_markup(payload: bytes | None) -> str:
    """Extract the text segments of a UTF-8 document, then decode, trim and join them with single spaces."""
    markup = (payload or b"").decode("utf-8", "replace")
    segments = (
        decode_char_refs(segment).strip(UNICODE_WHITESPACE)
        for segment in NON_TEXT_PATTERN.split(markup)
        if segment
    )
    return " ".join(filter(None, segments))


def strip_markup_column(payload: Column) -> Column:
    """Apply :func:`strip_markup` to a binary column using a pandas UDF."""

    @F.pandas_udf(StringType())
    def strip_batch(payloads: pd.Series) -> pd.Series:
        return payloads.map(strip_markup)

    return strip_batch(payload)
