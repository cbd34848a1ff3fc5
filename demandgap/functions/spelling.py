"""One form for all spellings of a value."""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Unicode white space.
_SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_form(text: str) -> str:
    """Without accents, in capitals, with single spaces inside and none at the ends."""
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
    return _SPACES.sub(" ", bare.upper()).strip(" ")


@F.arrow_udf(StringType())
def spelling_key(values: pa.Array) -> pa.Array:
    """``plain_form`` of each value. Spark has no Unicode decomposition, so apply it to distinct values."""
    return pa.array([None if text is None else plain_form(text) for text in values.to_pylist()], pa.string())
