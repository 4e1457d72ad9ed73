"""Parsers for the field types used in the text formats.

Spark's casts are more lenient than the formats (whitespace around ids, ``NaN``, ``1.5d``, dates without
leading zeros), so each parser pairs its cast with a regex that the text must match.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelane.functions.geometry import is_finite
from farelane.functions.times import read_time


class FieldParser(NamedTuple):
    """Parsing and validation rules for one field type.

    Attributes:
        shape: regex that the raw text must match.
        convert: converts matching text to a typed value.
        accepts: checks whether the converted value is valid. Never returns null.
        is_cheap: whether conversion is fast for any input, so lines can be filtered on the field before validation.
    """

    shape: str
    convert: Callable[[Column], Column]
    accepts: Callable[[Column], Column] = F.isnotnull
    is_cheap: bool = False

    def parse(self, text: Column) -> Column:
        """Parse a single field, returning null if it is malformed."""
        value = self.convert(text)
        return F.when(text.rlike(rf"\A{self.shape}\z") & self.accepts(value), value)


# The second pattern extends the first to allow single quotes around any digit.
_TIMESTAMP_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d"
_TIMESTAMP_WITH_QUOTES_PATTERN = _TIMESTAMP_PATTERN.replace("0", "'*0").replace(
    r"\d", r"'*+\d'*+"
)

# A 32-bit integer with an optional sign and no whitespace.
ID = FieldParser(r"[+-]?\d+", lambda text: text.try_cast("int").cast("bigint"))

# A finite decimal with optional sign, fraction and exponent. Surrounding whitespace is ignored.
NUMBER = FieldParser(
    r"[-+.0123456789eE \t]+",
    lambda text: text.try_cast("double"),
    lambda value: is_finite(value).eqNullSafe(True),
)
SPACE_DELIMITED_NUMBER = NUMBER._replace(shape=r"[-+.0123456789eE\t]+")

# A valid UTC timestamp formatted exactly as yyyy-MM-dd HH:mm:ss. The quoted variant allows single quotes anywhere.
TIMESTAMP = FieldParser(_TIMESTAMP_PATTERN, read_time)
QUOTED_TIMESTAMP = FieldParser(
    f"(?:'{_TIMESTAMP_PATTERN}'|{_TIMESTAMP_WITH_QUOTES_PATTERN})",
    lambda text: read_time(F.replace(text, F.lit("'"))),
)

# Seconds since the Unix epoch, as one to ten digits.
EPOCH_SECONDS = FieldParser(
    r"\d{1,10}", lambda text: F.timestamp_seconds(text.try_cast("bigint"))
)

# True for "true" (case-insensitive), false for anything else.
FLAG = FieldParser("[^,]*", lambda text: text.rlike(r"(?i)\Atrue\z"), is_cheap=True)

# True if a quoted status such as 'M' means occupied, i.e. its second character is not E.
QUOTED_STATUS = FieldParser(
    "[^,]{2,}+", lambda text: F.substring(text, 2, 1) != "E", is_cheap=True
)


def all_not_null(*values: Column | str) -> Column:
    """Check that all values are non-null."""
    return reduce(and_, map(F.isnotnull, values))
