"""Column expressions for comma-separated export lines.

Fields are trimmed and converted strictly: an integer field is an optional sign and digits,
a decimal field digits with an optional fraction. Anything else, such as ``NA``, an empty
field or ``NaN``, is null, so a line with a bad field can be dropped by one null test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_SHAPE = r"^[+-]?[0-9]+$"
DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# One CSV field per match: a double-quoted field (doubled quotes inside, running to its closing
# quote or, if there is none, to the end of the line) or an unquoted run without commas, each
# preceded by the start of the line or a comma. Possessive quantifiers keep the match of a very
# long quoted field from recursing.
CSV_FIELD = r'(?:^|,)(\s*"[^"]*+(?:""[^"]*+)*+(?:"\s*|$)|[^,]*)'


def as_integer(text: Column, kind: str = "long") -> Column:
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_SHAPE), t.try_cast(kind))


def as_decimal(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_SHAPE), t.try_cast("double"))


def csv_fields(line: Column) -> Column:
    """The raw fields of a CSV line, honouring double-quoted fields that hold commas."""
    return F.regexp_extract_all(line, F.lit(CSV_FIELD), 1)


def unquote(field: Column) -> Column:
    """Trim; strip the outer quotes of a quoted field and undouble inner quotes; trim again."""
    t = F.trim(field)
    opens = t.startswith('"')
    closed = opens & t.endswith('"') & (F.length(t) >= 2)
    body = (F.when(closed, F.substring(t, F.lit(2), F.length(t) - 2))
            .when(opens, F.substring(t, F.lit(2), F.length(t) - 1)))
    return F.trim(F.when(opens, F.replace(body, F.lit('""'), F.lit('"'))).otherwise(t))
