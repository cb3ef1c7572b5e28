"""Numbers read from text, and pace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or scientific number, optionally signed; no thousands separators,
# no decimal commas, no NaN or Infinity.
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_numeric(c) -> Column:
    """Spreadsheet text to a double; blanks, junk and 'NaN' become NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def pace(duration, distance) -> Column:
    """Minutes per unit of distance: (duration / 60) / distance, unrounded.

    NULL when either input is NULL or the distance is 0. Units are not converted.
    """
    return F.try_divide(_col(duration) / F.lit(60.0), _col(distance))
