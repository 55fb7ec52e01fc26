"""Column expressions for the time gap, in seconds, logged with each event.

The two predicates differ intentionally: a gap that is missing or equal to the threshold ends a visit but does not
count as a session.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from clickrank.functions.values import nan_to_null
from clickrank.settings import VISIT_GAP_SECS


def minutes(secs: Column) -> Column:
    """Convert the gap to fractional minutes. Return null if it is null or NaN."""
    return nan_to_null(secs) / 60


def is_break(secs: Column, gap_secs: float = VISIT_GAP_SECS) -> Column:
    """Check whether the event ends a visit, meaning its gap is missing or at least the threshold."""
    return coalesce(nan_to_null(secs) >= gap_secs, lit(True))


def is_session(secs: Column, gap_secs: float = VISIT_GAP_SECS) -> Column:
    """Check whether the gap is present and strictly greater than the threshold."""
    return coalesce(nan_to_null(secs) > gap_secs, lit(False))
