"""Small helpers for writing column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def prevent_inlining(expr: Column) -> Column:
    """Wrap `expr` in a generator so it is not inlined into downstream filters and projections.

    Catalyst inlines a plain alias wherever a filter references it, which repeats an expensive parse for
    each reference. A generator acts as an optimization barrier.
    """
    return F.explode(F.array(expr))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(numerator, denominator).cast("double")
