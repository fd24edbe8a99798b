"""Line and item predicates.

Two line predicates recur and must not be confused:

* ``is_open``: the flag is 0 **or null**. The current selection rule uses it,
  because null is the default flag of a new line.
* ``is_received_open``: some quantity was received and the flag is exactly 0.
  The older rules use it, and it leaves lines with a null flag out.

Python's ``None != 1`` is true while SQL's is null, so "not equal to 1, null
included" is written with a null-safe comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_open(finalized: str = "finalized") -> Column:
    c = F.col(finalized)
    return (c == 0) | c.isNull()


def is_finalized(finalized: str = "finalized") -> Column:
    return F.col(finalized) == 1


def is_received_open(prefix: str = "") -> Column:
    return (F.col(prefix + "received_qty") > 0) & (F.col(prefix + "finalized") == 0)


def is_zero(qty: str = "item_qty") -> Column:
    """Exactly zero; a null quantity is not zero."""
    return F.col(qty) == 0


def not_one(flag: str) -> Column:
    """True when ``flag`` is anything but 1, null included."""
    return ~F.col(flag).eqNullSafe(F.lit(1))


def is_partial_receipt() -> Column:
    """Some, but not all, of the ordered quantity was received."""
    return (F.col("received_qty") > 0) & (F.col("received_qty") < F.col("ordered_qty"))


def finalized_label(finalized: str = "finalized", upper: bool = False) -> Column:
    """'Finalized' when the flag is 1, else 'Not Finalized' (0 and null alike)."""
    yes, no = ("FINALIZED", "NOT FINALIZED") if upper else ("Finalized", "Not Finalized")
    return F.when(F.col(finalized) == 1, F.lit(yes)).otherwise(F.lit(no))


def receive_status() -> Column:
    """Receipt status, tested in order: full, then partial, else none.

    0 received of 0 ordered counts as fully received; any null quantity falls
    through to 'Not Received'.
    """
    return (
        F.when(F.col("received_qty") >= F.col("ordered_qty"), F.lit("Fully Received"))
        .when(F.col("received_qty") > 0, F.lit("Partially Received"))
        .otherwise(F.lit("Not Received"))
    )
