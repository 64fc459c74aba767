"""Joins against listing-sized tables.

A side such as the bucket listing is small next to the line tables but is not
bounded by anything: it grows with the number of files. It is broadcast only
after a count shows it under a row bound; above the bound the join is left to
a shuffle, where adaptive execution splits a hot key (one file holding a third
of all lines) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a per-file side may have and still be broadcast: a key of about a
# hundred characters and a few small columns keep this near 25 MB.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``side`` marked for broadcast when a count finds at most ``max_rows`` rows, else unchanged.

    The count reads only the columns ``side`` selects, so it costs one small
    job over a listing-sized table.
    """
    n = side.limit(max_rows + 1).count()
    return F.broadcast(side) if n <= max_rows else side
