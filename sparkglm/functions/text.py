"""String normalisation helpers that stay inside Spark's codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a label: ASCII white space and the
# no-break space U+00A0.
_EDGE_SPACE = r"^[\s ]+|[\s ]+$"


def clean_label(col: Column | str, case: str = "lower") -> Column:
    """Trim white space (including U+00A0) and fold case; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(c, _EDGE_SPACE, "")
    if case == "upper":
        return F.upper(trimmed)
    if case == "lower":
        return F.lower(trimmed)
    return trimmed
