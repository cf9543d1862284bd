"""Label parsing as a native column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+$"


def binarize_label(target: Column | str) -> Column:
    """Exported label text to a 0/1 class.

    The text is read as a base-10 integer after trimming surrounding white
    space. An integer above zero is positive (so the neutral ``2`` counts as
    positive), zero or below negative;
    null, empty or non-integer text such as ``neg`` gives null. The test is
    made on the digits themselves, so integers of any length are handled
    without overflow.
    """
    c = F.col(target) if isinstance(target, str) else target
    s = F.regexp_replace(c, r"^\s+|\s+$", "")
    is_int = s.rlike(_INTEGER)
    positive = (~s.startswith("-")) & s.rlike("[1-9]")
    return (F.when(is_int & positive, F.lit(1))
            .when(is_int, F.lit(0))
            .otherwise(F.lit(None).cast("int")))
