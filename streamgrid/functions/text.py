"""Text expressions: space tokenising and line splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line) -> Column:
    """Tokens of a line split at every single space (U+0020), as an array.

    An empty line gives one empty token and a line of spaces gives none.
    Otherwise leading and inner empty tokens are kept and trailing ones
    dropped, so ``'a  b'`` gives ``a, '', b`` and ``'a  '`` gives ``a``.
    Tabs and every other character stay inside tokens; nothing is folded
    or normalised.
    """
    c = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(c)  # removes trailing U+0020 only
    return (F.when(c == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
