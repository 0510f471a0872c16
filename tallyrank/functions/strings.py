"""String helpers that reproduce the splitting rules of the input formats.

Raw records in this domain are split the way Java's ``String.split`` splits:
leading and inner empty pieces are kept, trailing empty pieces are dropped, an
empty string yields one empty piece and a string made only of delimiters yields
no pieces.  Spark's ``split`` keeps trailing empties, so the rule is rebuilt
here from ``rtrim`` and ``split``; everything stays a JVM expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set stripped from both ends of a token.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

def empty_string_array() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


def split_dropping_trailing(col: Column, delimiter: str) -> Column:
    """Split ``col`` on a one-character ``delimiter`` and drop trailing empty pieces.

    ``''`` gives ``['']``; ``',,'`` gives ``[]``; ``',a,,'`` gives ``['', 'a']``.
    A null input gives null, which ``explode`` turns into no rows.
    """
    if len(delimiter) != 1:
        raise ValueError("delimiter must be a single character")
    stripped = F.rtrim(col, F.lit(delimiter))
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", empty_string_array())
        .otherwise(F.split(stripped, re.escape(delimiter), -1))
    )


def split_keeping_all(col: Column, delimiter: str) -> Column:
    """Split on ``delimiter`` keeping every piece, trailing empty ones included."""
    return F.split(col, re.escape(delimiter), -1)


def drop_one_trailing_cr(col: Column) -> Column:
    """Remove a single trailing carriage return, as left behind by CRLF files."""
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)


def strip_control_and_space(col: Column) -> Column:
    """Strip characters U+0000..U+0020 from both ends (Java ``String.trim``)."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def count_pieces(col: Column, delimiter: str) -> Column:
    """Number of pieces ``split_dropping_trailing`` yields, without building them."""
    return F.size(split_dropping_trailing(col, delimiter))
