"""The corpus tokenizing rule.

A line is split on U+0020 only, trailing empty pieces dropped (so an empty line
yields one empty token and a line of spaces yields none).  Each piece then loses
one final comma together with the whitespace around it (``'a,,'`` becomes
``'a,'``) and is stripped of U+0000..U+0020 at both ends.  Case, accents,
U+00A0 and other punctuation are kept, and the empty token is a word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .strings import split_dropping_trailing, strip_control_and_space

# A final comma with any whitespace around it, removed once from each piece.
TRAILING_COMMA_PATTERN = r"\s*,\s*$"


def line_pieces(line: Column) -> Column:
    """Array of raw space-separated pieces of a line (before cleaning)."""
    return split_dropping_trailing(line, " ")


def clean_piece(piece: Column) -> Column:
    """Turn one raw piece into a token.

    Pieces hold no spaces, so only a piece starting or ending with a control
    character needs stripping; the check on its first and last characters
    spares the common case the copies a trim makes.
    """
    without_comma = F.when(
        piece.contains(","), F.regexp_replace(piece, TRAILING_COMMA_PATTERN, "")
    ).otherwise(piece)
    edges = (F.substring(without_comma, 1, 1) < "!") | (F.substring(without_comma, -1, 1) < "!")
    return F.when(edges, strip_control_and_space(without_comma)).otherwise(without_comma)


def line_tokens(line: Column) -> Column:
    """Array of the cleaned tokens of a line."""
    return F.transform(line_pieces(line), clean_piece)
