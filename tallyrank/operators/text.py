"""Word counting over line tables.

Input is a DataFrame of lines with a ``line`` column (for books also ``book``
and ``line_no``), as produced by ``sources.lines.read_lines``.  Counting is a
plain ``groupBy``: Spark aggregates partially on every task before the
shuffle, so hot words such as the empty token cost one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.tokens import clean_piece, line_pieces
from .ranking import rank_within, top_k_overall


def is_empty_line(line: str = "line"):
    """True for zero-length lines; lines of spaces or tabs are not empty."""
    return F.col(line) == ""


def tokenize(lines: DataFrame, line: str = "line", keep: tuple[str, ...] | None = None) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and ``word``.

    ``keep`` defaults to ``book`` and ``line_no`` when present.
    """
    if keep is None:
        keep = tuple(c for c in ("book", "line_no") if c in lines.columns)
    exploded = lines.select(*keep, F.posexplode(line_pieces(F.col(line))).alias("pos", "_piece"))
    return exploded.select(*keep, F.col("pos").cast("int").alias("pos"), clean_piece(F.col("_piece")).alias("word"))


def words(lines: DataFrame, line: str = "line") -> DataFrame:
    """The ``word`` column of every token, nothing else (cheapest input to counts)."""
    exploded = lines.select(F.explode(line_pieces(F.col(line))).alias("_piece"))
    return exploded.select(clean_piece(F.col("_piece")).alias("word"))


def drop_empty_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Remove zero-length lines; lines of spaces, tabs or U+00A0 stay."""
    return lines.filter(~is_empty_line(line))


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """``word, n``: occurrences of every token, the empty token included."""
    return words(lines, line).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_nonempty(
    lines: DataFrame, observation: Observation | None = None, line: str = "line"
) -> DataFrame:
    """Word counts over non-empty lines, observing skipped lines in the same pass.

    When ``observation`` is given, ``observation.get['empty_lines']`` holds the
    number of skipped lines once an action has run on the result.
    """
    source = lines
    if observation is not None:
        source = lines.observe(
            observation, F.count_if(is_empty_line(line)).cast("bigint").alias("empty_lines")
        )
    return word_count(drop_empty_lines(source, line), line)


def count_empty_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row, ``empty_lines``: zero-length lines (0 on empty input)."""
    return lines.agg(F.count_if(is_empty_line(line)).cast("bigint").alias("empty_lines"))


def most_frequent_word(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row with the most frequent token; ties go to the smallest word.

    Empty input gives no rows.
    """
    top = top_k_overall(word_count(lines, line), [F.desc("n"), F.asc("word")], 1)
    return top.select("word", "n")


def word_count_by_book(lines: DataFrame, line: str = "line") -> DataFrame:
    """``book, word, n``: token occurrences per book."""
    tokens = lines.select("book", F.explode(line_pieces(F.col(line))).alias("_piece"))
    return (
        tokens.select("book", clean_piece(F.col("_piece")).alias("word"))
        .groupBy("book", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_words_by_book(lines: DataFrame, k: int = 10, line: str = "line") -> DataFrame:
    """``book, word, n, rank``: each book's ``k`` most frequent tokens."""
    counts = word_count_by_book(lines, line)
    return rank_within(counts, ["book"], [F.desc("n"), F.asc("word")], k).select("book", "word", "n", "rank")


def empty_lines_by_book(lines: DataFrame, line: str = "line") -> DataFrame:
    """``book, lines, empty_lines`` per book."""
    return lines.groupBy("book").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_empty_line(line)).cast("bigint").alias("empty_lines"),
    )


def vocabulary_size(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row: ``tokens`` (occurrences) and ``distinct_words``."""
    counts = word_count(lines, line)
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
    )


def book_line_stats(lines: DataFrame, line: str = "line") -> DataFrame:
    """Per book: ``lines``, ``tokens`` and ``max_chars`` (longest line, in code points)."""
    per_line = lines.select(
        "book",
        F.size(line_pieces(F.col(line))).alias("_tokens"),
        F.length(line).alias("_chars"),
    )
    return per_line.groupBy("book").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("_tokens").cast("bigint").alias("tokens"),
        F.max("_chars").cast("int").alias("max_chars"),
    )
