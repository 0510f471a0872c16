"""Corpus queries and jobs over the ``book_lines`` table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import text as ops
from ..operators import spelling, text_index
from ..sources.lines import read_lines as normalise_lines
from ..sources.lines import scan_text_files
from ..sources.reports import read_report, read_shards, write_report, write_sharded
from ..sources.staging import require_new, stage_table
from ..sources.tables import load_table, new_location


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``book, line_no, line`` with one trailing carriage return removed."""
    return normalise_lines(load_table(spark, tables_dir, "book_lines"))


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored line: ``book, line_no, line`` (one trailing CR removed)."""
    return lines(spark, tables_dir)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``book, line_no, pos, word`` for every token of every line."""
    return ops.tokenize(lines(spark, tables_dir))


def drop_empty_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are not empty; lines of spaces or tabs stay."""
    return ops.drop_empty_lines(lines(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n`` over the whole corpus, the empty token included."""
    return ops.word_count(lines(spark, tables_dir).select("line"))


def word_count_nonempty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over non-empty lines; the skipped-line count is observed.

    The observation is attached to the returned DataFrame's plan and holds the
    number of skipped lines after the caller's first action.
    """
    return ops.word_count_nonempty(lines(spark, tables_dir).select("line"), Observation("skipped_lines"))


def word_count_files(spark: SparkSession, path: str) -> DataFrame:
    """``word, n`` over a corpus delivered as plain text files under ``path``."""
    return ops.word_count(scan_text_files(spark, path).select("line"))


def count_empty_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of empty lines."""
    return ops.count_empty_lines(lines(spark, tables_dir).select("line"))


def most_frequent_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the most frequent token and its count (smallest word on a tie)."""
    return ops.most_frequent_word(lines(spark, tables_dir).select("line"))


def word_count_by_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``book, word, n``: token counts per book."""
    return ops.word_count_by_book(lines(spark, tables_dir))


def top_words_by_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``book, word, n, rank``: each book's ten most frequent tokens."""
    return ops.top_words_by_book(lines(spark, tables_dir), k=10)


def empty_lines_by_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``book, lines, empty_lines`` per book."""
    return ops.empty_lines_by_book(lines(spark, tables_dir))


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``tokens`` and ``distinct_words`` of the corpus."""
    return ops.vocabulary_size(lines(spark, tables_dir).select("line"))


def book_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``book, lines, tokens, max_chars`` per book."""
    return ops.book_line_stats(lines(spark, tables_dir))


def word_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely misspellings: rare words one edit away from a much more frequent word."""
    counts = stage_table(spelling.letter_words(lines(spark, tables_dir)), new_location(spark, "letter-words"))
    return spelling.spelling_variants(counts)


# ---------------------------------------------------------------- jobs


def word_count_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Count every token and write one sorted ``word<TAB>n`` report.

    Returns the counts, read from the table the report was written from.
    Writing into an existing ``output`` fails.
    """
    output = output or new_location(spark, "word-count")
    counts = word_count(spark, tables_dir)
    write_report(counts, output, "word", "n")
    return _report_rows(spark, output)


def word_count_files_job(spark: SparkSession, files: str, output: str) -> DataFrame:
    """As ``word_count_job``, for a corpus delivered as plain text files."""
    write_report(word_count_files(spark, files), output, "word", "n")
    return _report_rows(spark, output)


def word_count_sharded_job(
    spark: SparkSession, tables_dir: str, output: str | None = None, shards: int = 3
) -> DataFrame:
    """Count every token and write ``shards`` sorted shards, each word in one shard.

    Returns ``word, n, shard`` as read back from the shard files.
    """
    output = output or new_location(spark, "word-count-shards")
    write_sharded(word_count(spark, tables_dir), output, "word", "n", shards)
    back = read_shards(spark, output)
    return back.select(*_key_value("line", "word", "n"), F.col("shard").cast("int").alias("shard"))


@dataclass
class NonEmptyWordCount:
    """Result of ``word_count_nonempty_job``: the report location and skipped lines."""

    output: str
    empty_lines: int


def run_word_count_nonempty_job(spark: SparkSession, tables_dir: str, output: str) -> NonEmptyWordCount:
    """Count tokens of non-empty lines, write the report, return the skipped-line count.

    The empty lines are counted by an observation on the same scan that feeds
    the counts: the counts are first saved to a staging table (the action that
    completes the observation), then the report is written from that table.
    The number of skipped lines is written beside it, in ``<output>-skipped``.
    """
    observation = Observation("skipped_lines")
    counts = ops.word_count_nonempty(lines(spark, tables_dir).select("line"), observation)
    skipped = output.rstrip("/") + "-skipped"
    require_new(spark, output, skipped)
    staged = stage_table(counts, new_location(spark, "nonempty-counts"))
    empty = int(observation.get["empty_lines"])
    write_report(staged, output, "word", "n")
    write_report(spark.createDataFrame([("empty_lines", empty)], "name string, n long"), skipped, "name", "n")
    return NonEmptyWordCount(output=output, empty_lines=empty)


def word_count_nonempty_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Run ``run_word_count_nonempty_job`` and return the written counts."""
    output = output or new_location(spark, "word-count-nonempty")
    run_word_count_nonempty_job(spark, tables_dir, output)
    return _report_rows(spark, output)


def most_frequent_word_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the most frequent token as one ``word<TAB>n`` line and return it."""
    output = output or new_location(spark, "most-frequent-word")
    write_report(most_frequent_word(spark, tables_dir), output, "word", "n")
    return _report_rows(spark, output)


def corpus_index_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Save the corpus's word index and return it: ``word, book, line_no, positions``.

    ``operators.text_index`` looks up words and phrases in it.
    """
    output = output or new_location(spark, "corpus-index")
    text_index.write_index(lines(spark, tables_dir), output)
    return text_index.read_index(spark, output)


def write_report_query(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the corpus word counts as one report; return ``line_no, line`` read back."""
    output = output or new_location(spark, "report")
    write_report(word_count(spark, tables_dir), output, "word", "n")
    return read_report(spark, output)


def write_sharded_query(
    spark: SparkSession, tables_dir: str, output: str | None = None, shards: int = 3
) -> DataFrame:
    """Write the corpus word counts as shards; return ``shard, line_no, line``."""
    output = output or new_location(spark, "shards")
    write_sharded(word_count(spark, tables_dir), output, "word", "n", shards)
    return read_shards(spark, output)


def _key_value(line: str, key: str, value: str) -> list:
    # Split a report line on its last tab: keys may hold tabs, counts never do.
    pattern = r"(?s)^(.*)\t([^\t]*)\z"
    return [
        F.regexp_extract(line, pattern, 1).alias(key),
        F.regexp_extract(line, pattern, 2).cast("bigint").alias(value),
    ]


def _report_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select(*_key_value("value", "word", "n"))
