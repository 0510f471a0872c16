"""A saved index of a corpus: for each word, where it stands.

The index is a Parquet table ``word, book, line_no, positions``, dealt into
``PARTS`` folders by a hash of the word and sorted by word within its files.
Looking up a word reads one folder, and of its files only the row groups whose
range of words can hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.tokens import line_pieces
from .text import tokenize

PARTS = 64
#: Tokens that one task sorts, about 100 bytes each, so that sorting stays in memory.
TASK_TOKENS = 1_000_000


def _part(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(PARTS)).cast("int")


def word_positions(lines: DataFrame) -> DataFrame:
    """``part, word, book, line_no, positions``: 0-based places of a word among a line's tokens.

    The tokens are range-partitioned by all of the key, so a word that makes up
    a tenth of the corpus spreads over many tasks, and grouping needs no second
    shuffle.  Tokens compress well, so tasks are sized by their number and not
    by the bytes shuffled.  Repeated rows of a line change nothing.
    """
    key = ["part", "word", "book", "line_no"]
    count = lines.agg(F.sum(F.size(line_pieces(F.col("line"))))).first()[0] or 0
    tasks = max(PARTS, -(-count // TASK_TOKENS))
    tokens = tokenize(lines).withColumn("part", _part(F.col("word"))).repartitionByRange(tasks, *key)
    return tokens.groupBy(*key).agg(F.array_sort(F.collect_set("pos")).alias("positions"))


def write_index(lines: DataFrame, path: str) -> None:
    """Build the index of ``lines`` (``book, line_no, line``) at a new ``path``."""
    word_positions(lines).sortWithinPartitions("part", "word", "book", "line_no").write.partitionBy("part").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole index: ``word, book, line_no, positions``."""
    schema = "word string, book string, line_no long, positions array<int>, part int"
    return spark.read.schema(schema).parquet(path).select("word", "book", "line_no", "positions")


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """``book, line_no, positions`` of one word, read from its part of the index."""
    index = spark.read.schema("word string, book string, line_no long, positions array<int>, part int").parquet(path)
    return index.filter((F.col("part") == _part(F.lit(word))) & (F.col("word") == word)).select("book", "line_no", "positions")


def find_phrase(spark: SparkSession, path: str, words: list[str]) -> DataFrame:
    """``book, line_no, positions`` where ``words`` follow each other; the position is the first one's."""
    if not words:
        raise ValueError("a phrase has at least one word")
    found = find_word(spark, path, words[0])
    for i, word in enumerate(words[1:], 1):
        begins = F.transform("positions", lambda p: (p - i).cast("int"))
        follows = find_word(spark, path, word).select("book", "line_no", begins.alias("begins"))
        found = found.join(follows, ["book", "line_no"]).select("book", "line_no", F.array_intersect("positions", "begins").alias("positions"))
        found = found.filter(F.size("positions") > 0)
    return found
