"""DuckDB statements of what the corpus queries return, over the same tables.

Each constant is an independent statement of one query's result, written in
plain SQL; the tests run it on DuckDB and compare with the Spark query.
"""

# Lines with one trailing carriage return removed, and their tokens.
_LINES = r"""
lines AS (
  SELECT book, line_no, regexp_replace(line, '\r$', '') AS line FROM book_lines
)"""

_TOKENS = _LINES + r""",
pieces AS (
  SELECT book, line_no, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS arr
  FROM lines
),
raw_tokens AS (
  SELECT book, line_no, line, unnest(arr) AS piece, generate_subscripts(arr, 1) - 1 AS pos FROM pieces
),
tokens AS (
  SELECT book, line_no, line, pos,
         regexp_replace(regexp_replace(piece, '[\t\n\x0B\f\r ]*,[\t\n\x0B\f\r ]*$', ''),
                        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
  FROM raw_tokens
)"""

READ_LINES_SQL = "WITH" + _LINES + "\nSELECT book, line_no, line FROM lines"

DROP_EMPTY_LINES_SQL = "WITH" + _LINES + "\nSELECT book, line_no, line FROM lines WHERE line <> ''"

TOKENIZE_SQL = "WITH" + _TOKENS + "\nSELECT book, line_no, CAST(pos AS INTEGER) AS pos, word FROM tokens"

WORD_COUNT_SQL = "WITH" + _TOKENS + "\nSELECT word, count(*) AS n FROM tokens GROUP BY word"

WORD_COUNT_NONEMPTY_SQL = "WITH" + _TOKENS + "\nSELECT word, count(*) AS n FROM tokens WHERE line <> '' GROUP BY word"

COUNT_EMPTY_LINES_SQL = "WITH" + _LINES + "\nSELECT count(*) FILTER (WHERE line = '') AS empty_lines FROM lines"

MOST_FREQUENT_WORD_SQL = (
    "WITH" + _TOKENS + ",\nwc AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)\n"
    "SELECT word, n FROM wc ORDER BY n DESC, word LIMIT 1"
)

WORD_COUNT_BY_BOOK_SQL = "WITH" + _TOKENS + "\nSELECT book, word, count(*) AS n FROM tokens GROUP BY book, word"

TOP_WORDS_BY_BOOK_SQL = (
    "WITH" + _TOKENS + ",\nwc AS (SELECT book, word, count(*) AS n FROM tokens GROUP BY book, word),\n"
    "ranked AS (SELECT book, word, n, CAST(row_number() OVER (PARTITION BY book ORDER BY n DESC, word) AS INTEGER) AS rank FROM wc)\n"
    "SELECT book, word, n, rank FROM ranked WHERE rank <= 10"
)

EMPTY_LINES_BY_BOOK_SQL = (
    "WITH" + _LINES + "\nSELECT book, count(*) AS lines, count(*) FILTER (WHERE line = '') AS empty_lines "
    "FROM lines GROUP BY book"
)

VOCABULARY_SIZE_SQL = (
    "WITH" + _TOKENS + "\nSELECT count(*) AS tokens, count(DISTINCT word) AS distinct_words FROM tokens"
)

BOOK_LINE_STATS_SQL = (
    "WITH" + _TOKENS + ",\nper_book AS (SELECT book, count(*) AS tokens FROM tokens GROUP BY book)\n"
    "SELECT l.book, count(*) AS lines, coalesce(max(p.tokens), 0) AS tokens, "
    "CAST(max(length(l.line)) AS INTEGER) AS max_chars "
    "FROM lines l LEFT JOIN per_book p ON l.book = p.book GROUP BY l.book"
)

STREAMING_EMPTY_LINE_COUNT_SQL = (
    "WITH" + _LINES + "\nSELECT count(*) AS lines, count(*) FILTER (WHERE line = '') AS empty_lines FROM lines"
)

# The report file read back: one line per word, ascending UTF-8 byte order.
WORD_COUNT_REPORT_SQL = (
    "WITH" + _TOKENS + ",\nwc AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)\n"
    "SELECT row_number() OVER (ORDER BY word) AS line_no, word || chr(9) || CAST(n AS VARCHAR) AS line FROM wc"
)

CORPUS_INDEX_SQL = (
    "WITH" + _TOKENS + "\nSELECT word, book, line_no, list_sort(list(DISTINCT CAST(pos AS INTEGER))) AS positions "
    "FROM tokens GROUP BY word, book, line_no"
)

WORD_SPELLING_VARIANTS_SQL = r"""
WITH words AS (SELECT lower(unnest(regexp_extract_all(line, '[\p{L}\p{M}]+'))) AS word FROM book_lines),
counts AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT a.word, b.word AS variant, a.n, b.n AS variant_n
FROM counts a JOIN counts b ON a.n >= 10 * b.n AND abs(length(a.word) - length(b.word)) <= 1
WHERE damerau_levenshtein(a.word, b.word) <= 6  -- of bytes, so one character may count several times
  AND len(list_filter(range(0, length(a.word) + 1), lambda i: left(a.word, i) = left(b.word, i) AND (
    a.word[i+2:] = b.word[i+2:] OR a.word[i+2:] = b.word[i+1:] OR a.word[i+1:] = b.word[i+2:]
    OR (a.word[i+1] = b.word[i+2] AND a.word[i+2] = b.word[i+1] AND a.word[i+3:] = b.word[i+3:])))) > 0
"""
