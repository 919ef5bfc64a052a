"""Word and character statistics over lines of text.

A token is a piece of a line split on every single space (U+0020): case,
punctuation, accents and other white space stay inside tokens, and adjacent,
leading or trailing spaces give empty tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import explode_tokens
from rivulet.operators.aggregates import (bag_intersect, bag_union, count_by,
                                          most_common, singletons)
from rivulet.operators.ordered import row_numbers
from rivulet.session import use_utc
from rivulet.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "text_lines")


def count_words(lines: DataFrame, col: str = "value") -> DataFrame:
    """(word, count) over all tokens, empty token included, most frequent first
    then word ascending.  A null line gives no tokens."""
    counts = count_by(explode_tokens(lines, col, "word"), ["word"], "count")
    return counts.orderBy(F.col("count").desc(), F.col("word").asc())


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, count) over every line of text_lines, most frequent first."""
    return count_words(_lines(spark, data_dir))


def first_seen_singletons(lines: DataFrame) -> DataFrame:
    """Per file, words (non-empty tokens) that occur exactly once, numbered in
    the order they occur (line_no, then token position)."""
    tokens = explode_tokens(lines, "value", "word", keep=("file", "line_no"),
                            with_pos=True, drop_empty=True)
    once = singletons(tokens, ["file"], "word", ["line_no", "pos"])
    numbered = row_numbers(once, ["file"], ["line_no", "pos"], out="seq")
    return numbered.select("file", "seq", "word")


def word_singletons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, the words that occur once, numbered in order of appearance."""
    return first_seen_singletons(_lines(spark, data_dir))


def unique_characters(lines: DataFrame) -> DataFrame:
    """Per line, the code points that occur exactly once, with their 0-based
    index.  Computed inside each row: the (character, index) pairs are sorted
    and a character is unique when neither sorted neighbour repeats it, so
    there is no shuffle and the work per line is O(n log n)."""
    chars = F.regexp_extract_all(F.col("value"), F.lit("(?s)."), 0)
    pairs = F.array_sort(F.transform(chars, lambda c, i: F.struct(c.alias("ch"), i.alias("pos"))))
    n = F.size(F.col("_s"))

    def at(i):
        return F.get(F.col("_s"), i).getField("ch")

    keep = F.filter(F.sequence(F.lit(0), n - 1),
                    lambda i: ~F.coalesce(at(i - 1) == at(i), F.lit(False))
                    & ~F.coalesce(at(i + 1) == at(i), F.lit(False)))
    uniq = F.transform(keep, lambda i: F.get(F.col("_s"), i))
    return (lines.filter(F.col("value").isNotNull() & (F.length("value") > 0))
            .select("file", "line_no", pairs.alias("_s"))
            .select("file", "line_no", F.explode(uniq).alias("_u"))
            .select("file", "line_no", F.col("_u.pos").cast("int").alias("pos"),
                    F.col("_u.ch").alias("ch")))


def char_singletons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, the characters that occur once, with their code-point index."""
    return unique_characters(_lines(spark, data_dir))


def top_words(lines: DataFrame, n: int = 10) -> DataFrame:
    tokens = explode_tokens(lines, "value", "word", drop_empty=True)
    return most_common(tokens, "word", n).select(
        F.col("position").cast("int"), "word", "count")


def most_common_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent non-empty words with their position."""
    return top_words(_lines(spark, data_dir), 10)


def _numbered_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_tokens(_lines(spark, data_dir), "value", "word", keep=("line_no",), drop_empty=True)


def _on_odd_line() -> Column:
    return F.pmod(F.col("line_no"), F.lit(2)) == 1


def word_bag_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of odd lines against even lines: the smaller count of words on both."""
    return bag_intersect(_numbered_words(spark, data_dir), ["word"], _on_odd_line())


def word_bag_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of odd lines against even lines: the larger count of every word."""
    return bag_union(_numbered_words(spark, data_dir), ["word"], _on_odd_line())


# Reference SQL (DuckDB) stating each result over the text_lines table.

WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines WHERE value IS NOT NULL)
GROUP BY word ORDER BY count DESC, word
"""

MOST_COMMON_WORDS_SQL = """
WITH c AS (
  SELECT word, count(*) AS count
  FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines WHERE value IS NOT NULL)
  WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS position, word, count
FROM c ORDER BY count DESC, word LIMIT 10
"""

_HALVES = """
WITH t AS (SELECT line_no, unnest(string_split(value, ' ')) AS w
           FROM text_lines WHERE value IS NOT NULL),
a AS (SELECT w, count(*) AS c FROM t WHERE w <> '' AND ((line_no % 2) + 2) % 2 = 1 GROUP BY w),
b AS (SELECT w, count(*) AS c FROM t WHERE w <> '' AND ((line_no % 2) + 2) % 2 = 0 GROUP BY w)
"""

WORD_BAG_INTERSECT_SQL = _HALVES + """
SELECT a.w AS word, least(a.c, b.c) AS count FROM a JOIN b ON a.w = b.w
"""

WORD_BAG_UNION_SQL = _HALVES + """
SELECT coalesce(a.w, b.w) AS word, greatest(coalesce(a.c, 0), coalesce(b.c, 0)) AS count
FROM a FULL OUTER JOIN b ON a.w = b.w
"""

WORD_SINGLETONS_SQL = """
WITH s AS (SELECT file, line_no, string_split(value, ' ') AS toks
           FROM text_lines WHERE value IS NOT NULL),
t AS (SELECT file, line_no, unnest(toks) AS w, unnest(range(len(toks))) AS pos FROM s),
g AS (SELECT file, w, min(line_no) AS l, min(pos) AS p FROM t WHERE w <> ''
      GROUP BY file, w HAVING count(*) = 1)
SELECT file, CAST(row_number() OVER (PARTITION BY file ORDER BY l, p) AS INTEGER) AS seq,
       w AS word
FROM g
"""

CHAR_SINGLETONS_SQL = """
WITH c AS (SELECT file, line_no, regexp_extract_all(value, '(?s).') AS cs
           FROM text_lines WHERE value IS NOT NULL AND value <> ''),
t AS (SELECT file, line_no, unnest(cs) AS ch, unnest(range(len(cs))) AS pos FROM c)
SELECT file, line_no, CAST(min(pos) AS INTEGER) AS pos, ch
FROM t GROUP BY file, line_no, ch HAVING count(*) = 1
"""
