"""Tokenising text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tokenize(text: Column, pattern: str = " ") -> Column:
    """Split on every occurrence of ``pattern`` (a single space by default).

    Case, punctuation and other white space stay inside tokens; adjacent,
    leading or trailing separators give empty tokens; null text gives null.
    """
    return F.split(text, pattern, -1)


def explode_tokens(df: DataFrame, text_col: str, out: str = "word",
                   keep: tuple[str, ...] | list[str] = (), with_pos: bool = False,
                   drop_empty: bool = False) -> DataFrame:
    """One row per token; ``with_pos`` adds the 0-based token position."""
    tokens = tokenize(F.col(text_col))
    if with_pos:
        out_df = df.select(*keep, F.posexplode(tokens).alias("pos", out))
    else:
        out_df = df.select(*keep, F.explode(tokens).alias(out))
    if drop_empty:
        out_df = out_df.filter(F.col(out) != "")
    return out_df
