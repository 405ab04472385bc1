"""Find keywords in text without cross joining the texts and keywords.

A keyword matches anywhere in a text. '_' matches any single character and '%' any sequence of
characters; there is no escape character and matching is case-sensitive. A match is also *literal*
if the text contains the keyword verbatim. A null keyword matches nothing, an empty one everything.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    bool_or,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    regexp_like,
    regexp_replace,
    replace,
    sequence,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from loadloom.functions.columns import named
from loadloom.operators.projection import union_all

ANCHOR_BYTES = (4, 12)
UNANCHORED_PER_BLOCK = 10_000


class KeywordMatcher:
    """Matches text against a table's ``keyword`` column, using the same strategy at any scale.

    Each keyword is joined to the texts on a literal substring, its anchor, and the candidates are
    then checked against the full pattern. Keywords without four consecutive literal bytes would
    produce hot join keys, so they are checked directly against each text, in bounded-size blocks.
    """

    def __init__(self, keywords: DataFrame) -> None:
        keyword = col("keyword")
        distinct_df = keywords.select(keyword).dropna().distinct()
        patterns = distinct_df.select(
            keyword,
            _like_to_regex(keyword).alias("_regex"),
            _longest_literal(keyword).alias("_literal"),
        )
        has_anchor = octet_length("_literal") >= min(ANCHOR_BYTES)
        self._anchored = patterns.where(has_anchor)
        self._unanchored = patterns.where(~has_anchor)
        self._blocks = math.ceil(self._unanchored.count() / UNANCHORED_PER_BLOCK)

    def matching(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return the distinct rows that match any keyword, with an ``is_literal`` flag."""
        hits_by_row = self.hits(df, text_col).groupBy(*map(named, df.columns))
        return hits_by_row.agg(bool_or("is_literal").alias("is_literal"))

    def hits(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return each row once per matching ``keyword``, with an ``is_literal`` flag."""
        unanchored_dfs = [
            self._tried(df, text_col, block_no) for block_no in range(self._blocks)
        ]
        candidates = union_all(
            [_join_on_anchor(df, text_col, self._anchored), *unanchored_dfs]
        )
        is_literal = named(text_col).contains(col("keyword"))
        return candidates.where(
            is_literal | regexp_like(named(text_col), "_regex")
        ).select(*map(named, df.columns), "keyword", is_literal.alias("is_literal"))

    def _tried(self, df: DataFrame, text_col: str, block_no: int) -> DataFrame:
        """Pair each row with a block's unanchored keywords whose longest literal it contains."""
        block = pmod(xxhash64("keyword"), self._blocks)
        keyword_list = collect_list(struct("*")).alias("_block")
        block_df = (
            self._unanchored.where(block == block_no)
            .groupBy(block)
            .agg(keyword_list)
            .select("_block")
        )
        candidates = F.filter(
            "_block", lambda entry: named(text_col).contains(entry["_literal"])
        )
        with_keywords_df = df.withColumn("_block", block_df.scalar())
        return with_keywords_df.select("*", inline(candidates)).drop("_block")


def _join_on_anchor(df: DataFrame, text_col: str, keywords: DataFrame) -> DataFrame:
    """Join each row to the keywords whose anchor appears in its text."""
    literal = col("_literal").cast("binary")
    text_bytes = named(text_col).cast("binary")
    anchor_size = greatest(
        *(when(length(literal) >= size, size) for size in ANCHOR_BYTES)
    )
    anchored_df = keywords.withColumn(
        "_anchor", xxhash64(substring(literal, -anchor_size, anchor_size))
    )

    def hash_ngrams(size: int) -> Column:
        starts = sequence(lit(1), greatest(length("_raw") - size + 1, lit(1)))
        return transform(starts, lambda start: xxhash64(substring("_raw", start, size)))

    anchors = array_distinct(concat(*map(hash_ngrams, ANCHOR_BYTES)))
    exploded_df = df.withColumn("_raw", text_bytes).withColumn(
        "_anchor", explode(anchors)
    )
    return exploded_df.join(anchored_df, "_anchor").drop("_raw", "_anchor")


def _like_to_regex(keyword: Column) -> Column:
    """Convert to a regex, with an atomic group per '%'-separated part to prevent backtracking."""
    escaped = regexp_replace(keyword, r"[\p{Punct}&&[^_%]]", r"\\$0")
    parts = replace(translate(escaped, "_", "."), lit("%"), lit(")(?>.*?"))
    return concat(lit(r"(?s)\A(?>.*?"), parts, lit(")"))


def _longest_literal(keyword: Column) -> Column:
    """Return the keyword's longest substring without wildcards."""
    parts = split(keyword, "[_%]")
    by_length = transform(
        parts, lambda part: struct(octet_length(part), part.alias("run"))
    )
    return array_max(by_length)["run"]
