"""Substring join that avoids a cross join of texts and search terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_substring(
    texts: DataFrame, text_col: str, terms: DataFrame, term_col: str
) -> DataFrame:
    """Join each row of ``texts`` to the rows of ``terms`` it contains, once per occurrence.

    Each text is exploded into its substrings of every term length, which are then equi-joined to
    the terms. Both sides may be of any size: only the set of distinct term lengths is sent to
    every task. Substrings are taken from the UTF-8 bytes, where a byte match is also a character
    match and slicing costs the same at any offset in a long text.
    """
    terms = terms.withColumn("_piece", F.col(term_col).cast("binary"))
    term_lengths = terms.agg(F.collect_set(F.length("_piece"))).scalar()
    substrings = (
        texts.withColumns(
            {"_bytes": F.col(text_col).cast("binary"), "_lengths": term_lengths}
        )
        .withColumn("_length", F.explode("_lengths"))
        .filter("_length <= length(_bytes)")
        .withColumn(
            "_start", F.expr("explode(sequence(1, length(_bytes) - _length + 1))")
        )
        .select(*texts.columns, F.expr("substring(_bytes, _start, _length) AS _piece"))
    )
    return substrings.join(terms, "_piece").drop("_piece")
