"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.session import materialize as saved

__all__ = ["BLANKS", "bind", "saved", "unused", "words"]

# Characters that separate words: space and \t \n \v \f \r.
BLANKS = " \t\n\x0b\f\r"


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def words(text: Column) -> Column:
    """The runs of non-blank characters of ``text``; an empty array for null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]
