"""Strict JSON checks as Spark column expressions.

``json_array_length`` stops at the end of the first array, so the text is wrapped twice: as
``[text]`` and as ``[text,0]``.  Text that closes the array early gives both the same length;
only a single value that uses up the whole text gives 1 and 2.  That parser tolerates single
quotes and raw control characters, which the strict ``try_parse_json`` does not; the latter in
turn refuses objects that repeat a key, which are valid JSON, so texts it refuses are searched
for what the former tolerates.  Most texts hold neither character and need no strict parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A private-use character on both sides of a quoted decimal; see decimals_as_text.
_MARK = "\uE000"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_INTEGER = r"-?[0-9]++(?![.eE])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_single_json(c: Column | str, parsed: Column | None = None) -> Column:
    """True when the text is exactly one JSON value (of any kind), with
    nothing but white space after it.  Never null.

    ``parsed`` may pass an already computed ``try_parse_json`` of the text.
    """
    text = _col(c)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    outside_strings = F.regexp_replace(text, r'"[^"\\\x00-\x1F]*+(?:\\.[^"\\\x00-\x1F]*+)*+"', "")
    strict = (~text.rlike(r"['\x00-\x1F]") | (F.try_parse_json(text) if parsed is None else parsed).isNotNull()
              | ~outside_strings.rlike("[\"']"))
    return F.coalesce((alone == 1) & (followed == 2) & strict, F.lit(False))


def is_json_object(c: Column | str, parsed: Column | None = None) -> Column:
    """True when the text is exactly one JSON object.  Never null."""
    text = _col(c)
    return is_single_json(text, parsed) & F.coalesce(text.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def decimals_as_text(c: Column | str) -> Column:
    """The text of a JSON object or array with every number that has a point or an exponent as a marked string.

    Parsers read such numbers as doubles, which turns ``2.10`` into ``2.1`` and ``1e3`` into
    ``1000.0``; as strings they keep their digits.  Take the marks off with :func:`without_marks`.
    """
    text = _col(c)
    passed = rf'\G((?:{_STRING}|[^"0-9-]|{_INTEGER})*+)'
    marked = F.regexp_replace(text, passed + r"(-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)", f'$1"{_MARK}$2{_MARK}"')
    # Few messages hold such a number; the others are not searched token by token.
    return F.when(text.rlike(r"[:,\[][ \t\r\n]*+-?[0-9]++[.eE]"), marked).otherwise(text)


def is_marked(text: Column) -> Column:
    """Whether a parsed text was a number that :func:`decimals_as_text` quoted."""
    return text.startswith(_MARK)


def without_marks(text: Column) -> Column:
    """The literal digits of numbers that :func:`decimals_as_text` quoted, also inside nested JSON; other text as it is."""
    for mark in (f'"{_MARK}"', f'"{_MARK}', f'{_MARK}"', _MARK):
        text = F.replace(text, F.lit(mark), F.lit(""))
    return text
