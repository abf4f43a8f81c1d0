"""Column expressions for text: missing values, sanitising, tokens and terms.

All of these are built-in Spark expressions, so they run inside whole-stage code
generation with no Python round trip.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that count as missing in exported extracts: empty and blank strings,
# the literal None, and the missing-value markers written by pandas and spreadsheets.
MISSING_VALUES = ["", " ", "None", "nan", "NaN", "NA", "N/A", "n/a", "NULL", "null", "<NA>", "#N/A"]

# White space as the sanitiser sees it: Unicode white space plus the ASCII
# information separators U+001C to U+001F.
WHITE_SPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"
WHITE_SPACE_CLASS = r"\s\x{1c}-\x{1f}"

# A word character: a Unicode letter, number or underscore.
WORD_CLASS = r"\p{L}\p{N}_"

# A token is a maximal run of word characters or one other non-space character.
TOKEN_BODY = rf"[{WORD_CLASS}]+|[^{WORD_CLASS}{WHITE_SPACE_CLASS}]"
TOKEN_PATTERN = rf"(?U){TOKEN_BODY}"

# Terms for frequency tables: maximal runs of two or more word characters.
TERM_PATTERN = rf"(?U)[{WORD_CLASS}]{{2,}}"

# Decimal commas between digits, matched left to right without overlap.
DECIMAL_COMMA = r"(?U)(\d+),(\d+)"

STATEMENT_SEPARATOR = " | "
STATEMENT_JOINER = ". "


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: str | Column) -> Column:
    """Null when the value is null or one of the missing-value markers."""
    c = col_of(c)
    return F.when(c.isin(MISSING_VALUES), F.lit(None).cast("string")).otherwise(c)


def normalise_decimals(c: str | Column) -> Column:
    """``18,1`` becomes ``18.1``; ``1,2,3`` becomes ``1.2,3`` (no overlapping matches)."""
    return F.regexp_replace(col_of(c), DECIMAL_COMMA, "$1.$2")


def collapse_white_space(c: str | Column) -> Column:
    """Trim, and replace each run of white space by one space."""
    return F.trim(F.regexp_replace(col_of(c), WHITE_SPACE_RUN, " "))


def join_statements(c: str | Column) -> Column:
    """Join ``' | '``-separated statements into sentences."""
    return F.replace(col_of(c), F.lit(STATEMENT_SEPARATOR), F.lit(STATEMENT_JOINER))


def coerce_code(c: str | Column, length: int = 13) -> Column:
    """Left-pad product codes with zeros, or keep their last ``length`` characters.

    ``lpad`` alone would cut long codes from the wrong end; null stays null.
    """
    c = col_of(c)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.length(c) < length, F.lpad(c, length, "0"))
            .otherwise(F.substring(c, -length, length)))


def word_pieces(c: str | Column) -> Column:
    """Pieces between single spaces; empty pieces are kept (``'a  b'`` has 3)."""
    return F.split(col_of(c), " ", -1)


def word_set(c: str | Column) -> Column:
    """Distinct pieces between single spaces, sorted, case-sensitive."""
    return F.array_sort(F.array_distinct(word_pieces(c)))


def terms(c: str | Column) -> Column:
    """Lower-cased terms of two or more word characters, in text order."""
    return F.regexp_extract_all(F.lower(col_of(c)), F.lit(TERM_PATTERN), 0)


def letter_runs(c: str | Column) -> Column:
    """Runs of two or more letters in the lower-cased text, in text order."""
    return F.regexp_extract_all(F.lower(col_of(c)), F.lit(r"\p{L}{2,}"), 0)


def tokens(c: str | Column) -> Column:
    """Tokens of a text in order (see ``TOKEN_PATTERN``)."""
    return F.regexp_extract_all(col_of(c), F.lit(TOKEN_PATTERN), 0)


def is_missing_text(c: str | Column) -> Column:
    return col_of(c).isNull() | col_of(c).isin(MISSING_VALUES)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def json_object(c: Column) -> Column:
    """The JSON object that makes up the whole of ``c`` as a variant, null for anything else.

    The parser ignores what follows a complete value, so the text is read as the first of two
    elements of an array, where it can be nothing but one value.
    """
    both = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), c, F.lit("\n,0]"))), "$", "array<variant>")
    return bind(both, lambda pair: bind(F.when(F.size(pair) == 2, F.get(pair, 0)), lambda first: F.when(
        F.schema_of_variant(first).startswith("OBJECT"), first)))
