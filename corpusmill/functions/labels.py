"""Label list parsing and label-map helpers."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Element that stands for "no label" in exported label lists.
NONE_LABEL = "NONE"

# One quoted string, and a list of them.
_QUOTED = r"""(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
LABEL_LIST = rf"(?s)\s*\[\s*(?:{_QUOTED}\s*(?:,\s*{_QUOTED}\s*)*+)?\]\s*"


def parse_label_list(c: str | Column) -> Column:
    """Parse a list literal such as ``['dairy', "SNACK"]`` into upper-case labels.

    The value is upper-cased and read as a JSON array that may use single quotes.
    Null, a bare word or anything else than a list of quoted strings gives an empty list; ``NONE``
    elements are removed.  Order and repeats are kept.
    """
    c = F.col(c) if isinstance(c, str) else c
    parsed = F.from_json(F.when(c.rlike(f"^{LABEL_LIST}$"), F.upper(c)), "array<string>", {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    cleaned = F.filter(parsed, lambda x: x.isNotNull() & (x != F.lit(NONE_LABEL)))
    return F.coalesce(cleaned, F.array().cast("array<string>"))


def rounded_above_cutoff(threshold: str) -> tuple[float, bool]:
    """Cut-off for "x rounded to two decimals is above ``threshold``".

    Rounding is half to even on the exact binary value of the double ``x``, as
    Python's ``round(x, 2)`` does.  The result ``(c, inclusive)`` means the test is
    ``x >= c`` when ``inclusive`` else ``x > c``, so it runs as a plain comparison.
    """
    t = Fraction(Decimal(threshold))
    mid = t + Fraction(1, 200)
    c = float(mid)
    exact = Fraction(c)
    if exact > mid:
        return c, True
    if exact < mid:
        return c, False
    hundredths = int(t * 100)
    return c, (hundredths + 1) % 2 == 0


def rounded_above(c: Column, threshold: str) -> Column:
    """True when ``c`` rounded to two decimals (half to even) exceeds ``threshold``."""
    cut, inclusive = rounded_above_cutoff(threshold)
    return c >= F.lit(cut) if inclusive else c > F.lit(cut)


def label_floor(n: int) -> str:
    """The score floor for a row with ``n`` labels: n / 100 rounded to two decimals."""
    return repr(round(n / 100, 2))


def rounded_above_floor(c: Column, n: Column, max_labels: int = 200) -> Column:
    """``round(c, 2) > round(n / 100, 2)`` for a per-row label count ``n``.

    The cut-offs for 0 to ``max_labels`` labels are worked out on the driver and
    looked up from a literal map; beyond that the floor exceeds every probability.
    """
    pairs = []
    for k in range(max_labels + 1):
        cut, inclusive = rounded_above_cutoff(label_floor(k))
        pairs += [F.lit(k), F.struct(F.lit(cut).alias("cut"), F.lit(inclusive).alias("inclusive"))]
    entry = F.try_element_at(F.create_map(*pairs), n)
    return (F.when(entry.isNull(), c > n / F.lit(100.0) + F.lit(0.005))
            .when(entry["inclusive"], c >= entry["cut"])
            .otherwise(c > entry["cut"]))
