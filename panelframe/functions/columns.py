"""Column expressions shared by the operators.

Each function returns a native Spark ``Column``; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """A column by exact name (names may hold dots, brackets or spaces)."""
    return F.col(f"`{name}`")


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values pass through."""
    return F.nanvl(c, F.lit(None).cast("double"))


def compact_date(c: Column, strict: bool = True) -> Column:
    """Day stored as the integer YYYYMMDD, as a date.

    ``strict`` raises on anything that is not a calendar day written in eight
    digits; otherwise it becomes null, for validation.
    """
    day = F.when(c.between(10000101, 99991231), F.try_to_date(c.cast("string"), "yyyyMMdd"))
    if not strict:
        return day
    wrong = F.raise_error(F.concat(F.lit("not a day: "), c.cast("string"))).cast("date")
    return F.when(c.isNotNull(), F.coalesce(day, wrong))


def spending_status(c: Column) -> Column:
    """-1 when missing, 0 when exactly zero, 1 for any other amount."""
    return F.when(c.isNull(), F.lit(-1)).when(c == 0, F.lit(0)).otherwise(F.lit(1))


def count_edges_at_or_below(c: Column, edges: Column) -> Column:
    """Bin of ``c`` given an array of ascending edges: the number of edges not
    above the value, so a value on an edge goes up.  Null stays null."""
    return F.when(c.isNotNull(), F.size(F.filter(edges, lambda e: e <= c)))


def quartile_label(c: Column, q1: Column, q2: Column, q3: Column, suffix: str = "SI") -> Column:
    """Low/Medium/High/VeryHigh by quartiles; a value on an edge goes down."""
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c <= q1, F.lit(f"Low_{suffix}"))
            .when(c <= q2, F.lit(f"Medium_{suffix}"))
            .when(c <= q3, F.lit(f"High_{suffix}"))
            .otherwise(F.lit(f"VeryHigh_{suffix}")))


def replace_first(c: Column, token: str, replacement: Column) -> Column:
    """``c`` with the first occurrence of ``token`` replaced (c must contain it)."""
    pos = F.instr(c, token)
    head = F.substring(c, F.lit(1), pos - 1)
    tail = F.substring(c, pos + len(token), F.lit(1 << 30))
    return F.concat(head, replacement, tail)


def escape_underscores(c: Column) -> Column:
    """Puts a backslash before every underscore (for typesetting)."""
    return F.replace(c, F.lit("_"), F.lit("\\_"))


def double_text(c: Column) -> Column:
    """A double as text in plain shortest form: ``0.5``, ``28597087.28``,
    ``3.0``, ``-0.0``, ``0.00012``; ``NaN`` for NaN.  From 1e20 on Spark's
    exponent form stays.

    Spark writes the shortest digits that give the number back, with an
    exponent if it is below 0.001 or from 10 million on; here the exponent is
    turned into the place of the decimal point.
    """
    java = c.cast("string")
    sign = F.regexp_extract(java, "^-", 0)
    digits = F.concat(F.regexp_extract(java, r"^-?(\d+)\.", 1),
                      F.regexp_replace(F.regexp_extract(java, r"\.(\d+)", 1), "^0$", ""))
    power = F.regexp_extract(java, r"E(-?\d+)$", 1).try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(digits, power + 1, F.lit("0"))
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(sign, whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return (F.when(power.isNull() | (F.abs(c) >= 1e20), java).when(power < 0, small).otherwise(large))


def value_text(c: Column, data_type: str) -> Column:
    """Value as text for frequency tables: integers without decimals, doubles
    by :func:`double_text`, strings unchanged, null stays null."""
    if data_type == "double" or data_type == "float":
        return double_text(c)
    if data_type in ("date", "timestamp", "timestamp_ntz"):
        return c.cast("string")
    return c.cast("string")


def log10_positive(c: Column) -> Column:
    """Base-10 logarithm, null unless the value is above 0."""
    return F.when(c > 0, F.log10(c))


def inline_rows(names, rows) -> Column:
    """A generator expression emitting one row per tuple of ``rows`` (each a
    tuple of Columns or plain values) under ``names``; used to turn one wide
    row into a long table without leaving the JVM."""
    def as_col(v):
        return v if isinstance(v, Column) else F.lit(v)
    return F.inline(F.array(*[
        F.struct(*[as_col(v).alias(n) for n, v in zip(names, r)]) for r in rows]))
