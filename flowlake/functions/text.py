"""Column expressions on text: cleaning, keys, labels and message lines.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ASCII white space as the cleaner understands it: space, tab, newline,
# vertical tab, form feed, carriage return.
ASCII_WHITESPACE = " \t\n\x0b\f\r"

# Java regex pieces.  Spelled out instead of \s so that the meaning does not
# depend on the regex dialect.
_WS_CLASS = r" \t\n\x0B\f\r"
# Besides ASCII letters, digits and underscore, the cleaner keeps white space
# and these five marks: . , - ' "
# Letters and digits are listed, not given as ranges: Java finds a listed
# character with one table lookup, but tries ranges one after the other.
_ASCII_DROP = "[^" + ascii_letters + digits + "_" + _WS_CLASS + ".,'\"-]"
_UNICODE_DROP = r"[^\p{L}\p{N}_" + _WS_CLASS + ".,'\"-]"
_WS_RUN = "[" + _WS_CLASS + "]+"


def clean_text_col(column: Column, unicode_letters: bool = False) -> Column:
    """Delete disallowed characters, then collapse white-space runs to one space.

    Kept: ASCII letters and digits (any letter or digit with
    ``unicode_letters``), underscore, ASCII white space and ``. , - ' "``.
    No trimming and no case change; NULL stays NULL.  Applying it twice gives
    the same text as applying it once.
    """
    pattern = _UNICODE_DROP if unicode_letters else _ASCII_DROP
    return F.regexp_replace(F.regexp_replace(column, pattern, ""), _WS_RUN, " ")


def clean_text(df: DataFrame, columns: Iterable[str] | None = None,
               unicode_letters: bool = False) -> DataFrame:
    """Clean every top-level string column (or the named ones) in one select."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    }
    return df.select(*[
        clean_text_col(F.col(f"`{name}`"), unicode_letters).alias(name)
        if name in targets else F.col(f"`{name}`")
        for name in df.columns
    ])


def message_key(*columns: Column | str, sep: str = "_") -> Column:
    """Message key: the parts as text joined by ``sep``; NULL if any part is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(columns):
        if i:
            parts.append(F.lit(sep))
        parts.append((F.col(c) if isinstance(c, str) else c).cast("string"))
    return F.concat(*parts)


def label_missing(column: Column | str, label: str = "No Medal") -> Column:
    """Show NULL or empty text as ``label``; other values unchanged."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c.isNull() | (c == ""), F.lit(label)).otherwise(c)


def number_text(column: Column) -> Column:
    """A double as its shortest decimal text with at least one fraction digit.

    41 gives ``41.0``, 19.99 gives ``19.99`` and 0.0004 gives ``0.0004``.
    Only values beyond 20 digits before the point or 18 after it keep an exponent.
    """
    text = column.cast("double").cast("string")
    exact = text.try_cast("decimal(38,18)")
    plain = F.regexp_replace(F.translate(F.format_number(exact, 18), ",", ""), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E") & (exact.cast("double") == column.cast("double")),
                  plain).otherwise(text)


def iso_text(ts: Column) -> Column:
    """A timestamp as ISO 8601 text without zone.

    The fraction is six digits, or left out when it is zero:
    ``2026-03-02T10:15:30`` and ``2026-03-02T10:15:30.123456``.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(micros == 0, base).otherwise(
        F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
