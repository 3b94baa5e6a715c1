"""Threshold operators: band matching against a rule table, per-reading alerts.

A rule has inclusive lower and upper bounds on two measures; a sentinel
(-999) marks an absent bound.  Rule tables are normally tiny and are joined
by broadcast after their size is checked.  A larger rule table is matched by
an equi-join on blocks of the first measure instead, so readings are not
compared with every rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.functions.text import number_text
from flowlake.operators.relational import has_at_most

ABSENT_BOUND = -999
# Rule tables up to this many rows are broadcast.
MAX_BROADCAST_RULES = 1_000
# Larger tables are matched on the whole-number part of the first measure.  Values beyond
# this range count as its ends; blocks of 1, 2, 4, ... numbers cover it in this many sizes.
_LOWEST, _HIGHEST, _BLOCK_SIZES = -(2 ** 31), 2 ** 31 - 1, 32


@dataclass(frozen=True)
class Band:
    """One measure of a rule: the reading column and the rule's bound columns."""

    value: str
    lower: str
    upper: str


# The two measures of the alert rules and the columns holding their bounds.
SENSOR_BANDS = (
    Band("humidity", "humidity_min", "humidity_max"),
    Band("temperature", "temperature_min", "temperature_max"),
)


def _within(value: Column, lower: Column, upper: Column, sentinel: int) -> Column:
    # A NULL value fails any present bound; an absent bound always passes.
    return (((lower == sentinel) | (value >= lower))
            & ((upper == sentinel) | (value <= upper)))


def band_condition(values: dict[str, Column], rules: DataFrame, bands: Sequence[Band],
                   sentinel: int = ABSENT_BOUND) -> Column:
    cond = F.lit(True)
    for b in bands:
        cond = cond & _within(values[b.value], rules[b.lower], rules[b.upper], sentinel)
    return cond


def match_rules(df: DataFrame, rules: DataFrame, bands: Sequence[Band] = SENSOR_BANDS,
                sentinel: int = ABSENT_BOUND,
                max_broadcast_rules: int = MAX_BROADCAST_RULES) -> DataFrame:
    """One row per (input row, matching rule): the input's columns, then the rule's.

    Every present bound must hold inclusively.  Rule columns that clash with
    input columns are dropped from the rule side.
    """
    rule_cols = [c for c in rules.columns if c not in df.columns]
    if has_at_most(rules, max_broadcast_rules):
        r = F.broadcast(rules)
        values = {b.value: df[b.value] for b in bands}
        joined = df.join(r, band_condition(values, r, bands, sentinel), "inner")
        return joined.select(*[df[c] for c in df.columns], *[r[c] for c in rule_cols])
    return _match_rules_by_block(df, rules, bands, sentinel, rule_cols)


def _whole(value: Column) -> Column:
    """The whole-number part, within the range that blocks cover; NaN counts as the highest."""
    inside = F.greatest(F.least(value.cast("double"), F.lit(float(_HIGHEST))), F.lit(float(_LOWEST)))
    return F.when(value.isNotNull(), F.floor(inside))


def _block(size: Column, number: Column) -> Column:
    return F.struct(size.cast("int").alias("size"), number.cast("long").alias("number"))


def _match_rules_by_block(df: DataFrame, rules: DataFrame, bands: Sequence[Band],
                          sentinel: int, rule_cols: list[str]) -> DataFrame:
    """Equi-join on blocks of the first measure, then the exact band test.

    A rule's range is cut into the fewest aligned blocks of 1, 2, 4, ... whole
    numbers, at most two of each size, also when a bound is absent.  A reading
    lies in one block of each size, so it meets a rule once at most.  Nothing
    is asked of the data beforehand, which lets streams use it too.  Readings
    without the measure have a block of their own, for rules without bounds on it.
    """
    lead = bands[0]
    lower, upper = F.col(lead.lower), F.col(lead.upper)
    sizes = F.sequence(F.lit(0), F.lit(_BLOCK_SIZES - 1))
    start = F.when(lower == sentinel, _LOWEST).otherwise(_whole(lower)).cast("long")
    end = F.when(upper == sentinel, _HIGHEST).otherwise(_whole(upper)).cast("long") + 1

    def cut(k: Column) -> Column:
        width = F.pow(F.lit(2.0), k)
        first, last = F.ceil(start / width), F.floor(end / width)
        return F.filter(F.array(
            F.when((first < last) & (F.pmod(first, F.lit(2)) == 1), _block(k, first)),
            F.when((first < last) & (F.pmod(last, F.lit(2)) == 1), _block(k, last - 1))), lambda b: b.isNotNull())

    no_value = F.array(_block(F.lit(-1), F.lit(0)))
    ranges = F.flatten(F.transform(sizes, cut))
    unbounded = (lower == sentinel) & (upper == sentinel)
    r = rules.withColumn("__block", F.explode(F.when(unbounded, F.concat(ranges, no_value)).otherwise(ranges))).alias("r")
    value = _whole(F.col(lead.value))
    own = F.transform(sizes, lambda k: _block(k, F.floor(value / F.pow(F.lit(2.0), k))))
    keyed = df.withColumn("__block", F.explode(F.when(value.isNull(), no_value).otherwise(own)))
    values = {b.value: keyed[b.value] for b in bands}
    joined = keyed.join(r, (keyed["__block"] == r["__block"]) & band_condition(values, r, bands, sentinel), "inner")
    return joined.select(*[keyed[c] for c in df.columns], *[r[c] for c in rule_cols])


@dataclass(frozen=True)
class Threshold:
    """An alert band on one measure: values outside ``[low, high]`` raise an alert."""

    kind: str
    column: str
    low: float
    high: float
    template: str  # format_string template receiving the value text


def route_thresholds(df: DataFrame, thresholds: Sequence[Threshold],
                     keep: Sequence[str]) -> DataFrame:
    """0, 1 or 2 alert rows per reading: ``keep`` columns plus kind, value, message.

    Values strictly outside the band alert; the bounds themselves and NULL
    do not.  Built with ``explode`` over an array of conditional structs, so
    the whole routing is one projection.
    """
    alerts = F.array(*[
        F.when((F.col(t.column) < t.low) | (F.col(t.column) > t.high),
               F.struct(F.lit(t.kind).alias("kind"),
                        F.col(t.column).cast("double").alias("value"),
                        F.format_string(t.template, number_text(F.col(t.column))).alias("message")))
        for t in thresholds
    ])
    exploded = df.select(*keep, F.explode(F.filter(alerts, lambda a: a.isNotNull())).alias("__a"))
    return exploded.select(*keep, "__a.kind", "__a.value", "__a.message")
