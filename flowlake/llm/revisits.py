"""Fill in crawl records that say "not modified" from the response they refer to.

A revisit record has headers but no body.  An as-of join finds the latest
earlier full response of the same canonical URL; where the validators agree, the
revisit takes over its body and headers, updated by those headers that a
"not modified" answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a "304 Not Modified" answer may update.
UPDATED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Records of one URL are searched in slices of this many seconds, so no URL needs one task.
SLICE_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """The URL without scheme, ``www.``, default port, fragment and tracking parameters; the host in lower case."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\.", ""), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), "^$", "/")
    query = F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.startswith("utm_"))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def _lower_headers(headers: Column) -> Column:
    """Header entries with lower-case names; of names that differ only in case, the first."""
    entries = F.transform(F.coalesce(F.map_entries(headers), F.array()), lambda e: F.struct(
        F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.filter(entries, lambda e, i: F.array_position(F.transform(entries, lambda x: x["key"]), e["key"]) == i + 1)


def _header(entries: str, name: str) -> Column:
    return F.get(F.filter(entries, lambda e: e["key"] == name), F.lit(0))["value"]


def resolve_revisits(records: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row per revisit record: what it resolves to.

    ``records`` has ``record_id`` (unique), ``type`` ("response" or "revisit"),
    ``url``, ``captured_at``, ``status``, ``headers`` (a map), ``digest`` of the
    body, and ``body``.  Full responses have status 200.  Of two records of the
    same moment, the smaller id came first.

    Returns ``record_id``, ``url``, ``captured_at``, ``outcome``,
    ``response_id``, ``headers`` and ``body``.  The outcome is "resolved",
    "changed" (a validator differs), "unproven" (no validator on both sides) or
    "missing" (no earlier response); only "resolved" rows have the last three.
    An ETag counts without its weak mark, and goes before the modification
    date; a digest that differs always means "changed".  Records without a URL
    or a time are missing their response.
    """
    full = (F.col("type") == "response") & (F.col("status") == 200)
    slim = records.where(full | (F.col("type") == "revisit")).select(
        "record_id", "type", "url", "captured_at", "digest", canonical_url(F.col("url")).alias("site"),
        F.floor(F.unix_micros(F.col("captured_at").cast("timestamp_ltz")) / (slice_seconds * 1_000_000)).alias("slice"),
        _lower_headers(F.col("headers")).alias("entries"))
    slim = slim.withColumn("found", F.when(F.col("type") == "response", F.struct(
        "captured_at", "record_id", "digest", _header("entries", "etag").alias("etag"),
        _header("entries", "last-modified").alias("modified"))))
    within = Window.partitionBy("site", "slice").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    by_slice = Window.partitionBy("site").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (slim.where("site IS NOT NULL AND slice IS NOT NULL").groupBy("site", "slice")
               .agg(F.max("found").alias("newest"))
               .select("site", "slice", F.last("newest", ignorenulls=True).over(by_slice).alias("carried")))
    asked = (slim.withColumn("near", F.last("found", ignorenulls=True).over(within)).where("type = 'revisit'")
             .join(carried, ["site", "slice"], "left")
             .withColumn("was", F.when(F.col("site").isNotNull() & F.col("slice").isNotNull(), F.coalesce("near", "carried"))))
    strong = lambda tag: F.regexp_replace(tag, "^W/", "")
    same_tag = strong(_header("entries", "etag")) == strong(F.col("was.etag"))
    same_date = _header("entries", "last-modified") == F.col("was.modified")
    same_body = F.col("digest") == F.col("was.digest")
    agrees = F.coalesce(same_tag, same_date, same_body)
    outcome = (F.when(F.col("was").isNull(), "missing").when(~same_body | ~agrees, "changed")
               .when(agrees, "resolved").otherwise("unproven"))
    asked = asked.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "entries", "outcome",
        F.when(F.col("outcome") == "resolved", F.col("was.record_id")).alias("response_id"))
    stored = records.where(full).select(F.col("record_id").alias("response_id"), _lower_headers(F.col("headers")).alias("old"), "body")
    news = F.filter("entries", lambda e: e["key"].isin(*UPDATED))
    kept = F.filter("old", lambda e: ~F.array_contains(F.transform(news, lambda n: n["key"]), e["key"]))
    return asked.join(stored, "response_id", "left").select(
        "record_id", "url", "captured_at", "outcome", "response_id",
        F.when(F.col("response_id").isNotNull(), F.map_from_entries(F.concat(kept, news))).alias("headers"), "body")
