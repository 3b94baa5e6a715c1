"""Find credentials in texts, and link their parts: identifiers, secrets and endpoints.

Some parts give themselves away: a value assigned to a name like ``password``,
an ``AKIA`` access key, a long hexadecimal number.  Others, such as a user name,
a server or a random-looking string, are common and mean nothing alone.  Every
part has a scope, the text within reach of it, and a weak part is reported only
if the parts that complete it have it in theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.llm.frames import checkpointed
from flowlake.sources.files import read_table

#: Characters before and after a part that belong to its scope.
REACH = 200

_ASSIGNED = r"""["']? *[:=] *["']?"""
#: Parts that count alone: kind, pattern, the group that is measured and its least length.
CERTAIN = (
    ("assign", r"((?i:password|passwd|secret|token|api_?key))" + _ASSIGNED + r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
)
_KEY = "[A-Za-z0-9+/_-]"
#: Parts that need others near them.
WEAK = (
    ("user", r"\b(?i:user(?:name|_?id)?|login|account|client_?id)" + _ASSIGNED + r"[A-Za-z0-9@._-]{3,}", 0, 1),
    ("key", rf"(?<!{_KEY})(?={_KEY}*[0-9])(?={_KEY}*[a-z])(?={_KEY}*[A-Z]){_KEY}{{20,}}", 0, 1),
    ("endpoint", r"\b(?:[a-z][a-z0-9+.-]{1,20}://[A-Za-z0-9._-]+(?::[0-9]+)?"
                 r"|(?i:host(?:name)?|server|endpoint)" + _ASSIGNED + r"[A-Za-z0-9._-]{4,})", 0, 1),
)
KINDS = [kind for kind, *_ in CERTAIN + WEAK]
#: What a part of each kind is in a credential.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "user": "identifier", "key": "secret", "endpoint": "endpoint"}


def _matches(text: Column, pattern: str, group: int, least: int) -> Column:
    """Per match: the characters before it since the last one, its own, and whether it is long enough; NULL without any."""
    return F.when(text.rlike(pattern), F.zip_with(
        F.split(text, pattern, -1),
        F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("measured")),
        lambda before, match: F.struct(F.length(before).alias("before"), F.length(match["whole"]).alias("size"),
                                       (F.length(match["measured"]) >= least).alias("counts"))))


def _parts(found: DataFrame) -> DataFrame:
    """``row``, ``kind`` (its place in KINDS), ``start`` and ``stop`` of every part, in characters."""
    each = found.select("row", F.posexplode("matches").alias("kind", "own")).where("own IS NOT NULL")
    listed = each.select("row", "kind", F.posexplode("own").alias("n", "m")).where("m.size IS NOT NULL")
    so_far = Window.partitionBy("row", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum(F.col("m.before") + F.col("m.size")).over(so_far)
    return listed.select("row", "kind", "m", stop.alias("stop")).where("m.counts").select(
        "row", "kind", (F.col("stop") - F.col("m.size")).alias("start"), "stop")


def _linked(parts: DataFrame, reach: int) -> DataFrame:
    """The weak parts that others complete, found by joining each part to the scopes that hold its start.

    Scopes and parts meet in stretches of ``reach`` characters, so the work grows
    with the length of a text and not with the square of its parts.
    """
    role = F.element_at(F.array(*[F.lit(ROLES[k]) for k in KINDS]), F.col("kind") + 1)
    weak = parts.where(F.col("kind") >= len(CERTAIN)).select(
        "row", "kind", "start", "stop", role.alias("role"), F.floor(F.col("start") / reach).alias("stretch"))
    first, last = F.floor((F.col("start") - reach) / reach), F.floor((F.col("stop") + reach) / reach)
    scopes = parts.select("row", F.col("start").alias("a"), F.col("stop").alias("b"), role.alias("other"),
                          (F.col("kind") < len(CERTAIN)).alias("certain"), F.explode(F.sequence(first, last)).alias("stretch"))
    inside = F.col("start").between(F.col("a") - reach, F.col("b") + reach)
    near = weak.join(scopes, ["row", "stretch"]).where(inside).groupBy("row", "kind", "start", "stop", "role").agg(
        F.bool_or(F.col("other") == "identifier").alias("identifier"), F.bool_or(F.col("other") == "secret").alias("secret"),
        F.bool_or(F.col("certain") & (F.col("start") < F.col("b")) & (F.col("stop") > F.col("a"))).alias("known"))
    complete = (F.when(F.col("role") == "identifier", F.col("secret")).when(F.col("role") == "secret", F.col("identifier"))
                .otherwise(F.col("identifier") & F.col("secret")))
    return near.where(complete & ~F.col("known")).select("row", "kind", "start", "stop")


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", reach: int = REACH) -> DataFrame:
    """``key`` and ``spans`` (``start``, ``kind``, ``stop`` in characters), one row per row of ``docs``.

    Spans are sorted by start, then in the order of ``KINDS``.  A weak identifier
    needs a secret in reach, a weak secret an identifier, an endpoint both.  Weak
    parts inside a certain one are left out.  NULL and empty texts have no spans;
    repeated rows and rows without a key each get their own.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    found = checkpointed(docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), F.array(
        *[_matches(value, pattern, group, least) for _, pattern, group, least in CERTAIN + WEAK]).alias("matches")))
    parts = checkpointed(_parts(found))
    spans = (parts.where(F.col("kind") < len(CERTAIN)).union(_linked(parts, reach)).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "stop"))).alias("spans")))
    names = F.array(*[F.lit(k) for k in KINDS])
    named = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.element_at(names, s["kind"] + 1).alias("kind"),
                                                    s["stop"].alias("stop")))
    return found.select("key", "row").join(spans, "row", "left").select(
        "key", F.coalesce(named, F.array().cast("array<struct<start: bigint, kind: string, stop: bigint>>")).alias("spans"))


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: certain parts of credentials by kind, a digest of where they are, and the places of all parts."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    certain = [kind for kind, *_ in CERTAIN]

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in certain]
    return found.select(F.col("key").alias("doc_id"), *counts, F.sha2(listed(of(*certain)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
