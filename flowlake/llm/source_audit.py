"""How the words of each source differ from those of the other sources in its language.

Equal texts of a language are grouped first, with the number of copies that each
source holds, so that a text copied any number of times is split into terms
once.  Its counts and document frequencies are then added with these weights.
Two sources are compared on the terms that both hold.  All other terms of a
source have the same share in the other one, so they are added up by share.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.llm.frames import broadcast_measured, checkpointed, small_batches
from flowlake.sources.files import read_table

#: Terms that fewer documents of a language hold are left out.
LEAST_DOCUMENTS = 3
#: Terms listed for each source, from the most typical one on.
TOP_TERMS = 200
#: Counts that a task holds before it sends them on.
HELD_TERMS = 300_000

#: Terms are runs of ASCII letters, in lower case, and of all bytes of other characters.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    return text.encode("utf-8").translate(_TERM_BYTES).split()


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``lang``, ``text`` and ``copies`` (``source`` and ``n``), once for each text of a language.

    Only texts that occur again are moved to find their copies.
    """
    rows = docs.withColumn("name", F.sha2("text", 256))
    copies = (rows.groupBy("lang", "name", "source").agg(F.count("*").alias("n"))
              .groupBy("lang", "name").agg(F.sum("n").alias("all"), F.collect_list(F.struct("source", "n")).alias("copies"))
              .where("all > 1").drop("all"))
    copies = checkpointed(copies)
    names = broadcast_measured(copies.select("lang", "name"), ("lang", "name"))
    once = rows.join(names, ["lang", "name"], "left_anti").select(
        "lang", "text", F.array(F.struct("source", F.lit(1).cast("long").alias("n"))).alias("copies"))
    again = rows.join(names, ["lang", "name"], "left_semi").select("lang", "name", "text").distinct()
    return once.union(again.join(copies, ["lang", "name"]).select("lang", "text", "copies"))


def term_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the documents ``docs`` that hold it; keys may recur."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs = defaultdict(Counter), defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), own in counts.items():
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang] * len(own), "source": [source] * len(own), "term": [t.decode("utf-8") for t in own],
                    "n": list(own.values()), "docs": [docs[lang, source][t] for t in own]}, schema)
            counts.clear()
            docs.clear()

        for batch in batches:
            for lang, text, copies in zip(*(column.to_pylist() for column in batch.columns)):
                terms = terms_of(text)
                for copy in copies:
                    key, n = (lang, copy["source"]), copy["n"]
                    if n == 1:
                        counts[key].update(terms)
                        docs[key].update(set(terms))
                    else:
                        counts[key].update({t: k * n for t, k in Counter(terms).items()})
                        docs[key].update(dict.fromkeys(terms, n))
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield from flush()
        yield from flush()

    return small_batches(texts).mapInArrow(count, "lang string, source string, term string, n long, docs long")


def _share(n: str, size: str) -> Column:
    """Smoothed share of a term in parts of a billion, at least 1; decimals keep large counts exact."""
    return F.expr(f"CASE WHEN vocabulary > 0 THEN 1 + (1000000000BD * ({n} + 1)) div ({size} + vocabulary) END")


def _distance(p: str, q: str) -> str:
    return f"((({p}) - ({q})) * (({p}) - ({q}))) div ({q})"


def divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
               least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` compares the source with each other one of the language
    (``item``), part ``term`` names its most typical terms against the whole
    language.  ``value`` adds up (p - q)^2 / q, rounded down for each term, with p
    the share of the source and q that of the other side.  Sums are exact up to
    500 million terms a language.

    NULL in any of the three columns counts as empty text.  Repeated rows count
    each time.  A source without terms, or whose language has none, is still
    compared.  An empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                         for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    terms = checkpointed(
        term_counts(distinct_texts(rows)).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(F.sum("n").alias("everywhere"), F.sum("docs").alias("docs"),
                                     F.collect_list(F.struct("source", "n")).alias("held"))
        .where(F.col("docs") >= least_documents).drop("docs"))
    single = terms.select("lang", "term", "everywhere", F.inline("held"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("everywhere").alias("lang_size"))
    sizes = single.groupBy("lang", "source").agg(F.sum("n").alias("size"), F.count("*").alias("known"))
    groups = checkpointed(rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
                          .fillna(0).withColumn("none", _share("0", "size")))
    near = broadcast_measured(groups, ("lang", "source"))

    shares = single.join(near, ["lang", "source"]).withColumn("p", _share("n", "size"))
    typical = (shares.withColumn("q", _share("everywhere", "lang_size")).where("p > q")
               .select("lang", "source", F.col("term").alias("item"), F.expr(_distance("p", "q")).alias("value")))

    other = near.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"), F.col("known").alias("other_known"))
    apart = (F.col("source") != F.col("item"))
    by_share = shares.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("terms")).join(other, "lang").where(apart)
    neither = groups.join(other, "lang").where(apart)
    held = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "none")).alias("held"))
    both = (held.select("lang", "held", F.inline("held")).select(
        "lang", "source", "p", "none", F.explode("held").alias("o")).where("source != o.source"))
    value = (f"{_distance('p', 'o.p')} - {_distance('p', 'o.none')} - {_distance('none', 'o.p')} + {_distance('none', 'o.none')}")
    pairs = (both.select("lang", "source", F.col("o.source").alias("item"), F.expr(value).alias("value"))
             .union(by_share.select("lang", "source", "item", F.expr(f"terms * ({_distance('p', 'other_none')})")))
             .union(by_share.select("lang", "item", "source", F.expr(f"terms * ({_distance('other_none', 'p')})")))
             .union(neither.select("lang", "source", "item", F.expr(
                 f"coalesce((vocabulary - known - other_known) * ({_distance('none', 'other_none')}), 0)")))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    def ranked(part: str, found: DataFrame) -> DataFrame:
        return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked("pair", pairs).union(ranked("term", typical).where(F.col("rank") <= top_terms))


def run_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms most typical of each."""
    return divergence(read_table(spark, tables_dir, "documents"))
