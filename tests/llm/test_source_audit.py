"""The divergence of sources equals a plain count over small, invented documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from flowlake.llm.source_audit import divergence

SCHEMA = "doc_id long, text string, lang string, source string, value string"


def plain(rows, least=3, top=200):
    counts, docs, whole, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in rows:
        text, lang, source = text or "", lang or "", source or ""
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups[lang].add(source)
        counts[lang, source].update(terms)
        whole[lang].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(own):
            size = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 1) // (size + len(kept)) for t in kept}

        q, p = shares(whole[lang]), {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources - {s}]
            typical = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", typical, top)):
                for rank, (value, item) in enumerate(sorted(found)[:most], 1):
                    out.append((lang, s, part, item.decode() if part == "term" else item, -value, rank))
    return sorted(out)


def test_divergence_equals_a_plain_count(spark):
    words = ["one", "two", "Three", "über", "ÜBER", "x1y", "_a_", "日本", "four"]
    rows = [(i, " ".join(words[(i * k + k) % (3 + i % 7)] for k in range(i % 11)), ("en", "de")[i % 5 == 0], f"s{i % 4}", "x")
            for i in range(60)]
    rows += [(7, "one two one\tzebra ZEBRA", "en", s, None) for s in ("s1", "s1", "s1", "s2", None)]  # copies in several sources
    rows += [(None, None, "en", "silent", "x"), (1, "", None, None, "x"), (2, "lonely words", "fr", "a", "x"), (2, "", "fr", "b", "x")]
    rows += [(3, "long " * 50_000, "en", "s3", "x")]
    got = divergence(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == plain(rows)


def test_only_the_most_typical_terms_are_listed(spark):
    rows = [(i, f"common w{'abcdefgh'[i % 8]}", "en", f"s{i % 2}", "x") for i in range(48)]
    got = divergence(spark.createDataFrame(rows, SCHEMA), top_terms=2).collect()
    assert sorted(map(tuple, got)) == plain(rows, top=2)


def test_an_empty_table_gives_no_rows(spark):
    assert divergence(spark.createDataFrame([], SCHEMA)).collect() == []
