"""Revisit records against a plain search, on made-up crawl records."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from flowlake.llm import revisits

SCHEMA = ("record_id long, type string, url string, captured_at timestamp, status int, "
          "headers map<string,string>, digest string, body string, site string")


def test_latest_earlier_response_is_found(spark):
    rng = random.Random(4)
    start = datetime(2026, 3, 2)
    urls = ["http://www.A.example/x#top", "https://a.example/x?utm_source=q", "http://b.example", "http://b.example:80/", None]
    rows = []
    for i in range(400):
        full, version = rng.random() < 0.3, rng.choice("abc")
        headers = rng.choice([{"ETag": version, "Date": str(i)}, {"etag": "W/" + version, "X-Own": "1"}, {}, None])
        rows.append((i, "response" if full else "revisit", rng.choice(urls), None if i % 97 == 0 else start + timedelta(hours=rng.randrange(200)),
                     rng.choice([200, 200, 500]) if full else 304, headers, rng.choice([None, version]), f"body {i}" if full else None, "x"))
    site = {urls[0]: 1, urls[1]: 1, urls[2]: 2, urls[3]: 2}
    got = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    low = lambda h: {k.lower(): v for k, v in (h or {}).items()}
    tag = lambda h: low(h).get("etag", "").removeprefix("W/") or None
    assert len(got) == sum(r[1] == "revisit" for r in rows)
    for r in rows:
        if r[1] != "revisit":
            continue
        old = [o for o in rows if o[1] == "response" and o[4] == 200 and r[2] and r[3] and o[3] and o[2]
               and site[o[2]] == site[r[2]] and (o[3], o[0]) < (r[3], r[0])]
        want, o = "missing", max(old, key=lambda o: (o[3], o[0]), default=None)
        if o:
            body = None if None in (r[6], o[6]) else r[6] == o[6]
            agrees = tag(r[5]) == tag(o[5]) if tag(r[5]) and tag(o[5]) else body
            want = "changed" if body is False or agrees is False else "resolved" if agrees else "unproven"
        assert got[r[0]].outcome == want, r
        if want == "resolved":
            merged = low(o[5]) | {k: v for k, v in low(r[5]).items() if k in revisits.UPDATED}
            assert (got[r[0]].response_id, got[r[0]].body, got[r[0]].headers) == (o[0], o[7], merged)
        else:
            assert got[r[0]].body is None and got[r[0]].headers is None
    assert revisits.resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_canonical_urls(spark):
    url = "HTTPS://WWW.Example.com:443/A/b?utm_x=1&q=2&&utm_y=3#f"
    assert spark.range(1).select(revisits.canonical_url(F.lit(url))).first()[0] == "example.com/A/b?q=2"
