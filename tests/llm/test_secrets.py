"""Credential parts in texts.  All names, passwords and keys here are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

from flowlake.llm.secrets import find_secrets, run_secret_scan

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain(text):
    """Certain parts, found by the rules as they are told: match first, then drop what is too short."""
    text = text or ""
    out = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    out += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(a, kind, b) for a, _, kind, b in sorted(out)]


def spans(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    return [[tuple(s) for s in r["spans"]] for r in find_secrets(docs, **options).orderBy("key").collect()]


def test_certain_parts_equal_a_plain_search(spark):
    pick = random.Random(5)
    pieces = ["password", "Secret", "api_key", "APIKEY", "token", "=", ": ", " ", "'", '"', "\n", "é", "𝄞", "AKIA", "ABCDEF0123456789",
              "0a1b2c3d4e5f", "hunter2!", "x", "==", "-", "deadbeef", "AKIAAKIA", "secret=token:abcdefgh"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(0, 40))) for _ in range(300)]
    texts += [None, "", "password=" + "q" * 100_000, "token: abcdef " * 5_000]
    certain = [[s for s in found if s[1] in ("assign", "access", "hex")] for found in spans(spark, texts)]
    assert certain == [plain(t) for t in texts]


def test_weak_parts_count_only_with_what_completes_them(spark):
    user, key, host = "login: mona", "Zx81Qw72Er63Ty54Ui45", "db://store.local:5432"
    near = f"{user}\n{key}\n{host}"
    far = f"{user}{' .' * 150}{key}{' .' * 150}{host}"
    kinds = [[k for _, k, _ in found] for found in spans(spark, [user, key, host, f"{user} {host}", f"{key} {host}", near, far])]
    assert kinds == [[], [], [], [], [], ["user", "key", "endpoint"], []]
    assert spans(spark, [near]) == [[(0, "user", 11), (12, "key", 32), (33, "endpoint", 54)]]
    assert [k for _, k, _ in spans(spark, [far], reach=1000)[0]] == ["user", "key", "endpoint"]


def test_a_certain_part_completes_a_weak_one_and_is_reported_once(spark):
    access, key = "AKIA" + "Q7" * 8, "Zx81Qw72Er63Ty54Ui45"
    assert spans(spark, [f"{access} {key}", f"user=ann token={key}"]) == [
        [(0, "access", 20), (21, "key", 41)], [(0, "user", 8), (9, "assign", 35)]]


def test_rows_without_keys_and_repeated_rows_keep_their_own_spans(spark):
    docs = spark.createDataFrame([(None, "token=abcdef"), (None, "x"), (1, "token=abcdef"), (1, "token=abcdef")], "doc_id long, text string")
    assert sorted(len(r["spans"]) for r in find_secrets(docs).collect()) == [0, 1, 1, 1]
    assert find_secrets(docs.limit(0)).collect() == []


def test_the_scan_of_a_table_counts_and_places_certain_parts(spark, scratch):
    texts = ["api_key: abcdef and AKIA" + "Z" * 16, None, "login=mona " + "0a" * 12]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    places = ["assign:0:15,access:20:40", "", "hex:11:35"]
    digests = [hashlib.sha256(p.encode()).hexdigest() for p in places]
    assert sorted(map(tuple, run_secret_scan(spark, scratch).collect())) == [
        (0, 1, 1, 0, digests[0], places[0]), (1, 0, 0, 0, digests[1], ""), (2, 0, 0, 1, digests[2], "user:0:10,hex:11:35")]
