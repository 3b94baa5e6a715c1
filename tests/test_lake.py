"""Lake jobs on a small hand-built landing with awkward text, checked against
brute-force Python, plus reruns, a missing landing file and an unreadable table."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from flowlake.functions.text import clean_text
from flowlake.plans import lake
from flowlake.sources import files
from flowlake.sources.files import CSV_OPTIONS
from tests.conftest import assert_same, norm_rows

AS_OF = datetime(2026, 1, 5, 10, 0, 0)

BIO_SCHEMA = ("athlete_id long, name string, sex string, born string, height string, "
              "weight string, country string, country_noc string, description string, "
              "special_notes string")
# Made-up biographies: quotes, commas, newlines, tabs, a non-ASCII letter, empty text,
# NULLs, a row repeated exactly, a row that differs only in a removed character, and
# measures that are not numbers (as in real biographies, so those columns stay text).
BIO_ROWS = [
    (1, "Zoë Smith", "Female", "1990", "170", "60", "Norway", "NOR", 'said "hi", left', None),
    (2, "Ann\nLee", "Female", "", " 165.5 ", "55", "Canada", "CAN", "multi\n\nline", "a\tb"),
    (3, "Bob", "Male", None, "180", "80.5", "USA", "USA", None, None),
    (3, "Bob", "Male", None, "180", "80.5", "USA", "USA", None, None),
    (4, "Cy!", "Male", "1985", "1.9e2", "90", "Chile", "CHI", "ok", None),
    (4, "Cy", "Male", "1985", "1.9e2", "90", "Chile", "CHI", "ok", None),
    (5, "Di", "", "1970", "0", "70", "Peru", "PER", "", None),
    (6, "Ed", "Male", "1960", "175", "-5", "Peru", "PER", None, None),
    (7, "Flo", None, "1961", "160", "50", "Peru", "PER", None, None),
    (8, "Gus", "Male", "c. 1900", "6 ft", "60-70", "Peru", "PER", None, None),
]
RESULTS_SCHEMA = ("athlete_id long, edition string, edition_id long, country_noc string, "
                  "sport string, event string, result_id long, athlete string, pos string, "
                  "medal string, is_team_sport boolean")
RESULTS_ROWS = [
    (1, "2000 Summer", 1, "NOR", "Rowing", "Eights", 10, "Zoë Smith", "1", "Gold", True),
    (1, "2000 Summer", 1, "NOR", "Rowing", "Eights", 10, "Zoë Smith", "1", "Gold", True),
    (1, "2004 Summer", 2, "SWE", "Rowing", "Pairs", 11, "Zoë Smith", "2", "Silver", False),
    (2, "2004 Summer", 2, "CAN", "Judo, Open", 'Judo "A"', 12, "Ann", "DNS", None, False),
    (3, "2004 Summer", 2, "USA", "Rowing", "Eights", 13, "Bob", "3", "", None),
    (4, "2008 Summer", 3, "CHI", None, "X", 14, "Cy", "1", "Bronze", False),
    (5, "2008 Summer", 3, "PER", "Rowing", "X", 15, "Di", "1", "Gold", False),
    (6, "2008 Summer", 3, "PER", "Rowing", "X", 16, "Ed", "1", "Gold", False),
    (7, "2008 Summer", 3, "PER", "Judo", "Y", 17, "Flo", "4", "gold", False),
    (8, "2008 Summer", 3, "PER", "Judo", "Y", 20, "Gus", "6", None, False),
    (99, "2008 Summer", 3, "PER", "Judo", "Y", 18, "Nobody", "5", None, False),
    (None, "2008 Summer", 3, "PER", "Judo", "Y", 19, "Nobody", "5", None, False),
]


def _land(spark, root):
    for table, rows, schema in ((lake.BIO, BIO_ROWS, BIO_SCHEMA),
                                (lake.RESULTS, RESULTS_ROWS, RESULTS_SCHEMA)):
        (spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite")
         .options(**CSV_OPTIONS).csv(lake.landing_path(root, table)))


def _empty_to_null(rows):
    return [tuple(None if v == "" else v for v in r) for r in rows]


def _clean(v):
    if v is None:
        return None
    kept = "".join(ch for ch in v if (ch.isascii() and (ch.isalnum() or ch == "_"))
                   or ch in " \t\n\x0b\f\r.,-'\"")
    out, prev_ws = [], False
    for ch in kept:
        ws = ch in " \t\n\x0b\f\r"
        if ws and prev_ws:
            continue
        out.append(" " if ws else ch)
        prev_ws = ws
    return "".join(out)


def _silver(rows):
    seen, out = set(), []
    for r in _empty_to_null(rows):
        c = tuple(_clean(v) if isinstance(v, str) else v for v in r)
        if c not in seen:
            seen.add(c)
            out.append(c)
    return out


def _number(text):
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\f\r")
    try:
        if t and all(ch in "0123456789.-+eE" for ch in t) and not t.startswith("+"):
            return float(t)
    except ValueError:
        return None
    return None


def _gold(bio, results):
    groups = {}
    for r in results:
        for b in bio:
            if r[0] is None or r[0] != b[0]:
                continue
            w = float(b[5]) if b[5] is not None and b[5].isdigit() else None
            h = _number(b[4])
            if w is None or h is None or w <= 0 or h <= 0:
                continue
            key = (r[4], r[9], b[2], r[3])
            groups.setdefault(key, []).append((w, h))
    return [(k[0], k[1], k[2], k[3], sum(w for w, _ in v) / len(v), sum(h for _, h in v) / len(v),
             AS_OF) for k, v in groups.items()]


@pytest.fixture()
def landed(spark, scratch):
    root = f"{scratch}/lake"
    _land(spark, root)
    return root


def test_bronze_keeps_every_row_and_infers_types(spark, landed):
    counts = lake.landing_to_bronze(spark, landed)
    assert_same(counts, [(lake.BIO, len(BIO_ROWS)), (lake.RESULTS, len(RESULTS_ROWS))])
    bio = spark.read.parquet(lake.layer_path(landed, "bronze", lake.BIO))
    results = spark.read.parquet(lake.layer_path(landed, "bronze", lake.RESULTS))
    assert dict(bio.dtypes)["athlete_id"] == "bigint"
    assert {t for c, t in bio.dtypes if c != "athlete_id"} == {"string"}
    rtypes = dict(results.dtypes)
    assert rtypes["is_team_sport"] == "boolean"
    assert [rtypes[c] for c in ("athlete_id", "edition_id", "result_id")] == ["bigint"] * 3
    assert_same(bio, _empty_to_null(BIO_ROWS))
    assert_same(results, _empty_to_null(RESULTS_ROWS))


def test_bronze_with_declared_schema_matches_inferred(spark, landed):
    lake.landing_to_bronze(spark, landed)
    inferred = {t: spark.read.parquet(lake.layer_path(landed, "bronze", t)).collect()
                for t in lake.LAKE_TABLES}
    counts = lake.landing_to_bronze(
        spark, landed, schemas={lake.BIO: BIO_SCHEMA, lake.RESULTS: RESULTS_SCHEMA})
    assert_same(counts, [(lake.BIO, len(BIO_ROWS)), (lake.RESULTS, len(RESULTS_ROWS))])
    for table, rows in ((lake.BIO, BIO_ROWS), (lake.RESULTS, RESULTS_ROWS)):
        declared = spark.read.parquet(lake.layer_path(landed, "bronze", table))
        assert_same(declared, _empty_to_null(rows))
        assert_same(declared, [tuple(r) for r in inferred[table]])


def test_missing_landing_file_fails_with_declared_schema(spark, scratch):
    with pytest.raises(FileNotFoundError):
        lake.landing_to_bronze(spark, f"{scratch}/nothing-landed",
                               schemas={lake.BIO: BIO_SCHEMA, lake.RESULTS: RESULTS_SCHEMA})


def test_missing_landing_file_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        lake.landing_to_bronze(spark, f"{scratch}/nothing-landed")


def test_silver_cleans_then_dedupes(spark, landed):
    lake.landing_to_bronze(spark, landed)
    attrition = lake.bronze_to_silver(spark, landed)
    silver_bio, silver_results = _silver(BIO_ROWS), _silver(RESULTS_ROWS)
    assert_same(attrition, [
        (lake.BIO, len(BIO_ROWS), len(silver_bio), len(BIO_ROWS) - len(silver_bio)),
        (lake.RESULTS, len(RESULTS_ROWS), len(silver_results),
         len(RESULTS_ROWS) - len(silver_results))])
    got = spark.read.parquet(lake.layer_path(landed, "silver", lake.BIO))
    assert_same(got, silver_bio)
    names = {r.name for r in got.collect()}
    assert "Zo Smith" in names and "Ann Lee" in names and "Cy" in names and "Cy!" not in names
    assert_same(clean_text(got), [tuple(r) for r in got.collect()])


def test_gold_matches_brute_force_and_reruns_identically(spark, landed):
    audit = [tuple(r) for r in lake.lake_pipeline(spark, landed, AS_OF).collect()]
    expected = _gold(_silver(BIO_ROWS), _silver(RESULTS_ROWS))
    gold_path = lake.layer_path(landed, "gold", lake.GOLD)
    first = [tuple(r) for r in spark.read.parquet(gold_path).collect()]
    assert_same(spark.read.parquet(gold_path), expected)
    assert {r[2] for r in audit} == {"ok"}
    assert {(r[0], r[1]): r[3] for r in audit}[("gold", lake.GOLD)] == len(expected)
    again = lake.lake_pipeline(spark, landed, AS_OF)
    assert norm_rows([tuple(r) for r in spark.read.parquet(gold_path).collect()]) == norm_rows(first)
    assert norm_rows([tuple(r) for r in again.collect()]) == norm_rows(audit)
    assert spark.read.parquet(lake.layer_path(landed, "bronze", lake.BIO)).count() == len(BIO_ROWS)


def test_gold_is_ordered_by_keys_nulls_first(spark, landed):
    lake.landing_to_bronze(spark, landed)
    lake.bronze_to_silver(spark, landed)
    got = [tuple(r)[:4] for r in lake.silver_to_gold(spark, landed, AS_OF).collect()]

    def key(k):
        return tuple((v is not None, v or "") for v in k)

    assert got == sorted(got, key=key)


def test_gold_reports(spark):
    gold = spark.createDataFrame(
        [("Judo", None, "M", "PER"), ("Judo", "", "M", "PER"), ("Judo", "Gold", "F", None),
         ("Rowing", "Gold", "F", "NOR"), ("Rowing", "gold", None, "NOR"), (None, "Gold ", "M", ""),
         ("Boxing", "Silver", "M", "USA"), ("Archery", "Silver", "F", "USA"),
         ("Chess", "Bronze", "F", "USA"), ("Diving", "Bronze", "M", "USA")],
        "sport string, medal string, sex string, country_noc string")
    assert_same(lake.gold_summary(gold), [(10, 7, 5, 3)])
    dist = [tuple(r) for r in lake.medal_distribution(gold).collect()]
    assert dist == [("No Medal", 1), ("No Medal", 1), ("Bronze", 2), ("Gold", 2), ("Gold ", 1),
                    ("Silver", 2), ("gold", 1)]
    top = [tuple(r) for r in lake.top_sports(gold).collect()]
    assert top == [("Judo", 3), ("Rowing", 2), (None, 1), ("Archery", 1), ("Boxing", 1)]


def test_audit_reports_an_unreadable_table_and_goes_on(spark, landed):
    lake.landing_to_bronze(spark, landed)
    lake.bronze_to_silver(spark, landed)
    bad = lake.layer_path(landed, "gold", lake.GOLD)
    os.makedirs(bad)
    with open(f"{bad}/part-0.parquet", "w") as f:
        f.write("not parquet")
    rows = {(r.layer, r.table_name): r for r in lake.lake_audit(spark, landed).collect()}
    assert len(rows) == 5
    assert rows[("gold", lake.GOLD)].status == "error"
    assert rows[("gold", lake.GOLD)].row_count is None
    assert rows[("silver", lake.RESULTS)].status == "ok"
    assert rows[("silver", lake.RESULTS)].row_count == len(_silver(RESULTS_ROWS))
    assert rows[("bronze", lake.BIO)].column_count == 10


def test_stage_with_missing_input_stops(spark, landed):
    with pytest.raises(FileNotFoundError):
        lake.silver_to_gold(spark, landed, AS_OF)


def test_preview_rows_come_from_the_table(spark, scratch):
    path = f"{scratch}/t"
    df = spark.createDataFrame([(i % 3, f"r{i % 3}") for i in range(30)], "k long, v string")
    df.write.parquet(path)
    got = [tuple(r) for r in lake.preview_table(spark, path, 20).collect()]
    assert len(got) == 20 and all(r in {(0, "r0"), (1, "r1"), (2, "r2")} for r in got)
    assert lake.preview_table(spark, path, 50).count() == 30
    assert lake.preview_table(spark, path, 0).count() == 0


def test_large_csv_exports_are_cut_into_files(spark, scratch):
    """Fields with line breaks keep a file in one task, so no file may grow with the table."""
    rows = files.CSV_FILE_ROWS * 2 + 1
    table = spark.range(rows, numPartitions=1).selectExpr("id", "concat('a\n', id) AS text")
    files.csv_export(table, f"{scratch}/csv")
    back = files.csv_scan_typed(spark, f"{scratch}/csv", table.schema)
    assert len(back.inputFiles()) == 3
    assert back.exceptAll(table).isEmpty() and back.count() == rows
