"""Licence scans on made-up documents; the phrases tested differ from those trained on."""

from __future__ import annotations

from flowlake.llm import licences

LINES = {
    "Licensed under CC BY-NC 3.1.": "cc-by-nc",
    "This work is licensed under the GNU General Public License, version 2.": "gpl",
    "Licensed under the Apache License, Version 1.1.": "apache",
    "This text is released under the MIT License.": "mit",
    "Licensed under the Mozilla Public License, version 2.0": "mpl",
    "CC BY 4.0": "cc-by",
    "Licensed under CC BY-SA 4.0.": "cc-by-sa",
    "This page is available under the Creative Commons Attribution 4.0 International licence.": "cc-by",
    "Distributed under the GNU GPL v3.": "gpl",
    "This library is free under the GNU Lesser General Public License, version 2.1.": "lgpl",
    "You may use it under the terms of the GNU Affero General Public License.": "agpl",
    "Dedicated to everyone under CC0 1.0.": "cc0",
    "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted.": "isc",
    "Licensed under the Apache\nLicense, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with it.": "apache",
    "His driving licence was lost in the river": "unknown",
    "copyright": "unknown",
    "Permission to land was given by the tower": "unknown",
}


def test_families_are_named(spark):
    rows = [(i, f"Some prose.\n{line}\nMore prose, apache and gnu.", "x") for i, line in enumerate(LINES)]
    rows += [(90, None, "x"), (91, "", "x"), (92, "word " * 30000 + ".\nReleased under the MIT License.", "x")]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string, notice string")).select(
        "doc.doc_id", "paragraph", "licence", "confirmed", "probability").collect()
    got = {r.doc_id: (r.paragraph, r.licence, r.confirmed) for r in found}
    want = {i: (1, f, f != "unknown") for i, f in enumerate(LINES.values())} | {92: (1, "mit", True)}
    assert len(found) == len(got) and got == want, found


def test_prose_has_no_rows(spark):
    lines = ["The general met the public in the library.", "This software is free for common use.", "She drove 2.0 miles by car.", "Made by ND and by 3 others."]
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "doc_id long, text string")
    assert licences.scan_licences(docs).collect() == []


def test_no_documents(spark):
    assert licences.scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
