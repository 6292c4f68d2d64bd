import textwrap

from retail_lake.llm import licence_scan
from tests.llm.corpus import documents, odd_texts


def test_licences_are_known_in_any_layout(spark):
    texts = {p.stem: p.read_text(encoding="utf-8") for p in licence_scan.TEXTS.glob("*.txt")}
    copies = [t.replace("<year>", "1999").replace("<copyright holders>", "A. N. Other").replace("\n\n", "\n * ").upper()
              for t in texts.values()]
    rows = licence_scan.find_licences(documents(spark, enumerate(copies)), licence_scan.known_texts(spark)).collect()
    assert {r["doc_id"]: r["licence"] for r in rows} == dict(enumerate(texts))
    longer = documents(spark, {1: texts["MIT"] + " And one more condition."})
    assert licence_scan.find_licences(longer, licence_scan.known_texts(spark)).first()["licence"] is None


def test_long_licences_are_known_at_any_line_width(spark):
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0"]
    copies = {}
    for name in names:
        terms = (licence_scan.TEXTS / f"{name}.txt").read_text(encoding="utf-8").partition("END OF TERMS AND CONDITIONS")[0]
        for width in (30, 47, 100, 10_000):
            fill = lambda part: part if "Copyright (C)" in part else textwrap.fill(part, width, break_long_words=False, break_on_hyphens=False)
            copies[len(copies)] = name, "\n\n".join(map(fill, terms.split("\n\n")))
    docs = documents(spark, {i: text for i, (_, text) in copies.items()})
    rows = licence_scan.find_licences(docs, licence_scan.known_texts(spark)).collect()
    assert {r["doc_id"]: r["licence"] for r in rows} == {i: name for i, (name, _) in copies.items()}


def test_notices_name_licences(spark):
    texts = {1: "Some code.\nReleased under the MIT Licence.\nReleased under the MIT License.",
             2: "# This file is distributed under the terms of the GNU General Public License, version 3.\nLicensed under CC BY-NC 4.0.",
             3: "He went under the mit of the license."}
    rows = licence_scan.find_licences(documents(spark, texts), licence_scan.known_texts(spark)).collect()
    assert {r["doc_id"]: r["notices"] for r in rows} == {1: ["MIT"], 2: ["CC-BY-NC-4.0", "GPL-3.0"], 3: []}


def test_odd_rows_and_empty_tables(spark):
    known = licence_scan.known_texts(spark)
    rows = licence_scan.find_licences(documents(spark, odd_texts()), known).collect()
    assert len(rows) == len(odd_texts()) and {r["licence"] for r in rows} == {None}
    assert licence_scan.find_licences(documents(spark, {}), known).count() == 0
