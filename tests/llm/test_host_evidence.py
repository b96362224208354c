"""What hosts and markup add to the evidence of the texts themselves.  All texts and pages are made up for the tests."""

import os
import tempfile

from marginflow.llm import queries
from marginflow.llm.quality import judge_quality

GOOD = " ".join(f"word{i}" for i in range(80))


def test_a_bad_host_takes_its_good_documents_along(spark):
    bad = [(i, GOOD if i % 2 else "too short", "bad.example") for i in range(60)]
    others = [(100 + i, "too short" if i % 30 == 0 else GOOD, f"host{i // 30}.example") for i in range(300)]
    alone = [(500, GOOD, None), (501, None, None), (502, GOOD, "new.example"), (503, "too short", "new.example")]
    docs = spark.createDataFrame(bad + others + alone, "doc_id long, text string, source string")
    kept = {r.doc_id for r in judge_quality(docs).where("kept").collect()}
    assert kept == {d for d, text, _ in others + alone if text == GOOD}


def test_where_all_hosts_fail_documents_are_judged_alone(spark):
    docs = spark.createDataFrame([(i, GOOD if i % 2 else "too short", f"host{i % 7}.example") for i in range(140)],
                                 "doc_id long, text string, source string")
    assert judge_quality(docs).where("kept").count() == 70


def test_markup_and_address_decide_where_the_text_fits_two_languages(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(i, "alpha beta gamma", ("de", "en")[i % 2]) for i in range(20)], "doc_id long, text string, lang string").write.parquet(
        os.path.join(folder, "documents.parquet"))
    text = "<p>alpha beta gamma</p>"
    pages = [(1, f'<html lang="de">{text}', "http://a.first.uk/"), (2, text, "http://b.second.uk/"), (3, text, "http://c.third.at/x"),
             (4, f'<html lang="en">{text}', "http://d.fourth.de"), (5, None, None), (6, "<p>123</p>", "http://e.fifth.de/")]
    spark.createDataFrame(pages, "page_id long, html string, url string").write.parquet(os.path.join(folder, "pages.parquet"))
    found = {r.page_id: r for r in queries.page_languages(spark, folder).collect()}
    assert {i: found[i].language for i in (1, 2, 3, 4)} == {1: "de", 2: "en", 3: "de", 4: "en"}
    assert {i for i, r in found.items() if r.accepted} == {1, 2, 3, 4}
