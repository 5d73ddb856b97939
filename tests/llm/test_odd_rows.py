"""Null and repeated keys, extra columns and letters of unusual case, on rows made up for the tests."""

from collections import Counter

from pyspark.sql import functions as F

from ledgerflow.llm import decontaminate, mixing, warc


def test_documents_are_cleaned_row_by_row(spark):
    item = "Это довольно длинный вопрос из проверочного набора"
    docs = spark.createDataFrame([(None, f"İ {item.upper()} и ответ", 1), (7, "a clean text", 2), (7, f"before {item} after", 3), (None, None, 4)],
                                 "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, item), (2, None)], "item_id int, text string")
    assert sorted(r.item_id for r in decontaminate.without_items(docs, items).collect()) == [2, 4]
    assert decontaminate.contaminated(docs, items).count() == 2


def test_mixture_repeats_rows_not_keys(spark):
    rows = [(None, f"w{i} one two", "a", i) for i in range(40)] + [(5, f"v{i} one two", "b", 40 + i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    taken = Counter(r["size"] for r in mixing.mixed(docs).collect())
    assert max(taken.values()) <= 3 and set(taken) <= set(range(80))
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_pages_without_a_key_are_archived(spark):
    pages = spark.createDataFrame([(None, "u", "x"), (3, "u", "x"), (None, None, None), (4, "u", "x")], "page_id long, url string, html string")
    got = sorted(((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived(pages).collect()), key=repr)
    assert got == sorted([(None, 1, "revisit", 3), (3, 1, "response", None), (None, 0, "response", None), (4, 1, "revisit", 3)], key=repr)
    assert warc.archived(pages.filter(F.lit(False))).count() == 0
