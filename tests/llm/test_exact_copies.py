"""Groups of equal texts against a plain count, over one and over several batches."""

import hashlib
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from millrace.llm.exact_copies import add_batch, new_documents, open_index
from millrace.session import new_work_dir

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def plain(text):
    return (text or "").translate(LOWER)


def test_matches_a_plain_count(spark, make):
    texts = ["One", "oNE", "ÉTÉ", "été", "", None, " ", "İI", "x\0Y", "x\0y"]
    rows = [(i, texts[i % len(texts)], "a") for i in range(60)] + [(100 + i, "Hot text", "a") for i in range(900)]
    index = open_index(spark, new_work_dir(spark, "test"), buckets=4)
    found = {r.doc_id: r for r in add_batch(make(rows), index, "first").collect()}
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[plain(text)].append(i)
    assert len(found) == len(rows)
    for text, members in groups.items():
        for i in members:
            r = found[i]
            assert (r.keep_id, r.group_size, r.kept) == (max(members), len(members), i == max(members))
            assert bytes(r.digest) == hashlib.sha256(text.encode()).digest()


def test_batches_and_reruns(spark, make):
    path = new_work_dir(spark, "test")
    one, two = make([(1, "a", "s"), (2, "A", "s"), (3, "b", "s")]), make([(9, "a", "s"), (8, "c", "s"), (7, "C", "s"), (7, "C", "s")])

    def kept(docs, batch):  # opened anew each time, as a later session would
        return sorted((r.doc_id, r.keep_id) for r in add_batch(docs, open_index(spark, path), batch).where("kept").collect())

    assert kept(one, "one") == [(2, 2), (3, 3)]
    assert kept(two, "two") == [(8, 8)]
    assert kept(one, "one") == [(2, 2), (3, 3)]
    assert kept(two, "two") == [(8, 8)]
    assert open_index(spark, path).rows().count() == 3
    known = {r.doc_id: r.keep_id for r in add_batch(two, open_index(spark, path), "three").collect()}
    assert known == {9: 2, 8: 8, 7: 8}


def test_whole_documents_and_odd_rows(spark, odd_docs):
    index = open_index(spark, new_work_dir(spark, "test"), buckets=2)
    found = new_documents(odd_docs, index, "odd")
    assert found.columns == odd_docs.columns
    texts = [plain(r.text) for r in found.collect()]
    assert sorted(texts) == sorted({plain(r.text) for r in odd_docs.collect()})
    assert add_batch(odd_docs.where(F.lit(False)), index, "none").count() == 0


def test_new_rows_meet_the_index_in_place(spark, make):
    index = open_index(spark, new_work_dir(spark, "test"), buckets=4)
    add_batch(make([(1, "a", "s")]), index, "one")
    digests = spark.createDataFrame([(b"x",)], "digest binary")
    plan = digests.join(index.rows().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1
