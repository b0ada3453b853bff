"""All stages together, over documents with odd rows; texts and addresses are made up for the test."""

import random

import tiktoken
from pyspark.sql import functions as F
from tiktoken.load import load_tiktoken_bpe

import corpus_pipeline

WORDS = "the of and boat harbour light stone river garden letter morning window table summer road".split()


def test_good_documents_reach_the_end(make, odd_docs, spark, tmp_path, rank_file):
    random.seed(5)
    texts = [" ".join(random.choice(WORDS) for _ in range(90)) for _ in range(40)]
    rows = [(100 + i, text, "ab"[i % 2]) for i, text in enumerate(texts)]
    rows += [(200 + i, texts[i], "a") for i in range(5)]  # copies
    rows += [(300, " ".join([texts[0][:40]] * 20), "a"), (301, f"{texts[1][::-1]} write to ann.lee@example.org soon", "b")]
    make(rows).union(odd_docs).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids").collect()
    ids = {r.doc_id for r in found}
    assert ids and not ids & {3, 4, 6, 300}  # empty and repetitive texts go
    assert not ids & {2} or not ids & {1}  # one of each group of copies stays
    assert all(len(ids & {100 + i, 200 + i}) <= 1 for i in range(5))
    bpe = tiktoken.Encoding("ranks", pat_str=r"[\s\S]+", mergeable_ranks=load_tiktoken_bpe(rank_file), special_tokens={})
    back = {r.doc_id: bpe.decode(list(r.ids)) for r in found}
    assert all(back[100 + i] == texts[i] for i in range(5, 40) if 100 + i in back)
    assert "ann.lee" not in back.get(301, "")


def test_no_documents(odd_docs, spark, tmp_path):
    odd_docs.where(F.lit(False)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
