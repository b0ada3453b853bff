"""Rule statistics, and verdicts on documents made for the test."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import quality

WORDS = "the of and boat harbour light stone river garden letter morning window table summer road".split()


def test_counts():
    text = "a b c d e\n\na b c d e\n#x $"
    counts = dict(zip(quality.COUNTS, quality.text_counts(text), strict=True))
    assert counts["n_words"] == 12 and counts["word_chars"] == 13 and counts["n_symbols"] == 2
    assert counts["n_dup_lines"] == 1 and counts["n_repeat_words"] == 10
    assert set(quality.text_counts(None)) == {0} == set(quality.text_counts(" \n "))


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    windows = [words[i : i + 5] for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    dup_lines = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup_lines, len(repeated)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "é", "#", "|", " ", " ", "\n", "\t", "\v", "\x1c", "\x85", "\xa0", "a b a b a b", "x\nx\n"]), max_size=40).map("".join))
def test_same_counts_as_a_plain_search(text):
    assert quality.text_counts(text)[:5] == plain_counts(text)


def test_forest_drops_unusual_and_keeps_good(make, spark):
    random.seed(4)

    def prose(n):
        return " ".join(random.choice(WORDS) for _ in range(n)).capitalize() + "."

    good = [(i, prose(random.randint(40, 300)), "a") for i in range(600)]
    bad = [(i, prose(120).replace(" ", "### "), "a") for i in range(600, 660)]
    labels = spark.createDataFrame([(i, int(i < 600)) for i in range(0, 660, 2)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.good_documents(make(good + bad), labels).collect()}
    assert len([i for i in kept if i < 600]) > 590 and len([i for i in kept if i >= 600]) < 6


def test_odd_rows(odd_docs, spark):
    nobody = spark.createDataFrame([], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.judged(odd_docs, nobody).collect()}
    assert found[1].kept and found[3].base_failed and not found[3].kept and found[None].n_words == 12
    assert quality.good_documents(odd_docs, nobody).columns == odd_docs.columns
    assert quality.judged(odd_docs.where(F.lit(False)), nobody).count() == 0
