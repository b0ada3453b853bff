"""Cuts and forms against a plain loop over units, and exact round trips."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm.infilling import MARKS, moved, restored, with_infilling


def by_loop(text, key):
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or any(m in text for m in MARKS) or h[2] % 100 >= 90:
        return text, "plain", n, None, None
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    before, middle, after = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return f"<S>{after}<P>{before}<M>{middle}", "spm", n, len(before), len(middle)
    return f"<P>{before}<S>{after}<M>{middle}", "psm", n, len(before), len(middle)


@settings(max_examples=500, deadline=None)
@given(st.text() | st.text("ab <PSM>é\n", max_size=40), st.integers())
def test_matches_a_loop(text, key):
    assert moved(text, str(key), 1, MARKS, 10, 20) == by_loop(text, key)


def test_round_trip(spark, make, odd_docs):
    more = [(i, f"Text {i}, <with> marks < P> and\nlines é😀\0", "a") for i in range(200)] + [(900, "holds <M> itself", "a"), (901, "ab " * 200_000, "a")]
    docs = make(more).union(odd_docs)
    made = with_infilling(docs).withColumn("back", restored("infilling")).collect()
    assert len(made) == docs.count()
    assert {r.infilling.form for r in made} == {"psm", "spm", "plain"}
    for r in made:
        assert r.back == (r.text or "")
        assert tuple(r.infilling) == by_loop(r.text or "", "" if r.doc_id is None else r.doc_id)
    assert with_infilling(docs.where(F.lit(False))).count() == 0
