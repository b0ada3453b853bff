"""Encoding against the tiktoken library, and exact round trips."""

import random

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_same_ids_as_tiktoken(rank_file):
    own = byte_bpe.encoder(byte_bpe.read_ranks(rank_file))
    other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=own.transducer.ranks, special_tokens={})

    @settings(max_examples=400, deadline=None)
    @given(st.text() | st.text("etaoin shrdlu'\n  aA", max_size=60))
    def same(text):
        ids = list(own.encode(text))
        assert ids == other.encode_ordinary(text)
        for size in (1, 3):
            assert "".join(byte_bpe.decoded(ids, own.transducer.tokens, size)) == text

    same()
    for text in ("a" * 20_000, " " * 5000, "-=" * 3000, "<|endoftext|>"):
        assert list(own.encode(text)) == other.encode_ordinary(text)


def test_tables_stay_small(rank_file, monkeypatch):
    """Any number of distinct words leaves the encoder's tables within their bounds and its ids right."""
    for name, most in (("PIECES", 50), ("MOVES", 300), ("PAIRS", 200)):
        monkeypatch.setattr(byte_bpe, name, most)
    own = byte_bpe.Encoder(byte_bpe.read_ranks(rank_file))
    other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=own.transducer.ranks, special_tokens={})
    letters = random.Random(4)
    for _ in range(300):
        text = " ".join("".join(letters.choices("abcdefghijklmnopqrstuvwxyzéß", k=letters.randint(1, 40))) for _ in range(20))
        assert list(own.encode(text)) == other.encode_ordinary(text)
        made = own.transducer
        assert len(own) <= 50 and len(made.moves) <= 300 and len(made.pairs) <= 200 and len(made.states) <= 302


def test_packed_ids_and_text_from_one_pass(odd_docs, rank_file):
    packed = byte_bpe.with_ids(odd_docs, rank_file, packed=True, decoded_as="back", keep_text=False)
    assert "text" not in packed.columns
    ids = [list(np.frombuffer(r.ids, "<u4")) for r in packed.collect()]
    assert ids == [r.ids for r in byte_bpe.with_ids(odd_docs, rank_file).collect()]
    assert [r.back for r in packed.collect()] == [r.text or "" for r in odd_docs.collect()]


def test_odd_rows(odd_docs, rank_file):
    coded = byte_bpe.with_text(byte_bpe.with_ids(odd_docs, rank_file), rank_file)
    assert coded.where(F.coalesce("text", F.lit("")) != F.col("decoded")).count() == 0
    assert coded.count() == odd_docs.count()
    assert byte_bpe.with_ids(odd_docs.where(F.lit(False)), rank_file).count() == 0
