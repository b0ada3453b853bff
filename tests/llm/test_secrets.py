"""The automaton's spans against the plain patterns; all credentials are made up."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import secrets

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PARTS = ["password", "TOKEN", "api_key", "secret", "=", ":", " ", "'", '"', "AKIA", "ABCDEFGHIJKLMNOP", "0123456789abcdef", "é", ",", "\n", "x.y"]


def plain(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=12).map("".join))
def test_same_spans_as_patterns(text):
    found = [s for s in secrets.scanner(secrets.RULES).spans(text) if s[0] in ("assign", "access", "hex")]
    assert found == plain(text)


JWT = r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"
PEM = "-----BEGIN [A-Z ]*PRIVATE KEY-----"


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["eyJ", ".", "a", "b-_", "0123456789", "eyJhbGciOi", "-----BEGIN ", "RSA ", "PRIVATE KEY", "-----", "é", " "]), max_size=14).map("".join))
def test_patterns_with_several_parts(text):
    found = [s for s in secrets.scanner(secrets.RULES).spans(text) if s[0] in ("jwt", "private_key")]
    plain = [(m.start(), 0, m.end()) for m in re.finditer(JWT, text) if len(m[0]) >= 30] + [(m.start(), 1, m.end()) for m in re.finditer(PEM, text)]
    assert found == [(("jwt", "private_key")[k], a, b) for a, k, b in sorted(plain)]


def test_states_across_blocks():
    text = "é" * (secrets.BLOCK // 2 - 5) + "0123456789abcdef" * 3 + " secret = " + "x" * secrets.BLOCK
    assert list(secrets.scanner(secrets.RULES).spans(text)) == [("hex", 32763, 32811), ("assign", 32812, len(text))]


@pytest.mark.parametrize("pattern", ["a(?:bc)?", "[ab]", "a[a-z]*z|bc"])
def test_unusable_patterns_are_refused(pattern):
    with pytest.raises(ValueError, match="hold"):
        secrets.searching(pattern)


def test_further_kinds_and_odd_rows(odd_docs):
    key = "ghp_" + "a1B2" * 9
    assert list(secrets.scanner(secrets.RULES).spans(f"é {key}")) == [("github", 2, 42)]
    found = secrets.with_secrets(odd_docs)
    assert found.count() == odd_docs.count() and found.where(F.size("secrets") > 0).count() == 0
