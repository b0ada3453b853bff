"""Plain forms against the plain patterns, looser ones, and redaction; all data is made up."""

import random
import re
import time

from pyspark.sql import functions as F

from millrace.llm import personal_data as pd

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
)
PARTS = ["a@b.c", "@", "x.y", "+", "1", "12.3.4.5", "1.1.1.256", "4111 1111 1111 1111", " ", "-", "+1 (555) 123-4567", "é", "😀", "\n", "..", "%", "0"]


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (True, all(int(x) < 256 for x in m[0].split(".")) if kind == 1 else 0, 11 < len(digits) < 20 and luhn(digits), 8 < len(digits) < 16)[kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_plain_forms(make):
    random.seed(2)
    texts = ["".join(random.choices(PARTS, k=random.randint(0, 9))) for _ in range(3000)] + [None, "a" * 100_000, "1" * 50_000, "a@b.c " * 500]
    found = pd.with_personal_data(make([(i, t, "a") for i, t in enumerate(texts)])).select("text", "personal_data").collect()
    assert len(found) == len(texts)
    for text, spans in found:
        assert [tuple(s) for s in spans if s.order < len(pd.BASE)] == plain(text)


def test_many_matches_in_one_text(make):
    """Texts of up to a megabyte that are full of matches take time in proportion."""
    def text(n):
        return " ".join(f"a{i}@b.org, (212) 555-{1000 + i % 9000}, {i % 90 + 10}x" for i in range(n))

    def clean(n):
        begin = time.perf_counter()
        found = pd.redacted(make([(1, text(n), "a")])).first().text
        assert found == " ".join(f"[EMAIL], [LOCAL_PHONE], {i % 90 + 10}x" for i in range(n))
        return time.perf_counter() - begin

    clean(1000)
    small, large = clean(6000), clean(24_000)
    assert large < 4 * 2.5 * small


def test_looser_forms_and_redaction(make, odd_docs):
    rows = [(i, f"call me: (212) 555-{1000 + i} or jo{i} [at] mail [dot] com, not a@b.org", "a") for i in range(50)]
    clean = pd.redacted(make(rows)).select("text").distinct().collect()
    assert [r.text for r in clean] == ["call me: [LOCAL_PHONE] or [HIDDEN_EMAIL], not [EMAIL]"]
    same = pd.redacted(odd_docs)
    assert same.columns == odd_docs.columns and same.exceptAll(odd_docs).count() == 0
    assert pd.redacted(odd_docs.where(F.lit(False))).count() == 0


def test_ibans_with_letters_and_names_with_accents(make):
    # All made up, or printed as examples in public descriptions of the format.
    ibans = ["GB82 WEST 1234 5698 7654 32", "NL91ABNA0417164300", "IE29 AIBK 9311 5212 3456 78", "IT60 X054 2811 1010 0000 0123 456", "NO93 8601 1117 947"]
    names = ["Frau Müller", "Herr Schäfer", "Mme Élodie Lefèvre", "Frau Müller-Lüdenscheidt", "Mr O'Brien", "Sra Maria Núñez", "Herr Scha\u0308fer"]
    rows = [(i, f"IBAN: {x} IS mine", "a") for i, x in enumerate(ibans * 10)] + [(100 + i, f"name: {x}, here", "a") for i, x in enumerate(names * 10)]
    wrong = "item GB83 WEST 1234 5698 7654 32"
    found = pd.with_candidates(make([*rows, (999, wrong, "a")])).selectExpr("text", "inline(loose)").distinct().collect()
    spans = {r.text: (pd.KINDS[r.order], r.text[r.start : r.end], r.votes // 9) for r in found}
    assert spans == {
        **{f"IBAN: {x} IS mine": ("iban", x, 1) for x in ibans}, **{f"name: {x}, here": ("name", x, 1) for x in names},
        wrong: ("iban", wrong[5:], 0),
    }
    clean = pd.redacted(make(rows)).select("text").distinct().collect()
    assert {r.text for r in clean} == {"IBAN: [IBAN] IS mine", "name: [NAME], here"}
