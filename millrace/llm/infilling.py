"""Fill-in-the-middle training texts.

A text is cut into a prefix, a middle and a suffix, and the middle is moved to the end, so that
a model learns to fill gaps.  Cuts fall between units: runs of letters, or single other
characters.  One match of ``(unit)*`` over the whole text keeps every repetition of its group,
so the ends of that group give the number of units and both cuts at once.
"""

from __future__ import annotations

import hashlib
import re
import struct

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive, as a unit never has to give back what it took.
UNITS = regex.compile(r"([A-Za-z]++|[^A-Za-z])*+")
MARKS = ("<P>", "<S>", "<M>")
RESULT = "struct<output: string, form: string, n: bigint, prefix_chars: bigint, middle_chars: bigint>"


def moved(text: str, key: str, seed: int, marks: tuple[str, str, str], plain: int, suffix_first: int) -> tuple:
    """``(output, form, n, prefix_chars, middle_chars)`` of one text; see ``with_infilling``."""
    one, two, three, four = struct.unpack(">4I", hashlib.sha256(f"{seed}:{key}".encode()).digest()[:16])
    ends = UNITS.fullmatch(text).ends(1)
    n = len(ends)
    if not text or three % 100 >= 100 - plain or any(m in text for m in marks):
        return text, "plain", n, None, None
    begin, end = (ends[i - 1] if i else 0 for i in sorted((one % (n + 1), two % (n + 1))))
    before, middle, after = marks[0] + text[:begin], marks[2] + text[begin:end], marks[1] + text[end:]
    form = "spm" if four % 100 < suffix_first else "psm"
    whole = after + before + middle if form == "spm" else before + after + middle
    return whole, form, n, begin, end - begin


def with_infilling(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    out: str = "infilling",
    seed: int = 1,
    marks: tuple[str, str, str] = MARKS,
    plain: int = 10,
    suffix_first: int = 20,
) -> DataFrame:
    """Add a struct ``(output, form, n, prefix_chars, middle_chars)`` for each whole text.

    ``form`` is ``psm`` (prefix, suffix, middle, each after its mark), ``spm`` (suffix first, in
    ``suffix_first`` percent of the moved texts) or ``plain`` (unchanged: ``plain`` percent, empty
    texts, and texts that hold a mark).  ``n`` counts units.  Lengths are in code points, and null
    for plain texts.  The choices follow from a hash of ``seed`` and ``key``, so reruns agree and
    rows with one key are cut alike.  A null text counts as empty, a null key as an empty one.

    Marks must begin and end with characters that they don't hold elsewhere, like ``<`` and ``>``.
    A task holds one batch of texts and the units of a single text.
    """

    @F.arrow_udf(RESULT)
    def move(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = (moved(t.as_py() or "", k.as_py() or "", seed, marks, plain, suffix_first) for t, k in zip(texts, keys, strict=True))
        columns = zip(*rows, strict=True) if len(texts) else [[]] * 5
        types = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
        names = ("output", "form", "n", "prefix_chars", "middle_chars")
        return pa.StructArray.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)

    return docs.withColumn(out, move(F.col(text), F.col(key).cast("string")))


def restored(infilling: str | Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that a struct of ``with_infilling`` was made from, by its output and form alone."""
    made = F.col(infilling) if isinstance(infilling, str) else infilling
    parts = F.split(made["output"], "|".join(map(re.escape, marks)))
    begin = F.when(made["form"] == "psm", parts[1]).otherwise(parts[2])
    end = F.when(made["form"] == "psm", parts[2]).otherwise(parts[1])
    return F.when(made["form"] == "plain", made["output"]).otherwise(F.concat(begin, parts[3], end))
