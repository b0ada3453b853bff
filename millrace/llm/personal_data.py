"""Personal data in texts, by weak supervision.

Exact patterns find the plain forms of e-mail and IP addresses, card and phone numbers; these
always count.  Looser patterns find further candidates, which may be anything.  Three
labellers vote on every candidate:

* the format: is it a strict form of its kind?
* a gazetteer: does it hold a known ending, prefix or given name?
* the context: which words stand before it?

Expectation maximisation estimates from the votes alone how far each labeller can be relied
on, and a logistic regression learns from these estimates to judge a candidate by its votes
and its kind.  Everything that reads texts is a DataFrame expression.  The estimates need only
the number of candidates for each pattern of votes, a few hundred rows however large the table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.storage import written

# A match begins where a run of its characters does, or where the last match ended. So runs
# without a match are read once, and the matches are those of the plain patterns.
_LOCAL = "[A-Za-z0-9._%+-]"
BASE = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
# Countries with IBANs, by the length of these.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV", 22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{names})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, names in IBAN_COUNTRIES.items())
# A word of a name in any script with capitals, as Müller-Lüdenscheidt or O'Brien.
_NAME = r"\p{Lu}\p{M}*+['\u2019]?+[\p{L}\p{M}]++(?:-\p{Lu}[\p{L}\p{M}]++)*+"
LOOSE = {
    "hidden_email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]{1,64}(?:\x20?(?:\.|[\[(](?:dot|DOT)[\])])\x20?[A-Za-z0-9-]{1,64}){1,5}",
    "local_phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "social_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])",
    "name": rf"(?<![\p{{L}}\p{{M}}])(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Sr|Sra)\.?\x20{_NAME}(?:\x20{_NAME})?+",
}
KINDS = (*BASE, *LOOSE)

STRICT = {
    "email": r"\.[A-Za-z]{2,}$",
    "ip": r"^(?!0)",
    "card": r"^[3-6]",
    "phone": r"^\+[1-9]",
    "hidden_email": r"(?:\.|[\])])\x20?[A-Za-z]{2,}$",
    "local_phone": r"^\(?[2-9]",
    "social_id": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
    "name": rf"\p{{L}}{{2}}\x20{_NAME}$",
}
# Endings of mail domains, private and public address blocks, card issuers, calling codes,
# countries with IBANs, and given names.
GAZETTEER = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|info|io|de|fr|es|it|nl|uk|eu|at|ch)$",
    "ip": r"^(?!0|127\.|22[4-9]\.|2[3-5][0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "hidden_email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|it|nl|uk|eu|at|ch)$",
    "local_phone": r"^\(",
    "social_id": r"^[0-7]",
    "iban": r"^(?:AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    "name": r"\b(?:Anna|Anne|Carlos|David|Elena|Emma|Eva|Hans|James|Jean|John|Jose|Julia|Karl|Laura|Luis|Maria|Marie|Mary|Max|Michael|Paul|Peter|Pierre|Robert|Sarah|Sofia|Thomas)\b",
}
FOR_IT = r"(?i)(?:mail|contact|kontakt|call|phone|telefon|t[ée]l|mobile|fax|address|adresse|name|card|karte|carte|tarjeta|visa|iban|konto|account|born|ssn|social)\W*\w*\W*$"
AGAINST_IT = r"(?i)(?:order|invoice|rechnung|facture|version|isbn|issn|part|item|serial|article|figure|table|page|ticket|ref)\W*\w*\W*$"
CONTEXT = 40
BLOCK = 128

_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out a single time however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(values: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` elements.

    An expression that appends to an array copies it each time. Within blocks that stays cheap, so
    a text may have any number of matches.
    """

    def cut(whole: Column) -> Column:
        last = F.floor((F.size(whole) - 1) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.slice(whole, i * BLOCK + 1, F.lit(BLOCK)))

    return _once(values, cut)


def _running_sums(lengths: Column) -> Column:
    """The sums of an array of numbers up to each element."""

    def sums(values: Column, begin: Column) -> Column:
        start = F.struct(begin.alias("at"), F.array().cast("array<int>").alias("all"))
        add = lambda d, x: F.struct((d["at"] + x).alias("at"), F.concat(d["all"], F.array(d["at"] + x)).alias("all"))
        return F.aggregate(values, start, add, lambda d: d["all"])

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda a, x: a + x))
        begins = F.concat(F.array(F.lit(0)), sums(totals, F.lit(0)))
        return F.flatten(F.zip_with(blocks, F.slice(begins, F.lit(1), F.size(blocks)), sums))

    return _once(_blocks(lengths), joined)


def _found(text: Column, pattern: str) -> Column:
    """The matches with their places in code points and the characters before them."""

    def spans(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(values))
        ends = _running_sums(F.zip_with(gaps, values, lambda g, v: F.char_length(g) + F.char_length(v)))
        near = F.zip_with(gaps, values, lambda g, v: F.struct(F.right(g, F.lit(CONTEXT)).alias("before"), v.alias("value")))

        def span(x: Column, end: Column) -> Column:
            begin = end - F.char_length(x["value"])
            return F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value"), x["before"].alias("before"))

        return F.when(F.size(values) > 0, F.zip_with(near, ends, span)).otherwise(F.array().cast(_SPANS))

    return _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)


def _luhn(digits: Column) -> Column:
    """Whether at most 19 digits pass the Luhn check."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.char_length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.char_length(digits) - 1), F.lit(0), add) % 10 == 0


def _mod97(iban: Column) -> Column:
    """Whether an IBAN's check digits are right: moved to its end with the country, and with
    letters as 10 to 35, it leaves 1 when divided by 97."""

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substr(iban, F.pmod(i + 4, F.char_length(iban)) + 1, F.lit(1)))
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(0), F.char_length(iban) - 1), F.lit(0), add) == 1


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return _once(digits, lambda d: F.when(F.char_length(d).between(12, 19), _luhn(d)).otherwise(False))
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    return F.lit(True)


def _votes(kind: str, span: Column) -> Column:
    """Format, gazetteer and context: 1 for, 0 against, 2 without an opinion."""

    def yes(pattern: str) -> Column:
        return span["value"].rlike(pattern).cast("int")

    context = F.when(span["before"].rlike(FOR_IT), 1).when(span["before"].rlike(AGAINST_IT), 0).otherwise(2)
    strict = _once(F.replace(span["value"], F.lit(" "), F.lit("")), _mod97).cast("int") if kind == "iban" else yes(STRICT[kind])
    return strict * 9 + yes(GAZETTEER[kind]) * 3 + context


def _candidates(text: Column, kind: str) -> Column:
    """``(start, order, end, votes)`` for each candidate of a kind."""
    spans = _found(text, (BASE | LOOSE)[kind])
    if kind in BASE:
        spans = F.filter(spans, lambda s: _valid(kind, s["value"]))
    order = KINDS.index(kind)
    found = F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), _votes(kind, s).alias("votes"))
    )
    if kind in NEEDS:
        return F.when(F.contains(text, F.lit(NEEDS[kind])), found).otherwise(F.array().cast("array<struct<start:int,order:int,end:int,votes:int>>"))
    return found


def with_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base`` and ``loose``, the candidates of each whole text; null counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumn("base", F.sort_array(F.concat(*[_candidates(whole, k) for k in BASE])))

    def apart(s: Column, blocks: Column) -> Column:
        def meets(b: Column) -> Column:
            return (b["start"] < s["end"]) & (s["start"] < b["end"])

        return ~F.exists(blocks, lambda b: meets(b) & F.exists(b["spans"], meets))

    # Blocks of plain forms with the stretch that each covers, so that few forms are looked at.
    stretches = F.transform(
        _blocks(F.col("base")), lambda b: F.struct(F.array_min(b["start"]).alias("start"), F.array_max(b["end"]).alias("end"), b.alias("spans"))
    )
    loose = F.concat(*[_candidates(whole, k) for k in LOOSE])
    return found.withColumn("loose", _once(stretches, lambda blocks: F.filter(loose, lambda s: F.when(F.size("base") > 0, apart(s, blocks)).otherwise(True))))


def _reliable(counts: dict[tuple[int, int], int], rounds: int = 50) -> dict[tuple[int, int], float]:
    """The probability that candidates of a kind with such votes are personal data.

    Expectation maximisation for labellers that err independently: each has its own chance of
    each vote for true and for false candidates. The start is the share of votes in favour.
    """
    votes = {k: (k[1] // 9, k[1] // 3 % 3, k[1] % 3) for k in counts}
    true = {k: (1 + sum(x == 1 for x in v)) / (2 + sum(x < 2 for x in v)) for k, v in votes.items()}
    for _ in range(rounds):
        chance: dict[tuple[int, int, bool], float] = defaultdict(lambda: 1.0)
        total = {True: 3.0, False: 3.0}
        for k, n in counts.items():
            for side, p in ((True, true[k]), (False, 1 - true[k])):
                total[side] += n * p
                for labeller, vote in enumerate(votes[k]):
                    chance[labeller, vote, side] += n * p
        for k, v in votes.items():
            odds = log(total[True] / total[False])
            odds += sum(log(chance[i, x, True] / total[True]) - log(chance[i, x, False] / total[False]) for i, x in enumerate(v))
            true[k] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
    return true


def fit(candidates: DataFrame, steps: int = 300) -> dict[tuple[int, int], float]:
    """The final classifier's score for each kind and pattern of votes that occurs.

    A logistic regression on the votes and the kind, trained on the estimated probabilities of
    all candidates in ``base`` and ``loose``; a positive score is personal data.
    """
    rows = candidates.select(F.explode(F.concat("base", "loose")).alias("c")).groupBy("c.order", "c.votes").count().collect()
    counts = {(r[0], r[1]): r[2] for r in rows}
    true = _reliable(counts)
    inputs = {k: ("bias", f"kind{k[0]}", f"format{k[1] // 9}", f"gazetteer{k[1] // 3 % 3}", f"context{k[1] % 3}") for k in counts}
    weights: dict[str, float] = defaultdict(float)
    total = sum(counts.values())
    for _ in range(steps):
        slope: dict[str, float] = defaultdict(float)
        for k, n in counts.items():
            miss = true[k] - 1 / (1 + exp(-sum(weights[x] for x in inputs[k])))
            for x in inputs[k]:
                slope[x] += miss * n / total
        for x, s in slope.items():
            weights[x] += s - 0.0001 * weights[x]
    return {k: sum(weights[x] for x in inputs[k]) for k in counts}


def with_personal_data(docs: DataFrame, text: str = "text", out: str = "personal_data", keep_text: bool = True) -> DataFrame:
    """Add an array of ``(start, order, end)``, sorted; ``KINDS[order]`` is a span's kind.

    ``start`` and ``end`` count code points, ``end`` is exclusive. All plain forms are in it, and
    the looser candidates that the classifier accepts. Null and empty texts give an empty
    array. Repeated rows count as often as they occur when the labellers are judged. Each text is
    searched once. Without ``keep_text`` the text itself is left out.
    """
    own = [c for c in docs.columns if c != out and (keep_text or c != text)]
    row = F.struct(*own) if own else F.struct(F.lit(None).alias("none"))
    rows = written(with_candidates(docs.select(row.alias("row"), F.col(text).alias("text"))).drop("text"), "personal_data")
    scores = fit(rows)
    accepted = [order * 27 + votes for (order, votes), score in scores.items() if score > 0 and order >= len(BASE)]
    more = F.filter("loose", lambda s: (s["order"] * 27 + s["votes"]).isin(accepted)) if accepted else F.slice("loose", 1, 0)
    spans = F.transform(F.sort_array(F.concat("base", more)), lambda s: F.struct(s["start"], s["order"], s["end"]))
    return rows.select(*[F.col("row")[c].alias(c) for c in own], spans.cast("array<struct<start:int,order:int,end:int>>").alias(out))


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``[KIND]`` in the place of personal data; null texts stay null."""
    found = with_personal_data(docs, text, "_spans")
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    whole = F.col(text)

    def state(at: Column, parts: Column) -> Column:
        return F.struct(at.cast("int").alias("at"), parts.cast("array<string>").alias("parts"))

    def cut(part: Column, begin: Column) -> Callable[[Column, Column], Column]:
        """Add the text before a span and its mark; ``part`` is the text from ``begin`` on."""

        def add(done: Column, s: Column) -> Column:
            between = F.substr(part, done["at"] - begin + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
            new = F.when(s["end"] > done["at"], F.array(between, F.element_at(names, s["order"] + 1))).otherwise(F.array().cast("array<string>"))
            return state(F.greatest(done["at"], s["end"]), F.concat(done["parts"], new))

        return add

    def block(done: Column, spans: Column) -> Column:
        """Cut the stretch of the text that holds these spans out once, and the spans from it."""
        size = F.greatest(F.array_max(spans["end"]) - done["at"], F.lit(0))
        made = _once(
            F.substr(whole, done["at"] + 1, size),
            lambda part: F.aggregate(spans, state(done["at"], F.array()), cut(part, done["at"])),
        )
        return _once(made, lambda m: state(m["at"], F.concat(done["parts"], F.array(F.array_join(m["parts"], "")))))

    clean = F.aggregate(
        _blocks(F.col("_spans")), state(F.lit(0), F.array()), block, lambda d: F.concat(F.array_join(d["parts"], ""), F.substr(whole, d["at"] + 1))
    )
    return found.withColumn(text, F.when(F.size("_spans") > 0, clean).otherwise(whole)).select(docs.columns)
