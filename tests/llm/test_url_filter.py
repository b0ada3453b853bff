"""Url parts, rules, and the model on hosts that it hasn't seen; all urls are made up."""

from millrace.llm.queries import URL_RULES
from millrace.llm.url_filter import first_labels, judged

CASES = {
    "http://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
    "https://WWW.Example.com/en/?q": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
    "https://a.www.example.com/en/x#y": ("a.www.example.com", "/en/x", "www.example.com/en/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "ftp://x.net/fr/": ("x.net", "/fr/", "net/fr/", "block"),
    "http://com": ("com", "", None, None),
    "no scheme": ("", "", None, None),
    None: ("", "", None, None),
}


def test_rules(spark):
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(CASES)], "page_id long, url string, host string")
    found = judged(rows, URL_RULES, first_labels(spark)).orderBy("page_id").collect()
    for r, (host, path, rule, verdict) in zip(found, CASES.values(), strict=True):
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict or verdict is None and r.verdict in ("allow", "block")
    assert {r.verdict for r in judged(rows, [], first_labels(spark).where("false")).collect()} == {"allow"}


def test_held_out_hosts(spark):
    labels = first_labels(spark)
    held = labels.where("pmod(xxhash64(split(url, '/')[2]), 4) = 0")
    rest = labels.join(held, "url", "left_anti")
    found = judged(held.withColumnRenamed("url", "page_id").selectExpr("page_id", "page_id AS url", "verdict AS known"), [], rest)
    right = found.join(held.selectExpr("url AS page_id", "verdict AS known"), "page_id").selectExpr("avg(cast(known = verdict AS int))")
    assert right.first()[0] > 0.75


def test_path_alone_changes_the_verdict(spark):
    """Hosts and paths that aren't in the labelled table, though their words are."""
    urls = {
        "https://village-museum.example/en/77": "allow",
        "https://village-museum.example/": "allow",
        "https://village-museum.example/casino/free-bonus": "block",
        "https://village-museum.example/xxx/videos": "block",
        "https://casino-slots.example/en/77": "block",
    }
    rows = spark.createDataFrame([(u, u) for u in urls], "page_id string, url string")
    assert {r.page_id: r.verdict for r in judged(rows, [], first_labels(spark)).collect()} == urls


def test_rules_as_the_plain_search_finds_them(spark):
    """Every pairing of hosts and paths against a loop over the rules."""
    hosts = ["com", "x.com", "example.com", "www.example.com", "a.www.example.com", "badexample.com", "net", "y.net", "example.net", "org"]
    paths = ["", "/", "/en", "/en/", "/en/1", "/es/", "/fr/x", "/EN/"]

    def plain(host, path):
        fitting = [r for r in URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fitting, key=lambda r: len(r.host + r.path), default=None)
        return best and (best.host + best.path, best.verdict)

    rows = [(f"{h} {p}", f"http://{h}{p}") for h in hosts for p in paths]
    found = judged(spark.createDataFrame(rows, "page_id string, url string"), URL_RULES, first_labels(spark)).collect()
    assert len(found) == len(rows)
    for r in found:
        want = plain(*r.page_id.split(" "))
        assert (r.rule and (r.rule, r.verdict)) == want
