"""Allowing and blocking urls by rules, and by a model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path.  It learns
from a small table of urls with a verdict and runs inside Spark's own operators.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.storage import written

# Words of host names, for a first labelled table: sites to block, and ordinary ones.
BLOCKED_HOSTS = (
    "ad-server banner-ads click-tracker popup-ads adult-videos adult-chat adult-dating adult-films bets-online best-casino casino-bonus casino-games cam-girls cheap-meds cheap-pills cheap-replicas click-farm cracked-games easy-money escort-agency "
    "fake-passports fast-loans free-keygen hot-singles link-farm loan-shark lucky-slots online-casino online-pharmacy payday-loans "
    "pills-shop poker-bonus porn-tube sex-chat spam-blast spam-links sports-betting traffic-bot warez-farm weight-loss-pills xxx-adult"
)
ORDINARY_HOSTS = (
    "airport archive arts astronomy bakery biology books bridge castle chess city-news cinema climate college cooking courts culture "
    "dictionary district energy farmers festival fisheries forest garden geography grammar harbour health-office history hospital "
    "institute journal kitchen lake language law library magazine maths mountain museum music nature news observatory opera orchestra "
    "parliament philosophy physics poetry railway recipes research river school science seminar society sports-club station stories "
    "theatre tourism town-hall training translation travel university valley village weather wildlife workshop"
)
NGRAM = 4
# Paths of ordinary pages on any host, and of pages to block although their host is an ordinary one.
ORDINARY_PATHS = (
    "", "/", "/about", "/contact.html", "/en/120", "/de/341.html", "/fr/56/", "/es/7802", "/news/2024/05/town-council-meets", "/events/summer-concert",
    "/library/opening-hours", "/blog/how-to-repair-a-bicycle", "/courses/biology/notes.pdf", "/wiki/History_of_bridges",
)
BLOCKED_PATHS = (
    "/adult/videos/18", "/ads/casino-click", "/bonus/free-spins-casino", "/buy-cheap-pills-online", "/cam-girls/live", "/casino/slots-bonus.html",
    "/download/keygen-crack.exe", "/escort/tonight", "/forum/buy-viagra-cheap", "/loans/payday-cash-now", "/poker/free-bonus", "/porn/videos/7",
    "/replica-watches-cheap", "/sex/chat-live", "/warez/full-crack.zip", "/xxx/gallery",
)

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """Holds for a host and its subdomains, where the url's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the path, in lower case, and the path without query.

    Both are empty for a null url and for one without ``://``.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), CAPITALS, SMALL)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def ruled(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """``(length, rule, verdict)`` of the longest rule that fits, or null."""
    fitting = [
        F.when(
            (F.concat(F.lit("."), host).endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    none = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    return F.array_max(F.array(none, *fitting))


def _grams(text: Column, mark: str, n: int) -> Column:
    """The marked n-grams of a text between a start and an end sign."""
    signs = F.split(F.concat(F.lit("^"), text, F.lit("$")), "")
    places = F.sequence(F.lit(1), F.greatest(F.size(signs) - n + 1, F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.lit(mark), F.array_join(F.slice(signs, i, n), "")))


def _features(rows: DataFrame, n: int, size: int) -> DataFrame:
    """Add the vector ``features`` to rows with ``host`` and ``path``."""
    grams = rows.withColumn("grams", F.concat(_grams(F.col("host"), "h", n), _grams(F.col("path"), "p", n)))
    return HashingTF(numFeatures=size, binary=True, inputCol="grams", outputCol="features").transform(grams).drop("grams")


def fit(labelled: DataFrame, n: int = NGRAM, size: int = 1 << 16) -> LogisticRegressionModel | None:
    """Train on rows of ``(host, path, verdict)``; None without rows that allow or block.

    The table is meant to be small: the caller bounds it.
    """
    rows = labelled.where("verdict IN ('allow', 'block')").withColumn("label", (F.col("verdict") == "block").cast("double"))
    rows = written(rows, "url_filter")
    if rows.isEmpty():
        return None
    return LogisticRegression(maxIter=50, regParam=0.00001, standardization=False).fit(_features(rows, n, size))


def first_labels(spark: SparkSession) -> DataFrame:
    """A small labelled table ``(url, verdict)``.

    Listed hosts to block are blocked with every ordinary path, ordinary hosts only with a path
    to block: host and path each can decide.
    """
    kinds = ((BLOCKED_HOSTS, ORDINARY_PATHS, "block"), (ORDINARY_HOSTS, ORDINARY_PATHS, "allow"), (ORDINARY_HOSTS, BLOCKED_PATHS, "block"))
    parts = [
        spark.range(1)
        .select(F.explode(F.split(F.lit(hosts), " ")).alias("host"), F.lit(verdict).alias("verdict"))
        .select(F.explode(F.array(*[F.concat(F.lit("https://"), "host", F.lit(f".example{p}")) for p in paths])).alias("url"), "verdict")
        for hosts, paths, verdict in kinds
    ]
    return parts[0].union(parts[1]).union(parts[2])


def judged(pages: DataFrame, rules: Sequence[UrlRule], labels: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """``(key, host, path, rule, verdict)`` for every row of ``pages``.

    The longest rule that fits decides and is named in ``rule``. Elsewhere ``rule`` is null and
    the model decides, which learns from ``labels``, a small table of ``(url, verdict)``. If that
    holds no verdict, everything else is allowed. Null urls have an empty host and path; they
    are judged like that, and repeated rows alike.
    """
    host, path = host_and_path(F.col(url))
    model = fit(labels.select(host_and_path(F.col("url"))[0].alias("host"), host_and_path(F.col("url"))[1].alias("path"), "verdict"))
    rows = pages.select(key, host.alias("host"), path.alias("path")).withColumn("by", ruled(F.col("host"), F.col("path"), rules))
    if model is None:
        verdict = F.lit("allow")
    else:
        rows = model.transform(_features(rows, NGRAM, model.numFeatures))
        verdict = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return rows.select(key, "host", "path", "by.rule", F.coalesce("by.verdict", verdict).alias("verdict"))
