"""Jobs over the text tables; each is a function of ``(spark, tables_dir)``.

They apply the operations of this package to whole tables and reduce what comes out to counts
and digests, so that two runs, or two systems, can be compared row by row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import byte_bpe, exact_copies, infilling, main_text, mixing, neighbours, personal_data, quality, secrets, simhash, url_filter
from millrace.session import new_work_dir

URL_RULES = (
    url_filter.UrlRule("allow", "com"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _listed(spans: str | Column, kind: Callable[[Column], Column]) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def _number(spans: str, field: str, value: str | int) -> Column:
    """How many of the spans have this value."""
    return F.size(F.filter(spans, lambda s: s[field] == value)).cast("long")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data: counts and a digest of the plain forms, and all spans."""
    kinds, plain = F.array(*map(F.lit, personal_data.KINDS)), len(personal_data.BASE)
    found = personal_data.with_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"), keep_text=False)

    def name(s: Column) -> Column:
        return F.element_at(kinds, s["order"] + 1)

    counts = [_number("personal_data", "order", i).alias(f"n_{k}") for i, k in enumerate(personal_data.BASE)]
    base = F.filter("personal_data", lambda s: s["order"] < plain)
    return found.select("doc_id", *counts, F.sha2(_listed(base, name), 256).alias("base_sha256"), _listed("personal_data", name).alias("spans"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near duplicates that it belongs to."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and its source's target."""
    mix = mixing.mixture(_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, with digests of the ids and of the text that they decode to."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = byte_bpe.with_ids(docs, packed=True, decoded_as="decoded", keep_text=False)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed, and the rule that says so."""
    return url_filter.judged(_table(spark, tables_dir, "pages"), URL_RULES, url_filter.first_labels(spark))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page and its length."""
    found = main_text.with_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"), "text")
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule statistics of each document, and whether it is kept."""
    found = quality.judged(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets: counts and a digest of the first three kinds, and all spans."""
    plain = ("assign", "access", "hex")
    found = secrets.with_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [_number("secrets", "kind", k).alias(f"n_{k}") for k in plain]
    base = F.filter("secrets", lambda s: s["kind"].isin(*plain))

    def name(s: Column) -> Column:
        return s["kind"]

    return found.select("doc_id", *counts, F.sha2(_listed(base, name), 256).alias("base_sha256"), _listed("secrets", name).alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors to every twentieth one."""
    return neighbours.nearest(_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, by a new index of digests."""
    index = exact_copies.open_index(spark, new_work_dir(spark, "digest_index"))
    found = exact_copies.add_batch(_table(spark, tables_dir, "documents"), index, "documents")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def infilling_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is cut for infilling, with digests of the result and of the text rebuilt from it."""
    made = infilling.with_infilling(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id",
        *[f"infilling.{c}" for c in ("n", "form", "prefix_chars", "middle_chars")],
        F.sha2("infilling.output", 256).alias("output_sha256"),
        F.sha2(infilling.restored("infilling"), 256).alias("restored_sha256"),
    )
