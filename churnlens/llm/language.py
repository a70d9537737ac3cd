"""Language of web pages from several kinds of evidence, fused by Bayes' rule.

The text gives a likelihood from word counts of documents with known language.
The declared markup language and the address suffix each have a reliability:
how often they occur with a language. The host gives a prior, drawn towards
that of its parent domain and that towards the overall shares, so rare hosts
follow their domain. All these tables come from grouped counts over the pages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.storage import read_corpus_table, stored
from churnlens.llm.urls import url_parts
from churnlens.llm.words import LETTERS, scan_words


@dataclass(frozen=True)
class LanguageParams:
    """A text counts for at most ``most_words`` words; ``smoothing`` is the weight of a parent domain's shares."""

    bits: int = 16
    prefixes: tuple[int, ...] = (2, 4)
    most_words: float = 50.0
    smoothing: float = 5.0


def _word_buckets(part, params: LanguageParams) -> np.ndarray:
    mask = np.uint64((1 << params.bits) - 1)
    return np.stack([(h & mask).astype(np.int64) for h in [part.hashes, *[part.prefix_hashes(k) + np.uint64(k) for k in params.prefixes]]])


@dataclass
class WordTable:
    """Log probability of each word bucket in each language, as a sparse table.

    ``unseen`` is that of a bucket without words in the language. The languages
    that have words in bucket ``b`` are ``languages[starts[b] : starts[b + 1]]``;
    ``gains`` is by how much they exceed ``unseen``.
    """

    unseen: np.ndarray
    starts: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, n_languages: int, size: int, language: np.ndarray, bucket: np.ndarray, n: np.ndarray) -> WordTable:
        """From the word counts of all buckets that have any; half a word is added to each bucket."""
        order = np.argsort(bucket, kind="stable")
        starts = np.r_[0, np.cumsum(np.bincount(bucket, minlength=size))]
        totals = np.bincount(language, n, n_languages) + 0.5 * size
        return cls(np.log(0.5 / totals), starts, language[order].astype(np.int32), np.log1p(2 * n[order]).astype(np.float32))

    def text(self, buckets: np.ndarray) -> np.ndarray:
        """Log likelihood of one text in each language; each word has a column of equally weighted buckets."""
        found, n = np.unique(buckets, return_counts=True)
        lengths = self.starts[found + 1] - self.starts[found]
        ends = np.cumsum(lengths)
        at = np.arange(lengths.sum()) + np.repeat(self.starts[found] - ends + lengths, lengths)
        gains = np.bincount(self.languages[at], self.gains[at] * np.repeat(n, lengths), len(self.unseen))
        return buckets.shape[1] * self.unseen + gains / len(buckets)


_COUNT_EVERY = 1_000_000


def fit_text_model(docs: DataFrame, text: str = "text", lang: str = "lang", params: LanguageParams = LanguageParams()) -> tuple[list[str], WordTable]:
    """All languages, the most frequent first, and their word table, counted over all documents."""
    size = 1 << params.bits
    names = [r[0] for r in docs.where(F.col(lang).isNotNull()).groupBy(lang).count().orderBy(F.desc("count"), lang).collect()]
    places = {name: i for i, name in enumerate(names)}

    def portion(held):
        keys, of = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        n = np.bincount(of, np.concatenate([n for _, n in held])).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array((keys // size).astype(np.int32)), pa.array((keys % size).astype(np.int32)), pa.array(n)], ["language", "bucket", "n"]
        )

    def count(batches):
        held, waiting = [], 0
        for batch in batches:
            languages = np.array([places.get(name, -1) for name in batch.column(1).to_pylist()], np.int64)
            for part in scan_words(batch.column(0), word_bytes=LETTERS):
                own = np.repeat(languages[part.first : part.first + len(part.bounds) - 1], np.diff(part.bounds))
                keys = (_word_buckets(part, params) + own * size)[:, own >= 0]
                held.append(np.unique(keys, return_counts=True))
                waiting += len(held[-1][0])
                if waiting >= _COUNT_EVERY:
                    yield portion(held)
                    held, waiting = [], 0
        if held:
            yield portion(held)

    counts = docs.select(text, lang).mapInArrow(count, "language int, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    return names, WordTable.of(len(names), size, *(found[c].to_numpy(np.int64) for c in ("language", "bucket", "n")))


def _text_evidence(pages: DataFrame, names: list[str], table: WordTable, params: LanguageParams) -> DataFrame:
    """Log likelihood of each page's visible text in each language.

    Neighbouring words are not independent, so a text counts for at most
    ``most_words`` words.
    """
    shared = pages.sparkSession.sparkContext.broadcast(table)

    def run(batches):
        for batch in batches:
            rows = []
            for part in scan_words(batch.column(1), word_bytes=LETTERS):
                buckets = _word_buckets(part, params)
                for a, b in zip(part.bounds, part.bounds[1:]):
                    rows.append(shared.value.text(buckets[:, a:b]) * min(1, params.most_words / max(b - a, 1)))
            values = np.array(rows).reshape(-1, len(names))
            ends = pa.array(np.arange(0, values.size + 1, max(len(names), 1), dtype=np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(values.ravel()))], ["row", "text_evidence"])

    return pages.select("row", "visible").mapInArrow(run, "row long, text_evidence array<double>")


def identify_languages(
    pages: DataFrame, docs: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", params: LanguageParams = LanguageParams()
) -> DataFrame:
    """``(page_id, language, probability, text_language, declared)`` for every input row.

    A page without text, declaration and address gets the most common language.
    Without any document of known language, ``language`` is NULL.
    """
    names, table = fit_text_model(docs, params=params)
    page = F.coalesce(F.col(html), F.lit(""))
    visible = F.regexp_replace(F.regexp_replace(page, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " "), r"<[^>]*>", " ")
    declared = F.lower(F.regexp_extract(page, r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]+)""", 1))
    host, _ = url_parts(F.col(url))
    rows = pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(page_id).alias("page_id"), visible.alias("visible"),
        declared.alias("declared"), host.alias("host"),
    )
    rows = stored(rows, "page-texts")
    if not names:
        none = F.lit(None).cast("string")
        return rows.select("page_id", none.alias("language"), F.lit(None).cast("double").alias("probability"), none.alias("text_language"), "declared")

    languages = F.array(*[F.lit(n) for n in names])
    evidence = rows.drop("visible").join(_text_evidence(rows, names, table, params), "row")
    best = F.array_position("text_evidence", F.array_max("text_evidence")).cast("int")
    evidence = evidence.withColumns({
        "text_language": F.element_at(languages, best),
        "suffix": F.regexp_extract("host", r"([^.]*)$", 1),
        "domain": F.regexp_extract("host", r"([^.]*\.[^.]*)$", 1),
    })
    evidence = stored(evidence, "text-evidence")

    # One row for each host and for each declaration, with a weight for every language.
    every = {r[0]: r[1] for r in evidence.groupBy("text_language").count().collect()}
    n_pages = sum(every.values())
    overall = F.array(*[F.lit((every.get(name, 0) + 1) / (n_pages + len(names))) for name in names])
    found = F.array(*[F.lit(float(every.get(name, 0))) for name in names])
    a = F.lit(params.smoothing)

    def counts(keys, out):
        """Pages of each value of the last key in all languages, in the order of ``names``."""
        n = evidence.groupBy(*keys, "text_language").agg(F.count("*").cast("double").alias("n"))
        known = n.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("text_language", "n"))).alias("known"))
        return known.select(*keys, F.transform(languages, lambda name: F.coalesce(F.try_element_at("known", name), F.lit(0.0))).alias(out))

    def smoothed(n, prior):
        """Shares of the languages, drawn towards ``prior`` where there are few pages."""
        total = F.aggregate(n, F.lit(0.0), lambda t, x: t + x)
        return F.zip_with(n, prior, lambda x, p: (x + a * p) / (total + a))

    def reliability(n):
        return F.zip_with(n, found, lambda x, of: F.log((x + 1) / (of + a)))

    domains = counts(["domain"], "n_domain").select("domain", smoothed(F.col("n_domain"), overall).alias("domain_prior"))
    suffixes = counts(["suffix"], "n_suffix").select("suffix", reliability(F.col("n_suffix")).alias("suffix_weights"))
    hosts = counts(["domain", "suffix", "host"], "n_host").join(domains, "domain").join(suffixes, "suffix")
    prior = F.transform(smoothed(F.col("n_host"), F.col("domain_prior")), lambda p: F.log(p))
    hosts = hosts.select("host", F.zip_with(prior, "suffix_weights", lambda x, y: x + y).alias("host_weights"))
    declarations = counts(["declared"], "n_declared").select("declared", reliability(F.col("n_declared")).alias("declared_weights"))

    scored = evidence.join(hosts, "host").join(declarations, "declared")
    weights = F.zip_with(F.zip_with("text_evidence", "host_weights", lambda x, y: x + y), "declared_weights", lambda x, y: x + y)
    scored = scored.select("page_id", "text_language", "declared", weights.alias("weights"))
    best = F.array_max(F.zip_with("weights", languages, lambda w, name: F.struct(w.alias("weight"), name.alias("language"))))
    top = scored.select("*", best.alias("best"))
    total = F.aggregate("weights", F.lit(0.0), lambda t, w: t + F.exp(w - F.col("best.weight")))
    return top.select("page_id", F.col("best.language").alias("language"), (1 / total).alias("probability"), "text_language", "declared")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page."""
    return identify_languages(read_corpus_table(spark, data_dir, "pages"), read_corpus_table(spark, data_dir, "documents"))
