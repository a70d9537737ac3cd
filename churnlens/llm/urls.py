"""Judge page addresses by allow and block rules, and the rest by boosted trees.

Rules name a host and the start of a path; the longest fitting one decides.
Addresses that a rule decides are labelled examples. Gradient-boosted trees
learn from their lexical features and judge the addresses that no rule fits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.storage import fixed_choice, read_corpus_table, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

FEATURES = (
    "url_length", "host_length", "path_length", "depth", "labels", "digit_share", "hyphens", "entropy",
    "parameters", "fragment", "secure", "longest_token", "suffix_blocked", "suffix_known",
)


@dataclass(frozen=True)
class UrlParams:
    """``labelled`` bounds the examples that the trees are fitted on."""

    rules: tuple[tuple[str, str], ...] = RULES
    labelled: int = 20_000
    trees: int = 15
    depth: int = 4
    smoothing: float = 20.0
    seed: int = 3


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, lower-cased from A to Z, and path; both empty without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    after = F.coalesce(after, F.lit(""))
    host = F.translate(F.regexp_extract(after, r"^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return host, path


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule for the host or a parent of it whose path starts the given one, or NULL."""
    found = []
    for rule, _ in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found)


def _entropy(text: Column) -> Column:
    """Bits for each character of a text under its own character frequencies."""
    size = F.greatest(F.length(text), F.lit(1))

    def part(total, char):
        share = (F.length(text) - F.length(F.replace(text, char, F.lit("")))) / size
        return total + F.when(share > 0, -share * F.log2(share)).otherwise(0.0)

    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda total, char: F.when(char == "", total).otherwise(part(total, char)))


def lexical_features(rows: DataFrame) -> DataFrame:
    """Add the features of ``url``, ``host`` and ``path`` that need no other row."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    tokens = F.split(F.concat(host, path), r"[./_-]")
    return rows.withColumns({
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "depth": F.regexp_count(path, F.lit("/[^/]")),
        "labels": F.regexp_count(host, F.lit(r"[^.]+")),
        "digit_share": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "hyphens": F.regexp_count(host, F.lit("-")),
        "entropy": _entropy(host),
        "parameters": F.regexp_count(query, F.lit("[^&]+")),
        "fragment": url.contains("#").cast("int"),
        "secure": url.startswith("https").cast("int"),
        "longest_token": F.array_max(F.transform(tokens, F.length)),
        "suffix": F.regexp_extract(host, r"([^.]*)$", 1),
    })


def judge_urls(pages: DataFrame, page_id: str = "page_id", url: str = "url", params: UrlParams = UrlParams()) -> DataFrame:
    """``(page_id, host, path, rule, verdict, block_probability)`` for every input row.

    A row without a rule gets the trees' verdict, also where the address is
    NULL or has no host; such a row fits no rule, so it is no example. Where the
    examples are all of one kind, the trees have nothing to learn and every
    other address gets that kind.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
    host, path = url_parts(F.col("url"))
    rows = rows.select("*", host.alias("host"), path.alias("path"))
    verdicts = F.create_map(*[F.lit(x) for rule in params.rules for x in rule])
    rows = rows.withColumn("rule", rule_for(F.col("host"), F.col("path"), params.rules))
    rows = rows.withColumn("ruled", F.when(F.col("rule").isNotNull(), F.element_at(verdicts, F.col("rule"))))
    rows = stored(lexical_features(rows), "url-features")

    # How often rules block each suffix, drawn towards the overall share where few are known.
    ruled = rows.where("ruled is not null").withColumn("blocked", (F.col("ruled") == "block").cast("double"))
    total, blocked = ruled.agg(F.count("*"), F.sum("blocked")).first()
    share = (blocked or 0.0) / max(total, 1)
    suffixes = ruled.groupBy("suffix").agg(F.count("*").alias("known"), F.sum("blocked").alias("bad"))
    rows = rows.join(suffixes, "suffix", "left").withColumns({
        "suffix_known": F.log1p(F.coalesce("known", F.lit(0))),
        "suffix_blocked": (F.coalesce("bad", F.lit(0.0)) + params.smoothing * share)
        / (F.coalesce("known", F.lit(0)) + params.smoothing),
    })
    if blocked and blocked < total:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        examples = rows.where("ruled is not null").withColumn("label", (F.col("ruled") == "block").cast("double"))
        examples = fixed_choice(examples, params.labelled, "page_id", params.seed)
        trees = GBTClassifier(maxIter=params.trees, maxDepth=params.depth, stepSize=0.3, seed=params.seed)
        model = trees.fit(stored(vectors.transform(examples).select("features", "label"), "url-examples"))
        rows = model.transform(vectors.transform(rows))
        probability = vector_to_array("probability")[1]
    else:
        probability = F.lit(share)
    rows = rows.withColumn("block_probability", probability)
    judged = F.when(F.col("block_probability") >= 0.5, "block").otherwise("allow")
    return rows.select("page_id", "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"), "block_probability")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judge_urls(read_corpus_table(spark, data_dir, "pages"))
