"""URL filtering: rules first, boosted trees for the rest.

Rules name a host and the start of a path; the longest rule that fits decides.
What no rule covers is judged by gradient-boosted trees on lexical features of
the URL and statistics of its host's suffix, trained on URLs with known verdicts.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwise.llm.storage import broadcast_if_small, saved

#: Most labelled URLs a model is trained on.
TRAINING_ROWS = 20_000


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class Rule:
    """A verdict for ``pattern``: a host, which stands for its subdomains too, and the start of a path."""

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.pattern.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits, or null. Made for lists of some hundred rules."""
    found = F.lit(None).cast("struct<rule:string, verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.pattern), r.pattern)):
        found = F.when(rule.fits(host, path), F.struct(F.lit(rule.pattern).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits a character, from the counts of the distinct characters."""
    size = F.greatest(F.length(text), F.lit(1)).cast("double")
    shares = F.transform(F.array_distinct(F.split(text, "")), lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size)
    return F.aggregate(F.filter(shares, lambda p: p > 0), F.lit(0.0), lambda total, p: total - p * F.log2(p))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    url = F.coalesce(url, F.lit(""))
    marks = lambda text, kept: F.length(F.regexp_replace(text, f"[^{kept}]", "")).cast("double")
    length = F.greatest(F.length(url), F.lit(1)).cast("double")
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return {
        "url_length": F.length(url).cast("double"),
        "host_length": F.length(host).cast("double"),
        "depth": marks(path, "/"),
        "host_labels": marks(host, "."),
        "digit_ratio": marks(url, "0-9") / length,
        "mark_ratio": marks(url, "_%~+=-") / length,
        "entropy": _entropy(url),
        "parameters": F.when(query == "", 0.0).otherwise(marks(query, "&") + 1),
        "secure": F.coalesce(url.startswith("https"), F.lit(False)).cast("double"),
    }


@dataclass(frozen=True)
class UrlModel:
    """Suffix statistics and trees; ``trees`` is None where training URLs had one verdict only."""

    suffixes: DataFrame
    trees: PipelineModel | None
    only: str

    def features(self, urls: DataFrame) -> DataFrame:
        named = lexical_features(F.col("url"), F.col("host"), F.col("path"))
        joined = urls.withColumn("suffix", F.substring_index("host", ".", -1)).join(broadcast_if_small(self.suffixes, 256), "suffix", "left")
        return joined.withColumns(named).fillna({"suffix_share": 0.0, "suffix_blocked": 0.5})


def train_url_model(urls: DataFrame, most: int = TRAINING_ROWS) -> UrlModel:
    """Train on ``urls(url, host, path, known)``, where ``known`` is allow, block or null.

    Suffix shares count all URLs, and rates of blocked ones all known verdicts. The
    trees see at most ``most`` known URLs, those with the smallest hash. If all
    known verdicts agree, so do all judgements; with none known, all are allowed.
    """
    blocked = F.when(F.col("known").isNotNull(), (F.col("known") == "block").cast("double"))
    counts = urls.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(
        F.count("*").alias("n"), F.count(blocked).alias("n_known"), F.coalesce(F.sum(blocked), F.lit(0.0)).alias("n_blocked")
    )
    counts = saved(counts, "suffixes")
    total, known, bad = counts.agg(F.sum("n"), F.coalesce(F.sum("n_known"), F.lit(0)), F.coalesce(F.sum("n_blocked"), F.lit(0.0))).first()
    suffixes = counts.select(
        "suffix", (F.col("n") / F.lit(float(total or 1))).alias("suffix_share"), ((F.col("n_blocked") + 1) / (F.col("n_known") + 2)).alias("suffix_blocked")
    )
    model = UrlModel(suffixes, None, "block" if known and bad == known else "allow")
    if not 0 < bad < known:
        return model
    sample = urls.where("known IS NOT NULL").select("url", "host", "path", "known").orderBy(F.xxhash64("url"), "url").limit(most)
    sample = saved(model.features(sample).withColumn("label", (F.col("known") == "block").cast("double")), "training-urls")
    columns = [*lexical_features(F.lit(""), F.lit(""), F.lit("")), "suffix_share", "suffix_blocked"]
    assembler = VectorAssembler(inputCols=columns, outputCol="features")
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.3, seed=7, cacheNodeIds=False).fit(assembler.transform(sample.coalesce(1)))
    return UrlModel(suffixes, PipelineModel([assembler, trees]), "")


def judge_urls(pages: DataFrame, rules: list[Rule], most: int = TRAINING_ROWS, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page, one row each.

    URLs that a rule covers teach the model that judges the others. A null URL, or
    one without ``://``, has an empty host and path and is judged by the model.
    """
    urls = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    urls = urls.withColumn("found", longest_rule(rules, F.col("host"), F.col("path"))).withColumn("known", F.col("found.verdict"))
    model = train_url_model(urls, most)
    if model.trees is None:
        judged = urls.withColumn("judged", F.lit(model.only))
    else:
        scored = model.trees.transform(model.features(urls))
        judged = scored.withColumn("judged", F.when(F.col("prediction") == 1, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("known", "judged").alias("verdict"))
