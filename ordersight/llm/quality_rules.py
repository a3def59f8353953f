"""Quality rules judged by host: documents inherit the verdict on the site they come from.

Every document is checked against simple rules. Failures are summed by host, and each host's
failure rate is shrunk towards the usual rate with a beta prior fitted to all hosts, so that a
host with two good pages isn't trusted like one with two thousand. On a host whose shrunk rate
is well below the usual one, a lone failure is taken for a quirk of good text; elsewhere documents
must pass all rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.statistics import text_statistics
from ordersight.llm.tables import documents, stored

#: a host is trusted if its failure rate is below this part of the usual rate
TRUSTED = 0.5


def base_failed() -> Column:
    """Too short, or mostly repeated phrases: no host can excuse it."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rule_failures() -> dict[str, Column]:
    """Rules that good text may break now and then, as true for a failure."""
    words = F.col("n_words")
    return {
        "symbols": 4 * F.col("n_symbols") > words,
        "repeated_lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
        "shouting": 10 * F.col("n_upper") > 5 * F.col("word_chars"),
        "exclamations": 10 * F.col("n_exclamations") > 3 * words,
        "unpunctuated": (F.col("n_stops") == 0) & (words > 0),
        "word_length": (F.col("word_chars") > 15 * words) | (F.col("word_chars") < 2 * words),
    }


def host_verdicts(checked: DataFrame, below: float = TRUSTED) -> DataFrame:
    """Per host: documents, failures, shrunk failure rate and whether it is trusted.

    ``checked`` has host and failed (boolean). The prior's mean is the overall failure rate; its
    weight comes from how much rates differ between hosts of at least two documents, beyond
    what chance explains (at least one document's worth, at most a thousand). A host is trusted if
    its shrunk rate is less than ``below`` times the overall one.
    """
    hosts = checked.groupBy("host").agg(F.count("*").alias("docs"), F.sum(F.col("failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("docs")
    many = F.col("docs") > 1
    total = hosts.agg(F.sum("docs").alias("docs"), F.sum("failures").alias("failures"), F.var_pop(F.when(many, rate)).alias("spread"),
                      F.avg(F.when(many, 1 / F.col("docs"))).alias("chance")).first()
    mean = ((total.failures or 0) + 1) / ((total.docs or 0) + 2)
    noise = mean * (1 - mean)
    between = max((total.spread or 0) - noise * (total.chance or 0), noise / 1001)
    weight = max(1.0, noise / between - 1)
    shrunk = (F.col("failures") + mean * weight) / (F.col("docs") + weight)
    return hosts.select("host", "docs", "failures", shrunk.alias("rate"), (shrunk < below * mean).alias("trusted"))


def judge_documents(docs: DataFrame, host: str = "source", below: float = TRUSTED) -> DataFrame:
    """Counts and verdict of every document.

    ``docs`` has doc_id, text and the column named by ``host``; a null host is a host of its own.
    Null and empty texts have no words and fail. A document is kept if it passes the base rules
    and fails no other rule, or a single one on a trusted host.

    Returns doc_id, host, the counts of text_statistics, base_failed, failed_rules (array of
    names), host_rate and kept.
    """
    docs = documents(docs, F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"))
    names = F.filter(F.array(*(F.when(bad, name) for name, bad in rule_failures().items())), lambda x: x.isNotNull())
    counted = stored(text_statistics(docs, "host").withColumns({"base_failed": base_failed(), "failed_rules": names}))
    verdicts = host_verdicts(counted.select("host", (F.col("base_failed") | (F.size("failed_rules") > 0)).alias("failed")), below)
    allowed = F.when(F.col("trusted"), 1).otherwise(0)
    return (counted.join(verdicts.select("host", F.col("rate").alias("host_rate"), "trusted"), "host")
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") <= allowed)).drop("trusted"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, base verdict and final verdict of all documents."""
    return judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules", "host_rate")
