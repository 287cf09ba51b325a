"""Quality rules for documents, with a verdict on whole hosts.

Rules on single texts find boilerplate and fragments.  A host whose documents
nearly all fail is likely to hold poor text in the rest as well, so the
failure rates of hosts, shrunk towards the corpus by a beta prior, decide on
its remaining documents too.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.frames import documents, kept_of, with_columns, written

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: A host is rejected if its shrunk failure rate is above this.
MAX_HOST_RATE = 0.9
#: Prior weight in documents where the hosts' rates give no estimate.
MIN_WEIGHT, MAX_WEIGHT = 10.0, 1000.0

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a five-word window that occurs at least twice."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total = covered = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + WINDOW - max(i, covered)
            covered = i + WINDOW
    return total


def measure(text: str) -> tuple[int, int, int, int, int, bool]:
    words = text.encode("utf-8").split()
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    repeated = repeated_words(words)
    n = len(words)
    return (n, len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, n < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * n)


def with_measures(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures of each text and whether it fails the rules on single texts.

    Words are runs without ASCII white space.  A null or empty text has none
    and fails.
    """
    return with_columns(df, text_col, MEASURES, lambda texts: zip(*map(measure, texts)) if texts else [[]] * 6)


def host_rates(measured: DataFrame, host_col: str = "source") -> DataFrame:
    """Failure rate of each host, shrunk towards the mean of all hosts.

    The beta prior's mean is the corpus rate; its weight follows from how far
    the hosts' rates lie apart beyond what chance does with so few documents
    each (method of moments), within fixed limits.
    """
    hosts = (measured.where(F.col(host_col).isNotNull()).groupBy(F.col(host_col).alias("host"))
             .agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")))
    rate = F.col("n_failed") / F.col("n_docs")
    spread = hosts.agg(F.sum("n_docs").alias("n"), (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
                       F.var_pop(rate).alias("variance"), F.avg(1 / F.col("n_docs")).alias("by_size")).first()
    mean = spread["mean"] or 0.0
    variance = (spread["variance"] or 0.0) - mean * (1 - mean) * (spread["by_size"] or 0.0)
    weight = mean * (1 - mean) / variance - 1 if variance > 0 else MAX_WEIGHT
    weight = min(max(weight, MIN_WEIGHT), MAX_WEIGHT)
    return hosts.withColumn("host_rate", (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight))


def with_verdicts(measured: DataFrame, host_col: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Add ``host_rate`` and ``kept`` to measured documents.

    A document is kept if it passes the rules on single texts and its host is
    not rejected.  One without a host is judged by its text alone.
    ``measured`` is read twice, so pass rows that have been written.
    """
    # Written, so that Spark knows their size and need not shuffle the documents to join a few hosts.
    rates = written(host_rates(measured, host_col).select("host", "host_rate"), "host-rates")
    kept = ~F.col("base_failed") & (F.coalesce(F.col("host_rate"), F.lit(0.0)) <= max_host_rate)
    rest = measured.drop("host", "host_rate", "kept") if host_col not in ("host", "host_rate", "kept") else measured
    return rest.join(rates, rest[host_col] == rates["host"], "left").drop(rates["host"]).withColumn("kept", kept)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of every document."""
    measured = with_measures(documents(spark, base).select("doc_id", "source", "text")).drop("text")
    return with_verdicts(written(measured, "quality")).drop("source")


def without_poor_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Corpus stage: drop the documents that the rules or their host's verdict reject."""
    return kept_of(docs, lambda rows: with_verdicts(written(with_measures(rows), "quality")).where("kept"))
