"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, base)`` and returns the documents it keeps,
with the columns of ``documents``; the last returns the pieces of the packed
sequences.  Results are written between stages, so a stage starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.llm.frames import documents, written
from sitepulse.llm.host_quality import without_poor_documents
from sitepulse.llm.packing import packed_texts
from sitepulse.llm.secrets import with_secrets_redacted
from sitepulse.llm.simhash import without_near_duplicates
from sitepulse.llm.toxicity import without_toxic_documents

STAGES = [
    ("quality rules", without_poor_documents),
    ("toxicity", without_toxic_documents),
    ("near duplicates", without_near_duplicates),
    ("secrets", with_secrets_redacted),
    ("packing", packed_texts),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``base``."""
    docs = documents(spark, base)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
