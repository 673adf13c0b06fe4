"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm.mixing import mix_corpus
from cadenza.llm.near_duplicates import drop_near_duplicates
from cadenza.llm.packing import pack_corpus
from cadenza.llm.quality import keep_good_documents
from cadenza.llm.repeated_lines import drop_repeated_lines
from cadenza.llm.tables import documents, store

#: Each function takes (spark, docs, data_dir) and returns the next stage's docs.
STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mix", mix_corpus),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each result is written and read again."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
