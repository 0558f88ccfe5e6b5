"""From raw documents to token ids, in stages that each read what the one before has written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattcast.llm.bpe import encode_documents
from wattcast.llm.common import table, written
from wattcast.llm.decontamination import drop_contaminated
from wattcast.llm.language import keep_known_languages
from wattcast.llm.secret_scan import redact_secrets
from wattcast.llm.simhash import keep_one_per_group

#: Each stage takes ``(spark, docs, folder)`` and works on all documents that its predecessor kept.
STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_per_group),
    ("benchmark passages", drop_contaminated),
    ("secrets", redact_secrets),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder after all stages, with their token ids."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
