"""Merkle manifest: every proof leads to the root, and only for the document it belongs to."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from wattcast.llm.manifest import FIELDS, folded_root, leaf_hash, manifest


def test_proofs_of_unusual_documents(spark):
    rows = [(i, f"text {i % 40}", "en", None, i, "s") for i in range(150)]
    rows += [(7, "text 7", "en", None, 7, "s"), (None, None, None, None, None, "s"), (900, "", "fr", "web", 0, "s"),
             (901, "é " * 200_000, None, "web", 1, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, steps string")
    found = manifest(docs.withColumn("other", leaf_hash(F.lit("x"))), keep=["other"])
    found = found.select("*", folded_root(F.col("leaf"), F.col("steps")).alias("own"),
                         folded_root(F.col("other"), F.col("steps")).alias("false")).collect()
    assert len(found) == len(rows) and len({row.root for row in found}) == 1
    assert all(row.own == row.root != row.false for row in found)
    assert len({row.subroot for row in found}) == 3
    assert sorted(len(row.steps) for row in found)[-1] == 8 + 2


def test_single_document_is_its_own_root(spark):
    docs = spark.createDataFrame([(3, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    row, = manifest(docs.select(*FIELDS)).collect()
    assert row.leaf == row.subroot == row.root == hashlib.sha256(b"1:3----").hexdigest() and row.steps == []
    assert manifest(docs.limit(0)).count() == 0
