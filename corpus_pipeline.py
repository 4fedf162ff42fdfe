"""Clean a document table and encode it for training, one written stage after another.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from the folder.
Toxic documents, exact copies, near copies and documents that repeat benchmark passages
leave; the rest is encoded into vocabulary pieces.

Null and empty texts are copies of each other, so one of them stays; they are neither toxic nor
contaminated and have no pieces.  Of equal or similar texts the smallest id stays.  Rows that repeat both
id and text stay together.  An empty table goes through all stages, and further columns travel along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlens.llm import queries
from launchlens.llm.decontamination import find_passages
from launchlens.llm.exact_dedup import exact_duplicates
from launchlens.llm.sentence_pieces import encode_pieces
from launchlens.llm.similar_texts import similar_groups
from launchlens.llm.tables import counted, written
from launchlens.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are toxic with a probability of one half or more."""
    scored = score_toxicity(docs, queries.toxicity_model(spark, data_dir))
    return scored.where("score < 0.5").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_duplicates(docs).where("kept").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of similar texts."""
    groups = similar_groups(docs)
    copies = counted(written(groups.where("doc_id <> component_id").select("doc_id"), "near-copies"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that repeat a passage of the benchmark."""
    found = find_passages(docs, queries.read_table(spark, data_dir, "benchmark"))
    return found.where(F.col("n_hit") == 0).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each text's vocabulary pieces; they take the place of columns named ``pieces`` and ``lossless``."""
    encoded = encode_pieces(docs, queries.piece_vocabulary())
    kept = [F.col("document")[c].alias(c) for c in encoded.schema["document"].dataType.names if c not in ("pieces", "lossless")]
    return encoded.select(*kept, "pieces", "lossless")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is written and read again by the next."""
    docs = queries.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
