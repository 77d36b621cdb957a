"""From raw documents to token ids for training, in five stages.

Each stage takes all documents that the one before it kept. ``run`` writes every stage's rows as Parquet to shared
storage and reads them back, so a failed run loses one stage at most.

Documents need ``doc_id``, ``text``, ``source`` and ``lang``; any other column passes through. Where there is a column
``n_chars``, it follows the text. A null or blank text is too short to be kept, so the later stages see none. Of repeated
rows all stay or go together: they share a doc_id, and one document of a group of copies is kept by its doc_id. A document
without a doc_id is nobody's copy. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm import mixing, near_duplicates, personal_data, piece_encoding, quality_rules
from silverline.llm.common import saved
from silverline.plans.tables import table


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if it has that column, brought up to date with ``text``."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def quality_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove the host's boilerplate lines; drop documents that are too short, repeat themselves, or were mostly such lines."""
    return _counted(quality_rules.good_documents(docs))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    copies = near_duplicates.near_duplicate_groups(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def personal_data_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and credentials in texts by their kind."""
    return _counted(docs.withColumn("text", personal_data.redacted(F.col("text"))))


def mixing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of scarce languages to meet the target weights; none is dropped."""
    labelled = mixing.labelled_languages(docs, table(spark, tables_dir, "labels"))
    return mixing.mixed_documents(docs, labelled, mixing.LANGUAGE_TARGETS)


def encoding_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode texts as token ids; a very long document has several parts.

    The columns ``part`` and ``ids`` take the place of ``text``. A document's own columns of these names get ``doc_`` before
    their name.
    """
    taken = {"part", "ids", *docs.columns}
    for name in docs.columns:
        if name.lower() in ("part", "ids"):
            own = f"doc_{name}"
            while own in taken:
                own = f"doc_{own}"
            taken.add(own)
            docs = docs.withColumnRenamed(name, own)
    encoded = piece_encoding.encode(docs, piece_encoding.read_model())
    return encoded.select("row.*", "part", "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_stage),
    ("near-duplicates", near_duplicate_stage),
    ("personal data", personal_data_stage),
    ("language mix", mixing_stage),
    ("token ids", encoding_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
