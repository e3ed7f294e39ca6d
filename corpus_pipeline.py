"""Pipeline that turns raw documents into packed training sequences.

The stages are quality filtering, language filtering, near-duplicate removal and sequence packing.
Each takes a session, the remaining documents and the table directory used to train the two
classifiers. All stages process texts of any length without truncation and return empty output for
empty input. The first three preserve all columns, including extra ones; packing ignores the extras.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tendermart.llm.jaccard_join import drop_near_duplicates
from tendermart.llm.language_id import filter_by_language
from tendermart.llm.language_model import train_language_model
from tendermart.llm.quality import filter_by_quality
from tendermart.llm.queries import packing_report, quality_model, read_table
from tendermart.llm.tasks import limit_arrow_batch_size
from tendermart.sources.scratch import ScratchDir

# The stages share executors, which retain much of the memory each stage allocates, so the pipeline
# uses smaller Arrow batches than a standalone operator does.
_BATCH_BYTES = 1 << 20


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by the quality classifier; null text is scored as an empty string."""
    limit_arrow_batch_size(spark, _BATCH_BYTES)
    return filter_by_quality(docs, quality_model(spark, sf_dir))


def wanted_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep documents in one of ``languages`` and set ``lang`` to the detected language.

    Defaults to all languages in the corpus. Documents with null text or no words are dropped.
    """
    limit_arrow_batch_size(spark, _BATCH_BYTES)
    model = train_language_model(read_table(spark, sf_dir, "documents"))
    return filter_by_language(docs, model, languages=languages, language_column="lang")


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping the lowest id per group.

    Texts that are null or contain no words are never treated as duplicates.
    """
    limit_arrow_batch_size(spark, _BATCH_BYTES)
    return drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document's chunks with their token ids and positions in the packed sequences.

    Null text is packed as an empty string, producing only the end-of-document token.
    """
    limit_arrow_batch_size(spark, _BATCH_BYTES)
    return packing_report(docs)


STAGES = [
    ("quality", good_quality),
    ("language", wanted_language),
    ("near_duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(
    spark: SparkSession, sf_dir: str, languages: tuple[str, ...] | None = None
) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    stages = dict(STAGES) | {"language": partial(wanted_language, languages=languages)}
    for stage in stages.values():
        scratch = ScratchDir(spark)
        docs = scratch.stage(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.discard()
        previous_scratch = scratch
    return docs
