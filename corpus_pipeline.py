"""Filter raw documents for quality and toxicity, deduplicate, and pack into training sequences.

Each stage reads the full output of the previous one. Results are written to Parquet and read back
to truncate lineage, so losing an executor never forces more than one stage to be recomputed.
"""

from pyspark.sql import DataFrame, SparkSession

from basketmill.llm import quality, queries, simhash, toxicity
from basketmill.plans.workspace import new_scratch_path, scratch
from basketmill.sources.tables import read_table, write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and outliers within each language and source."""
    return quality.drop_low_quality(docs)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labels in ``sf_dir``.

    Nothing is dropped if there are no labels.
    """
    return toxicity.drop_toxic(docs, queries.fit_toxicity_chain(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest ID in each cluster.

    Documents are linked if the SimHashes of their 3-word shingles are within Hamming distance 2.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a sequence of at most 4,096 tokens."""
    return queries.packing_plan(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_one_per_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the packing plan for the retained documents.

    The output is ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``.

    The quality stage drops null and empty texts. Null IDs, languages and sources are allowed,
    duplicate rows are deduplicated, and extra columns pass through the filters regardless of name.
    Empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        with scratch(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
