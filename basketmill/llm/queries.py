"""Predefined corpus processing jobs, each taking ``(spark, data_dir)``.

The data directory contains ``documents (doc_id, text, lang, source)``, ``labels (doc_id, toxic)``
for a subset of the documents, and ``pages (page_id, url, html)``. Vocabulary files are read from
``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmill.llm import (
    backoff,
    extract,
    imatch,
    licenses,
    packing,
    pieces,
    quality,
    simhash,
    toxicity,
    warc,
)
from basketmill.llm.segments import tokenizer_file
from basketmill.plans.workspace import new_scratch_path
from basketmill.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their positions."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return pieces.round_trip(docs, tokenizer_file(PIECE_MODEL)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, make them seekable and read back the record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_pages(read_table(spark, data_dir, "pages"), f"{archive_dir}/whole")
    warc.normalize(spark, f"{archive_dir}/whole", f"{archive_dir}/indexed")
    return warc.records_to_pages(
        warc.read_records(spark, f"{archive_dir}/indexed")
    ).drop("url", "html")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, filter result and robust Mahalanobis distance."""
    results = quality.assess_quality(read_table(spark, data_dir, "documents"))
    return results.drop("n_lines", "n_capitals", "n_non_letters", "n_echoes")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity prediction and per-category probabilities."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, fit_toxicity_chain(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon fitted on the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    return imatch.with_fingerprint(docs, imatch.fit_lexicon(docs)).select(
        "doc_id", "fingerprint"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 4,096 tokens."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on an 80% split."""
    held_out = F.expr("crc32(binary(string(doc_id))) % 5 = 1")
    return backoff.score_documents(read_table(spark, data_dir, "documents"), held_out)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    extracted = extract.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def fit_toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ClassifierChain:
    """Fit a classifier chain on the labelled documents: seeded categories first, overall last."""
    labels = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", toxicity.OVERALL)
        .dropna()
    )
    examples = toxicity.labelled_examples(
        read_table(spark, data_dir, "documents"), labels
    )
    categories = [*toxicity.CATEGORY_SEEDS, toxicity.OVERALL]
    return toxicity.train_chain(toxicity.add_weak_labels(examples), categories)


def packing_plan(docs: DataFrame) -> DataFrame:
    """Split ``docs`` into chunks and pack them, replacing their token ids with a checksum."""
    chunks = packing.split_into_pieces(
        docs, tokenizer_file(PACKING_TOKENIZER), PACKING_END_ID
    )
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
