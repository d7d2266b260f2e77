"""I-Match fingerprints (Chowdhury et al., 2002) with lexicon randomisation (Kolcz et al., 2004).

The lexicon contains the terms within an inverse document frequency (IDF) band, which excludes both
very common words and rare noise. A signature is the hash of a text's sorted, distinct lexicon
terms, so it is unaffected by word order, repeated terms and terms outside the band.

Adding or removing a single lexicon term does change the signature. A fingerprint therefore also
includes signatures over random lexicon subsets, each unaffected by edits outside that subset.
Subsets are nested in series ("ladders"), where each level ("rung") subsamples the previous one.
The more two texts differ, the deeper the level at which their signatures start to match.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketmill.functions.schemas import unique_column_name
from basketmill.llm import batches
from basketmill.llm.documents import select_texts, clean_text
from basketmill.plans.joins import join_lookup, join_with_skew_handling
from basketmill.plans.sizing import Measured, checkpoint_and_measure
from basketmill.plans.workspace import release_shuffles, materialize_as_parquet

IDF_BAND = (1.0, 4.0)
SEPARATOR = ":"

# A term is sampled into the next level if this many more of its hash bits are zero.
_BITS_PER_LEVEL = 2
# Near-duplicates collide in at least one of a few LSH buckets, keyed by MinHashes of term shingles.
_BUCKETS, _BUCKET_HASHES, _RUN_TERMS = 4, 2, 5
# Prevents floating-point error in summed weights from excluding terms on the band's boundaries.
_IDF_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LexiconSubsets:
    """Configuration for ``ladders`` independent series of ``rungs`` nested lexicon subsets.

    Each subset is a random 25% sample of the previous one. Texts with fewer than ``min_terms``
    lexicon terms fall back to all their terms, since unrelated short texts would otherwise collide.
    """

    ladders: int = 12
    rungs: int = 8
    min_terms: int = 5
    seed: int = 0

    def __post_init__(self):
        if self.ladders < 1 or not 1 <= self.rungs <= 64 // _BITS_PER_LEVEL:
            raise ValueError(
                f"at least one ladder of 1 to {64 // _BITS_PER_LEVEL} rungs is needed"
            )


def fit_lexicon(docs: DataFrame, band: tuple[float, float] = IDF_BAND) -> Measured:
    """Return each ``term`` whose IDF, ``log10(n_docs / document frequency)``, is within ``band``.

    Duplicates and near-duplicates share the weight of one document. Otherwise the terms of a
    heavily duplicated text would all appear common and be excluded from the lexicon.

    Both bounds are inclusive. Regardless of corpus size, the upper bound limits the lexicon to
    ``10 ** upper`` times the mean number of distinct terms per text.
    """
    keyed_df = select_texts(docs).select(F.xxhash64("text").alias("key"), "text")
    weighted_df = join_with_skew_handling(
        keyed_df, _copy_counts(keyed_df), ["key"], "left"
    ).selectExpr("text", "1 / coalesce(n_copies, 1) AS weight")
    n_docs = weighted_df.agg(F.sum("weight")).first()[0] or 0
    in_band_df = (
        weighted_df.mapInArrow(_frequency_batches, "term string, n double")
        .groupBy("term")
        .agg(F.log10(n_docs / F.sum("n")).alias("idf"))
        .where(F.col("idf").between(band[0] - _IDF_TOLERANCE, band[1] + _IDF_TOLERANCE))
        .select("term")
    )
    lexicon = checkpoint_and_measure(in_band_df)
    release_shuffles(in_band_df)
    return lexicon


def with_fingerprint(
    rows: DataFrame,
    lexicon: Measured,
    text_col: str = "text",
    output_col: str = "fingerprint",
    subsets: LexiconSubsets = LexiconSubsets(),
) -> DataFrame:
    """Add or replace ``output_col`` with the fingerprint of ``text_col``.

    A fingerprint is a colon-separated list of hex signatures, starting with the full-lexicon
    signature. A subset containing none of the text's terms has an empty signature. Identical texts
    share a fingerprint, as do all texts without terms. If the lexicon is too large to broadcast,
    a join is used instead, with the same result.
    """

    def compute_fingerprints(texts: pa.Array, get_lexicon_terms) -> pa.Array:
        chunks = batches.chunk_ranges(texts)
        return pa.concat_arrays(
            [_fingerprints(texts[c], get_lexicon_terms(c), subsets) for c in chunks]
        )

    if lexicon.is_small:
        broadcast_lexicon = rows.sparkSession.sparkContext.broadcast(
            lexicon.frame.toArrow()["term"]
        )

        @F.arrow_udf("string")
        def fingerprint_from_broadcast(texts: pa.Array) -> pa.Array:
            return compute_fingerprints(texts, lambda chunk: broadcast_lexicon.value)

        return rows.withColumn(
            output_col, fingerprint_from_broadcast(clean_text(text_col))
        )

    @F.arrow_udf("string")
    def fingerprint_from_join(texts: pa.Array, row_terms: pa.Array) -> pa.Array:
        return compute_fingerprints(texts, lambda chunk: row_terms[chunk].flatten())

    key_col = unique_column_name(f"{output_col}_key", rows)
    terms_col = unique_column_name(f"{output_col}_terms", rows)
    keyed_df = rows.withColumn(key_col, F.unhex(F.md5(clean_text(text_col))))
    terms_df = _lexicon_terms(
        keyed_df.select(key_col, clean_text(text_col)).toDF("key", "text"), lexicon
    )
    joined_df = join_lookup(
        keyed_df, terms_df.toDF(key_col, terms_col), [key_col], "left"
    )
    return joined_df.withColumn(
        output_col, fingerprint_from_join(clean_text(text_col), F.col(terms_col))
    ).drop(key_col, terms_col)


def estimate_jaccard(
    left: Column | str, right: Column | str, subsets: LexiconSubsets = LexiconSubsets()
) -> Column:
    """Estimate the Jaccard similarity of two texts' lexicon terms from their fingerprints.

    Within a subset series, signatures differ until no unshared terms remain in the sample, then
    match until no terms remain at all. The number of matching levels is therefore roughly
    ``log(all terms / unshared terms)``, independent of text length. With 12 series the error is
    about 0.15, or 0.05 for near-duplicates. Returns 1 for equal fingerprints and null if either
    is null.
    """
    left_signatures = F.split(left, SEPARATOR)
    right_signatures = F.split(right, SEPARATOR)
    matches = F.zip_with(
        left_signatures, right_signatures, lambda a, b: (a == b) & (a != "")
    )
    matches_per_series = F.array_size(F.array_remove(matches, False)) / subsets.ladders
    return F.when(left_signatures == right_signatures, 1.0).otherwise(
        1 - F.pow(0.5**_BITS_PER_LEVEL, matches_per_series)
    )


def _copy_counts(keyed_df: DataFrame) -> Measured:
    """Return ``(key, n_copies)``: the size of each text's largest LSH bucket, where above 1."""
    buckets_df = materialize_as_parquet(
        keyed_df.mapInArrow(_bucket_batches, "key bigint, bucket bigint"), "buckets"
    )
    collisions_df = buckets_df.groupBy("bucket").count().where("count > 1")
    members_df = join_lookup(buckets_df, collisions_df, ["bucket"])
    max_counts_df = members_df.groupBy("key").agg(F.max("count").alias("n_copies"))
    counts = checkpoint_and_measure(max_counts_df)
    release_shuffles(collisions_df)
    release_shuffles(max_counts_df)
    return counts


def _bucket_batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.split_batches(rows):
        row_indices, shingle_hashes = _shingle_hashes(batch["text"])
        starts = batches.run_starts(row_indices)
        nonempty_rows = row_indices[starts]
        for band_index in range(_BUCKETS):
            bucket = np.full(len(batch), band_index, np.uint64)
            for _ in range(_BUCKET_HASHES):
                shingle_hashes = batches.mix64(shingle_hashes)
                bucket[nonempty_rows] += np.minimum.reduceat(shingle_hashes, starts)
                bucket[nonempty_rows] = batches.mix64(bucket[nonempty_rows])
            yield pa.record_batch(
                {"key": batch["key"], "bucket": bucket.view(np.int64)}
            )


def _shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's row index and hash. A text shorter than a shingle counts as one."""
    terms, row_indices = batches.terms(texts)
    encoded = terms.dictionary_encode()
    lengths = np.bincount(row_indices)
    positions = (
        np.arange(len(row_indices)) - batches.lengths_to_offsets(lengths)[row_indices]
    )
    shingle_hashes = term_hashes = batches.hashes(encoded.dictionary)[
        encoded.indices.to_numpy()
    ]
    for _ in range(_RUN_TERMS - 1):
        shingle_hashes = (
            batches.mix64(np.roll(shingle_hashes, 1)) * (positions > 0) + term_hashes
        )
    is_complete = positions >= np.minimum(lengths, _RUN_TERMS)[row_indices] - 1
    return row_indices[is_complete], shingle_hashes[is_complete]


def _lexicon_terms(keyed_df: DataFrame, lexicon: Measured) -> DataFrame:
    """Return ``(key, terms)`` with the distinct lexicon terms of each text."""

    def explode_terms(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches(rows):
            row_indices, term_ids, vocabulary = _distinct_terms(batch["text"])
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices),
                    "term": vocabulary.take(term_ids),
                }
            )

    terms_df = keyed_df.mapInArrow(explode_terms, "key binary, term string")
    return (
        join_with_skew_handling(terms_df, lexicon, ["term"], "semi")
        .groupBy("key")
        .agg(F.collect_set("term"))
    )


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row indices and term IDs of each text's distinct terms, plus the vocabulary."""
    terms, term_rows = batches.terms(texts)
    encoded = terms.dictionary_encode()
    row_indices, term_ids, _ = batches.distinct_pairs(
        term_rows, encoded.indices.to_numpy()
    )
    return row_indices, term_ids, encoded.dictionary


def _frequency_batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.split_batches(rows):
        row_indices, term_ids, vocabulary = _distinct_terms(batch["text"])
        doc_frequencies = np.bincount(term_ids, batch["weight"].to_numpy()[row_indices])
        yield pa.record_batch(
            {"term": vocabulary, "n": pa.array(doc_frequencies, pa.float64())}
        )


def _fingerprints(
    texts: pa.Array, lexicon: pa.Array, subsets: LexiconSubsets
) -> pa.Array:
    row_indices, term_ids, vocabulary = _distinct_terms(texts)
    in_lexicon = pc.is_in(vocabulary, lexicon).to_numpy(zero_copy_only=False)[term_ids]
    has_few_terms = (
        np.bincount(row_indices[in_lexicon], minlength=len(texts)) < subsets.min_terms
    )
    is_used = in_lexicon | has_few_terms[row_indices]

    used_ids = np.flatnonzero(np.bincount(term_ids[is_used]))
    sorted_ids = used_ids[pc.sort_indices(vocabulary.take(used_ids)).to_numpy()]
    rank_by_id = np.zeros(len(vocabulary), np.int64)
    rank_by_id[sorted_ids] = np.arange(len(used_ids))
    row_indices, ranks, _ = batches.distinct_pairs(
        row_indices[is_used], rank_by_id[term_ids[is_used]]
    )
    term_hashes = batches.hashes(vocabulary.take(sorted_ids), subsets.seed)[ranks]

    columns = [
        _signatures(row_indices, term_hashes, len(texts), xxhash.xxh64_hexdigest(b""))
    ]
    for series_index in range(subsets.ladders):
        subset_rows = row_indices
        subset_hashes = term_hashes
        random_bits = batches.mix64(term_hashes + np.uint64(series_index))
        for level in range(1, subsets.rungs + 1):
            sampled = np.flatnonzero(random_bits >> 64 - _BITS_PER_LEVEL * level == 0)
            subset_rows = subset_rows[sampled]
            subset_hashes = subset_hashes[sampled]
            random_bits = random_bits[sampled]
            columns.append(_signatures(subset_rows, subset_hashes, len(texts), ""))
    return pa.array(map(SEPARATOR.join, zip(*columns)), pa.string())


def _signatures(
    rows: np.ndarray, term_hashes: np.ndarray, n_rows: int, empty_signature: str
) -> list[str]:
    """Return one signature per row by hashing its concatenated term hashes."""
    hash_bytes = term_hashes.astype("<u8").tobytes()
    offsets = (
        8 * batches.lengths_to_offsets(np.bincount(rows, minlength=n_rows))
    ).tolist()
    return [
        (
            xxhash.xxh64_hexdigest(hash_bytes[start:stop])
            if stop > start
            else empty_signature
        )
        for start, stop in zip(offsets, offsets[1:])
    ]
