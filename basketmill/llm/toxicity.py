"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a logistic regression model whose features are term counts and the predicted
probabilities of the preceding categories. Later models are trained on out-of-fold probabilities,
which are as uncertain as those seen at inference time; in-sample probabilities would be given too
much weight.

Spark selects the predictive terms and counts them in a sample of at most ``max_examples`` labelled
rows. Only those counts are collected for fitting. Scoring is a single pass without a shuffle.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketmill.functions.schemas import require_columns
from basketmill.llm import batches
from basketmill.llm.documents import document_id, select_texts, clean_text
from basketmill.llm.logistic import SparseRows, fit_logistic, sigmoid
from basketmill.plans.joins import join_lookup
from basketmill.plans.workspace import materialize_as_parquet

# Seed words used to derive weak category labels for texts that are only labelled as toxic.
CATEGORY_SEEDS = {
    "insult": "idiot moron stupid fool imbecile dumb loser clown jerk".split(),
    "contempt": "worthless pathetic disgusting trash garbage scum filth vermin".split(),
    "threat": "kill murder strangle stab shoot lynch".split(),
    "obscenity": "fuck shit asshole bitch bastard".split(),
}
OVERALL = "toxic"
THRESHOLD = 0.5
STEM_LENGTHS = (4, 5, 6, 7)

_STEM_MARK = "-"
_SHINGLE_WORDS = 5
_SHORT_TEXT_WORDS = 50


@dataclass(frozen=True)
class ChainSettings:
    """Training limits and hyperparameters.

    At most ``max_examples`` labelled rows are used. A word or stem is selected as a feature if it
    multiplies the odds of a positive row by more than ``min_lift``, with a margin of ``min_z``
    standard errors.
    """

    max_examples: int = 40_000
    min_lift: float = 3.0
    min_z: float = 1.0
    n_folds: int = 4
    penalty: float = 0.3

    def margin(self, n, n_positive, base_rate: float):
        """Return the z-score against ``min_lift`` of a term that occurs in ``n`` rows.

        Accepts columns or arrays. ``base_rate`` is the overall fraction of positive rows. One
        positive is subtracted so that a term seen once or twice cannot be selected by chance.
        """
        min_rate = (
            self.min_lift * base_rate / (self.min_lift * base_rate + 1 - base_rate)
        )
        return (n_positive - 1 - n * min_rate) / (
            (n + 1) * min_rate * (1 - min_rate)
        ) ** 0.5


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category weights for ``terms``, the intercept, text length and preceding categories."""

    categories: list[str]
    terms: list[str]
    weights: list[np.ndarray]

    def predict(self, text: pa.Array) -> pa.StructArray:
        """Return the probability of each category for each text."""
        matrix = _build_design_matrix(_term_counts(text, self.terms), len(self.terms))
        probs = []
        for weights in self.weights:
            probs.append(sigmoid(matrix.times(weights)))
            matrix = matrix.with_column(probs[-1])
        return pa.StructArray.from_arrays(probs, self.categories)


def labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = ChainSettings.max_examples
) -> DataFrame:
    """Sample the ``max_examples`` rows of ``labels`` with the lowest id hashes and join texts."""
    id_labels = (
        labels.withColumn("doc_id", document_id())
        .where("doc_id IS NOT NULL")
        .drop("text")
    )
    sample = id_labels.distinct().orderBy(F.xxhash64("doc_id")).limit(max_examples)
    return join_lookup(select_texts(docs), sample, ["doc_id"])


def add_weak_labels(
    examples: DataFrame, seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS
) -> DataFrame:
    """Add a weak label per category: true if the text is labelled ``toxic`` and has a seed word."""
    is_toxic = F.col(OVERALL).cast("boolean")

    def has_seed(words: Sequence[str]) -> Column:
        return clean_text().rlike(rf"(?iU)\b({'|'.join(map(re.escape, words))})")

    return examples.withColumns(
        {
            name: F.when(is_toxic, has_seed(words)).when(~is_toxic, False)
            for name, words in seeds.items()
        }
    )


def train_chain(
    examples: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Fit a classifier chain on ``text`` and one 0/1 column per category, in the order given.

    A row is ignored for any category whose label is null. Duplicates and most near-duplicates share
    a fold and are deduplicated if their labels match; otherwise every word of a heavily duplicated
    toxic text would look toxic. A category without positive rows gets a probability near zero.
    """
    require_columns(examples, ["text", *categories], "the training table")
    label_array = F.array(
        *(F.col(name).cast("boolean").cast("double") for name in categories)
    )
    deduplicated = (
        examples.select(clean_text(), label_array.alias("labels"))
        .mapInArrow(
            _minhash_batches, "text string, labels array<double>, family bigint"
        )
        .groupBy("family", "labels")
        .agg(F.min("text").alias("text"))
    )
    hashed = materialize_as_parquet(deduplicated, "examples").selectExpr(
        "*", "xxhash64(family, to_json(labels)) AS place"
    )
    max_hash = (
        hashed.orderBy("place")
        .limit(settings.max_examples)
        .agg(F.max("place"))
        .first()[0]
    )
    sample = hashed.where(F.col("place") <= max_hash).selectExpr(
        "text",
        "labels",
        f"pmod(xxhash64(family), {settings.n_folds}) AS fold",
        "array_max(labels) <=> 1 AS is_positive",
    )
    terms = _select_predictive_terms(sample, settings)
    term_counts = sample.mapInArrow(
        partial(_count_batches, terms=terms),
        "n_words bigint, columns array<int>, counts array<int>, labels array<double>, fold bigint",
    )
    table = term_counts.toArrow()
    return ClassifierChain(
        list(categories), terms, _fit_classifiers(table, terms, categories, settings)
    )


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``(doc_id, is_toxic, p_<category>...)`` for every row.

    A text is toxic if the probability of the chain's last category is above ``threshold``. An empty
    text has no words and gets the models' base rates.
    """
    scored = select_texts(docs).select(
        "doc_id", _predict_probabilities(chain).alias("chances")
    )
    return scored.select(
        "doc_id",
        (F.col("chances")[chain.categories[-1]] > threshold).alias("is_toxic"),
        *(F.col("chances")[name].alias(f"p_{name}") for name in chain.categories),
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` classifies as toxic."""
    return docs.where(_predict_probabilities(chain)[chain.categories[-1]] <= threshold)


def _predict_probabilities(chain: ClassifierChain) -> Column:
    @F.arrow_udf(", ".join(f"`{name}` double" for name in chain.categories))
    def predict(text: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [chain.predict(text[rows]) for rows in batches.chunk_ranges(text)]
        )

    return predict(clean_text())


def _select_predictive_terms(sample: DataFrame, settings: ChainSettings) -> list[str]:
    """Return the words and stems that are significantly overrepresented in positive rows."""
    [(base_rate,)] = sample.selectExpr("avg(double(is_positive))").collect()
    if base_rate in (None, 0, 1):
        return []
    predictive_terms = (
        sample.select("text", "is_positive")
        .mapInArrow(
            _document_frequency_batches, "term string, n bigint, n_positive bigint"
        )
        .groupBy("term")
        .agg(settings.margin(F.sum("n"), F.sum("n_positive"), base_rate).alias("z"))
        .where(F.col("z") >= settings.min_z)
        .orderBy(F.desc("z"), "term")
    )
    return [row.term for row in predictive_terms.collect()]


def _fit_classifiers(
    table: pa.Table,
    terms: list[str],
    categories: Sequence[str],
    settings: ChainSettings,
) -> list[np.ndarray]:
    matrix = _build_design_matrix(table, len(terms))
    folds = table["fold"].to_numpy()
    all_labels = (
        pc.list_flatten(table["labels"]).to_numpy().reshape(-1, len(categories))
    )
    weights = []
    for labels in all_labels.T:
        fit = partial(_fit_classifier, matrix, labels, len(terms), settings)
        weights.append(fit(np.ones(len(table), bool)))
        if len(weights) < len(categories):
            out_of_fold = np.zeros(len(table))
            for fold in range(settings.n_folds):
                is_held_out = folds == fold
                out_of_fold[is_held_out] = sigmoid(matrix.times(fit(~is_held_out)))[
                    is_held_out
                ]
            matrix = matrix.with_column(out_of_fold)
    return weights


def _fit_classifier(
    matrix: SparseRows,
    labels: np.ndarray,
    n_terms: int,
    settings: ChainSettings,
    is_used: np.ndarray,
) -> np.ndarray:
    """Fit one category's weights; term selection, scaling and fitting use only ``is_used`` rows.

    Scaling a term by its log odds ratio (Wang and Manning, 2012) removes most of the regularization
    penalty from rare but highly predictive words.
    """
    is_used, is_positive = is_used & ~np.isnan(labels), is_used & (labels == 1)
    if is_positive.sum() in (0, is_used.sum()):
        intercept_only = np.zeros(matrix.shape[1])
        intercept_only[n_terms] = 10 if is_positive.any() else -10
        return intercept_only
    prior = is_positive.sum() / is_used.sum()
    n, n_positive = (
        np.bincount(matrix.columns, mask[matrix.rows], matrix.shape[1])
        for mask in (is_used, is_positive)
    )
    odds_ratio = (
        (n_positive + prior) / (n - n_positive + 1 - prior) * (1 - prior) / prior
    )
    scales = np.log(odds_ratio) * (
        settings.margin(n, n_positive, prior) >= settings.min_z
    )
    scales[n_terms:] = 5
    scaled = matrix._replace(values=matrix.values * scales[matrix.columns])
    scaled = scaled.where(is_used[scaled.rows] & (scaled.values != 0))
    return scales * fit_logistic(
        scaled, is_positive * 1.0, is_used * 1.0, settings.penalty
    )


def _build_design_matrix(batch: pa.Table | pa.RecordBatch, n_terms: int) -> SparseRows:
    """Build the design matrix: term counts divided by sqrt(length), an intercept and log(length).

    A long text needs more toxic words than a short one to be toxic, but at a lower density.
    """
    length = 1 + batch["n_words"].to_numpy() / _SHORT_TEXT_WORDS
    rows = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["columns"]).to_numpy()
    )
    columns, counts = (
        pc.list_flatten(batch[name]).to_numpy() for name in ("columns", "counts")
    )
    matrix = SparseRows(
        rows, columns, counts / np.sqrt(length)[rows], (len(batch), n_terms)
    )
    return matrix.with_column(np.ones(len(batch))).with_column(np.log(length))


def _word_forms(text: pa.Array) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return each word's row index and dictionary code, plus the word and its stems per code.

    A stem is null if the word is shorter than the stem length.
    """
    words, rows = batches.terms(text)
    encoded = words.dictionary_encode()
    vocab = encoded.dictionary
    word_lengths = pc.utf8_length(encoded.dictionary)
    stems = [
        pc.if_else(
            pc.greater_equal(word_lengths, size),
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(vocab, 0, size), "", _STEM_MARK
            ),
            None,
        )
        for size in STEM_LENGTHS
    ]
    return rows, encoded.indices.to_numpy(), [vocab, *stems]


def _term_counts(text: pa.Array, terms: list[str]) -> pa.RecordBatch:
    """Return ``n_words`` and a sparse term-count vector (``columns``, ``counts``) for each text."""
    rows, codes, forms = _word_forms(text)
    vocab = pa.array(terms, pa.string())
    match_rows = []
    match_cols = []
    for form in forms:
        columns = pc.index_in(form, vocab).fill_null(-1).to_numpy()[codes]
        match_rows.append(rows[columns >= 0])
        match_cols.append(columns[columns >= 0])
    row_ids, *cells = batches.distinct_pairs(
        np.concatenate(match_rows), np.concatenate(match_cols)
    )
    offsets = batches.lengths_to_offsets(np.bincount(row_ids, minlength=len(text)))
    columns, counts = (
        pa.ListArray.from_arrays(offsets, part.astype(np.int32)) for part in cells
    )
    n_words = np.bincount(rows, minlength=len(text))
    return pa.record_batch({"n_words": n_words, "columns": columns, "counts": counts})


def _minhash_batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the MinHash of each text's five-word shingles, which near-duplicates usually share."""
    for batch in batches.split_batches(rows):
        words, row_ids = batches.split_words(batch["text"])
        shingle_hashes = word_hashes = batches.hashes(words)
        for _ in range(_SHINGLE_WORDS - 1):
            previous_hashes = np.roll(shingle_hashes, 1) * (
                np.diff(row_ids, prepend=-1) == 0
            )
            shingle_hashes = batches.mix64(previous_hashes + word_hashes)
        minhashes = np.full(len(batch), np.iinfo(np.int64).max)
        np.minimum.at(minhashes, row_ids, shingle_hashes.view(np.int64))
        yield batch.append_column("family", pa.array(minhashes))


def _count_batches(
    rows: Iterable[pa.RecordBatch], terms: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches.split_batches(rows):
        counts = _term_counts(batch["text"], terms)
        yield counts.append_column("labels", batch["labels"]).append_column(
            "fold", batch["fold"]
        )


def _document_frequency_batches(
    rows: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per batch, over all texts and over positive texts."""
    for batch in batches.split_batches(rows):
        row_ids, codes, forms = _word_forms(batch["text"])
        row_ids, codes, _ = batches.distinct_pairs(row_ids, codes)
        is_positive = batch["is_positive"].to_numpy(zero_copy_only=False)
        for form in map(pc.dictionary_encode, forms):
            terms = form.indices.fill_null(-1).to_numpy()[codes]
            term_rows, term_ids, _ = batches.distinct_pairs(
                row_ids[terms >= 0], terms[terms >= 0]
            )
            count = partial(np.bincount, minlength=len(form.dictionary))
            yield pa.record_batch(
                [
                    form.dictionary,
                    count(term_ids),
                    count(term_ids[is_positive[term_rows]]),
                ],
                ["term", "n", "n_positive"],
            )
