"""Lexicon-based toxicity scoring that tolerates misspellings and separates quotation from abuse.

A text's evidence is the weighted sum of its matched terms (see ``abuse``). A logistic regression
maps the total and density of that evidence to a score. Labelled documents are used to extend the
lexicon to their languages, allowlist benign words that resemble terms, and fit the regression.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactline.functions.columns import ColumnOrName, alias_columns
from pactline.llm.abuse import AbuseScorer, dictionary_encode_words
from pactline.llm.batches import map_rows, chunk_text_batches, use_small_batches
from pactline.llm.lexicon import STEM_MARK, LexiconAutomaton
from pactline.llm.tables import keyed_texts
from pactline.llm.words import ngram_hashes, split_words
from pactline.sources.scratch import materialize, scratch_scope

# Common English insults used to seed the lexicon.
INSULTS = frozenset(
    "asshole bastard bitch cretin dumbass idiot imbecile jerk loser moron scumbag stupid".split()
)

_STEM_LENGTHS = range(4, 9)
_MIN_PRECISION = 0.75
_MIN_LOG_LIKELIHOOD = 12
_PRIOR_STRENGTH = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, an allowlist of similar benign words, and the logistic bias and two weights."""

    terms: frozenset[str] = INSULTS
    ordinary: frozenset[str] = frozenset()
    weights: tuple[float, ...] = (-4.0, 2.0, 3.0)


def toxicity_score(
    text: ColumnOrName, model: ToxicityModel = ToxicityModel()
) -> Column:
    """Return a toxicity score from 0 to 1 that depends only on the full text.

    Null or empty text scores the same as text with no matching terms.
    """
    bias, *weights = model.weights
    weighted_features = F.zip_with(
        _extract_features(text, model),
        F.lit(weights),
        lambda value, weight: value * weight,
    )
    return 1 / (
        1 + F.exp(-F.aggregate(weighted_features, F.lit(bias), lambda acc, x: acc + x))
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Rows are scored independently."""
    use_small_batches(documents.sparkSession)
    return documents.filter(toxicity_score("text", model) < threshold)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    start: ToxicityModel = ToxicityModel(),
    max_labelled_rows: int = 20_000,
) -> ToxicityModel:
    """Fit a model on up to ``max_labelled_rows`` of ``labels (doc_id, toxic)``, sampled by hash.

    Labels that are null or match no document are ignored; if labels conflict, 1 overrides 0.
    Near-duplicates count once. Returns ``start`` unless both classes are present.
    """
    use_small_batches(documents.sparkSession)
    with scratch_scope():
        sample = materialize(_sample(documents, labels, max_labelled_rows))
        if sample.select("toxic").distinct().count() < 2:
            return start
        word_counts = materialize(_word_counts(sample))
        terms = start.terms | _select_predictive_terms(word_counts)
        model = replace(
            start, terms=terms, ordinary=start.ordinary | _ordinary(word_counts, terms)
        )
        examples = sample.select(_extract_features("text", model), "toxic").collect()
    features, is_toxic = map(np.array, zip(*sorted(examples)))
    return replace(
        model,
        weights=_fit_logistic_regression(features, is_toxic, np.array(start.weights)),
    )


def _extract_features(text: ColumnOrName, model: ToxicityModel) -> Column:
    """Return ``log1p`` of the evidence and of its rate per 100 words, smoothed for short texts."""

    def compute_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = AbuseScorer(model.terms, model.ordinary)
        for chunk in chunk_text_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            evidence, num_words = scorer.measure(chunk["text"])
            features = np.log1p([evidence, 100 * evidence / (num_words + 50)])
            yield pa.array(features.T.tolist(), pa.list_(pa.float64()))

    return F.arrow_udf(compute_features, "array<double>")(text)


def _sample(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample labelled texts, keeping one per label and minimum shingle hash.

    Without deduplication, the words of a single repeated text would appear predictive.
    """
    non_null_labels = labels.filter(F.col("toxic").isNotNull()).select(
        "doc_id", "toxic"
    )
    matched_labels = non_null_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    resolved_labels = matched_labels.groupBy("doc_id").agg(
        (F.max("toxic").cast("int") == 1).alias("toxic")
    )
    sampled_labels = resolved_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        limit
    )
    texts = keyed_texts(documents).join(F.broadcast(sampled_labels), "doc_id")
    hashed_texts = texts.withColumn(
        "family", F.arrow_udf(_min_shingle_hashes, "long")("text")
    )
    return hashed_texts.groupBy("family", "toxic").agg(
        F.min_by("text", "row_hash").alias("text")
    )


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    min_hashes = []
    for chunk in chunk_text_batches([pa.record_batch({"text": texts})]):
        words = split_words(chunk["text"])
        for hashes in np.split(words.hashes(), words.offsets[1:-1]):
            min_hashes.append(
                ngram_hashes(hashes, min(5, len(hashes))).view(np.int64).min()
            )
    return pa.array(min_hashes, pa.int64())


def _word_counts(sample: DataFrame) -> DataFrame:
    """Return each word's toxic and clean document frequency and its min and max toxic ``family``.

    Toxic texts in which the word has the same neighbours count once, since they share a passage.
    """

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            words, codes, vocabulary = dictionary_encode_words(chunk["text"])
            text_indices = words.text_of(np.arange(len(codes)))
            hashes = words.hashes()
            prev_hashes = np.roll(hashes, 1) * (np.diff(text_indices, prepend=-1) == 0)
            next_hashes = np.roll(hashes, -1) * (np.diff(text_indices, append=-1) == 0)
            _, first_indices = np.unique(
                text_indices * len(vocabulary) + codes, return_index=True
            )
            labels = chunk.select(["family", "toxic"]).take(text_indices[first_indices])
            terms = vocabulary.take(codes[first_indices]).cast(pa.string())
            context_hashes = pa.array(
                (3 * prev_hashes + next_hashes)[first_indices].view(np.int64)
            )
            yield labels.append_column("term", terms).append_column(
                "neighbours", context_hashes
            )

    schema = "family long, toxic boolean, term string, neighbours long"
    toxic_df, clean_df = (
        sample.filter(c).mapInArrow(extract_words, schema)
        for c in ("toxic", "NOT toxic")
    )
    toxic_contexts = toxic_df.groupBy("toxic", "term", "neighbours").agg(
        F.min("family").alias("family")
    )
    occurrences = clean_df.unionByName(toxic_contexts)
    toxic_family = F.when(F.col("toxic"), F.col("family"))
    counts = alias_columns(toxic=F.count_if("toxic"), clean=F.count_if(~F.col("toxic")))
    return occurrences.groupBy("term").agg(
        *counts, *alias_columns(first=F.min(toxic_family), last=F.max(toxic_family))
    )


def _select_predictive_terms(word_counts: DataFrame) -> frozenset[str]:
    """Select words and stems that occur in toxic texts far more often than expected by chance."""
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_total, clean_total = (
        total or 1 for total in word_counts.agg(F.sum(toxic), F.sum(clean)).first()
    )
    base_rate = toxic_total / (toxic_total + clean_total)
    precision = toxic / (toxic + clean)
    log_likelihood_ratio = toxic * F.ln(precision / base_rate) + F.when(
        clean > 0, clean * F.ln((1 - precision) / (1 - base_rate))
    ).otherwise(0)
    is_predictive = (precision >= max(_MIN_PRECISION, base_rate)) & (
        log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD
    )

    stem_lengths = F.filter(
        F.lit(list(_STEM_LENGTHS)), lambda length: length <= F.length("term")
    )
    exploded_df = word_counts.withColumn("length", F.explode(stem_lengths))
    stem = F.concat(F.left("term", "length"), F.lit(STEM_MARK)).alias("term")
    aggregates = alias_columns(
        toxic=F.sum(toxic), clean=F.sum(clean), first=F.min("first"), last=F.max("last")
    )
    branches = exploded_df.groupBy(
        stem, F.substr("term", F.col("length") + 1, F.lit(1))
    ).agg(*aggregates)
    stems = branches.groupBy("term").agg(*aggregates, F.max(toxic).alias("main_branch"))
    # A stem almost always followed by the same letter is just a prefix of a more specific term.
    branching_stems = stems.filter(F.col("main_branch") < 0.8 * toxic).drop(
        "main_branch"
    )
    terms = word_counts.unionByName(branching_stems).filter(
        is_predictive & (F.col("first") < F.col("last"))
    )
    return frozenset(row.term for row in terms.select("term").collect())


def _ordinary(word_counts: DataFrame, terms: frozenset[str]) -> frozenset[str]:
    """Return an allowlist of words that match the lexicon but occur mostly in clean texts."""

    def filter_matches(rows: Iterator[tuple]) -> Iterator[tuple]:
        automaton = LexiconAutomaton(terms)
        return (row for row in rows if automaton.edits(row.term) is not None)

    benign_words = word_counts.filter(F.col("clean") > F.col("toxic")).select("term")
    return frozenset(
        row.term
        for row in map_rows(benign_words, filter_matches, "term string").collect()
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit by damped Newton steps with balanced class weights and an L2 penalty around ``prior``."""
    design_matrix = np.column_stack([np.ones(len(features)), features])
    sample_weights = 0.5 / np.where(labels, labels.mean(), 1 - labels.mean())
    weights = prior.copy()
    for _ in range(100):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = design_matrix.T @ (
            sample_weights * (probs - labels)
        ) + _PRIOR_STRENGTH * (weights - prior)
        hessian = (
            design_matrix.T * (sample_weights * probs * (1 - probs))
        ) @ design_matrix
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        weights -= step / max(1, np.abs(step).max())
    return tuple(weights.tolist())
