"""Training a lexicon of abusive terms from documents labelled as toxic or clean.

Spark selects candidate words and stems that are overrepresented in toxic documents, counting each
group of near duplicates once. A noisy-OR model is then fitted to all candidates, keeping those
needed to explain the labels. Finally, each term's fuzzy matches set its misspelling weights.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.evaluation import prevent_inlining
from linemill.llm.documents import bounded_sample, clean_text
from linemill.llm.fuzzy_lexicon import STEM_WILDCARD
from linemill.llm.near_dedup import find_near_duplicates
from linemill.llm.term_hits import HIT_TYPE, Context, find_hits, split_normalised_words
from linemill.llm.toxicity import CONTEXT_WEIGHTS, ToxicityModel
from linemill.llm.workers import arrow_batch_udf, prepare_workers
from linemill.operators.lookup import Measured, store
from linemill.storage.scratch import materialize, scratch_scope

_STEM_LENGTHS = range(4, 9)
_MIN_TOXIC_EXAMPLES = 3
_FIT_ROUNDS = 200

# Target score for a toxic example. Once it is reached, redundant terms steadily lose strength.
_LABEL_CONFIDENCE = 0.9

# Terms below this strength are pruned from the lexicon.
_MIN_STRENGTH = 0.1

# Cap the base rate so a text without hits is never rejected, however many toxic examples have none.
_MAX_BASE_RATE = 0.1

# Pseudo-count for the prior given by the default context weights.
_CONTEXT_PRIOR_EXAMPLES = 5

# Prior for the fraction of its strength that a term retains per edit.
_DECAY_PER_EDIT = 0.7

# Cap on the prior multiplier for a low-support term as the only hit; too low to reject a text.
_SUSPECT_LABEL_FRACTION = 0.25

# Responsibilities are rounded to multiples of this, so their sums are exact in any order.
_RESPONSIBILITY_QUANTUM = 2.0**-30

# A word matching a term in one context, and whether that occurs more than once in the example.
_OCCURRENCE_TYPE = "struct<term: string, word: string, context: int, repeated: boolean>"


class _ExampleProbabilities(NamedTuple):
    """Noisy-OR trials for a batch of examples. Term ``n`` has the causes ``2n`` and ``2n + 1``."""

    example: np.ndarray
    toxic: np.ndarray
    cause: np.ndarray
    context: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    task_uses: int = 200_000,
) -> ToxicityModel:
    """Train a model from ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1) columns.

    At most ``max_examples`` labelled documents are used, sampled by a hash of their id. Every term
    with enough support is a candidate, and near duplicates with the same label count once. Texts
    and term occurrences stay on the executors; only aggregates per term or word are collected.
    Up to ``task_uses`` occurrences are fitted in a single task; larger fits are distributed and
    give the same result.

    Labels with a null value, a null id or no matching document are ignored. Duplicate ids or texts
    are merged into one example, which is toxic if any of its labels is. Unless both classes are
    present, the lexicon is empty and every text scores 0.
    """
    prepare_workers(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        examples = store(
            _build_examples(docs, labels, max_examples), toxic=F.count_if("toxic")
        )
        toxic_count = examples.totals["toxic"]
        if not 0 < toxic_count < examples.count:
            return ToxicityModel({})
        near_duplicates = store(_find_near_duplicate_examples(examples.rows))
        grouped = examples.rows.join(
            F.broadcast(near_duplicates.rows), "example", "left"
        )
        groups = grouped.select(F.coalesce("original", "example"), "toxic").distinct()
        (toxic_rate,) = groups.agg(F.count_if("toxic") / F.count("*")).first()
        word_counts = store(_count_word_frequencies(grouped))
        terms = _find_candidate_terms(word_counts.rows, toxic_rate)
        evidence = _build_evidence(grouped, terms)
        # In a vocabulary this large, a word may occur in this many toxic examples by chance alone.
        support_threshold = math.log(word_counts.count + 1) / -math.log(toxic_rate)
        model = _fit_noisy_or(evidence, terms, task_uses)
        precisions = _find_significant_terms(model, evidence.rows, support_threshold)
        model = _fit_single_match_scores(
            _restore_cooccurring_terms(model, precisions),
            evidence.rows,
            support_threshold,
        )
        return _fit_misspelling_weights(model, examples.rows)


def _build_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Build examples deduplicated by id and by text. Only the duplicate rows are shuffled."""
    is_toxic = F.max(F.col("toxic").cast("boolean")).alias("toxic")
    labelled = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(is_toxic)
    sampled = bounded_sample(labelled, "doc_id", max_examples)
    joined = docs.select("doc_id", clean_text().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    hashed = materialize(joined.withColumn("example", F.xxhash64("text")))
    # These ids are a subset of the sample, so they are safe to broadcast for any corpus size.
    unique_ids = F.broadcast(materialize(_find_unique_documents(hashed)))
    duplicates = hashed.join(unique_ids, "doc_id", "left_anti")
    one_per_id = duplicates.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    merged = (
        one_per_id.groupBy("text")
        .agg(is_toxic)
        .withColumn("example", F.xxhash64("text"))
    )
    return merged.unionByName(
        hashed.join(unique_ids, "doc_id", "left_semi").drop("doc_id")
    )


def _find_unique_documents(hashed: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of each row whose ``doc_id`` and ``example`` are both unique."""
    row_count = F.count("*").alias("rows")
    by_id = hashed.groupBy("doc_id").agg(row_count).filter("rows = 1")
    by_text = (
        hashed.groupBy("example")
        .agg(F.min("doc_id").alias("doc_id"), row_count)
        .filter("rows = 1")
    )
    return by_text.join(F.broadcast(by_id), "doc_id", "left_semi").select("doc_id")


def _find_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Return each ``example`` that has near duplicates, with its group id as ``original``."""
    sample = examples.select(F.col("example").alias("doc_id"), "text")
    components = find_near_duplicates(sample, is_sample=True)
    member_id = F.explode(F.array("doc_id", "component_id"))
    members = components.filter("NOT kept").select(member_id, "component_id").distinct()
    return members.toDF("example", "original")


def _count_word_frequencies(examples: DataFrame) -> DataFrame:
    """Count each word's document frequency, merging near duplicates that have the same label."""

    @arrow_batch_udf("string")
    def distinct_words(texts: pa.Array) -> Iterator[str]:
        return (
            " ".join(set(split_normalised_words(text.as_py()))) or None
            for text in texts
        )

    term = F.explode(F.split(distinct_words("text"), " ")).alias("term")
    singleton_terms = examples.filter("original IS NULL").select(
        "original", "toxic", term
    )
    duplicate_terms = examples.filter("original IS NOT NULL").select(
        "original", "toxic", term
    )
    return (
        singleton_terms.union(duplicate_terms.distinct())
        .groupBy("term")
        .agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("uses"))
    )


def _find_candidate_terms(words: DataFrame, toxic_rate: float) -> list[str]:
    """Return the words and branching stems that are overrepresented in toxic texts."""
    length = F.explode(F.lit(list(_STEM_LENGTHS))).alias("length")
    next_char = F.ascii(F.substring("term", F.col("length") + 1, 1))
    stems = (
        words.select("*", length)
        .filter(F.length("term") > F.col("length"))
        .groupBy(F.concat(F.left("term", "length"), F.lit(STEM_WILDCARD)))
        .agg(
            F.sum("toxic"),
            F.sum("uses"),
            (F.min(next_char) < F.max(next_char)).alias("branches"),
        )
        .filter("branches")
        .drop("branches")
    )
    toxic_count = F.col("toxic")
    total_count = F.col("uses")
    is_candidate = (toxic_count >= _MIN_TOXIC_EXAMPLES) & (
        toxic_count >= total_count * (1 + toxic_rate) / 2
    )
    return sorted(
        row.term
        for row in words.union(stems).filter(is_candidate).select("term").collect()
    )


def _match_terms(examples: DataFrame, max_edits: Mapping[str, int]) -> DataFrame:
    """Return one row per hit. ``explained`` is true if the example has an exact match."""
    find_hits_udf = arrow_batch_udf(f"array<{HIT_TYPE}>")(
        lambda texts: find_hits(texts, max_edits)
    )
    has_exact_match = F.array_contains("hits.edits", 0).alias("explained")
    with_hits = examples.select(
        "example", "toxic", prevent_inlining(find_hits_udf("text")).alias("hits")
    )
    return (
        with_hits.select("*", has_exact_match)
        .select("*", F.inline("hits"))
        .drop("hits")
    )


def _build_evidence(examples: DataFrame, terms: list[str]) -> Measured:
    """Materialise each example's term occurrences as ``uses``.

    Near duplicates with the same label and occurrences are merged into one row.
    """

    @arrow_batch_udf(f"array<{_OCCURRENCE_TYPE}>")
    def find_occurrences(texts: pa.Array) -> Iterator[list[tuple]]:
        for hits in find_hits(texts, dict.fromkeys(terms, 0)):
            counts = Counter((hit.term, hit.word, hit.context) for hit in hits)
            yield sorted(
                (*occurrence, count > 1) for occurrence, count in counts.items()
            )

    group = F.coalesce("original", "example").alias("group")
    deduplicated = (
        examples.select(
            "example", group, "toxic", find_occurrences("text").alias("uses")
        )
        .groupBy("group", "toxic", "uses")
        .agg(F.min("example").alias("example"))
    )
    num_occurrences = F.size("uses")
    return store(
        deduplicated.drop("group"),
        uses=F.sum(num_occurrences),
        without_hits=F.count_if(num_occurrences == 0),
        missed=F.count_if(F.col("toxic") & (num_occurrences == 0)),
    )


def _has_one_word() -> Column:
    return F.size(F.array_distinct("uses.word")) == 1


def _has_single_match() -> Column:
    has_one_context = F.size(F.array_distinct("uses.context")) == 1
    return _has_one_word() & has_one_context & ~F.array_contains("uses.repeated", True)


def _filter_occurrences(term_predicate: Callable[[Column], Column]) -> Column:
    return F.filter("uses", lambda occurrence: term_predicate(occurrence["term"]))


def _explode_occurrences(evidence: DataFrame, **example_columns: Column) -> DataFrame:
    """Explode to one row per occurrence, with extra columns that are computed once per example."""
    for name, column in example_columns.items():
        evidence = evidence.withColumn(name, prevent_inlining(column))
    return evidence.select("example", "toxic", *example_columns, F.inline("uses"))


def _weighted_occurrence_count(model: ToxicityModel, condition: Column) -> Column:
    """Count the occurrences that satisfy ``condition``, weighted by context."""
    return sum(
        F.count_if(condition & (F.col("context") == context)) * weight
        for context, weight in enumerate(model.context_weights)
    )


def _fit_noisy_or(
    evidence: Measured, terms: list[str], task_uses: int
) -> ToxicityModel:
    """Fit term strengths and context weights by expectation maximisation (EM).

    Responsibility for each toxic example is split among its terms, so a term loses strength where
    others explain its examples better. That removes, for instance, the rare words of a toxic text
    with many near duplicates. Each term has a second cause that is active only alongside other
    hits, so that an ambiguous term is not pruned for being benign when it occurs alone.
    """
    totals = evidence.totals
    base_rate = min(
        (totals["missed"] + 0.5) / (totals["without_hits"] + 1), _MAX_BASE_RATE
    )
    if not totals["uses"]:
        return ToxicityModel({}, base_rate=base_rate)
    is_single_match = _has_single_match().alias("lone")
    rows = evidence.rows.filter("size(uses) > 0").select(
        "toxic", is_single_match, "uses.term", "uses.context"
    )
    num_tasks = math.ceil(totals["uses"] / task_uses)
    if num_tasks == 1:
        strength, weights = _fit_single_task(rows, terms, base_rate)
    else:
        strength, weights = _fit_distributed(
            rows.repartition(num_tasks), terms, base_rate
        )
    combined = zip(terms, (1 - (1 - strength[::2]) * (1 - strength[1::2])).tolist())
    strengths = {term: (value,) for term, value in combined if value >= _MIN_STRENGTH}
    return ToxicityModel(
        strengths, context_weights=tuple(weights.tolist()), base_rate=base_rate
    )


def _fit_single_task(
    rows: DataFrame, terms: list[str], base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run all EM iterations of a small fit in one task, to avoid a Spark job per iteration."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trials = _build_trials(pa.concat_batches(list(batches)), terms)
        fitted = _run_em(
            partial(_expected_counts_by_term, trials, base_rate),
            len(terms),
            _FIT_ROUNDS,
        )
        yield pa.record_batch(
            [pa.array([values]) for values in fitted], ["strength", "weights"]
        )

    schema = "strength array<double>, weights array<double>"
    (row,) = rows.coalesce(1).mapInArrow(fit, schema).collect()
    return np.array(row.strength), np.array(row.weights)


def _fit_distributed(
    rows: DataFrame, terms: list[str], base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM with a distributed E-step: compute expected counts per partition and sum by term."""
    materialized = materialize(rows)
    sum_columns = [f"sum_{n}" for n in range(4 * len(Context))]
    schema = ", ".join(["term long", *(f"{name} double" for name in sum_columns)])

    def run_e_step(strength: np.ndarray, weights: np.ndarray) -> np.ndarray:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = _expected_counts_by_term(
                    _build_trials(batch, terms), base_rate, strength, weights
                )
                term_indices = np.flatnonzero(counts.any(axis=1))
                yield pa.record_batch(
                    [term_indices, *counts[term_indices].T], ["term", *sum_columns]
                )

        totals = np.zeros((len(terms), len(sum_columns)))
        for row in (
            materialized.mapInArrow(count_partition, schema)
            .groupBy("term")
            .sum(*sum_columns)
            .collect()
        ):
            totals[row.term] = row[1:]
        return totals

    return _run_em(run_e_step, len(terms), _FIT_ROUNDS)


def _build_trials(rows: pa.RecordBatch, terms: list[str]) -> _ExampleProbabilities:
    example = pc.list_parent_indices(rows["term"]).to_numpy()
    term = pc.index_in(rows["term"].flatten(), pa.array(terms)).to_numpy()
    context = rows["context"].flatten().to_numpy()
    is_toxic, is_single_match = (np.array(rows[name]) for name in ("toxic", "lone"))
    occurrence = np.concatenate(
        [np.arange(len(example)), np.flatnonzero(~is_single_match[example])]
    )
    cause = 2 * term[occurrence] + (np.arange(len(occurrence)) >= len(example))
    return _ExampleProbabilities(
        example[occurrence], is_toxic[example[occurrence]], cause, context[occurrence]
    )


def _expected_counts_by_term(
    chances: _ExampleProbabilities,
    base_rate: float,
    strength: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return one row per term with its total responsibility and trial count by cause and context."""
    example, is_toxic, cause, context = chances
    probability = strength[cause] * weights[context]
    score = 1 - (1 - base_rate) * np.exp(np.bincount(example, np.log1p(-probability)))
    responsibility = _LABEL_CONFIDENCE * is_toxic * probability / score[example]
    responsibility = (
        np.rint(responsibility / _RESPONSIBILITY_QUANTUM) * _RESPONSIBILITY_QUANTUM
    )
    bin_indices = cause * len(Context) + context
    num_bins = len(strength) * len(Context)
    sums = [np.bincount(bin_indices, x, num_bins) for x in (responsibility, None)]
    return np.stack(sums, axis=1).reshape(len(strength) // 2, -1)


def _run_em(
    e_step: Callable[[np.ndarray, np.ndarray], np.ndarray],
    num_terms: int,
    num_iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the strength of each cause and the weight of each context by EM."""
    strength = np.full(2 * num_terms, 0.5)
    weights = prior = np.array(CONTEXT_WEIGHTS)
    for _ in range(num_iterations):
        responsibility, trial_counts = (
            e_step(strength, weights).reshape(-1, len(Context), 2).T
        )
        successes = responsibility.sum(axis=0)
        exposure = (trial_counts * weights[:, None]).sum(axis=0)
        strength = np.minimum(successes / (exposure + 1), _LABEL_CONFIDENCE)
        successes = responsibility.sum(axis=1)
        exposure = (trial_counts * strength).sum(axis=1)
        weights = (successes + _CONTEXT_PRIOR_EXAMPLES * prior) / (
            exposure + _CONTEXT_PRIOR_EXAMPLES
        )
        weights = np.where(prior < 1, np.minimum(weights, 1), 1)
    return strength, weights


def _find_significant_terms(
    model: ToxicityModel, evidence: DataFrame, support_threshold: float
) -> dict[str, float]:
    """Return the precision of each term whose toxic support is too high to be due to chance.

    Toxic examples with the same set of matched words count once, so that a heavily duplicated text
    cannot inflate a term's support.
    """
    lexicon_occurrences = _filter_occurrences(
        lambda term: term.isin(list(model.strengths))
    )
    word_set_hash = F.xxhash64(
        F.sort_array(F.array_distinct(lexicon_occurrences["word"]))
    )
    is_toxic = F.col("toxic")
    counts = (
        _explode_occurrences(evidence, company=word_set_hash)
        .groupBy("term")
        .agg(
            F.count_distinct(F.when(is_toxic, F.col("company"))),
            _weighted_occurrence_count(model, ~is_toxic),
        )
    )
    return {
        term: support / (support + clean_count + 1)
        for term, support, clean_count in sorted(counts.collect())
        if support > support_threshold * (1 + clean_count)
    }


def _restore_cooccurring_terms(
    model: ToxicityModel, precisions: Mapping[str, float]
) -> ToxicityModel:
    """Restore the abusive terms that lost strength only because they rarely occur on their own.

    When a stem covers another term, only the one with the higher precision is restored.
    """
    superseded = set()
    for term in precisions:
        for stem in (term[:length] + STEM_WILDCARD for length in range(len(term))):
            if stem != term and stem in precisions:
                superseded.add(min(term, stem, key=precisions.get))
    restored = {
        term: max(model.strengths.get(term, ()), (precision,))
        for term, precision in precisions.items()
        if term not in superseded
    }
    return replace(model, strengths={**model.strengths, **restored})


def _fit_single_match_scores(
    model: ToxicityModel, evidence: DataFrame, support_threshold: float
) -> ToxicityModel:
    """Fit each term's multipliers for when it is a text's only hit, or its only word but repeated.

    The prior comes from terms with the same prefix. For a low-support term, the single-hit prior
    is capped.
    """
    prefix_rates = _toxic_rates_by_prefix(model, evidence)
    lexicon_evidence = evidence.withColumn(
        "uses", _filter_occurrences(lambda term: term.isin(list(model.strengths)))
    )
    is_toxic = F.col("toxic")

    def count_outcomes(flag: str) -> Column:
        return F.struct(
            F.count_if(is_toxic & F.col(flag)),
            _weighted_occurrence_count(model, F.col(flag)),
        ).alias(flag)

    counts = (
        _explode_occurrences(
            lexicon_evidence, alone=_has_single_match(), one_word=_has_one_word()
        )
        .groupBy("term")
        .agg(F.count_if(is_toxic), count_outcomes("alone"), count_outcomes("one_word"))
    )

    def estimate_multiplier(
        term: str, prior: float, toxic_count: int, exposure: float
    ) -> float:
        return min(
            1.0, (toxic_count + prior) / (model.strengths[term][0] * exposure + 1)
        )

    when_alone, when_repeated = {}, {}
    for term, support, single_match_counts, one_word_counts in sorted(counts.collect()):
        prior = (
            prefix_rates[term]
            if support > support_threshold
            else min(prefix_rates[term], _SUSPECT_LABEL_FRACTION)
        )
        when_alone[term] = estimate_multiplier(term, prior, *single_match_counts)
        when_repeated[term] = estimate_multiplier(
            term, prefix_rates[term], *one_word_counts
        )
    return replace(model, when_alone=when_alone, when_repeated=when_repeated)


def _toxic_rates_by_prefix(
    model: ToxicityModel, evidence: DataFrame
) -> dict[str, float]:
    """Estimate, per term, the toxic rate of examples whose only matched word shares its prefix.

    The variants of an ambiguous word are too rare to estimate individually, so they are pooled by
    prefix. A term that accounts for most of its prefix's toxic occurrences is not treated as such
    a variant, and keeps its strength.
    """
    prefix_slice = slice(min(_STEM_LENGTHS))
    prefixes = sorted({term[prefix_slice] for term in model.strengths})
    prefix_occurrences = _filter_occurrences(
        lambda term: term.substr(1, prefix_slice.stop).isin(prefixes)
    )
    prefix_evidence = evidence.withColumn("uses", prefix_occurrences)
    prefix_col = F.substring("term", 1, prefix_slice.stop)
    single_word = prefix_evidence.filter(_has_one_word()).withColumn(
        "uses", F.array(F.array_max("uses"))
    )
    aggregates = F.count_if("toxic"), _weighted_occurrence_count(model, ~F.col("toxic"))
    toxic_counts, total_counts = Counter(), Counter()
    for prefix, num_toxic, num_clean in (
        _explode_occurrences(single_word).groupBy(prefix_col).agg(*aggregates).collect()
    ):
        toxic_counts[prefix], total_counts[prefix] = num_toxic, num_toxic + num_clean
    term_and_prefix = F.explode(
        F.array("term", F.concat(prefix_col, F.lit(STEM_WILDCARD)))
    )
    toxic_word_counts = Counter(
        dict(
            _explode_occurrences(prefix_evidence.filter("toxic"))
            .select("example", "word", term_and_prefix.alias("name"))
            .groupBy("name")
            .agg(F.count_distinct("example", "word"))
            .collect()
        )
    )

    def estimate_rate(term: str) -> float:
        share = (
            toxic_word_counts[term]
            / toxic_word_counts[term[prefix_slice] + STEM_WILDCARD]
        )
        return share + (1 - share) * (toxic_counts[term[prefix_slice]] + 1) / (
            total_counts[term[prefix_slice]] + 1
        )

    return {term: estimate_rate(term) for term in model.strengths}


def _fit_misspelling_weights(
    model: ToxicityModel, examples: DataFrame
) -> ToxicityModel:
    """Fit each term's strength at every allowed edit distance.

    Fuzzy matches in clean examples lower the strength and are added to the allowlist. Fuzzy matches
    in toxic examples that have no exact match raise it.
    """
    max_edits = {term: _max_edit_distance(term) for term in model.strengths}
    fuzzy_matches = (
        _match_terms(examples, max_edits)
        .filter("edits > 0")
        .groupBy("term", "edits", "word")
        .agg(
            F.bool_or(~F.col("toxic")).alias("innocent"),
            F.count_if(~F.col("explained")).alias("unexplained"),
        )
        .collect()
    )
    support, false_positives = Counter(), Counter()
    for row in fuzzy_matches:
        support[row.term, row.edits] += 0 if row.innocent else row.unexplained
        false_positives[row.term, row.edits] += row.innocent
    strengths = {}
    for term, by_distance in model.strengths.items():
        for edits in range(1, max_edits[term] + 1):
            total = support[term, edits] + false_positives[term, edits]
            by_distance += (
                by_distance[-1]
                * (support[term, edits] + _DECAY_PER_EDIT)
                / (total + 1),
            )
        strengths[term] = tuple(
            strength for strength in by_distance if strength >= _MIN_STRENGTH
        )
    allowlist = frozenset(row.word for row in fuzzy_matches if row.innocent)
    return replace(model, strengths=strengths, innocent=allowlist)


def _max_edit_distance(term: str) -> int:
    """Allow one edit for words of 4+ letters or stems of 6+, and two for words of 7+."""
    if term.endswith(STEM_WILDCARD):
        return int(len(term) > 6)
    return (len(term) >= 4) + (len(term) >= 7)
