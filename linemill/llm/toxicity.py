"""Document toxicity scoring with a fuzzy-matched lexicon.

Each matched term contributes an independent probability that the text is toxic (a noisy-OR), so
length neither dilutes abuse nor penalises a text. The probability is lower for a misspelling, and
much lower when the context window shows that the term is quoted or reported.
``toxicity_training`` learns the lexicon and these probabilities from labelled documents.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.documents import clean_text
from linemill.llm.term_hits import HIT_TYPE, Hit, find_hits
from linemill.llm.workers import arrow_batch_udf, prepare_workers

TOXICITY_THRESHOLD = 0.3

# Multipliers on a term's strength in direct, reported, quoted and cited contexts.
CONTEXT_WEIGHTS = (1.0, 0.25, 0.25, 0.05)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of normalised words, and of stems that end in ``+``.

    ``strengths[term][n]`` is the probability that a direct use of the term at edit distance ``n``
    makes a text toxic. For an ambiguous term, it is multiplied by the factor in ``when_alone`` if
    the term is the text's only hit, or in ``when_repeated`` if all hits are the same word.
    ``innocent`` is an allowlist of words that only resemble a term. ``base_rate`` is the score of
    a text without hits.
    """

    strengths: Mapping[str, tuple[float, ...]]
    when_alone: Mapping[str, float] = field(default_factory=dict)
    when_repeated: Mapping[str, float] = field(default_factory=dict)
    innocent: frozenset[str] = frozenset()
    context_weights: tuple[float, ...] = CONTEXT_WEIGHTS
    base_rate: float = 0.0

    @property
    def max_edits(self) -> dict[str, int]:
        """The maximum edit distance at which each term matches."""
        return {
            term: len(by_distance) - 1 for term, by_distance in self.strengths.items()
        }

    def score(self, hits: Sequence[Hit]) -> float:
        """Combine a text's hits by noisy-OR. Repeats of a word in the same context count once."""
        multipliers = self._shares(hits)
        clean_probability = 1 - self.base_rate
        for hit in sorted({hit._replace(start=0, end=0) for hit in hits}):
            strength = self.strengths[hit.term][hit.edits] * multipliers.get(
                hit.term, 1
            )
            clean_probability *= 1 - strength * self.context_weights[hit.context]
        return 1 - clean_probability

    def _shares(self, hits: Sequence[Hit]) -> Mapping[str, float]:
        if len({hit.start for hit in hits}) == 1:
            return self.when_alone
        return self.when_repeated if len({hit.word for hit in hits}) == 1 else {}


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, ``predicted`` and ``hits`` for every row.

    ``predicted`` is 1 at or above the threshold, else 0. The score depends only on the text, so
    identical texts score the same, and null or empty ones get the base rate. No shuffle is needed.
    """
    prepare_workers(docs.sparkSession)
    scored = docs.select("doc_id", _score_text(model).alias("verdict"))
    predicted = (F.col("verdict.score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "verdict.score", predicted, "verdict.hits")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, with all of their columns."""
    prepare_workers(docs.sparkSession)
    return docs.filter(_score_text(model)["score"] < threshold)


def _score_text(model: ToxicityModel) -> Column:
    @arrow_batch_udf(f"score double, hits array<{HIT_TYPE}>")
    def score_batch(texts: pa.Array) -> Iterator[tuple[float, list[Hit]]]:
        for candidate_hits in find_hits(texts, model.max_edits):
            hits = [hit for hit in candidate_hits if hit.word not in model.innocent]
            yield model.score(hits), hits

    return score_batch(clean_text())
