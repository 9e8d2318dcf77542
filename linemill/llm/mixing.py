"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish
time is its source's cumulative word count, including that document, divided by the source's
target. When sorted by finish time, any contiguous range of the mix matches the target proportions
to within one document per source. The mix stops before the first document that would exceed the
budget.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.documents import document_key, clean_text, word_count
from linemill.operators.lookup import HotKeys, Measured, lookup_join, salted_join, store
from linemill.operators.ordering import hash_chunk, running_total, add_global_row_number
from linemill.storage.scratch import materialize

_DOCUMENT_KEY_COLUMNS = ("key", "origin")


@dataclass(frozen=True)
class MixPlan:
    """A data mix plan: the distinct ``documents`` and the ``entries`` sampled from them."""

    documents: DataFrame
    entries: DataFrame

    def summary(self) -> DataFrame:
        """Return each distinct document's word count (``size``) and sampled words (``taken``).

        ``source_size`` and ``target`` describe the document's ``source``. ``epochs`` is the number
        of times it is sampled, and ``repeats`` is the number of input rows it represents.
        """
        return _build_report(self._with_epochs())

    def shares(self, docs: DataFrame) -> DataFrame:
        """Return the :meth:`summary` for each row of the planned documents, duplicates included."""
        doc_keys = docs.select(document_key(), _source_join_key())
        joined = salted_join(
            doc_keys,
            self._with_epochs(),
            _DOCUMENT_KEY_COLUMNS,
            hot=self._much_repeated(),
        )
        return _build_report(joined.withColumn("repeats", F.lit(1))).drop("repeats")

    def rows(self, docs: DataFrame, position: str | None = None) -> DataFrame:
        """Return each row of the planned documents once for every time it is sampled.

        If ``position`` is set, a column of that name holds the row's word offset in the mix.
        Sorting by it gives the training order.
        """
        offsets = self.entries.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
            F.collect_list("start").alias("starts")
        )
        keyed_docs = docs.select(
            document_key(), _source_join_key(), F.struct("*").alias("row")
        )
        sampled = lookup_join(
            keyed_docs, store(offsets), _DOCUMENT_KEY_COLUMNS, hot=self._much_repeated()
        )
        exploded = sampled.select("row", F.explode("starts").alias("start"))
        if position:
            exploded = exploded.withColumn(
                "row", F.col("row").withField(position, F.col("start"))
            )
        return exploded.select("row.*")

    def _with_epochs(self) -> DataFrame:
        epoch_counts = self.entries.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
            F.count("*").alias("epochs")
        )
        return self.documents.join(
            epoch_counts, list(_DOCUMENT_KEY_COLUMNS), "left"
        ).fillna({"epochs": 0})

    def _much_repeated(self) -> HotKeys:
        return HotKeys(self.documents.select(*_DOCUMENT_KEY_COLUMNS, "repeats"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of at most ``budget`` words, defaulting to the total word count of ``docs``.

    ``docs`` must also have a ``source`` column, and ``weights`` has columns ``source, weight``.
    Null is treated as a regular source. Sources without a positive weight are excluded, and if a
    source has several weights the maximum is used. The budget is allocated by weight, but each
    target is capped at ``max_epochs`` times the source's size, and the excess is redistributed to
    the other sources.

    Documents are never split, and those with no words are never sampled. Rows with the same id,
    text and source are queued as one entry, so they are sampled equally often. Ties in finish time
    are broken by source. The plan depends only on the rows and the seed, not on row order or
    partitioning.
    """
    doc_sizes = docs.select(
        document_key(), _source_join_key(), word_count(clean_text()).alias("size")
    )
    distinct_docs = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("repeats"))
    )
    sources = _attach_source_weights(distinct_docs, weights)
    budget = sources.totals["words"] if budget is None else budget
    words_per_weight = _solve_words_per_weight(sources.rows, budget, max_epochs)

    hot_sources = HotKeys(sources.rows.select("origin", "documents"))
    target = F.least(
        F.col("source_size") * max_epochs, F.col("weight") * words_per_weight
    )
    documents = lookup_join(
        distinct_docs, sources, "origin", hot=hot_sources
    ).withColumn("target", target)
    documents = materialize(documents.drop("documents", "weight"))
    return MixPlan(
        documents,
        _truncate_to_budget(_compute_finish_times(documents, max_epochs, seed), budget),
    )


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = add_global_row_number(
        sources.withColumn("unnamed", F.isnull("source")), "unnamed", "source"
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        (F.col("place") - 1) % len(weight_cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _build_report(docs_with_epochs: DataFrame) -> DataFrame:
    metrics = (
        "size",
        "source_size",
        "target",
        F.expr("size * repeats * epochs AS taken"),
    )
    return docs_with_epochs.select(
        "key.doc_id", *metrics, "origin.source", "epochs", "repeats"
    )


def _attach_source_weights(documents: DataFrame, weights: DataFrame) -> Measured:
    source_sizes = documents.groupBy("origin").agg(
        F.expr("sum(size * repeats) AS source_size"), F.count("*").alias("documents")
    )
    max_weight = F.max(F.col("weight").cast("double")).alias("weight")
    source_weights = (
        weights.filter("weight > 0").groupBy(_source_join_key()).agg(max_weight)
    )
    weighted_sources = source_sizes.join(source_weights, "origin", "left").fillna(
        {"weight": 0.0}
    )
    return store(weighted_sources, words=F.coalesce(F.sum("source_size"), F.lit(0)))


def _solve_words_per_weight(sources: DataFrame, budget: int, max_epochs: int) -> float:
    """Find the words per unit weight at which the capped targets fill the budget (water-filling)."""
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    rate, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * rate >= cap
        aggs = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        )
        num_capped, capped_words, uncapped_weight = (
            sources.filter(weight > 0).agg(*aggs).first()
        )
        if num_capped == prev_num_capped or uncapped_weight is None:
            return rate
        rate = max(rate, (budget - (capped_words or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def _compute_finish_times(
    documents: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    queued = documents.filter("size > 0 AND target > 0").select(
        "*",
        F.expr("size * repeats AS words"),
        F.explode(F.lit(list(range(max_epochs)))).alias("epoch"),
    )
    shuffled = queued.withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "key"))
    chunked = shuffled.withColumn("chunk", hash_chunk(shuffled, "draw"))
    cumulative = running_total(
        chunked, F.col("words"), "chunk", ["draw", "key"], ["origin", "epoch"]
    )
    finish_time = F.expr("(epoch * source_size + total) / target AS finish")
    return materialize(cumulative.select("key", "origin", "words", finish_time))


def _truncate_to_budget(entries: DataFrame, budget: int) -> DataFrame:
    """Range-partition by finish time and keep entries whose running word total fits the budget."""
    sort_cols = ("finish", "origin", "key")
    partitioned = entries.repartitionByRange(*sort_cols).withColumn(
        "range", F.spark_partition_id()
    )
    cumulative = running_total(
        materialize(partitioned), F.col("words"), "range", sort_cols
    )
    return cumulative.filter(F.col("total") <= budget).selectExpr(
        "key", "origin", "total - words start"
    )
