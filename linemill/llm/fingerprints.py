"""Document fingerprinting with closed syncmers (Edgar, PeerJ 2021).

A k-mer (``k`` consecutive tokens) is an anchor if its first or last s-mer has the minimum hash of
all its s-mers. Selection is context-free, so a passage has the same anchors regardless of its
position or of edits around it. Two texts that share ``2k - s - 1`` consecutive tokens are
guaranteed to share an anchor.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.evaluation import bind_once
from linemill.llm.documents import WHITE_SPACE, clean_text

# Thai, kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0E7F}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"

WORD_PATTERN = f"[^{WHITE_SPACE}{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
CHARACTER_PATTERN = "(?s)."


@dataclass(frozen=True)
class SyncmerConfig:
    """Anchor selection parameters. ``symbol`` is the regex for one token, such as a word.

    The expected anchor density is about ``2 / (k - s + 1)``.
    """

    k: int = 6
    s: int = 2
    symbol: str = WORD_PATTERN

    def __post_init__(self):
        if not 0 < self.s <= self.k - 2:
            raise ValueError("s must be from 1 to k - 2")

    @property
    def sure_run(self) -> int:
        """The number of consecutive tokens guaranteed to contain an anchor."""
        return 2 * self.k - self.s - 1

    def anchors(self, text: Column) -> Column:
        """Return the zero-based token ``position`` and the ``hash`` of each anchor in a text.

        A text too short to contain an anchor, even an empty one, is hashed as a single anchor.
        """
        return self.anchors_in(self.symbols(text))

    def symbols(self, text: Column) -> Column:
        """Split a text into tokens."""
        return F.regexp_extract_all(text, F.lit(self.symbol), 0)

    def anchors_in(self, tokens: Column) -> Column:
        """Return the anchors of an already tokenized text."""
        return bind_once(
            F.transform(tokens, lambda token: F.xxhash64(token)), self._anchors_or_whole
        )

    def _anchors_or_whole(self, token_hashes: Column) -> Column:
        fallback = F.array(_make_anchor(F.lit(0), F.xxhash64(token_hashes)))
        smer_hashes = F.transform(
            _ngram_starts(token_hashes, self.s),
            lambda start: _hash_ngram(token_hashes, start, self.s),
        )
        syncmers = F.when(
            F.size(token_hashes) >= self.k, bind_once(smer_hashes, self._closed_runs)
        )
        return bind_once(
            syncmers,
            lambda anchors: F.when(F.size(anchors) > 0, anchors).otherwise(fallback),
        )

    def _closed_runs(self, smer_hashes: Column) -> Column:
        last_offset = self.k - self.s

        def is_closed_syncmer(start: Column) -> Column:
            boundary_min = F.least(
                F.get(smer_hashes, start), F.get(smer_hashes, start + last_offset)
            )
            interior = [
                F.get(smer_hashes, start + offset) for offset in range(1, last_offset)
            ]
            return boundary_min <= (
                F.least(*interior) if len(interior) > 1 else interior[0]
            )

        def build_anchor(start: Column) -> Column:
            covering_hashes = (
                F.get(smer_hashes, start + offset)
                for offset in (*range(0, last_offset, self.s), last_offset)
            )
            return _make_anchor(start, F.xxhash64(*covering_hashes))

        return F.transform(
            F.filter(_ngram_starts(smer_hashes, last_offset + 1), is_closed_syncmer),
            build_anchor,
        )


# Guarantees an anchor in any five consecutive characters.
_CHARACTER_SYNCMERS = SyncmerConfig(4, 2, CHARACTER_PATTERN)


def fingerprint_documents(
    docs: DataFrame, syncmers: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``anchors`` for every row, without a shuffle.

    Identical texts have identical anchors. Null, empty and blank texts share one single anchor.
    """
    return docs.select("doc_id", syncmers.anchors(clean_text()).alias("anchors"))


def compare_texts(
    df: DataFrame,
    text_col: str,
    *other_cols: str,
    syncmers: SyncmerConfig = SyncmerConfig(),
) -> DataFrame:
    """Compare one text column with others in the same row, fingerprinting each only once.

    Adds a ``<name>_digest`` of the anchors for every compared column and, for each of
    ``other_cols``, a ``<name>_likeness``: the Jaccard similarity of the two anchor sets. Existing
    columns with these names are overwritten. Two empty or null texts have a similarity of 1.

    A text is short if a third of it is not guaranteed to contain an anchor (under 27 words by
    default). Its digest and its similarity to any other text use character 4-grams instead.
    """

    def is_short(tokens: Column) -> Column:
        return F.size(tokens) < 3 * syncmers.sure_run

    def token_anchor_hashes(tokens: Column) -> Column:
        return F.array_distinct(syncmers.anchors_in(tokens)["hash"])

    def char_anchor_hashes(tokens: Column) -> Column:
        if syncmers.symbol != CHARACTER_PATTERN:
            tokens = F.split(F.array_join(tokens, " "), "")
        return F.array_distinct(_CHARACTER_SYNCMERS.anchors_in(tokens)["hash"])

    columns = (text_col, *other_cols)
    tokenized = F.array(*(syncmers.symbols(clean_text(name)) for name in columns))
    hashed = df.select(F.struct("*").alias("row"), tokenized.alias("texts")).select(
        "row",
        F.transform("texts", is_short).alias("short"),
        F.transform("texts", token_anchor_hashes).alias("coarse"),
        F.when(
            F.exists("texts", is_short), F.transform("texts", char_anchor_hashes)
        ).alias("fine"),
    )
    row, short_flags, token_hashes, char_hashes = map(F.col, hashed.columns)
    for i, name in enumerate(columns):
        hashes = F.when(short_flags[i], char_hashes[i]).otherwise(token_hashes[i])
        row = row.withField(f"{name}_digest", _compute_digest(hashes))
        if name != text_col:
            hash_sets = F.when(short_flags[0] | short_flags[i], char_hashes).otherwise(
                token_hashes
            )
            row = row.withField(
                f"{name}_likeness", _jaccard_similarity(hash_sets[0], hash_sets[i])
            )
    return hashed.select(row.alias("row")).select("row.*")


def find_matching_passages(pairs: DataFrame) -> DataFrame:
    """Align document pairs, given as ``left_id, right_id, left_anchors, right_anchors``.

    Shared anchors with the same ``shift`` (right position minus left position) form one passage.
    Each output row has the positions of the passage's ``first`` and ``last`` anchor in the left
    text and its number of ``anchors``. Only the first occurrence of a repeated anchor is used.
    """
    id_cols = ("left_id", "right_id")

    def tag_anchors(side: str) -> Column:
        return F.transform(
            f"{side}_anchors", lambda anchor: anchor.withField("side", F.lit(side))
        )

    def first_position(side: str) -> Column:
        return F.min(F.when(F.col("side") == side, F.col("position"))).alias(side)

    exploded = pairs.select(
        *id_cols, F.inline(F.concat(tag_anchors("left"), tag_anchors("right")))
    )
    positions = exploded.groupBy(*id_cols, "hash").agg(
        first_position("left"), first_position("right")
    )
    return (
        positions.dropna(subset=["left", "right"])
        .groupBy(*id_cols, (F.col("right") - F.col("left")).alias("shift"))
        .agg(F.min("left"), F.max("left"), F.count("*"))
        .toDF(*id_cols, "shift", "first", "last", "anchors")
    )


def _ngram_starts(items: Column, length: int) -> Column:
    return F.sequence(F.lit(0), F.size(items) - length)


def _hash_ngram(items: Column, start: Column, length: int) -> Column:
    return F.xxhash64(*(F.get(items, start + offset) for offset in range(length)))


def _make_anchor(position: Column, hash_value: Column) -> Column:
    return F.struct(position.alias("position"), hash_value.alias("hash"))


def _compute_digest(hashes: Column) -> Column:
    hex_parts = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), hashes)), 16, "0") for seed in range(2)
    )
    return F.lower(F.concat(*hex_parts))


def _jaccard_similarity(left: Column, right: Column) -> Column:
    intersection_size = F.size(F.array_intersect(left, right))
    return bind_once(
        intersection_size,
        lambda overlap: overlap / (F.size(left) + F.size(right) - overlap),
    )
