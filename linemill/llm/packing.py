"""Pack documents into training sequences using best-fit decreasing (Ding et al., ICML 2024).

Only documents longer than the sequence length are split. Each full-length piece becomes its own
sequence, and the remainder is packed like any short document.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.evaluation import bind_once
from linemill.llm.documents import clean_text
from linemill.llm.tokenizing import ID_BYTES, ids_to_bytes, token_ids
from linemill.llm.workers import prepare_workers
from linemill.storage.scratch import materialize


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, seq_len: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of up to ``seq_len`` tokens.

    Each piece has ``doc_id``, its ``start`` offset in the document, its ``length``, its binary
    ``ids`` and the document's token count, ``doc_tokens``. A null or empty text yields one piece
    containing only the EOS token. Duplicate rows yield duplicate pieces.
    """
    prepare_workers(docs.sparkSession)

    def split_into_pieces(ids: Column) -> Column:
        doc_tokens = (F.length(ids) / ID_BYTES).cast("long")

        def build_piece(start: Column) -> Column:
            length = F.least(doc_tokens - start, F.lit(seq_len))
            piece_ids = F.substring(
                ids, (start * ID_BYTES + 1).cast("int"), seq_len * ID_BYTES
            )
            fields = {
                "start": start,
                "length": length,
                "ids": piece_ids,
                "doc_tokens": doc_tokens,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        return F.transform(
            F.sequence(F.lit(0), doc_tokens - 1, F.lit(seq_len)), build_piece
        )

    ids_with_eos = F.concat(
        token_ids(clean_text(), tokenizer_path), F.lit(ids_to_bytes(eos_id))
    )
    tokenized = docs.select("doc_id", ids_with_eos.alias("ids"))
    return tokenized.select(
        "doc_id", F.inline(bind_once(F.col("ids"), split_into_pieces))
    )


def pack_pieces(
    pieces: DataFrame, seq_len: int, pieces_per_group: int = 10_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, contiguous from 0 in each sequence.

    Pieces must have ``doc_id``, ``start`` and a ``length`` between 1 and ``seq_len``. Other columns
    are passed through, but existing ``sequence_id`` and ``offset`` columns are overwritten.

    Pieces, including duplicates, are randomly assigned to groups, and each group is packed
    independently. This bounds task memory at the cost of about half a sequence of padding per
    group. Pieces of equal length are ordered by ``doc_id`` and ``start``.
    """
    prepare_workers(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    row_id = F.monotonically_increasing_id().alias("serial")
    indexed = materialize(pieces.select(F.struct("*").alias("piece"), "length", row_id))
    has_valid_length = F.col("length").between(1, seq_len)
    num_pieces, num_valid = indexed.agg(
        F.count("*"), F.count_if(has_valid_length)
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length from 1 to {seq_len}"
        )
    num_groups = max(1, math.ceil(num_pieces / pieces_per_group))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = packer = None
        for batch in batches:
            sequence_ids, offsets = [], []
            for group, length in zip(
                batch["group"].to_pylist(), batch["length"].to_pylist()
            ):
                if group != current_group:
                    current_group = group
                    packer = BestFitPacker(seq_len)
                bin_index, offset = packer.place(length)
                sequence_ids.append(bin_index * num_groups + group)
                offsets.append(offset)
            assignments = {"sequence_id": sequence_ids, "offset": offsets}
            yield pa.record_batch({"piece": batch["piece"], **assignments})

    return (
        indexed.withColumn("group", F.pmod(F.xxhash64("serial"), F.lit(num_groups)))
        .repartition("group")
        .sortWithinPartitions(
            "group", F.desc("length"), "piece.doc_id", "piece.start", "serial"
        )
        .mapInArrow(
            pack_partition,
            f"{indexed.select('piece').schema.toDDL()}, sequence_id long, offset long",
        )
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame, seq_len: int, pad_id: int) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, padding ``ids`` to ``seq_len``.

    ``length`` is the token count before padding. ``offsets`` and ``doc_ids`` hold each piece's
    start offset and document id, which are needed to build attention masks.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        F.rpad(ids, seq_len * ID_BYTES, F.lit(ids_to_bytes(pad_id))).alias("ids"),
        "length",
        F.col("pieces.offset").alias("offsets"),
        F.col("pieces.doc_id").alias("doc_ids"),
    )


class BestFitPacker:
    """Best-fit bin packer that indexes fixed-size bins (windows) by their remaining capacity.

    Leaf ``r`` of a segment tree stores ``r`` while some bin has exactly that much free space, and
    each internal node stores the maximum of its children. A single descent finds the best fit.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._windows_with_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the fullest bin it fits in, or a new bin; return ``(bin_index, offset)``."""
        if self._tree[1] >= length:
            free_space = self._tightest_room(length)
            bin_index = self._windows_with_room[free_space].pop()
            self._refresh(free_space)
        else:
            free_space = self._capacity
            bin_index = self._opened
            self._opened += 1
        if free_space > length:
            self._windows_with_room[free_space - length].append(bin_index)
            self._refresh(free_space - length)
        return bin_index, self._capacity - free_space

    def _tightest_room(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._tree[node] = free_space if self._windows_with_room[free_space] else 0
        while node > 1:
            node //= 2
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])
