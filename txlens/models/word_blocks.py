"""Co-partitioned blocks of rows and word vectors for iterative models.

Each word is owned by one block, and each row is assigned to the block of its rarest word. Rows are partitioned
once, and a block's local words need no shuffle during an iteration. Nearly all blocks request the same common
words, so sending a vector per block and remote word would scale as rows times vocabulary. The most requested
words are therefore broadcast, up to a size limit, and partial sums are combined across blocks before the shuffle.

Per-block values are stored as RDDs with one element per partition. These RDDs share a partitioner, so Spark
combines them without a shuffle.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, row_number, xxhash64

from txlens.models import word_vectors
from txlens.sources.scratch import materialise

# Per-block targets that determine the block count: bytes of local vectors, and word entries across all rows.
BLOCK_BYTES = 4 * 2**20
BLOCK_ENTRIES = 6_000_000
# Use smaller blocks to occupy idle cores, down to the size at which task startup overhead equals run time.
MIN_BLOCK_ENTRIES = 1_500_000
# To avoid skew, rows whose rarest word exceeds this document frequency are distributed by hash.
CROWD_ROWS = 50_000
SLICE_ROWS = 2**15
# Common word vectors are rebroadcast every iteration, so they are capped at this fraction of the broadcast limit.
COMMON_SHARE = 1 / 8
# Number of blocks whose partial sums are combined in one task before the shuffle.
POOLED_BLOCKS = 8


class BlockRows(NamedTuple):
    """A block's rows, with ``words`` encoded as indices into the words the block references.

    ``places`` lists those words in order, mapping each owner block to indices into that block's vocabulary.
    """

    table: pa.Table
    places: dict[int, np.ndarray]

    def slices(self) -> Iterator[RowSlice]:
        """Iterate over the rows in batches small enough to hold one vector per row in memory."""
        return map(RowSlice, self.table.to_batches(SLICE_ROWS))

    def pick(self, vectors: Sequence[np.ndarray]) -> np.ndarray:
        """Select the word vectors these rows reference, given one matrix per owner block."""
        parts = (vectors[owner][indices] for owner, indices in self.places.items())
        return np.asfortranarray(np.vstack([vectors[0][:0], *parts]))


class RowSlice:
    """A batch of a block's ``rows``. ``owners`` and ``codes`` hold the row and word index of each ``words`` entry."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.lengths = rows["words"].value_lengths().to_numpy()
        self.owners = np.repeat(np.arange(len(rows)), self.lengths)
        self.codes = rows["words"].flatten().to_numpy().astype(np.intp)

    def add_up(self, vectors: np.ndarray) -> np.ndarray:
        """Return the sum of each row's word vectors."""
        return np.array(
            [
                np.bincount(self.owners, col[self.codes], len(self.rows))
                for col in vectors.T
            ],
            float,
        ).T

    def sum_by_word(self, vectors: np.ndarray, totals: np.ndarray) -> None:
        """Add each row's vector to the ``totals`` of its words, in place."""
        for col, total in zip(vectors.T, totals.T):
            total += np.bincount(self.codes, col[self.owners], len(total))


class _BlockRouting(NamedTuple):
    """Routing table for a ``block`` that owns ``size`` words.

    ``uses`` maps each owner block to the word indices read from it, and ``lends`` maps each requesting block to
    the local indices sent to it. Words in ``common`` are broadcast instead of shuffled.
    """

    block: int
    size: int
    uses: dict[int, np.ndarray]
    lends: dict[int, np.ndarray]
    common: np.ndarray

    def by_owner(self, vectors: np.ndarray) -> dict[int, np.ndarray]:
        end_offsets = np.cumsum(
            [len(indices) for indices in self.uses.values()], dtype=int
        )
        return dict(zip(self.uses, np.split(vectors, end_offsets)))


class WordBlocks:
    """Co-partitioned RDDs of each block's ``BlockRows`` (``rows``) and Arrow vocabulary table (``words``).

    ``bags`` must have a unique ``bag_id`` and a ``words`` column; out-of-vocabulary words are dropped.
    ``vocabulary`` has one row per ``word``, with its document frequency in ``holders``. Both should be
    materialised, and their other columns are preserved. ``width`` is the vector dimension.
    """

    def __init__(self, bags: DataFrame, vocabulary: DataFrame, width: int):
        self._spark = bags.sparkSession
        self._shared: dict[RDD, Broadcast] = {}
        num_entries = bags.selectExpr("coalesce(sum(size(words)), 0)").first()[0]
        size_bytes = vocabulary.agg(word_vectors.table_bytes(width)).first()[0]
        parallelism = min(
            self._spark.sparkContext.defaultParallelism, num_entries / MIN_BLOCK_ENTRIES
        )
        self._count = count = math.ceil(
            max(num_entries / BLOCK_ENTRIES, size_bytes / BLOCK_BYTES, parallelism, 1)
        )
        local_index = row_number().over(Window.partitionBy("block").orderBy("word")) - 1
        assigned = vocabulary.withColumn("block", pmod(xxhash64("word"), lit(count)))
        indexed = materialise(assigned.withColumn("place", local_index))
        self.words = keep(
            _partition_by_block(
                indexed, count, lambda table: table.sort_by("place").drop("place")
            )
        )
        self.rows = keep(
            _partition_by_block(_assign_blocks(bags, indexed, count), count, _pack_rows)
        )
        requests = self.rows.mapPartitionsWithIndex(
            lambda block, items: [(block, rows.places) for rows in items]
        )
        max_common = int(
            word_vectors.BROADCAST_BYTES * COMMON_SHARE / (8 * width * count)
        )

        def build_routing(block: int, items: Iterator) -> list[_BlockRouting]:
            words, rows, incoming = items
            remote_requests = {
                requester: indices
                for requester, indices in incoming.items()
                if requester != block
            }
            common = _most_requested_indices(
                remote_requests.values(), len(words), max_common
            )
            outgoing = {
                requester: np.setdiff1d(indices, common)
                for requester, indices in remote_requests.items()
            }
            return [_BlockRouting(block, len(words), rows.places, outgoing, common)]

        combined = self.rows.context.union(
            [self.words, self.rows, self._deliver(requests)]
        )
        self._links = keep(
            combined.mapPartitionsWithIndex(build_routing, preservesPartitioning=True)
        )

    def spread(self, func: Callable, vectors: RDD, *others: RDD) -> RDD:
        """Send each block the word vectors it references and apply ``func(referenced_vectors, *others)``.

        ``vectors`` holds one matrix of local word vectors per block. It is read three times, the first eagerly.
        """
        common = map_blocks(
            lambda routing, local: (routing.common, local[routing.common]),
            self._links,
            vectors,
        )
        self._shared[vectors] = common_bc = vectors.context.broadcast(common.collect())

        def select_outgoing(
            routing: _BlockRouting, local: np.ndarray
        ) -> tuple[int, dict]:
            return routing.block, {
                dest: local[indices]
                for dest, indices in routing.lends.items()
                if len(indices)
            }

        def apply_to_block(
            routing: _BlockRouting, local: np.ndarray, received: dict, *args: Any
        ) -> Any:
            parts = [
                (
                    local[indices]
                    if owner == routing.block
                    else _gather_remote_vectors(
                        indices, *common_bc.value[owner], received.get(owner)
                    )
                )
                for owner, indices in routing.uses.items()
            ]
            return func(np.asfortranarray(np.vstack([local[:0], *parts])), *args)

        return map_blocks(
            apply_to_block,
            self._links,
            vectors,
            self._deliver(map_blocks(select_outgoing, self._links, vectors)),
            *others,
        )

    def release(self, vectors: RDD) -> None:
        """Destroy the broadcast ``spread`` created for ``vectors``. Its result must not be recomputed afterwards."""
        self._shared.pop(vectors).destroy()

    def gather(self, func: Callable, sums: RDD, *others: RDD) -> RDD:
        """Aggregate partial sums in each word's owner block and apply ``func(local_word_totals, *others)``.

        ``sums`` holds one matrix per block for the words it references. It is evaluated eagerly and should be
        persisted.
        """

        def select_remote_sums(routing: _BlockRouting, block_sums: np.ndarray) -> dict:
            parts = routing.by_owner(block_sums)
            return {
                owner: (indices, parts[owner])
                for owner, indices in routing.uses.items()
                if owner != routing.block
            }

        def reduce_block(
            routing: _BlockRouting, block_sums: np.ndarray, received: dict, *args: Any
        ) -> Any:
            totals = np.zeros((routing.size, block_sums.shape[1]))
            if routing.block in routing.uses:
                totals[routing.uses[routing.block]] = routing.by_owner(block_sums)[
                    routing.block
                ]
            for indices, partial_sums in received.values():
                totals[indices] += partial_sums
            return func(totals, *args)

        # Compute the sums in parallel first; otherwise the few coalesced tasks would compute their blocks serially.
        sums.count()
        remote_sums = map_blocks(select_remote_sums, self._links, sums).coalesce(
            math.ceil(self._count / POOLED_BLOCKS)
        )
        return map_blocks(
            reduce_block,
            self._links,
            sums,
            self._deliver(remote_sums.mapPartitionsWithIndex(_merge_partial_sums)),
            *others,
        )

    def to_frame(
        self, func: Callable[..., Iterator[pa.RecordBatch]], schema: str, *rdds: RDD
    ) -> DataFrame:
        """Build a DataFrame from the Arrow batches that ``func`` yields for each block's elements of ``rdds``."""
        combined = self.rows.context.union(list(rdds))
        serialised = combined.mapPartitions(
            lambda items: ((pickle.dumps(batch),) for batch in func(*items))
        )
        return self._spark.createDataFrame(serialised, "packed binary").mapInArrow(
            _unpack, schema
        )

    def _deliver(self, messages: RDD) -> RDD:
        """Shuffle ``(sender, {receiver: value})`` records into one ``{sender: value}`` dict per receiving block."""
        by_receiver = messages.flatMap(
            lambda msg: [(dest, (msg[0], value)) for dest, value in msg[1].items()]
        )
        return by_receiver.partitionBy(self._count).mapPartitions(
            lambda items: [dict(sorted(msg for _, msg in items))],
            preservesPartitioning=True,
        )


def map_blocks(func: Callable, *rdds: RDD) -> RDD:
    """Call ``func`` once per block, passing that block's element from each of the ``rdds``."""
    combined = rdds[0].context.union(list(rdds))
    return combined.mapPartitions(
        lambda items: [func(*items)], preservesPartitioning=True
    )


def keep(rdd: RDD) -> RDD:
    """Compute the RDD once and truncate its lineage with a reliable checkpoint that survives executor loss."""
    rdd.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    rdd.count()
    return rdd.unpersist()


def _most_requested_indices(
    requests: Iterable[np.ndarray], size: int, limit: int
) -> np.ndarray:
    """Return the sorted indices requested by multiple blocks, keeping only the ``limit`` most requested."""
    request_counts = np.zeros(size, int)
    for indices in requests:
        request_counts[indices] += 1
    ranked = np.argsort(-request_counts, kind="stable")[:limit]
    return np.sort(ranked[request_counts[ranked] > 1])


def _gather_remote_vectors(
    indices: np.ndarray,
    common: np.ndarray,
    broadcast: np.ndarray,
    shuffled: np.ndarray | None,
) -> np.ndarray:
    """Return a remote block's vectors at ``indices``: from ``broadcast`` for ``common`` words, else ``shuffled``."""
    is_common = np.isin(indices, common)
    vectors = np.empty((len(indices), broadcast.shape[1]))
    vectors[is_common] = broadcast[np.searchsorted(common, indices[is_common])]
    if not is_common.all():
        vectors[~is_common] = shuffled
    return vectors


def _merge_partial_sums(pool: int, blocks: Iterator[dict]) -> list[tuple[int, dict]]:
    """Merge several blocks' ``{owner: (indices, sums)}`` into a single sum per word."""
    by_owner, merged = defaultdict(list), {}
    for block in blocks:
        for owner, partial in block.items():
            by_owner[owner].append(partial)
    for owner, partials in by_owner.items():
        unique_indices = np.unique(np.concatenate([indices for indices, _ in partials]))
        totals = np.zeros((len(unique_indices), partials[0][1].shape[1]))
        for indices, sums in partials:
            totals[np.searchsorted(unique_indices, indices)] += sums
        merged[owner] = unique_indices, totals
    return [(pool, merged)]


def _assign_blocks(
    bags: DataFrame, indexed_vocabulary: DataFrame, count: int
) -> DataFrame:
    """Assign each bag a ``block`` and encode its words as IDs: owner block in the high 32 bits, index in the low."""
    word_ids = indexed_vocabulary.selectExpr(
        "word", "holders", "shiftleft(block, 32) + place AS number"
    )
    other_columns = bags.drop("bag_id", "words").columns
    entries = bags.select("bag_id", *other_columns, word_vectors.explode_words())
    max_broadcast_words = max(
        word_vectors.BROADCAST_BYTES // word_vectors.WORD_BYTES, 1
    )
    num_words, total_frequency = word_ids.selectExpr("count(*)", "sum(holders)").first()
    if num_words <= max_broadcast_words:
        joined = entries.join(F.broadcast(word_ids), "word", "left")
    else:
        common_words = F.broadcast(
            word_ids.where(F.col("holders") >= total_frequency / max_broadcast_words)
        )
        rare_entries = entries.join(common_words, "word", "left_anti").join(
            word_ids, "word", "left"
        )
        joined = entries.join(common_words, "word").unionByName(rare_entries)
    block_key = f"if(min(holders) <= {CROWD_ROWS}, min(holders * {count} + shiftright(number, 32)), xxhash64(bag_id))"
    return (
        joined.groupBy("bag_id", *other_columns)
        .agg(
            expr("sort_array(collect_list(number)) AS words"),
            expr(f"pmod({block_key}, {count}) AS block"),
        )
        .drop("bag_id")
    )


def _partition_by_block(
    rows: DataFrame, count: int, prepare: Callable[[pa.Table], Any]
) -> RDD:
    """Partition the rows by ``block`` and apply ``prepare`` to each block's table, which may be empty."""
    empty_table = rows.drop("block").limit(0).toArrow()

    def serialise_block(table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": table["block"][:1],
                "packed": [cloudpickle.dumps(prepare(table.drop("block")))],
            }
        )

    def deserialise_block(items: Iterator[tuple[int, bytes]]) -> list:
        return [pickle.loads(payload) for _, payload in items] or [prepare(empty_table)]

    serialised = rows.groupBy("block").applyInArrow(
        serialise_block, "block long, packed binary"
    )
    return serialised.rdd.partitionBy(count).mapPartitions(
        deserialise_block, preservesPartitioning=True
    )


def _pack_rows(table: pa.Table) -> BlockRows:
    if not len(table):
        return BlockRows(pa.Table.from_batches([], table.schema), {})
    word_ids = pc.list_flatten(table["words"])
    unique_ids = pc.unique(word_ids).sort()
    offsets = np.append(0, np.cumsum(pc.list_value_length(table["words"])))
    words = pa.ListArray.from_arrays(
        offsets, pc.index_in(word_ids, value_set=unique_ids).combine_chunks()
    )
    owners, indices = np.divmod(unique_ids.to_numpy(), 2**32)
    owners, start_offsets = np.unique(owners, return_index=True)
    by_owner = dict(
        zip(owners.tolist(), np.split(indices.astype(np.int32), start_offsets[1:]))
    )
    return BlockRows(
        table.drop("words").combine_chunks().append_column("words", words), by_owner
    )


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (pickle.loads(payload.as_buffer()) for payload in batch["packed"])
