"""Build hash-partitioned tables of corpus-wide n-gram counts and join n-grams against them.

A corpus has about as many distinct n-grams as words, so one Spark row per n-gram would take several
times the space of the text. Each row therefore holds a packed block of n-grams. Documents are
stored in chunks, and each chunk's distinct n-grams are exploded into one block per hash partition
(``part``). Blocks are shuffled by partition to count or join them, then by chunk to return the
counts to their documents.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id

from tillbook.functions.measures import sum_or_zero
from tillbook.llm.arrays import to_binary_array, from_binary_array, run_start_mask
from tillbook.llm.documents import DOC_KEY_COLUMNS, select_keyed_text
from tillbook.llm.steps import materialize
from tillbook.llm.words import WordHashes, split_batches, hash_words
from tillbook.operators.skew import shuffle_partitions

# Maps the words of a chunk to the hashes of all its n-grams.
NgramExtractor = Callable[[WordHashes], np.ndarray]

# Number of hash bytes used as an n-gram's key within its partition. Partition size doesn't grow
# with the corpus, so about one n-gram in 100 million has a key collision.
KEY_BYTES = 6

CHUNK_BYTES = 4 * 1024**2

_NGRAMS_PER_PARTITION = 2_000_000


@dataclass(frozen=True)
class DocumentChunks:
    """Documents in numbered chunks, materialised so that every pass sees the same chunks."""

    rows: DataFrame
    n_words: int


@dataclass(frozen=True)
class CountTable:
    """N-gram counts with one row per ``part``, holding its packed ``keys`` and ``counts``."""

    rows: DataFrame
    parts: int
    explode: NgramExtractor


def choose_partition_count(spark: SparkSession, n_words: int) -> int:
    """Choose enough partitions to keep each one small and to balance the load across tasks."""
    return max(n_words // _NGRAMS_PER_PARTITION, 2 * shuffle_partitions(spark), 128)


def partition_hashes(
    hashes: np.ndarray, n_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Partition sorted hashes, returning the ids and offsets of the non-empty partitions."""
    partition_ids = ((hashes >> 32) * np.uint64(n_partitions) >> 32).view(np.int64)
    starts = np.flatnonzero(run_start_mask(partition_ids))
    return partition_ids[starts], np.append(starts, len(hashes))


def chunk_documents(docs: DataFrame) -> DocumentChunks:
    """Materialise the documents as compressed chunks, with ASCII letters lowercased."""

    def serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in split_batches(batches, CHUNK_BYTES):
            batch = batch.select(DOC_KEY_COLUMNS).append_column(
                "text", pc.ascii_lower(batch["text"])
            )
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            n_words = len(hash_words(batch["text"]).hashes)
            yield pa.record_batch(
                {"content": [bytes(sink.getvalue())], "n_words": [n_words]}
            )

    chunks_df = select_keyed_text(docs).mapInArrow(
        serialize_chunks, "content binary, n_words long"
    )
    chunks_df = materialize(
        chunks_df.withColumn("chunk", monotonically_increasing_id())
    )
    return DocumentChunks(chunks_df, chunks_df.agg(sum_or_zero("n_words")).first()[0])


def count_ngrams(
    chunks: DocumentChunks, extract_ngrams: NgramExtractor, min_count: int = 1
) -> CountTable:
    """Count n-gram occurrences, pre-aggregating per chunk so common n-grams don't cause skew."""

    def merge_counts(blocks: pa.Table) -> pa.Table:
        columns = {
            name: from_binary_array(blocks[name], KEY_BYTES)[0]
            for name in ("keys", "counts")
        }
        order = np.argsort(columns["keys"])
        keys = columns["keys"][order]
        starts = np.flatnonzero(run_start_mask(keys))
        counts = np.add.reduceat(columns["counts"][order], starts)
        frequent_indices = np.flatnonzero(counts >= min_count)
        offsets = np.array([0, len(frequent_indices)])
        return pa.table(
            {
                "part": blocks["part"][:1],
                "keys": to_binary_array(
                    keys[starts[frequent_indices]], offsets, KEY_BYTES
                ),
                "counts": to_binary_array(counts[frequent_indices], offsets, KEY_BYTES),
            }
        )

    n_partitions = choose_partition_count(chunks.rows.sparkSession, chunks.n_words)
    by_partition = (
        _explode_ngrams(chunks, extract_ngrams, n_partitions)
        .drop("chunk")
        .groupBy("part")
    )
    counts_df = by_partition.applyInArrow(
        merge_counts, "part long, keys binary, counts binary"
    )
    return CountTable(materialize(counts_df), n_partitions, extract_ngrams)


def map_with_ngram_counts(
    chunks: DocumentChunks,
    tables: Sequence[CountTable],
    map_fn: Callable[[WordHashes, list[np.ndarray]], dict],
    schema: str,
) -> DataFrame:
    """Join each chunk's n-grams to the count tables and apply ``map_fn`` to get a row per document.

    ``map_fn`` receives a chunk's words and, for each table, the counts of the chunk's distinct
    n-grams in hash order (0 if missing from the table). It returns the columns of ``schema``.
    """

    def process_chunk(chunk: pa.Table, blocks: pa.Table) -> pa.Table:
        documents = _deserialize_chunk(chunk["content"][0])
        blocks = blocks.sort_by("part")
        counts = [
            from_binary_array(
                blocks["counts"].filter(pc.equal(blocks["table"], table_idx)), KEY_BYTES
            )[0]
            for table_idx in range(table_count)
        ]
        key_columns = {name: documents[name] for name in DOC_KEY_COLUMNS}
        return pa.table(key_columns | map_fn(hash_words(documents["text"]), counts))

    table_count = len(tables)
    # Materialise the joins one at a time so that only one n-gram shuffle is on disk at once.
    joined_dfs = [
        materialize(_lookup_counts(chunks, table)).withColumn("table", lit(table_idx))
        for table_idx, table in enumerate(tables)
    ]
    counts_df = reduce(DataFrame.union, joined_dfs)
    by_chunk = chunks.rows.groupBy("chunk").cogroup(counts_df.groupBy("chunk"))
    return by_chunk.applyInArrow(process_chunk, f"id long, digest long, {schema}")


def _deserialize_chunk(content: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(content.as_py()).read_next_batch()


def _explode_ngrams(
    chunks: DocumentChunks, extract_ngrams: NgramExtractor, n_partitions: int
) -> DataFrame:
    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, content in zip(batch["chunk"], batch["content"]):
                hashes = extract_ngrams(hash_words(_deserialize_chunk(content)["text"]))
                hashes, counts = np.unique(hashes, return_counts=True)
                partition_ids, offsets = partition_hashes(hashes, n_partitions)
                yield pa.record_batch(
                    {
                        "chunk": pa.repeat(chunk_id, len(partition_ids)),
                        "part": partition_ids,
                        "keys": to_binary_array(hashes, offsets, KEY_BYTES),
                        "counts": to_binary_array(counts, offsets, KEY_BYTES),
                    }
                )

    return chunks.rows.mapInArrow(
        build_blocks, "chunk long, part long, keys binary, counts binary"
    )


def _lookup_counts(chunks: DocumentChunks, table: CountTable) -> DataFrame:
    """Look up counts with a per-partition hash join, returning them in input order without keys."""

    def join_partition(blocks: pa.Table, partition: pa.Table) -> pa.Table:
        probe_keys, offsets = from_binary_array(blocks["keys"], KEY_BYTES)
        build_keys, counts = (
            from_binary_array(partition[name], KEY_BYTES)[0]
            for name in ("keys", "counts")
        )
        matched_counts = (
            pc.take(counts, pc.index_in(probe_keys, pa.array(build_keys)))
            .fill_null(0)
            .to_numpy()
        )
        packed_counts = to_binary_array(matched_counts, offsets, KEY_BYTES)
        return blocks.select(["chunk", "part"]).append_column("counts", packed_counts)

    blocks = _explode_ngrams(chunks, table.explode, table.parts).drop("counts")
    by_partition = blocks.groupBy("part").cogroup(table.rows.groupBy("part"))
    return by_partition.applyInArrow(
        join_partition, "chunk long, part long, counts binary"
    )
