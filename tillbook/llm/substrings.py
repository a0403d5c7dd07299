"""Deduplicate passages that repeat earlier text, using suffix automata over reference shards.

Matching every document against an automaton of every other would take quadratic time. Instead, a
first pass over hashed word windows builds routes: candidate pairs of a source passage (the earlier
occurrence) and a reader passage (the later one). Sources are grouped into reference shards, each
reader is streamed through the automata of its shards, and the matching statistics give the spans
to remove.

Only passages are shuffled to the shards. In a larger corpus, more documents share a line with more
other documents, so indexing and streaming whole documents would scale superlinearly.

The most frequently read shards are broadcast, up to a size limit. Broadcasting the rest would
bottleneck on the driver, so they are built in the tasks that their readers are shuffled to.
"""

import pickle
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillbook.functions.measures import sum_or_zero
from tillbook.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    ranges_to_mask,
    from_list_array,
    from_binary_array,
    to_list_array,
    mask_to_ranges,
    run_start_mask,
    spread,
    to_struct_array,
    segment_sums,
)
from tillbook.llm.documents import (
    DOC_KEY_COLUMNS,
    as_doc_id,
    join_results,
    select_keyed_text,
    unpack_rows,
)
from tillbook.llm.ngrams import (
    CHUNK_BYTES,
    KEY_BYTES,
    partition_hashes,
    choose_partition_count,
)
from tillbook.llm.steps import materialize, materialize_with_cleanup
from tillbook.llm.suffix_automaton import (
    SuffixAutomaton,
    build_automaton,
    matching_statistics,
)
from tillbook.llm.words import Texts, map_text_batches, split_batches, hash_words
from tillbook.operators.joins import lookup

_SHARD_BYTES = 512 * 1024
_TYPICAL_WORD_BYTES = 6

# Construction needs about 500 bytes per word, so a shard with a very long text uses several automata.
_MAX_AUTOMATON_WORDS = 150_000

# All windows of a passage start within one segment of this many words, which bounds its length.
_SEGMENT_WORDS = 1024

# A source that isn't broadcast is replicated across shards, with one replica per this many readers.
_READERS_PER_REPLICA = 200

_MAX_BROADCAST_SOURCES = 10_000
_CANDIDATE_TASKS = 100

# Inserted between the documents of a shard so that matches can't cross document boundaries.
_SEPARATOR = 0

_SORT_KEYS = ["origin", "digest"]

# Upper bound on the word count of any text.
_MAX_WORDS = 2**32

# Each side of a route has a document, a segment ("stretch"), and its first and last window positions.
_ROLES = ("reader", "source")
_SOURCE_KEYS = ["source", "source_stretch"]
_ROUTE_KEYS = ["reader", "reader_stretch", *_SOURCE_KEYS]
_ROUTE_COLUMNS = [
    *_ROUTE_KEYS,
    "reader_at_min",
    "reader_at_max",
    "source_at_min",
    "source_at_max",
]


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, broadcast_bytes: int = 6 * 1024**2
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also starts earlier in ``docs``.

    Earlier means in a document with a smaller ID, or at a lower position in the same document, and
    always refers to the original input. Words are split on ASCII whitespace and compared without
    normalization. Each word is removed along with its trailing whitespace. Adds ``n_words``,
    ``n_removed`` and the maximal ``removed_spans``, as word positions with an exclusive end.

    Null texts are returned as empty strings. Duplicate rows don't count as earlier occurrences of
    each other. At most ``broadcast_bytes`` of text (estimated at six bytes per word) is broadcast,
    as automata that are typically seven times that size.
    """
    if min_words < 2:
        raise ValueError("A passage has at least two words")

    def find_duplicate_spans() -> DataFrame:
        texts = _with_origin(docs)
        routes = materialize(_build_routes(texts, min_words))
        candidate_origins = routes.select(
            explode(array("reader", "source")).alias("origin")
        )
        candidate_origins = materialize(candidate_origins.distinct()).hint("merge")
        texts = texts.join(candidate_origins, "origin", "semi").dropDuplicates(
            DOC_KEY_COLUMNS
        )
        texts = materialize(texts.withColumn("bytes", octet_length("text")))
        routes = materialize(_assign_shards(routes, texts, min_words, broadcast_bytes))
        span_edges = flatten(collect_set(array("start", "end"))).alias("edges")
        with _broadcast_shard_indexes(texts, routes, min_words) as broadcasts:
            return materialize(
                _stream_matching_spans(texts, routes, broadcasts, min_words)
                .groupBy(*DOC_KEY_COLUMNS)
                .agg(span_edges)
            )

    result_schema = "text string, n_words long, n_removed long, spans array<struct<start:long,end:long>>"
    df = join_results(
        docs, materialize_with_cleanup(docs.sparkSession, find_duplicate_spans)
    )
    df = df.select(
        "row",
        map_text_batches(_remove_spans, result_schema, "row.text", "edges").alias(
            "cut"
        ),
    )
    result = col("cut")
    return unpack_rows(
        df,
        text=result.text,
        n_words=result.n_words,
        n_removed=result.n_removed,
        removed_spans=result.spans,
    )


def _with_origin(docs: DataFrame) -> DataFrame:
    """Add ``origin``, the routing key: the document ID, salted with the text digest for null IDs."""
    null_id_salt = when(
        as_doc_id(col("id")).isNull(), pmod("digest", 2**40)
    ).otherwise(0)
    return select_keyed_text(docs).withColumn("origin", col("id") - null_id_salt)


def _build_routes(texts: DataFrame, min_words: int) -> DataFrame:
    """Build (``reader``, ``source``) passage pairs that link every repeat to an earlier occurrence.

    Each chunk resolves its duplicates locally and shuffles each distinct window once, so frequent
    windows don't cause partition skew.
    """

    def build_shuffle_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, CHUNK_BYTES):
            words = hash_words(batch["text"])
            ngram_starts, hashes = words.ngrams(min_words)
            if len(hashes) == 0:
                continue
            doc_indices = words.owners[ngram_starts]
            origins = batch["origin"].to_numpy()[doc_indices]
            positions = ngram_starts - words.bounds[doc_indices]
            first_indices, local_routes = _find_first_occurrences(
                hashes, origins, positions
            )
            hashes = hashes[first_indices]
            partition_ids, bounds = partition_hashes(hashes, num_partitions)
            route_bounds = len(_ROUTE_COLUMNS) * np.linspace(
                0, len(local_routes), len(bounds)
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "part": partition_ids,
                    "keys": to_binary_array(hashes, bounds, byte_widths["keys"]),
                    "origins": to_binary_array(
                        origins[first_indices], bounds, byte_widths["origins"]
                    ),
                    "positions": to_binary_array(
                        positions[first_indices], bounds, byte_widths["positions"]
                    ),
                    "settled": to_binary_array(local_routes.ravel(), route_bounds),
                }
            )

    def build_partition_routes(partition: pa.Table) -> pa.Table:
        _, cross_chunk_routes = _find_first_occurrences(
            *(
                from_binary_array(partition[name], byte_widths[name])[0]
                for name in byte_widths
            )
        )
        local_routes = from_binary_array(partition["settled"])[0].reshape(
            -1, len(_ROUTE_COLUMNS)
        )
        return pa.table(
            dict(
                zip(
                    _ROUTE_COLUMNS, np.concatenate([cross_chunk_routes, local_routes]).T
                )
            )
        )

    text_bytes = octet_length("text")
    stats = texts.agg(F.sum(text_bytes), F.max(text_bytes), bit_or("origin")).first()
    total_bytes, max_bytes, origin_bits = (value or 0 for value in stats)
    byte_widths = {
        "keys": KEY_BYTES,
        "origins": _byte_width(origin_bits),
        "positions": _byte_width(max_bytes // 2),
    }
    num_partitions = choose_partition_count(
        texts.sparkSession, total_bytes // _TYPICAL_WORD_BYTES
    )
    block_schema = (
        "part long, keys binary, origins binary, positions binary, settled binary"
    )
    return (
        texts.select("origin", "text")
        .mapInArrow(build_shuffle_blocks, block_schema)
        .groupBy("part")
        .applyInArrow(
            build_partition_routes, ", ".join(f"{name} long" for name in _ROUTE_COLUMNS)
        )
        .groupBy(_ROUTE_KEYS)
        .agg(*_position_range_aggs("reader"), *_position_range_aggs("source"))
    )


def _byte_width(number: int) -> int:
    """Return the number of bytes needed to store a 64-bit integer (eight if it is negative)."""
    return max(1, -(-(number % 2**64).bit_length() // 8))


def _position_range_aggs(role: str) -> list[Column]:
    min_col = f"{role}_at_min"
    max_col = f"{role}_at_max"
    return [F.min(min_col).alias(min_col), F.max(max_col).alias(max_col)]


def _find_first_occurrences(
    keys: np.ndarray, origins: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each key's first occurrence, in key order, and routes from its duplicates."""
    order = np.argsort(keys)
    is_start = run_start_mask(keys[order])
    non_unique = np.flatnonzero(~(is_start & np.append(is_start[1:], True)))
    occurrences = order[non_unique]
    run_starts = np.flatnonzero(is_start[non_unique])
    run_ids = np.cumsum(is_start[non_unique]) - 1

    is_earliest = np.ones(len(occurrences), bool)
    for values in (origins[occurrences], positions[occurrences], occurrences):
        candidates = np.where(is_earliest, values, np.iinfo(np.int64).max)
        is_earliest &= values == np.minimum.reduceat(candidates, run_starts)[run_ids]
    order[non_unique[run_starts]] = earliest = occurrences[is_earliest]

    window_pairs = {}
    for role, indices in zip(
        _ROLES, (occurrences[~is_earliest], earliest[run_ids[~is_earliest]])
    ):
        role_positions = positions[indices]
        window_pairs |= {
            role: origins[indices],
            f"{role}_stretch": role_positions // _SEGMENT_WORDS,
            f"{role}_at": role_positions,
        }
    aggregations = [
        (f"{role}_at", agg_func) for role in _ROLES for agg_func in ("min", "max")
    ]
    routes = (
        pa.table(window_pairs)
        .group_by(_ROUTE_KEYS, use_threads=False)
        .aggregate(aggregations)
    )
    return order[is_start], np.column_stack(
        [routes[name].to_numpy() for name in _ROUTE_COLUMNS]
    )


def _assign_shards(
    routes: DataFrame, texts: DataFrame, min_words: int, broadcast_bytes: int
) -> DataFrame:
    """Assign each route the ``shard`` that holds its source. Broadcast shards have negative IDs."""
    by_origin = texts.groupBy(col("origin").alias("source"))
    origin_stats = by_origin.agg(
        count("*").alias("texts"), F.max("bytes").alias("longest")
    )
    routes = routes.unionByName(_match_duplicate_id_spans(routes, origin_stats))
    n_words = col("source_at_max") - col("source_at_min") + min_words
    source_stats = materialize(
        routes.groupBy(_SOURCE_KEYS)
        .agg(count("*").alias("readers"), *_position_range_aggs("source"))
        .join(origin_stats, "source")
        .select(
            *_SOURCE_KEYS,
            "readers",
            (n_words * col("texts") * _TYPICAL_WORD_BYTES).alias("bytes"),
            ceil(col("readers") / _READERS_PER_REPLICA).alias("copies"),
        )
    )
    (total_bytes,) = source_stats.agg(sum_or_zero(col("bytes") * col("copies"))).first()
    num_shards = 1 + total_bytes // _SHARD_BYTES

    # Each task returns its own top sources, so coalesce to limit the number of tasks as well.
    ranked_sources = source_stats.coalesce(_CANDIDATE_TASKS).orderBy(
        desc("readers"), *_SOURCE_KEYS
    )
    top_sources = ranked_sources.take(_MAX_BROADCAST_SOURCES)
    end_offsets = [
        end
        for end in accumulate(row.bytes for row in top_sources)
        if end <= broadcast_bytes
    ]
    broadcast_sources = {
        name: [row[name] for row in top_sources[: len(end_offsets)]]
        for name in _SOURCE_KEYS
    }
    broadcast_sources["shard"] = [-1 - end // _SHARD_BYTES for end in end_offsets]
    broadcast_sources = pa.table(
        {
            name: pa.array(values, pa.int64())
            for name, values in broadcast_sources.items()
        }
    )
    broadcast_sources = routes.sparkSession.createDataFrame(broadcast_sources)
    replicated_sources = source_stats.filter(col("copies") > 1).select(
        *_SOURCE_KEYS, "copies"
    )
    routes = lookup(routes, replicated_sources, _SOURCE_KEYS).join(
        F.broadcast(broadcast_sources), _SOURCE_KEYS, "left"
    )
    hashed_shard = pmod(
        xxhash64(*_SOURCE_KEYS, pmod(xxhash64("reader"), "copies")), num_shards
    )
    return routes.select(
        *_ROUTE_COLUMNS, coalesce("shard", hashed_shard).alias("shard")
    )


def _match_duplicate_id_spans(routes: DataFrame, origin_stats: DataFrame) -> DataFrame:
    """Build full-text routes for texts that share an ID, since routes can't tell which is earlier."""
    self_routes = routes.filter(col("reader") == col("source"))
    duplicate_ids = origin_stats.filter(col("texts") > 1).join(
        self_routes.hint("merge"), "source", "semi"
    )
    full_range = {
        "stretch": lit(-1),
        "at_min": lit(0),
        "at_max": floor(col("longest") / 2),
    }
    range_columns = [
        value.alias(f"{role}_{name}")
        for role in _ROLES
        for name, value in full_range.items()
    ]
    return duplicate_ids.select(col("source").alias("reader"), "source", *range_columns)


def _stream_matching_spans(
    texts: DataFrame,
    routes: DataFrame,
    broadcasts: dict[int, Broadcast],
    min_words: int,
) -> DataFrame:
    """Stream each reader through its shards' automata and return the spans that occur earlier."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reference = None
        for (shard, is_reader), group_batches in _group_by_shard_and_role(batches):
            if not is_reader:
                reference = _build_shard_index(
                    pa.Table.from_batches(group_batches), min_words
                )
                continue
            if shard < 0:
                reference = pickle.loads(zlib.decompress(broadcasts[shard].value))
            for batch in split_batches(group_batches):
                yield _earlier_spans(reference, batch, min_words)

    is_broadcast = col("shard") < 0
    passage_ranges = (
        _passages_for_role(routes, "source")
        .filter(~is_broadcast)
        .union(_passages_for_role(routes, "reader"))
    )
    return (
        _passages(texts, passage_ranges, min_words, join_hint="merge")
        .repartition("shard", when(is_broadcast, col("origin")))
        .sortWithinPartitions("shard", "is_reader")
        .mapInArrow(match_partition, "id long, digest long, start long, end long")
    )


def _passages_for_role(routes: DataFrame, role: str) -> DataFrame:
    """Return each shard's passages for ``role`` as ``first`` and ``last`` window positions."""
    passages = routes.groupBy(role, f"{role}_stretch", "shard").agg(
        *_position_range_aggs(role)
    )
    renamed_df = passages.drop(f"{role}_stretch").toDF(
        "origin", "shard", "first", "last"
    )
    return renamed_df.withColumn("is_reader", lit(role == "reader"))


def _passages(
    texts: DataFrame, passage_ranges: DataFrame, min_words: int, join_hint: str
) -> DataFrame:
    """Extract the ``text`` of each passage range, tokenizing each document only once."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            documents, ranges = Texts.of(batch["text"]), batch["wanted"].flatten()
            starts, ends = documents.word_spans()
            bounds = np.searchsorted(starts, documents.bounds)
            doc_indices, _ = spread(pc.list_value_length(batch["wanted"]).to_numpy())
            passage_starts = bounds[doc_indices] + ranges.field("first").to_numpy()
            passage_ends = (
                bounds[doc_indices] + ranges.field("last").to_numpy() + min_words
            )
            # When several texts share an ID, the range may extend past the end of the shorter ones.
            passage_ends = np.minimum(passage_ends, bounds[doc_indices + 1])
            valid_indices = np.flatnonzero(passage_ends - passage_starts >= min_words)
            byte_ranges = zip(
                starts[passage_starts[valid_indices]].tolist(),
                ends[passage_ends[valid_indices] - 1].tolist(),
            )
            content = documents.data.tobytes()
            yield pa.record_batch(
                {
                    name: batch[name].take(doc_indices[valid_indices])
                    for name in ("origin", *DOC_KEY_COLUMNS)
                }
                | {
                    name: ranges.field(name).take(valid_indices)
                    for name in ("shard", "is_reader", "first")
                }
                | {
                    "text": pa.array(
                        [content[start:end] for start, end in byte_ranges], pa.binary()
                    )
                }
            )

    ranges_agg = collect_list(struct("shard", "is_reader", "first", "last")).alias(
        "wanted"
    )
    ranges_by_origin = passage_ranges.groupBy("origin").agg(ranges_agg).hint(join_hint)
    metadata_schema = (
        "origin long, id long, digest long, shard long, is_reader boolean, first long"
    )
    return texts.join(ranges_by_origin, "origin").mapInArrow(
        extract_passages, f"{metadata_schema}, text binary"
    )


@contextmanager
def _broadcast_shard_indexes(
    texts: DataFrame, routes: DataFrame, min_words: int
) -> Iterator[dict[int, Broadcast]]:
    """Build the indexes of the broadcast shards on the executors and broadcast them compressed."""

    def build_compressed_index(shard: pa.Table) -> pa.Table:
        content = zlib.compress(
            pickle.dumps(_build_shard_index(shard, min_words)), level=1
        )
        return pa.table({"shard": shard["shard"][:1], "content": [content]})

    passage_ranges = _passages_for_role(routes, "source").filter(col("shard") < 0)
    sources = _passages(texts, passage_ranges, min_words, join_hint="broadcast")
    indexes_df = materialize(
        sources.groupBy("shard").applyInArrow(
            build_compressed_index, "shard long, content binary"
        )
    )
    sc = texts.sparkSession.sparkContext
    broadcasts = {
        shard: sc.broadcast(content) for shard, content in indexes_df.toLocalIterator()
    }
    try:
        yield broadcasts
    finally:
        for broadcast in broadcasts.values():
            broadcast.destroy()


def _group_by_shard_and_role(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by shard and role."""
    keys = ("shard", "is_reader")

    def split_on_key_change() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[key].to_numpy(zero_copy_only=False) for key in keys)
            starts = np.flatnonzero(run_start_mask(*columns)).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield batch[start:end]

    return groupby(
        split_on_key_change(),
        lambda batch_slice: tuple(batch_slice[key][0].as_py() for key in keys),
    )


def _build_shard_index(sources: pa.Table, min_words: int) -> dict:
    """Build a shard's index: sorted passage keys, their start offsets, and automata keyed by offset.

    ``places`` holds a sort key for each passage's first word, ordered by document, then position.
    """
    sources = sources.sort_by([(name, "ascending") for name in (*_SORT_KEYS, "first")])
    doc_keys = _order_keys(sources)
    ranks = np.array([bisect_left(doc_keys, key) for key in doc_keys])
    words = hash_words(sources["text"].combine_chunks())
    sequence = np.insert(words.hashes, words.bounds[1:], _SEPARATOR)
    overlapping_chunks = {
        start: sequence[start : start + _MAX_AUTOMATON_WORDS + min_words - 1]
        for start in range(0, len(sequence), _MAX_AUTOMATON_WORDS)
    }
    return {
        "documents": doc_keys,
        "places": ranks * _MAX_WORDS + sources["first"].to_numpy(),
        "starts": words.bounds + np.arange(len(words.bounds)),
        "automata": {
            start: tuple(build_automaton(chunk))
            for start, chunk in overlapping_chunks.items()
        },
    }


def _order_keys(rows: pa.Table | pa.RecordBatch) -> list[tuple]:
    return list(zip(*(rows[name].to_pylist() for name in _SORT_KEYS)))


def _earlier_spans(
    reference: dict, readers: pa.RecordBatch, min_words: int
) -> pa.RecordBatch:
    words = hash_words(readers["text"])
    source_keys = reference["documents"]
    reader_indices, offsets = spread(words.sizes)
    positions = readers["first"].to_numpy()[reader_indices] + offsets

    # A match is earlier if it ends before the reader word's position (or insertion point) in the shard.
    reader_keys = _order_keys(readers)
    ranks = [bisect_left(source_keys, key) for key in reader_keys]
    is_in_shard = np.array(
        [source_keys[rank : rank + 1] == [key] for rank, key in zip(ranks, reader_keys)]
    )
    reader_positions = (
        np.array(ranks)[reader_indices] * _MAX_WORDS
        + positions * is_in_shard[reader_indices]
    )
    source_indices, source_offsets = spread(np.diff(reference["starts"]))
    source_positions = reference["places"][source_indices] + source_offsets

    is_repeat_end = np.zeros(len(reader_indices), bool)
    for start, arrays in reference["automata"].items():
        lengths, first_ends = matching_statistics(
            SuffixAutomaton(*arrays), words.hashes, min_words
        )
        is_repeat_end |= (lengths == min_words) & (
            source_positions[start + first_ends] < reader_positions
        )
    run_starts, run_ends = mask_to_ranges(is_repeat_end & (offsets >= min_words - 1))
    spans = {
        "start": positions[run_starts] - min_words + 1,
        "end": positions[run_ends - 1] + 1,
    }
    return pa.record_batch(
        {
            name: readers[name].take(reader_indices[run_starts])
            for name in DOC_KEY_COLUMNS
        }
        | spans
    )


def _remove_spans(column: pa.Array, span_edges: pa.Array) -> pa.StructArray:
    texts = Texts.of(column)
    word_starts, _ = texts.word_spans()
    # Each text's appended newline acts as a sentinel token after its words, which no span covers.
    word_bounds = np.searchsorted(word_starts, texts.bounds)
    token_starts = np.insert(word_starts, word_bounds[1:], texts.bounds[1:] - 1)
    token_bounds = word_bounds + np.arange(len(word_bounds))

    edges, edge_bounds = from_list_array(span_edges)
    edges = edges + np.repeat(token_bounds[:-1], np.diff(edge_bounds))
    starts, ends = mask_to_ranges(
        ranges_to_mask(edges[::2], edges[1::2], len(token_starts))
    )
    span_bounds = np.searchsorted(starts, token_bounds)

    split_points = np.column_stack([token_starts[starts], token_starts[ends]]).ravel()
    lengths = np.diff(split_points, prepend=0, append=len(texts.data))
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    keep_mask[texts.bounds[1:] - 1] = False
    output_bounds = sizes_to_offsets(
        np.diff(texts.bounds) - 1 - segment_sums(lengths[1::2], span_bounds)
    )
    buffers = (
        pa.py_buffer(output_bounds.astype(np.int32)),
        pa.py_buffer(texts.data[keep_mask]),
    )

    offsets = np.repeat(token_bounds[:-1], np.diff(span_bounds))
    return to_struct_array(
        text=pa.StringArray.from_buffers(len(column), *buffers),
        n_words=np.diff(word_bounds),
        n_removed=segment_sums(ends - starts, span_bounds),
        spans=to_list_array(
            to_struct_array(start=starts - offsets, end=ends - offsets), span_bounds
        ),
    )
