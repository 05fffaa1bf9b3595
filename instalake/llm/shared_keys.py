"""Find keys, such as shingles or band hashes, that occur in more than one text.

A corpus has hundreds of keys per text, and nearly all occur once. Shuffling one row per key would dominate the cost,
so keys are packed into binary blocks for the shuffle and only shared keys are expanded into rows.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from instalake.llm.arrays import Ragged, to_binary_array, run_offsets
from instalake.llm.texts import Texts, chunks
from instalake.operators.skew import target_task_count

# Number of keys a task holds in memory before and after the shuffle, respectively.
MAX_BUFFERED_KEYS = 2**20
KEYS_PER_BUCKET = 2**21


def find_shared_keys(
    texts: DataFrame, keys_of: Callable[[Texts], Ragged], key_count: int
) -> DataFrame:
    """Return each `key` shared by multiple nodes, along with those `nodes`.

    `texts` has the columns `node` (a hash of the text) and `text`, and may contain duplicates. `keys_of` returns each
    text's distinct keys. `key_count` is the estimated total number of keys, used to size the shuffle.

    The nodes of a hot key are split across several rows flagged by `is_part`, and a heavily duplicated node may
    appear in more than one of them.
    """
    buckets = max(
        target_task_count(texts.sparkSession), math.ceil(key_count / KEYS_PER_BUCKET)
    )
    # Sorting makes duplicates adjacent and keeps bucket assignment deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions("node")
    blocks = sorted_texts.mapInArrow(
        partial(_pack_keys, keys_of, buckets), "bucket int, keys binary, nodes binary"
    )
    by_bucket = blocks.repartitionById(buckets, "bucket")
    return by_bucket.mapInArrow(
        _find_duplicate_keys, "key long, nodes array<long>, is_part boolean"
    )


def _pack_keys(
    keys_of: Callable[[Texts], Ragged], buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys, nodes, num_buffered = [], [], 0
    previous_node = None
    for batch in filter(len, batches):
        run_starts = run_offsets(batch["node"].to_numpy())[:-1]
        distinct = batch.take(
            run_starts[1:] if batch["node"][0].as_py() == previous_node else run_starts
        )
        previous_node = batch["node"][-1].as_py()
        for rows, texts in chunks(distinct["text"]):
            chunk_keys = keys_of(texts)
            keys.append(chunk_keys.values)
            nodes.append(np.repeat(distinct["node"][rows].to_numpy(), chunk_keys.sizes))
            num_buffered += len(chunk_keys.values)
            if num_buffered >= MAX_BUFFERED_KEYS:
                yield _build_bucket_blocks(
                    np.concatenate(keys), np.concatenate(nodes), buckets
                )
                keys, nodes, num_buffered = [], [], 0
    if num_buffered:
        yield _build_bucket_blocks(np.concatenate(keys), np.concatenate(nodes), buckets)


def _build_bucket_blocks(
    keys: np.ndarray, nodes: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack keys and nodes into one block per bucket, salting keys that occur more than three times in this buffer.

    Two nodes of a hot key go to its regular bucket and the rest to a salted one. Both buckets can detect that the key
    is shared, and neither receives all of its nodes. The key's lowest bit is repurposed to flag the split.
    """
    keys = keys >> 1
    order = np.argsort(keys)
    sorted_keys = keys[order]
    overflow_idx = np.flatnonzero(sorted_keys[3:] == sorted_keys[:-3]) + 3
    salted_idx = order[np.concatenate([overflow_idx - 1, overflow_idx])]
    bucket_ids = keys % buckets
    bucket_ids[salted_idx] = (keys[salted_idx] + keys.sum()) % buckets
    keys <<= 1
    keys[order[overflow_idx[:, None] - np.arange(4)]] |= 1
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    bucket_ids = bucket_ids[order].astype(np.int32)
    offsets = run_offsets(bucket_ids)
    columns = [
        bucket_ids[offsets[:-1]],
        to_binary_array(keys[order], offsets),
        to_binary_array(nodes[order], offsets),
    ]
    return pa.record_batch(columns, ["bucket", "keys", "nodes"])


def _find_duplicate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffers = {"keys": bytearray(), "nodes": bytearray()}
    for batch in batches:
        for name, buffer in buffers.items():
            buffer += Texts.from_arrow(batch[name]).data
    flagged_keys, nodes = (np.frombuffer(data, np.int64) for data in buffers.values())
    keys = flagged_keys >> 1
    order = np.argsort(keys)
    by_key = Ragged(order, run_offsets(keys[order]))
    order = by_key.take(np.flatnonzero(by_key.sizes > 1)).values
    order = order[np.lexsort((~flagged_keys[order], nodes[order], keys[order]))]
    order = order[run_offsets(keys[order], nodes[order])[:-1]]
    by_key = Ragged(order, run_offsets(keys[order]))
    order, offsets = shared = by_key.take(np.flatnonzero(by_key.sizes > 1))
    columns = [
        keys[order[offsets[:-1]]],
        Ragged(nodes[order], offsets).to_arrow(),
        shared.sums(flagged_keys[order] & 1) > 0,
    ]
    yield pa.record_batch(columns, ["key", "nodes", "is_part"])
