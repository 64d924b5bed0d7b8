"""Store a tokenized corpus as flat binary files that a trainer can memory-map.

The directory holds one shard per range of document ids. Each shard is three headerless little-endian arrays:

- ``<shard>.tokens``: unsigned 16-bit token ids, or 32-bit if the vocabulary requires it;
- ``<shard>.offsets``: unsigned 64-bit document start offsets within the shard, followed by the final end offset;
- ``<shard>.docs``: signed 64-bit document ids.

``manifest.json`` lists the shards in order with their base offsets (prefix sums over the preceding shards). It is
written last, and every task attempt uses a unique shard name, so orphaned files from failed tasks are never read.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tillhouse.llm.batches import SLICE_BYTES, binary_array, slice_batches
from tillhouse.llm.folders import SharedFolder
from tillhouse.llm.shipping import ship_library
from tillhouse.llm.tokenizing import read_tokenizer_definition, worker_encoder

MANIFEST = "manifest.json"


@dataclass(frozen=True)
class Shard:
    name: str
    dtype: str
    n_documents: int
    n_tokens: int
    # Number of documents with a null id; they sort first.
    n_unnamed: int
    document_base: int
    token_base: int


class TokenFiles:
    """Random-access reader for a tokenized corpus. Local files are memory-mapped; others are read by byte range."""

    def __init__(self, path: str):
        self.folder = SharedFolder(path)
        self.shards = [
            Shard(**shard) for shard in json.loads(self.folder.read(MANIFEST))["shards"]
        ]
        self.n_documents = sum(shard.n_documents for shard in self.shards)
        self.n_tokens = sum(shard.n_tokens for shard in self.shards)

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` in the corpus."""
        if not 0 <= index < self.n_documents:
            raise IndexError(f"there is no document {index} among {self.n_documents}")
        shard = self.shards[
            bisect_right(self.shards, index, key=lambda shard: shard.document_base) - 1
        ]
        start, end = self.folder.read_array(
            f"{shard.name}.offsets", "<u8", index - shard.document_base, 2
        )
        return self.folder.read_array(
            f"{shard.name}.tokens", shard.dtype, start, end - start
        )

    def window(self, start: int, length: int) -> np.ndarray:
        """Return ``length`` consecutive token ids from offset ``start``, crossing document and shard boundaries."""
        if not 0 <= start < start + length <= self.n_tokens:
            raise IndexError(
                f"there are no {length} tokens from {start} on among {self.n_tokens}"
            )
        parts, end = [], start + length
        while start < end:
            shard = self.shards[
                bisect_right(self.shards, start, key=lambda shard: shard.token_base) - 1
            ]
            count = min(end, shard.token_base + shard.n_tokens) - start
            parts.append(
                self.folder.read_array(
                    f"{shard.name}.tokens", shard.dtype, start - shard.token_base, count
                )
            )
            start += count
        return np.concatenate(parts)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str | None = None, *, end_id: int = 0
) -> TokenFiles:
    """Tokenize each ``text`` without truncation, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    Null or empty text produces only ``end_id``. Null document ids sort first. Rows with duplicate ids are all
    written, ordered by text hash. Other columns are ignored, and empty input produces a manifest with no
    shards. Raises ``FileExistsError`` if the directory already has a manifest.
    """
    folder = SharedFolder.qualified(docs.sparkSession, path)
    if folder.has(MANIFEST):
        raise FileExistsError(f"{path} already holds a tokenized corpus")
    folder.create()
    ship_library(docs.sparkSession)
    rows = docs.select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash"), "text"
    )
    ordered = rows.repartitionByRange("doc_id", "text_hash").sortWithinPartitions(
        "doc_id", "text_hash"
    )
    write_partition = partial(
        _write_shard, folder, read_tokenizer_definition(tokenizer_path), end_id
    )
    stats_schema = (
        "name string, dtype string, n_documents long, n_tokens long, n_unnamed long"
    )
    shard_stats = sorted(ordered.mapInArrow(write_partition, stats_schema).collect())
    document_bases = accumulate((shard.n_documents for shard in shard_stats), initial=0)
    token_bases = accumulate((shard.n_tokens for shard in shard_stats), initial=0)
    shards = [
        asdict(Shard(*shard, *bases))
        for shard, *bases in zip(shard_stats, document_bases, token_bases)
    ]
    with folder.open_output(MANIFEST) as manifest:
        manifest.write(json.dumps({"end_id": end_id, "shards": shards}).encode())
    return TokenFiles(folder.uri)


def read_token_files(
    spark: SparkSession, path: str, *, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed`` is set, a binary value of little-endian unsigned 32-bit integers.
    """
    ship_library(spark)
    corpus = TokenFiles(SharedFolder.qualified(spark, path).uri)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            yield from _read_shard(corpus.folder, corpus.shards[shard_index], packed)

    shard_indices = spark.range(
        len(corpus.shards), numPartitions=max(len(corpus.shards), 1)
    )
    id_type = "binary" if packed else "array<int>"
    return shard_indices.mapInArrow(
        read_partition, f"doc_id long, start long, n_tokens long, ids {id_type}"
    )


def _write_shard(
    folder: SharedFolder,
    definition: str,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slices = slice_batches(batches, "text")
    if (first_batch := next(slices, None)) is None:
        return
    encoder = worker_encoder(definition)
    dtype = np.promote_types(encoder.dtype, np.min_scalar_type(end_id)).newbyteorder(
        "<"
    )
    name = f"shard-{TaskContext.get().partitionId():08d}-{uuid4().hex[:12]}"
    n_documents = n_tokens = n_null_ids = 0
    with (
        folder.open_output(f"{name}.tokens") as token_file,
        folder.open_output(f"{name}.offsets") as offset_file,
        folder.open_output(f"{name}.docs") as doc_id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], slices):
            ids, offsets = encoder.encode(batch["text"])
            token_file.write(
                np.insert(ids.astype(dtype, copy=False), offsets[1:], end_id)
            )
            offset_file.write(
                (n_tokens + np.cumsum(np.diff(offsets) + 1)).astype("<u8")
            )
            doc_id_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            n_documents += len(batch)
            n_tokens += len(ids) + len(batch)
            n_null_ids += batch["doc_id"].null_count
    stats = {"n_documents": n_documents, "n_tokens": n_tokens, "n_unnamed": n_null_ids}
    yield pa.RecordBatch.from_pylist([{"name": name, "dtype": dtype.str, **stats}])


def _read_shard(
    folder: SharedFolder, shard: Shard, packed: bool
) -> Iterator[pa.RecordBatch]:
    offsets = folder.read_array(
        f"{shard.name}.offsets", "<u8", 0, shard.n_documents + 1
    ).astype(np.int64)
    batch_starts = np.flatnonzero(np.diff(offsets[1:] * 4 // SLICE_BYTES, prepend=-1))
    for start, end in pairwise([*batch_starts, shard.n_documents]):
        batch_offsets = offsets[start : end + 1] - offsets[start]
        ids = folder.read_array(
            f"{shard.name}.tokens", shard.dtype, offsets[start], batch_offsets[-1]
        ).astype("<u4")
        doc_ids = folder.read_array(f"{shard.name}.docs", "<i8", start, end - start)
        if packed:
            documents = binary_array(ids, 4 * batch_offsets).cast(pa.binary())
        else:
            documents = pa.ListArray.from_arrays(
                batch_offsets.astype(np.int32), ids.view("<i4")
            )
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    doc_ids, mask=np.arange(start, end) < shard.n_unnamed
                ),
                "start": shard.token_base + offsets[start:end],
                "n_tokens": np.diff(batch_offsets),
                "ids": documents,
            }
        )
