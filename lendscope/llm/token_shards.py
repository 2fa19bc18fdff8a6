"""Store a tokenized corpus as shards that support reads, counts and searches without a separate index.

Each shard is a single-row, Zstandard-compressed Parquet file. It holds consecutive whole documents sorted by id: their
ids, their lengths and a wavelet matrix of their token ids. Files are committed by Spark's own writer, so executor loss
cannot leave partial or duplicate shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.arrays import sizes_to_offsets, to_binary_array
from lendscope.llm.runtime import Columns, prepare_documents, iter_chunks, map_batches
from lendscope.llm.tokens import encode
from lendscope.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 2 * 1024**2

# ``part`` is the range partition id, and ``start_in_part`` is the shard's token offset within that partition.
_SHARD_SCHEMA = (
    "part int, start_in_part long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "planes binary, ones_before binary"
)


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenize each text, append ``end_id`` and write the token ids to a new ``folder``, sorted by document id.

    A shard ends after the document that brings it to ``shard_tokens``, so documents never span shards. A null or empty
    text encodes to just ``end_id``. See the package docstring for other edge cases.
    """
    sorted_df = (
        prepare_documents(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    shards_df = map_batches(
        sorted_df,
        partial(_build_shards, tokenizer_file, end_id, shard_tokens),
        _SHARD_SCHEMA,
    )
    options = {
        "maxRecordsPerFile": 1,
        "compression": "zstd",
        "parquet.enable.dictionary": "false",
    }
    shards_df.write.options(**options).parquet(folder)
    return TokenShards(documents.sparkSession, folder)


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: np.ndarray
    doc_offsets: np.ndarray
    matrix: WaveletMatrix

    def located(self, positions: np.ndarray) -> Columns:
        """Map shard-local positions to (corpus position, document id, position in document)."""
        doc_indices = np.searchsorted(self.doc_offsets, positions, "right") - 1
        return (
            self.start + positions,
            self.doc_ids[doc_indices],
            positions - self.doc_offsets[doc_indices],
        )


class TokenShards:
    """Reader for a folder of token shards. A ``position`` is a zero-based token offset into the whole corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(folder)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32) for each document."""

        def decode_shard(shard: _Shard) -> Columns:
            token_ids = to_binary_array(shard.doc_offsets, shard.matrix.decode())
            return (
                shard.doc_ids,
                shard.start + shard.doc_offsets[:-1],
                np.diff(shard.doc_offsets),
                token_ids,
            )

        return self._per_shard(
            decode_shard, "doc_id long, start long, n_tokens long, ids binary"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``token`` and its number of ``occurrences`` for each given token id."""
        token_ids = sorted(set(token_ids))
        counts_df = self._per_shard(
            lambda shard: (token_ids, [*map(shard.matrix.count, token_ids)]),
            "token long, n long",
        )
        return counts_df.groupBy("token").agg(F.sum("n").alias("occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``position``, ``doc_id`` and ``position_in_document`` for every occurrence of a token id."""
        schema = "position long, doc_id long, position_in_document long"
        return self._per_shard(
            lambda shard: shard.located(shard.matrix.occurrences(token_id)), schema
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return ``position``, ``doc_id``, ``position_in_document`` and ``token`` for each in-range position."""
        unique_positions = np.unique(np.asarray(positions, np.int64))

        def read_tokens(shard: _Shard) -> Columns:
            in_range = unique_positions[
                slice(
                    *np.searchsorted(
                        unique_positions, [shard.start, shard.start + shard.matrix.size]
                    )
                )
            ]
            return *shard.located(in_range - shard.start), shard.matrix.access(
                in_range - shard.start
            )

        return self._per_shard(
            read_tokens,
            "position long, doc_id long, position_in_document long, token long",
        )

    @cached_property
    def _part_starts(self) -> dict[int, int]:
        """The starting corpus position of each partition. Collects only one row per write task."""
        totals = sorted(self._shards.groupBy("part").sum("n_tokens").collect())
        return dict(
            zip(
                (partition_id for partition_id, _ in totals),
                accumulate((n_tokens for _, n_tokens in totals), initial=0),
            )
        )

    def _per_shard(
        self, read_shard: Callable[[_Shard], Columns], schema: str
    ) -> DataFrame:
        partition_offsets = self._part_starts
        return map_batches(
            self._shards,
            lambda batches: map(read_shard, _open_shards(partition_offsets, batches)),
            schema,
        )


def _build_shards(
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    encoded_chunks = (
        (np.array(chunk["doc_id"]), *encode(chunk["text"], tokenizer_file, end_id))
        for chunk in iter_chunks(batches)
    )
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for doc_ids, sizes, token_ids in _group_into_shards(encoded_chunks, shard_tokens):
        matrix = WaveletMatrix.build(token_ids)
        row = (
            partition_id,
            offset,
            len(token_ids),
            doc_ids,
            sizes,
            matrix.planes.tobytes(),
            matrix.ones_before.tobytes(),
        )
        yield [[value] for value in row]
        offset += len(token_ids)


def _group_into_shards(
    encoded_chunks: Iterator[Columns], shard_tokens: int
) -> Iterator[Columns]:
    """Regroup (document ids, document sizes, token ids) chunks into shards of about ``shard_tokens`` tokens."""
    pending, remaining = [], shard_tokens
    for doc_ids, sizes, token_ids in encoded_chunks:
        while len(doc_ids):
            n_docs = np.searchsorted(np.cumsum(sizes), remaining) + 1
            n_tokens = sizes[:n_docs].sum()
            pending.append((doc_ids[:n_docs], sizes[:n_docs], token_ids[:n_tokens]))
            doc_ids = doc_ids[n_docs:]
            sizes = sizes[n_docs:]
            token_ids = token_ids[n_tokens:]
            remaining = remaining - n_tokens
            if remaining <= 0:
                yield [*map(np.concatenate, zip(*pending))]
                pending, remaining = [], shard_tokens
    if pending:
        yield [*map(np.concatenate, zip(*pending))]


def _open_shards(
    partition_offsets: dict[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[_Shard]:
    for batch in batches:
        for (
            partition_id,
            offset,
            n_tokens,
            doc_ids,
            doc_tokens,
            planes,
            ones_before,
        ) in zip(*batch.columns):
            yield _Shard(
                partition_offsets[partition_id.as_py()] + offset.as_py(),
                doc_ids.values.to_numpy(),
                sizes_to_offsets(doc_tokens.values.to_numpy()),
                WaveletMatrix.from_buffers(
                    n_tokens.as_py(), planes.as_buffer(), ones_before.as_buffer()
                ),
            )
