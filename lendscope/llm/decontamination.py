"""Detect benchmark contamination in a corpus, so that a model is not evaluated on its training data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.arrays import (
    merge_spans,
    sizes_to_offsets,
    concat_ranges,
    to_list_array,
)
from lendscope.llm.runtime import (
    Columns,
    StepMaterializer,
    annotate_documents,
    prepare_documents,
    get_passthrough_columns,
    quoted,
)
from lendscope.llm.words import ALPHANUMERIC, Words
from lendscope.llm.wu_manber import WuManber

# Maximum bytes of benchmark text per broadcast search table. The table uses up to about 40x as much memory.
SHARD_BYTES = 4 * 1024**2

_RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated")
_HITS_SCHEMA = "n_words long, spans array<int>, item_ids array<string>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    carry: Sequence[str] = (),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Search each document for all ``window``-word n-grams of the items in ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Items shorter than ``window``
    are matched in full, and items without words are ignored. Items with a null id produce hits but are not listed;
    duplicate ids are listed once. See the package docstring for document edge cases.

    The corpus is scanned once, with no shuffle, for each ``shard_bytes`` of benchmark text.

    Returns per document ``doc_id``, the ``carry`` columns, ``n_words``, ``n_hit`` (words covered by any match), their
    ``spans`` as half-open ranges of word positions, the sorted ``item_ids`` as strings, and ``contaminated``.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    carry = get_passthrough_columns(carry, *_RESULT_COLUMNS)
    documents = prepare_documents(documents, carry)
    items = (
        benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text")
        .filter("text <> ''")
        .distinct()
    )
    broadcast = documents.sparkSession.sparkContext.broadcast
    searchers = (
        broadcast(BenchmarkSearcher(shard, window))
        for shard in _shards(items, shard_bytes)
    )

    hits = _scan(documents, next(searchers), carry)
    remaining_hits = _search_remaining_shards(documents, searchers)
    if remaining_hits is not None:
        hits = hits.alias("first").join(
            remaining_hits.alias("further"), "doc_id", "left"
        )
        hits = hits.selectExpr(
            "doc_id",
            *map(quoted, carry),
            "n_words",
            "sort_array(array_union(first.spans, coalesce(further.spans, array()))) AS spans",
            "array_union(first.item_ids, coalesce(further.item_ids, array())) AS item_ids",
        )
    # At this point ``spans`` holds individual word positions. Collapse consecutive positions into half-open ranges.
    next_positions = "transform(spans, position -> position + 1)"
    span_bounds = (
        f"array_except(spans, {next_positions}), array_except({next_positions}, spans)"
    )
    return hits.selectExpr(
        "doc_id",
        *map(quoted, carry),
        "n_words",
        "bigint(size(spans)) AS n_hit",
        f"zip_with({span_bounds}, (first, stop) -> named_struct('start', first, 'end', stop)) AS spans",
        "sort_array(item_ids) AS item_ids",
        "size(spans) > 0 AS contaminated",
    )


class BenchmarkSearcher:
    """N-gram index of a benchmark shard. One searcher per pattern length keeps short items from limiting shifts."""

    def __init__(self, items: pa.Table, window: int):
        ids = items["item_id"].combine_chunks().dictionary_encode()
        self._item_ids = ids.dictionary
        item_codes = ids.indices.fill_null(-1).to_numpy()
        words = Words(items["text"].combine_chunks(), ALPHANUMERIC)
        vocabulary = words.spelling(np.arange(len(words))).dictionary_encode()
        word_codes = vocabulary.indices.to_numpy()
        hashes = np.zeros(len(vocabulary.dictionary), np.uint64)
        hashes[word_codes] = words.hashes

        self._searchers: list[tuple[WuManber, np.ndarray, np.ndarray]] = []
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            rows, starts = words.windows(length)
            rows, starts = (
                rows[lengths[rows] == length],
                starts[lengths[rows] == length],
            )
            ngrams = np.lib.stride_tricks.sliding_window_view(word_codes, length)[
                starts
            ]
            patterns, ngram_to_pattern = np.unique(ngrams, axis=0, return_inverse=True)
            has_id = item_codes[rows] >= 0
            pattern_ids, pattern_items = _distinct_pairs(
                ngram_to_pattern[has_id], item_codes[rows[has_id]]
            )
            item_offsets = sizes_to_offsets(
                np.bincount(pattern_ids, minlength=len(patterns))
            )
            self._searchers.append(
                (
                    WuManber(patterns, vocabulary.dictionary, hashes),
                    item_offsets,
                    pattern_items,
                )
            )

    def scan(self, texts: pa.Array) -> Columns:
        """Return each text's word count, matched word positions and matching benchmark item ids."""
        words = Words(texts, ALPHANUMERIC)
        empty = np.zeros(0, np.int64)
        spans = [(empty, empty, empty)]
        item_hits = [(empty, empty)]
        for searcher, item_offsets, items in self._searchers:
            match_starts, pattern_ids = searcher.find(words)
            rows = words.text_of(match_starts)
            spans.append((match_starts, match_starts + searcher.length, rows))
            rows, pattern_ids = _distinct_pairs(rows, pattern_ids)
            sizes = item_offsets[pattern_ids + 1] - item_offsets[pattern_ids]
            item_hits.append(
                (
                    np.repeat(rows, sizes),
                    items[concat_ranges(item_offsets[pattern_ids], sizes)],
                )
            )
        starts, ends, rows = merge_spans(*map(np.concatenate, zip(*spans)))
        positions = concat_ranges(starts - words.offsets[rows], ends - starts)
        hits = to_list_array(np.bincount(rows, ends - starts, len(texts)), positions)
        rows, items = _distinct_pairs(*map(np.concatenate, zip(*item_hits)))
        return (
            words.counts,
            hits,
            to_list_array(
                np.bincount(rows, minlength=len(texts)), self._item_ids.take(items)
            ),
        )


def _scan(
    documents: DataFrame,
    searcher: Broadcast[BenchmarkSearcher],
    carry: Sequence[str] = (),
) -> DataFrame:
    return annotate_documents(
        documents, lambda texts: searcher.value.scan(texts), _HITS_SCHEMA, carry
    )


def _search_remaining_shards(
    documents: DataFrame, searchers: Iterator[Broadcast[BenchmarkSearcher]]
) -> DataFrame | None:
    """Return the merged hits of the remaining shards, for matching documents only. One shard is in memory at a time."""
    hits = None
    for searcher in searchers:
        shard_hits = StepMaterializer(documents.sparkSession).keep(
            _scan(documents, searcher).filter("size(spans) > 0")
        )
        hits = shard_hits if hits is None else hits.unionByName(shard_hits)
        searcher.destroy()
    if hits is None:
        return None
    agg_exprs = (
        F.expr(f"flatten(collect_list({name})) AS {name}")
        for name in ("spans", "item_ids")
    )
    return hits.groupBy("doc_id").agg(*agg_exprs)


def _shards(items: DataFrame, shard_bytes: int, seed: int = 0) -> Iterator[pa.Table]:
    """Collect the items in shards, hash-partitioning recursively until each fits ``shard_bytes`` or has one item."""
    item_count, total_bytes = items.selectExpr(
        "count(*)", "sum(octet_length(concat_ws('', item_id, text)))"
    ).first()
    if item_count <= 1 or total_bytes <= shard_bytes:
        yield items.toArrow()
        return
    shard_count = min(total_bytes // shard_bytes + 1, item_count)
    for shard_id in range(shard_count):
        shard_items = items.filter(
            f"pmod(xxhash64({seed}, item_id, text), {shard_count}) = {shard_id}"
        )
        yield from filter(len, _shards(shard_items, shard_bytes, seed + 1))


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort pairs of 32-bit integers."""
    packed = np.unique(left.astype(np.int64) << 32 | right)
    return packed >> 32, packed & 0xFFFFFFFF
