"""Incremental index of sparse suffix arrays, using the logarithmic method (Bentley and Saxe, 1980).

Level ``r`` is the suffix array of ``2^r`` batches. Each new batch gets its own array, which is merge-scanned against
every level and then repeatedly compacted with the level of equal size, like a carry in a binary counter. As a result,
``n`` batches produce at most ``log n`` levels, an entry is rewritten at most ``log n`` times, and adding a batch never
rereads earlier text.

All arrays are hash-partitioned into the same shards by the leading bytes of each suffix, and each shard is sorted.
Suffixes with the same prefix are emitted as *seeds* and deduplicated to one entry, so frequent text does not skew shards.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mainbank.filesystem import ScratchFolder, SharedPath
from mainbank.llm.blocks import TextBlock, iter_text_blocks, limit_arrow_batch_size
from mainbank.llm.documents import ROW_KEY, doc_sort_key, row_hash, text_or_empty
from mainbank.llm.exchange import (
    PAGE_SCHEMA,
    bucket_count,
    concatenate,
    pack_pages,
    apply_per_bucket,
    rebatch_records,
    unpack_pages,
)
from mainbank.llm.spans import document_buckets
from mainbank.llm.suffix_sampling import SuffixSampling, prefix_hashes
from mainbank.llm.vectors import to_record_array, is_run_start
from mainbank.workspace import releasing_shuffles

SEED_SCHEMA = "prefix_hash bigint, doc bigint, row_hash bigint, start int, copies int"

# Pages that belong to a level use the level's rank as their kind.
_NEW_KIND, _SEED_KIND = -2, -3
_ENTRIES_PER_SHARD = 200_000


def estimate_shard_count(
    spark: SparkSession, corpus_bytes: int, sampling: SuffixSampling = SuffixSampling()
) -> int:
    """Estimate how many shards are needed to index ``corpus_bytes`` of text at about 10 MB per shard."""
    return bucket_count(
        spark, 2 * corpus_bytes / (sampling.reach + 2), _ENTRIES_PER_SHARD
    )


def to_keyed_bytes(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id``, the row key and ``text`` as UTF-8 bytes."""
    return docs_df.select(
        "doc_id",
        doc_sort_key(),
        row_hash(),
        text_or_empty().cast("binary").alias("text"),
    )


class SuffixIndex:
    """A single-writer suffix index stored in ``folder``. An existing index must be reopened with the same settings.

    A batch is committed when its manifest is written, so an interrupted run can simply add it again. Compacted levels
    are deleted only if this instance wrote them; others remain on disk, unreferenced by the latest manifest.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shards: int,
        sampling: SuffixSampling = SuffixSampling(),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.shards = shards
        self.sampling = sampling
        self._written: dict[str, ScratchFolder] = {}
        settings = {"shards": shards, **asdict(sampling)}
        self._manifest = self._latest_manifest() or {
            "settings": settings,
            "levels": {},
            "seeds": [],
        }
        if self._manifest["settings"] != settings:
            raise ValueError(
                f"the index in {folder} was built with {self._manifest['settings']}"
            )

    @property
    def ranks(self) -> list[int]:
        """Ranks of the existing levels, in descending order."""
        return sorted(map(int, self._manifest["levels"]), reverse=True)

    def add(self, docs_df: DataFrame) -> None:
        """Index a batch and record seeds for new prefix matches, both within the batch and against earlier batches."""
        limit_arrow_batch_size(self.spark)
        levels = self._manifest["levels"]
        shuffle = _BatchInsertShuffle(self.sampling, self.shards, tuple(self.ranks))
        # Sort so that a retried task combines the same suffixes regardless of input row order.
        batch_df = (
            to_keyed_bytes(docs_df)
            .drop("doc_id")
            .sortWithinPartitions(*ROW_KEY)
            .mapInArrow(shuffle.deal, PAGE_SCHEMA)
        )
        existing_df = self._read(levels.values(), PAGE_SCHEMA).filter(col("kind") >= 0)

        level_dir = ScratchFolder(self.spark, self.folder)
        seeds_dir = ScratchFolder(self.spark, self.folder)
        with releasing_shuffles(self.spark):
            apply_per_bucket(
                batch_df.union(existing_df), shuffle.merge_scan, PAGE_SCHEMA
            ).write.mode("append").parquet(level_dir.path)
        seed_pages_df = self._read([level_dir.name], PAGE_SCHEMA).filter(
            col("kind") == _SEED_KIND
        )
        seed_pages_df.mapInArrow(shuffle.seed_rows, SEED_SCHEMA).write.mode(
            "append"
        ).parquet(seeds_dir.path)

        higher_levels = {
            rank: name for rank, name in levels.items() if int(rank) > shuffle.new_rank
        }
        self._commit(
            {**higher_levels, str(shuffle.new_rank): level_dir.name},
            [*self._manifest["seeds"], seeds_dir.name],
        )
        self._written[level_dir.name] = level_dir
        for name in (set(levels.values()) - set(higher_levels.values())) & set(
            self._written
        ):
            self._written.pop(name).remove()

    def seeds(self) -> DataFrame:
        """Return one ``start`` offset per containing document for each prefix shared by multiple indexed suffixes.

        ``copies`` is the number of anchors with that prefix in the document. The result may contain duplicate rows.
        """
        return self._read(self._manifest["seeds"], SEED_SCHEMA)

    def _read(self, dir_names: Iterable[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{name}" for name in dir_names)
        )

    def _latest_manifest(self) -> dict | None:
        manifest_dir = f"{self.folder}/manifests"
        for name in sorted(SharedPath(self.spark, manifest_dir).names(), reverse=True):
            text = SharedPath(self.spark, f"{manifest_dir}/{name}").read_text()
            if text.endswith("\n"):
                return json.loads(text)
        return None

    def _commit(self, levels: dict[str, str], seed_dirs: list[str]) -> None:
        manifest = {**self._manifest, "levels": levels, "seeds": seed_dirs}
        SharedPath(
            self.spark, f"{self.folder}/manifests/{len(seed_dirs):09}.json"
        ).write_text(json.dumps(manifest) + "\n")
        self._manifest = manifest


@dataclass(frozen=True)
class _BatchInsertShuffle:
    """Map and reduce sides of the shuffle that inserts one batch. ``ranks`` lists the existing levels, largest first."""

    sampling: SuffixSampling
    shards: int
    ranks: tuple[int, ...]

    @property
    def new_rank(self) -> int:
        """The lowest unused rank. The batch and all lower levels together fill this level exactly."""
        return min(set(range(len(self.ranks) + 1)) - set(self.ranks))

    @property
    def layout(self) -> np.dtype:
        """Index entry dtype. ``copies`` counts occurrences in the document and is reset to 0 once emitted as a seed."""
        occurrence_fields = [
            ("doc", "<i8"),
            ("row_hash", "<i8"),
            ("start", "<i4"),
            ("copies", "<i4"),
        ]
        return np.dtype([("prefix", f"S{self.sampling.depth}"), *occurrence_fields])

    def deal(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in rebatch_records(
            self._suffixes(rows, block) for rows, block in iter_text_blocks(batches)
        ):
            suffix_array, seeds = _build_suffix_array(suffixes)
            yield pack_pages(
                _NEW_KIND,
                suffix_array,
                prefix_hashes(suffix_array["prefix"]) % self.shards,
            )
            yield pack_pages(_SEED_KIND, seeds, document_buckets(seeds, self.shards))

    def merge_scan(self, pages: pa.Table) -> Iterator[pa.RecordBatch]:
        suffix_array, seeds = _build_suffix_array(
            unpack_pages(pages, _NEW_KIND, self.layout)
        )
        seed_chunks = [seeds, unpack_pages(pages, _SEED_KIND, self.layout)]
        for rank in self.ranks:
            level = unpack_pages(pages, rank, self.layout)
            insert_indices = np.searchsorted(level["prefix"], suffix_array["prefix"])
            is_match = insert_indices < len(level)
            is_match[is_match] = (
                level["prefix"][insert_indices[is_match]]
                == suffix_array["prefix"][is_match]
            )
            seed_chunks += [
                suffix_array.compress(is_match),
                level.take(insert_indices[is_match]),
            ]
            suffix_array["copies"][is_match] = 0
            if rank < self.new_rank:
                level["copies"][insert_indices[is_match]] = 0
                suffix_array = np.insert(
                    level, insert_indices[~is_match], suffix_array.compress(~is_match)
                )
        seeds = concatenate(seed_chunks)
        for kind, entries in (
            (self.new_rank, suffix_array),
            (_SEED_KIND, seeds.compress(seeds["copies"] > 0)),
        ):
            yield pack_pages(
                kind, entries, np.full(len(entries), pages["bucket"][0].as_py())
            )

    def seed_rows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = unpack_pages(pa.table(batch), _SEED_KIND, self.layout)
            occurrence_columns = {
                name: np.ascontiguousarray(seeds[name])
                for name in self.layout.names[1:]
            }
            yield pa.record_batch(
                {
                    "prefix_hash": prefix_hashes(seeds["prefix"]).view(np.int64),
                    **occurrence_columns,
                }
            )

    def _suffixes(self, rows: pa.RecordBatch, block: TextBlock) -> np.ndarray:
        anchors = self.sampling.anchors(block)
        return to_record_array(
            self.layout,
            prefix=self.sampling.prefixes(block, anchors.positions),
            **{name: rows[name].to_numpy()[anchors.owners] for name in ROW_KEY},
            start=anchors.positions - block.bounds[anchors.owners],
            copies=1,
        )


def _build_suffix_array(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted and deduplicated by prefix, and one seed per document for each duplicated prefix."""
    suffixes = suffixes.take(np.argsort(suffixes["prefix"], kind="stable"))
    is_first = is_run_start(suffixes["prefix"])
    is_duplicate = ~(is_first & np.roll(is_first, -1))

    duplicates = suffixes.compress(is_duplicate)
    group_starts = np.flatnonzero(
        is_first[is_duplicate] | is_run_start(duplicates["doc"], duplicates["row_hash"])
    )
    seeds = duplicates.take(group_starts)
    seeds["copies"] = np.add.reduceat(duplicates["copies"], group_starts)

    suffixes["copies"][is_duplicate] = 0
    return suffixes.compress(is_first), seeds
