"""Store a corpus as raw token ids, with a minimal perfect hash index from document id to shard and offset.

The format is described in :mod:`forumpulse.llm.token_files`. Tasks write the files directly, so the folder must
be on storage accessible to both Spark and Arrow: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from forumpulse.files import StoragePath
from forumpulse.llm.arrays import (
    Batches,
    RaggedArray,
    slices_by_size,
    sizes_to_offsets,
    replace_column,
    run_start_mask,
)
from forumpulse.llm.corpus import (
    range_partition_id,
    select_id_and_text,
    compute_range_bounds,
    get_shuffle_partitions,
)
from forumpulse.llm.token_files import (
    MANIFEST,
    SLOT_DTYPE,
    Manifest,
    TokenReader,
    create_file,
    assign_index_parts,
    write_index_part,
)
from forumpulse.llm.tokens import BroadcastTokenizer

KEYS_PER_INDEX_PART = 1 << 17

_CATALOG = "documents"
_CATALOG_SCHEMA = (
    "doc_id bigint, shard int, file string, offset bigint, n_tokens bigint"
)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer: BroadcastTokenizer,
    shards: int | None = None,
    keys_per_part: int = KEYS_PER_INDEX_PART,
) -> None:
    """Tokenize the documents and write them, globally sorted by ``doc_id``, to a folder with no existing store.

    ``shards`` defaults to the number of shuffle partitions. Texts are shuffled once; token ids are never shuffled. An
    empty text is stored as just the end token. Rows with a null id are dropped, and duplicate ids keep the text that
    sorts first. Failed task attempts may leave orphan files, but the manifest omits them.
    """
    spark = docs.sparkSession
    store_path = StoragePath(spark, folder)
    store_path.make_folder()

    valid_docs = select_id_and_text(docs).where("doc_id IS NOT NULL")
    bounds = compute_range_bounds(valid_docs, shards or get_shuffle_partitions(spark))
    partitioned = valid_docs.withColumn(
        "shard", range_partition_id(bounds)
    ).repartitionById(len(bounds) or 1, "shard")
    write_shards = partial(_write_shards, folder, tokenizer)
    catalog = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_shards, _CATALOG_SCHEMA
    )
    catalog.write.parquet((store_path / _CATALOG).path)

    catalog = read_catalog(spark, folder)
    shard_stats = catalog.groupBy("shard", "file").agg(
        F.sum("n_tokens").alias("ids"), F.count("*").alias("keys")
    )
    shard_files = [None] * len(bounds)
    shard_sizes = [0] * len(bounds)
    num_keys = 0
    for row in shard_stats.collect():
        shard_files[row.shard], shard_sizes[row.shard] = row.file, row.ids
        num_keys += row.keys
    index_files = _write_index(catalog, folder, parts=num_keys // keys_per_part + 1)

    manifest = Manifest(
        tokenizer.dtype, shard_files, [0, *accumulate(shard_sizes)][:-1], index_files
    )
    (store_path / MANIFEST).publish(
        lambda staging_path: staging_path.write_text(manifest.to_json())
    )


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read the store's catalog: each ``doc_id`` with its ``shard``, ``file``, ``offset`` and ``n_tokens``."""
    return spark.read.schema(_CATALOG_SCHEMA).parquet(f"{folder}/{_CATALOG}")


def read_token_store(keys: DataFrame, folder: str) -> DataFrame:
    """Look up each distinct ``doc_id`` in the index and read its token ids, skipping null and unknown keys.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens``, ``shard``, ``offset`` and ``ids``, which is
    encoded as little-endian unsigned 32-bit integers.
    """
    reader = TokenReader(folder)

    def lookup_locations(
        group_key: tuple[pa.Scalar], lookup_keys: pa.Table
    ) -> pa.Table:
        found_ids, slots = reader.find(
            group_key[0].as_py(), lookup_keys["doc_id"].to_numpy()
        )
        return pa.table(
            {
                "doc_id": found_ids,
                **{name: slots[name].copy() for name in SLOT_DTYPE.names[1:]},
            }
        )

    distinct_keys = keys.select(F.col("doc_id").cast("bigint")).dropna().distinct()
    locations = _group_by_index_part(
        distinct_keys, len(reader.manifest.index_files)
    ).applyInArrow(
        lookup_locations, "doc_id bigint, shard int, offset bigint, n_tokens bigint"
    )
    sorted_locations = locations.repartitionById(
        len(reader.manifest.shard_files) or 1, "shard"
    ).sortWithinPartitions("offset")
    schema = "doc_id bigint, start bigint, n_tokens bigint, shard int, offset bigint, ids binary"
    return sorted_locations.mapInArrow(partial(_read_shard, reader), schema)


def _deduplicate_sorted_ids(batches: Batches) -> Batches:
    previous_id = None
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        is_first = run_start_mask(doc_ids)
        is_first[0] = doc_ids[0] != previous_id
        previous_id = doc_ids[-1]
        yield batch if is_first.all() else batch.filter(is_first)


def _write_shards(
    folder: str, tokenizer: BroadcastTokenizer, batches: Batches
) -> Batches:
    encoded = tokenizer.encode(_deduplicate_sorted_ids(batches))
    for shard, shard_batches in groupby(
        encoded, lambda item: item[0]["shard"][0].as_py()
    ):
        name, file = create_file(folder, "ids", shard)
        tokens_written = 0
        with file:
            for batch, tokens in shard_batches:
                file.write(tokens.values.data)
                names = pa.repeat(name, len(batch))
                yield replace_column(
                    batch,
                    "text",
                    file=names,
                    offset=tokens_written + tokens.offsets[:-1],
                    n_tokens=tokens.sizes,
                )
                tokens_written += len(tokens.values)


def _group_by_index_part(df: DataFrame, parts: int) -> GroupedData:
    @F.arrow_udf("int")
    def assign_part(keys: pa.Array) -> pa.Array:
        return pa.array(assign_index_parts(keys.to_numpy(), parts))

    return df.withColumn("part", assign_part("doc_id")).groupBy("part")


def _write_index(catalog: DataFrame, folder: str, parts: int) -> list[str | None]:
    def write_part(group_key: tuple[pa.Scalar], entries: pa.Table) -> pa.Table:
        return pa.table(
            {
                "part": pa.array(group_key),
                "file": [write_index_part(folder, group_key[0].as_py(), entries)],
            }
        )

    files = dict(
        _group_by_index_part(catalog.drop("file"), parts)
        .applyInArrow(write_part, "part int, file string")
        .collect()
    )
    return [files.get(partition_id) for partition_id in range(parts)]


def _read_shard(
    reader: TokenReader, batches: Batches, ids_per_read: int = 1 << 21
) -> Batches:
    """Read each document's token ids, coalescing adjacent documents into a single read."""
    for input_batch in batches:
        for row_slice in slices_by_size(
            input_batch["n_tokens"].to_numpy(), ids_per_read
        ):
            batch = input_batch[row_slice]
            shard, offsets = batch["shard"][0].as_py(), batch["offset"].to_numpy()
            bounds = sizes_to_offsets(batch["n_tokens"].to_numpy())
            runs = pairwise(
                [*np.flatnonzero(run_start_mask(offsets - bounds[:-1])), len(batch)]
            )
            tokens = [
                reader.read(shard, offsets[start], bounds[end] - bounds[start])
                for start, end in runs
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": offsets + reader.manifest.shard_starts[shard],
                    **{name: batch[name] for name in ("n_tokens", "shard", "offset")},
                    "ids": RaggedArray(
                        np.concatenate(tokens, dtype="<u4"), bounds
                    ).to_bytes(),
                }
            )
