"""Token ids of a corpus in raw binary shards with keyed access.

A shard is a file of nothing but little-endian token ids, 16-bit where the
vocabulary allows it, of the documents of one range of keys in ascending order.
Beside the shards lies an index, a Parquet table of blocks: a minimal perfect
hash maps each key of a block to a slot that holds a fingerprint of the key and
the place of the document: shard, offset and length. A lookup costs one hash and
one read, however large the corpus. Documents that share a key are numbered from
0, and the pair of key and number is what the index holds.

Tasks write shards under names of their own and report them; only reported
shards count, so a repeated or lost task leaves no trace in the index.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from pitwise.llm import perfect_hash
from pitwise.llm import word_arrays as W
from pitwise.llm.pieces import CachedEncoder
from pitwise.llm.storage import row_address, saved, with_files
from pitwise.llm.worker_memory import kept

#: Keys in an index block, on average.
BLOCK_KEYS = 1 << 15
_ENTRY = np.dtype([("fingerprint", "<u4"), ("shard", "<i4"), ("offset", "<i8"), ("length", "<i8")])


def piece_encoder(tokenizer_json: str) -> CachedEncoder:
    """An encoder for a byte-level BPE of the ``tokenizers`` library; special tokens' strings are plain text."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    model = tokenizer.model
    # Byte level writes the printable bytes as the Latin-1 character they are, the others as U+0100 and on.
    shifted = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b)]
    characters = {b: 0x100 + i for i, b in enumerate(shifted)}

    def encode(piece: str) -> list[int]:
        if piece[0] == " " and piece[1:].isalpha():  # one part
            spelled = piece.encode().decode("latin-1").translate(characters)
            return [token.id for token in model.tokenize(spelled)]
        return tokenizer.encode(piece, add_special_tokens=False).ids

    return CachedEncoder(encode)


def _key_hashes(key: Column, copy: Column) -> list[Column]:
    return [F.xxhash64(key, copy).alias("h1"), F.xxhash64(F.lit(1), key, copy).alias("h2")]


@dataclass(frozen=True)
class IdStore:
    """Shards and index in the folder ``path``."""

    path: str
    blocks: int
    width: int

    def index(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/index")

    def keys(self, spark: SparkSession) -> DataFrame:
        """Every stored ``(key, copy)``."""
        return spark.read.parquet(f"{self.path}/documents").select("key", "copy")

    def locate(self, keys: DataFrame) -> DataFrame:
        """``key, copy, shard, offset, length, start`` of those distinct ``keys(key, copy)`` that are stored.

        ``start`` counts the ids of all documents before it. A key that is not
        stored is left out, but for one in four billion, whose fingerprint fits.
        """
        key_type = keys.schema["key"].dataType.simpleString()
        # As text, since pandas turns whole numbers beside a null into floating point.
        asked = keys.distinct().select(F.col("key").cast("string").alias("key"), "copy", *_key_hashes(F.col("key"), F.col("copy")))
        asked = asked.withColumn("block", F.pmod("h1", F.lit(self.blocks)))

        def find(own: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
            if own.empty or block.empty:
                return pd.DataFrame({c: [] for c in ("key", "copy", "shard", "offset", "length")})
            hashes = own[["h1", "h2"]].to_numpy(np.int64).view(np.uint64)
            entry = block.iloc[0]
            table = np.frombuffer(entry["entries"], _ENTRY)
            slot = perfect_hash.slots(hashes, np.frombuffer(entry["sizes"], np.int64), np.frombuffer(entry["bits"], np.uint8))
            found = table[slot]
            right = (slot >= 0) & (found["fingerprint"] == hashes[:, 1].astype(np.uint32))
            own, found = own[right], found[right]
            return pd.DataFrame({"key": own["key"], "copy": own["copy"], **{c: found[c] for c in ("shard", "offset", "length")}})

        located = asked.groupBy("block").cogroup(self.index(keys.sparkSession).groupBy("block")).applyInPandas(
            find, "key string, copy long, shard int, offset long, length long"
        ).withColumn("key", F.col("key").cast(key_type))
        shards = keys.sparkSession.read.parquet(f"{self.path}/shards")
        return located.join(shards, "shard").select("*", (F.col("first") + F.col("offset")).alias("start")).drop("first")

    def read(self, located: DataFrame, make, schema: str) -> DataFrame:
        """Apply ``make`` to the ids of each located document.

        ``make`` gets an unsigned 32-bit array and returns one value of the type
        that ``schema``, a single column such as ``"crc long"``, names.
        """
        dtype, width = np.dtype(f"<u{self.width}"), self.width
        near = located.repartition("shard").sortWithinPartitions("shard", "offset")
        columns = located.columns

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = [batch.column(columns.index(c)).to_pylist() for c in ("file", "offset", "length")]
                values = []
                for file, places in groupby(zip(*at), key=lambda x: x[0]):
                    system, path = fs.FileSystem.from_uri(file)
                    with system.open_input_file(path) as shard:
                        for _, offset, length in places:
                            ids = np.frombuffer(shard.read_at(length * width, offset * width), dtype)
                            values.append(make(ids.astype("<u4")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], [*columns, schema.split()[0]])

        return near.mapInArrow(run, T.StructType([*located.schema, *T._parse_datatype_string(schema)]))


def crc32(ids: np.ndarray) -> int:
    return zlib.crc32(ids.tobytes())


def write_ids(docs: DataFrame, tokenizer_json: str, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> IdStore:
    """Encode every text, add ``end_id`` to each, and write shards and index to the new folder ``path``.

    Documents are in ascending order of their id, null first; equal ids follow
    their rows' addresses. A null or empty text holds the end id alone. Only the
    two named columns are read. An empty table gives an empty index. ``path`` must
    be a URI or a folder that all executors share.
    """
    docs, spark = with_files(docs), docs.sparkSession
    size = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1)
    width = 2 if size <= 1 << 16 else 4
    dtype, uri = np.dtype(f"<u{width}"), path if "://" in path or path.startswith("file:") else f"file://{path}"
    rows = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("key"), row_address(docs).alias("address"))
    ordered = rows.repartitionByRange("key", "address").sortWithinPartitions("key", "address").select("text", "key")
    key_type = ordered.schema["key"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = kept(("pieces", tokenizer_json), lambda: piece_encoder(tokenizer_json))
        part, offset, out = TaskContext.get().partitionId(), 0, None
        name = f"{uri}/ids/{part:06d}-{uuid.uuid4().hex}.bin"
        system, place = fs.FileSystem.from_uri(name)
        for batch in W.small_batches(batches, 0):
            if out is None:
                system.create_dir(place.rpartition("/")[0])
                out = system.open_output_stream(place)
            made = [np.append(encoder.ids(text), np.uint32(end_id)).astype(dtype) for text in batch.column(0).to_pylist()]
            out.write(np.concatenate(made).tobytes())
            lengths = np.array([len(x) for x in made], np.int64)
            offsets = offset + np.cumsum(lengths) - lengths
            offset += int(lengths.sum())
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(np.full(n, part, np.int32)), pa.array([name] * n), pa.array(offsets), pa.array(lengths)],
                ["key", "shard", "file", "offset", "length"],
            )
        if out is not None:
            out.close()

    written = saved(ordered.mapInArrow(write, f"key {key_type}, shard int, file string, offset long, length long"), "written")
    shards = written.groupBy("shard", "file").agg(F.sum("length").alias("ids")).orderBy("shard").collect()
    first, firsts = 0, []
    for shard, file, ids in shards:  # one row for each shard
        firsts.append((shard, file, first))
        first += ids
    spark.createDataFrame(firsts, "shard int, file string, first long").coalesce(1).write.parquet(f"{path}/shards")

    repeated = written.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    _number_copies(written, repeated).write.parquet(f"{path}/documents")
    documents = spark.read.parquet(f"{path}/documents")
    blocks = max(1, -(-documents.count() // BLOCK_KEYS))
    hashed = documents.select(*_key_hashes(F.col("key"), F.col("copy")), "shard", "offset", "length")

    def build(own: pd.DataFrame) -> pd.DataFrame:
        hashes = own[["h1", "h2"]].to_numpy(np.int64).view(np.uint64)
        sizes, bits = perfect_hash.build(hashes)
        table = np.zeros(len(own), _ENTRY)
        slot = perfect_hash.slots(hashes, sizes, bits)
        table["fingerprint"][slot] = hashes[:, 1].astype(np.uint32)
        for c in ("shard", "offset", "length"):
            table[c][slot] = own[c]
        block = int(hashes[0, 0].astype(np.int64)) % blocks
        return pd.DataFrame({"block": [block], "sizes": [sizes.tobytes()], "bits": [bits.tobytes()], "entries": [table.tobytes()]})

    hashed.groupBy(F.pmod("h1", F.lit(blocks))).applyInPandas(
        build, "block long, sizes binary, bits binary, entries binary"
    ).write.parquet(f"{path}/index")
    return IdStore(path, blocks, width)


def _number_copies(written: DataFrame, repeated: DataFrame) -> DataFrame:
    """Number documents of equal keys from 0, in their order, without gathering a key in one task.

    Within a shard the rows of a key are numbered by a window; the counts of the
    shards before, one row for each key and shard, are added.
    """
    from pyspark.sql import Window

    same = written["key"].eqNullSafe(repeated["key"])
    once = written.join(repeated, same, "left_anti").withColumn("copy", F.lit(0).cast("long"))
    many = written.join(repeated, same, "left_semi")
    in_shard = Window.partitionBy("key", "shard").orderBy("offset")
    counts = many.groupBy("key", "shard").agg(F.count("*").alias("n"))
    before = Window.partitionBy("key").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(F.col("key").alias("k"), F.col("shard").alias("s"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    numbered = many.withColumn("place", F.row_number().over(in_shard)).join(counts, F.col("key").eqNullSafe(F.col("k")) & (F.col("shard") == F.col("s")))
    numbered = numbered.withColumn("copy", (F.col("place") - 1 + F.col("earlier")).cast("long"))
    return once.unionByName(numbered.select(once.columns))
