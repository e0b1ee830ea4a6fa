"""Byte-level BPE by way of a SentencePiece model made from a rank file.

The vocabulary is serialised as a SentencePiece BPE model: each byte becomes one
character of its own, a piece scores its negative rank and normalisation changes
nothing. The highest-scoring pair then is the pair of the lowest rank, so
SentencePiece makes the same merges. Texts are first split by a pattern; a part
that is in the vocabulary as a whole is one token without any merge. Decoding
maps ids back to their bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as pb

from pitwise.llm import word_arrays as W
from pitwise.llm.pieces import CachedEncoder
from pitwise.llm.worker_memory import kept

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes become the characters from here on; none of them is white space or special to SentencePiece.
FIRST_CHARACTER = 0x4E00
_AS_CHARACTERS = {b: FIRST_CHARACTER + b for b in range(256)}


def as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_AS_CHARACTERS)


def later_characters() -> str:
    """Letters and numbers that the ``regex`` module knows and the rank files' own library does not, as ranges.

    The two follow different Unicode versions; a split must treat such characters as neither.
    """
    single = {bytes([i]): i for i in range(256)}
    known = tiktoken.Encoding("letters and numbers", pat_str=r"[\p{L}\p{N}]", mergeable_ranks=single, special_tokens={})
    named = regex.compile(r"[\p{L}\p{N}]")
    ranges: list[list[int]] = []
    for code in range(128, 0x110000):
        if not 0xD800 <= code < 0xE000 and named.match(chr(code)) and not known.encode_ordinary(chr(code)):
            if ranges and ranges[-1][1] == code - 1:
                ranges[-1][1] = code
            else:
                ranges.append([code, code])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in ranges)


@dataclass(frozen=True)
class ByteBpe:
    """A tokenizer that tasks can receive: model bytes, rank of each piece, split pattern."""

    model: bytes
    ranks: tuple[int, ...]
    pattern: str

    @classmethod
    def from_lines(cls, lines: Iterable[bytes], pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """From the lines of a rank file: a base64 token and its rank."""
        fields = (line.split() for line in lines)
        return cls.from_vocabulary({base64.b64decode(f[0]): int(f[1]) for f in fields if f}, pattern)

    @classmethod
    def from_vocabulary(cls, vocabulary: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> ByteBpe:
        if any(bytes([b]) not in vocabulary for b in range(256)):
            raise ValueError("the vocabulary must hold every single byte")
        tokens = sorted(vocabulary, key=vocabulary.get)
        model = pb.ModelProto()
        for token in tokens:
            model.pieces.add(piece=as_characters(token), score=-vocabulary[token], type=pb.ModelProto.SentencePiece.NORMAL)
        model.pieces.add(piece="<unk>", score=0, type=pb.ModelProto.SentencePiece.UNKNOWN)
        spec = model.trainer_spec
        spec.model_type, spec.vocab_size, spec.unk_id = pb.TrainerSpec.BPE, len(model.pieces), len(tokens)
        spec.bos_id = spec.eos_id = spec.pad_id = -1
        rules = model.normalizer_spec
        rules.name = "identity"
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
        later = later_characters()
        if later:
            pattern = pattern.replace(r"[^\s\p{L}\p{N}]", rf"[^\s[[\p{{L}}\p{{N}}]--[{later}]]]")
            pattern = regex.sub(r"(?<!\[|\[\^\\s|\[\[)\\p\{([LN])\}\+", lambda m: rf"[\p{{{m[1]}}}--[{later}]]+", pattern)
        return cls(model.SerializeToString(), tuple(vocabulary[t] for t in tokens), pattern)

    def encoder(self) -> CachedEncoder:
        """Kept by each Python worker, so that later tasks find the pieces of earlier ones."""
        return kept(self, self._new_encoder)

    def _new_encoder(self) -> CachedEncoder:
        processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        whole = {processor.id_to_piece(i): [i] for i in range(len(self.ranks))}
        split = regex.compile(self.pattern, regex.V1)

        def encode_piece(piece: str) -> list[int]:
            # A space and letters are one part, which is worth knowing without the pattern.
            parts = [piece] if piece[0] == " " and piece[1:].isalpha() else split.findall(piece)
            ids: list[int] = []
            for part in map(as_characters, map(str.encode, parts)):
                ids += whole.get(part) or processor.encode(part)
            return [self.ranks[i] for i in ids]

        return CachedEncoder(encode_piece, 125_000)

    def token_bytes(self) -> dict[int, bytes]:
        model = pb.ModelProto.FromString(self.model)
        return {r: bytes(ord(c) - FIRST_CHARACTER for c in p.piece) for r, p in zip(self.ranks, model.pieces)}


def encode(docs: DataFrame, tokenizer: ByteBpe, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``ids array<int>`` of each text, after the columns ``keep`` (default: all but the text).

    A null or empty text has no ids. No row is dropped or joined, so repeated rows stay.
    """
    keep = [c for c in docs.columns if c != text_col] if keep is None else keep
    rows = docs.select(F.col(text_col).alias("text"), F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in keep]).alias("own"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in W.small_batches(batches, 0):
            made = [encoder.ids(text) for text in batch.column(0).to_pylist()]
            ends = np.concatenate(([0], np.cumsum([len(x) for x in made]))).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(made).view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(1), ids], ["own", "ids"])

    own = rows.schema["own"].dataType.simpleString()
    out = rows.mapInArrow(run, f"own {own}, ids array<int>")
    return out.select(*[F.col(f"own.`{c}`") for c in keep], "ids")


def decode(tokens: DataFrame, tokenizer: ByteBpe, ids_col: str = "ids") -> DataFrame:
    """``tokens`` with a column ``decoded binary`` added: the bytes its ids stand for. Null ids give null."""
    schema = tokens.select(F.struct(*[F.col(f"`{c}`") for c in tokens.columns]).alias("own")).schema["own"].dataType
    rows = tokens.select(F.col(ids_col).alias("ids"), F.struct(*[F.col(f"`{c}`") for c in tokens.columns]).alias("own"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizer.token_bytes()
        table = np.array([known.get(i, b"") for i in range(max(known) + 1)], object)
        for batch in batches:
            made = [None if x is None else b"".join(table[x.values.to_numpy()]) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(made, pa.binary())], ["own", "decoded"])

    out = rows.mapInArrow(run, f"own {schema.simpleString()}, decoded binary")
    return out.select("own.*", "decoded")
