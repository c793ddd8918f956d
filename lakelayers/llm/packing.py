"""Pack tokenised documents into sequences without padding.

Each document is cut into pieces whose lengths are powers of two, and every
piece is a sequence of its own. Sequences of equal length form a bucket, from
which training batches are drawn; none of them crosses a document.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from lakelayers.llm.texts import map_texts

#: How byte-level BPE of this kind parts a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space, then what follows it up to the next. SPLIT never joins two such
#: chunks nor looks beyond one, so each chunk has the same tokens anywhere.
#: (Python also counts the separators 1C to 1F as white space; SPLIT does not.)
CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
CACHED_CHUNKS = 300_000


def read_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """The tokens of a byte-level BPE tokenizer file, with their ids.

    Merging by id gives what merging by the file's merge list gives only if new
    tokens are numbered in the list's order, which is checked.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        model = json.load(file)["model"]
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{tokenizer_json} does not number its tokens in the order of its merges")
    tokens = {*merged}
    names = [n for n, i in model["vocab"].items() if i in tokens or len(n) == 1]
    return {bytes(byte_of[c] for c in name): model["vocab"][name] for name in names}


def read_added(tokenizer_json: str) -> dict[str, int]:
    """The tokens that stand for themselves wherever a text holds them, such as an end mark, with their ids."""
    with open(tokenizer_json, encoding="utf-8") as file:
        added = json.load(file)["added_tokens"]
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
        raise ValueError(f"{tokenizer_json} has added tokens that depend on what is around them")
    return {t["content"]: t["id"] for t in added}


class ChunkTokens(dict):
    """Token ids of chunks, as little-endian unsigned 32-bit numbers."""

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int]):
        import tiktoken

        super().__init__()
        self.added = {name: i.to_bytes(4, "little") for name, i in added.items()}
        longest_first = sorted(added, key=len, reverse=True)
        self.parts = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")").split if added else lambda text: [text]
        self.encode = tiktoken.Encoding("chunks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        ids = self.encode(chunk)
        found = b"".join(i.to_bytes(4, "little") for i in ids)
        if len(chunk) < 64:
            self[chunk] = found
        return found

    def of(self, text: bytes) -> bytes:
        """The ids of a whole text; what stands between added tokens is read by itself."""
        plain, *rest = self.parts(text.decode("utf-8", "replace"))
        ids = b"".join(map(self.__getitem__, CHUNK.findall(plain)))
        for name, plain in zip(rest[::2], rest[1::2], strict=True):
            ids += self.added[name] + b"".join(map(self.__getitem__, CHUNK.findall(plain)))
        return ids


def pieces_of(length: int, longest: int) -> list[tuple[int, int]]:
    """Start and length of each piece: whole sequences, then powers of two that fall."""
    pieces = [(start, longest) for start in range(0, length - longest + 1, longest)]
    start = longest * len(pieces)
    while start < length:
        size = 1 << ((length - start).bit_length() - 1)
        pieces.append((start, size))
        start += size
    return pieces


def pack(
    docs: DataFrame, id_column: str, text_column: str, tokenizer_json: str, longest: int = 1024, end_id: int = 0
) -> DataFrame:
    """One row for each sequence: its place in its document and its token ids.

    ``longest`` is a power of two. A document's tokens are those of its text
    and then ``end_id``; a null text counts as empty. Columns: ``id_column``,
    ``start`` (tokens of the document before), ``length``, ``ids`` (binary,
    little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` (unique)
    and ``offset`` (0, as each piece starts a sequence).
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    known = docs.sparkSession.sparkContext.broadcast((read_ranks(tokenizer_json), read_added(tokenizer_json)))

    def make():
        tokens = ChunkTokens(*known.value)
        end = end_id.to_bytes(4, "little")

        def analyse(texts):
            ids = [tokens.of(t) + end for t in texts]
            cut = [
                [{"start": s, "length": n, "ids": x[4 * s : 4 * (s + n)]} for s, n in pieces_of(len(x) // 4, longest)]
                for x in ids
            ]
            return [[len(x) // 4 for x in ids], cut]

        return analyse

    piece = StructType(
        [StructField("start", LongType()), StructField("length", LongType()), StructField("ids", BinaryType())]
    )
    fields = [StructField("doc_tokens", LongType()), StructField("pieces", ArrayType(piece))]
    cut = map_texts(docs, [id_column], text_column, make, fields)
    return cut.select(id_column, F.inline("pieces"), "doc_tokens").select(
        id_column,
        "start",
        "length",
        "ids",
        "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences with a folder for each length, to draw batches from."""
    sequences.write.partitionBy("length").parquet(path)
