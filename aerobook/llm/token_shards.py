"""Token ids in binary shards with constant-time access by document.

A shard is two files. ``.ids`` is the raw payload: the ids of all its documents, one after another,
as little-endian unsigned integers. ``.index`` holds a minimal perfect hash of the document keys, and
for each of its slots a fingerprint of the key and the document's place in the payload.
"""

from __future__ import annotations

import io
import re
import string
import unicodedata
import uuid
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerobook.llm.common import Workspace, arrow_schema

# Characters of the texts between white space whose ids a worker remembers, and of those without punctuation at their end.
CACHED_CHUNKS = 8_000_000
CACHED_STEMS = 4_000_000
# Words of these letters stay apart from all around them, and normalising changes nothing but their case.
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ſ]+")
TAIL = "".join(sorted(set(string.punctuation) - {"'"}))
_encoders: dict[str, "Encoder"] = {}


@cache
def ends_word(char: str) -> bool:
    """Whether this is a letter or digit, and still ends in one once the tokenizer has normalised it.

    Some, such as the dotted capital I, become a letter and a mark, and punctuation joins the mark.
    """
    return char.isalnum() and unicodedata.normalize("NFC", char).lower()[-1:].isalnum()


class Encoder:
    """Encodes with a tokenizer file, each piece of text between blanks once.

    For tokenizers that drop white space and never join text across it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {"": b""}
        self.stems: dict[str, bytes] = {"": b""}
        self.held = [0, 0]  # characters in both
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x180)}
        # First characters of special tokens, which may stand anywhere in a text.
        self.marks = {x.content[0] for x in self.tokenizer.get_added_tokens_decoder().values()}
        self.splits_words = self._splits_words()

    @classmethod
    def of(cls, path: str) -> "Encoder":
        if path not in _encoders:
            _encoders[path] = cls(path)
        return _encoders[path]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _word(self, word: str) -> list[int]:
        """Ids of a lower-case word of LATIN letters, straight from the vocabulary."""
        return [x.id for x in self.tokenizer.model.tokenize(word.translate(self.letters))]

    def _splits_words(self) -> bool:
        """Whether words are encoded apart from punctuation after them, in any case alike, and lower-case
        words reach the vocabulary unchanged, their accented letters as bytes."""
        word = self._word("stated")
        return (self._ids("stated") == self._ids("StAted") == word and self._ids("ÉtœßÀř") == self._word("étœßàř")
                and all(self._ids("stated" + c) == word + self._ids(c) for c in TAIL))

    def _learn(self, chunks: set[str]) -> None:
        """Encode what is new among the chunks."""
        if self.held[0] > CACHED_CHUNKS:
            self.known, self.held[0] = {"": b""}, 0
        new = [x for x in chunks if x not in self.known]
        self.held[0] += sum(map(len, new))
        if not self.splits_words:
            self.known.update(self._encoded(new))
            return
        if self.held[1] > CACHED_STEMS:
            self.stems, self.held[1] = {"": b""}, 0
        cut = [x.rstrip(TAIL) for x in new]
        # Behind a letter or digit punctuation is encoded alone; other signs would join it.
        cut = [y if ends_word(y[-1:]) else x for x, y in zip(new, cut)]
        for mark in self.marks:
            cut = [x if mark in x else y for x, y in zip(new, cut)]
        tails = [x[len(y):] for x, y in zip(new, cut)]
        low = [y.lower() for y in cut]
        words = list(map(LATIN.fullmatch, low))
        cut = [z if word else y for y, z, word in zip(cut, low, words)]
        plain = {y for y, word in zip(cut, words) if word and y not in self.stems}
        others = {x for x in (*(y for y, word in zip(cut, words) if not word), *set(tails)) if x not in self.stems}
        self.held[1] += sum(map(len, plain)) + sum(map(len, others))
        kind = self.dtype.char
        self.stems.update((x, array(kind, self._word(x)).tobytes()) for x in plain)
        self.stems.update(self._encoded(list(others)))
        self.known.update((x, self.stems[y] + self.stems[z]) for x, y, z in zip(new, cut, tails))

    def _encoded(self, chunks: list[str]) -> Iterator[tuple[str, bytes]]:
        for chunk, out in zip(chunks, self.tokenizer.encode_batch(chunks, add_special_tokens=False)):
            yield chunk, array(self.dtype.char, out.ids).tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as bytes."""
        held: list[list[str]] = []
        size = 0
        for i, text in enumerate(texts):
            held.append(text.replace("\n", " ").split(" "))
            size += len(text)
            if size > 2_000_000 or i == len(texts) - 1:
                self._learn(set().union(*held))
                for chunks in held:
                    yield b"".join(map(self.known.__getitem__, chunks))
                held, size = [], 0


def key_hashes(keys) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(str(k)) for k in keys], np.uint64)


def _slots(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    x = hashes ^ np.uint64((level * 0x9E3779B97F4A7C15 + 1) % (1 << 64))
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return ((x ^ (x >> np.uint64(33))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Minimal perfect hash: each level keeps the keys that are alone in their slot; the rest go on.

    A key's number is the count of taken slots before its own, over all levels.
    """

    def __init__(self, sizes: np.ndarray, taken: np.ndarray):
        self.sizes, self.taken = sizes, taken
        self.before = np.cumsum(taken) - taken

    @classmethod
    def build(cls, hashes: np.ndarray) -> "PerfectHash":
        sizes, levels = [], []
        while len(hashes):
            size = 2 * len(hashes)
            slots = _slots(hashes, len(sizes), size)
            alone = np.bincount(slots, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            hashes = hashes[~alone[slots]]
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.zeros(0, bool))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each key; for keys that were not given to build, any number or -1."""
        out, rest, base = np.full(len(hashes), -1), np.arange(len(hashes)), 0
        for level, size in enumerate(self.sizes.tolist()):
            slots = _slots(hashes[rest], level, size) + base
            hit = self.taken[slots]
            out[rest[hit]] = self.before[slots[hit]]
            rest, base = rest[~hit], base + size
        return out


class Shard:
    """Reads one shard; ``path`` is any location that pyarrow can open."""

    def __init__(self, path: str):
        self.fs, self.path = pyarrow.fs.FileSystem.from_uri(path)
        with self.fs.open_input_file(self.path + ".index") as f:
            parts = np.load(io.BytesIO(f.read()))
            self.dtype, self.fingerprints = np.dtype(str(parts["dtype"])), parts["fingerprints"]
            self.begins, self.ends = parts["begins"], parts["ends"]
            self.hash = PerfectHash(parts["sizes"], np.unpackbits(parts["taken"], count=int(parts["sizes"].sum())).astype(bool))

    def find(self, keys) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of each document in the payload, in ids; -1 where the shard lacks the key."""
        hashes = key_hashes(keys)
        if not len(self.begins):
            return (np.full(len(hashes), -1),) * 2
        at = self.hash.numbers(hashes)
        found = (at >= 0) & (self.fingerprints[at] == (hashes >> np.uint64(32)).astype(np.uint32))
        return np.where(found, self.begins[at], -1), np.where(found, self.ends[at], -1)

    def read(self, begins, ends) -> Iterator[np.ndarray]:
        with self.fs.open_input_file(self.path + ".ids") as f:
            for begin, end in zip(begins, ends):
                f.seek(int(begin) * self.dtype.itemsize)
                yield np.frombuffer(f.read(int(end - begin) * self.dtype.itemsize), self.dtype)


def write_token_shards(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id",
                       text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Encode every text, add ``end_id``, and write shards in ascending order of id.

    Returns the manifest, one row per shard: path, keys, n_tokens and start (ids in earlier shards).
    A null text is an empty one. Rows that share an id stand one after another, and the id leads to
    all of them as one record; a null id is a key like any other. Only shards in the manifest count:
    a repeated task writes new files and never touches older ones.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "token_shards")
    folder = folder or f"{work.root}/shards"
    ddl = f"number int, path string, keys array<{docs.schema[id_col].dataType.simpleString()}>, n_tokens long"
    schema = arrow_schema(spark, ddl)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(tokenizer)
        number = TaskContext.get().partitionId()
        fs, base = pyarrow.fs.FileSystem.from_uri(folder)
        fs.create_dir(base, recursive=True)
        name = f"{number:06d}-{uuid.uuid4().hex}"
        end = np.array([end_id], encoder.dtype).tobytes()
        keys, begins, total = [], [], 0
        with fs.open_output_stream(f"{base}/{name}.ids") as payload:
            for batch in batches:
                texts = [x or "" for x in batch.column(1).to_pylist()]
                for key, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                    if not keys or key != keys[-1]:
                        keys.append(key)
                        begins.append(total)
                    payload.write(ids + end)
                    total += (len(ids) + len(end)) // encoder.dtype.itemsize
        hashes = key_hashes(keys)
        perfect = PerfectHash.build(hashes)
        order = np.argsort(perfect.numbers(hashes)) if keys else np.zeros(0, np.int64)
        bounds = np.array([*begins, total], np.int64)
        index = io.BytesIO()
        np.savez(index, dtype=encoder.dtype.str, sizes=perfect.sizes, taken=np.packbits(perfect.taken),
                 fingerprints=(hashes >> np.uint64(32)).astype(np.uint32)[order], begins=bounds[:-1][order], ends=bounds[1:][order])
        with fs.open_output_stream(f"{base}/{name}.index") as out:
            out.write(index.getvalue())
        yield pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int32()), pa.array([f"{folder}/{name}"]), pa.array([keys], schema.field(2).type),
             pa.array([total], pa.int64())], schema=schema)

    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = (docs.select(id_col, text_col).repartitionByRange(width, id_col).sortWithinPartitions(id_col)
              .mapInArrow(write, ddl))
    manifest = work.store(shards, "manifest")
    starts = manifest.select("number", "n_tokens").withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("number")) - F.col("n_tokens"))  # one row per shard
    return manifest.join(starts.select("number", "start"), "number").select("path", "keys", "n_tokens", "start")


def read_token_shards(manifest: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Look every key of the manifest up in its shard: id, start in the whole corpus, n_tokens and
    ids as little-endian unsigned 32-bit integers."""
    kind = manifest.schema["keys"].dataType.elementType.simpleString()
    ddl = f"`{id_col}` {kind}, start long, n_tokens long, ids binary"
    schema = arrow_schema(manifest.sparkSession, ddl)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, keys, start in zip(*(c.to_pylist() for c in batch.columns)):
                shard = Shard(path)
                begins, ends = shard.find(keys)
                for i in range(0, len(keys), 1000):
                    part = slice(i, i + 1000)
                    ids = [x.astype("<u4").tobytes() for x in shard.read(begins[part], ends[part])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[part], schema.field(0).type), pa.array(begins[part] + start),
                         pa.array(ends[part] - begins[part]), pa.array(ids, pa.binary())], schema=schema)

    width = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("path", "keys", "start").repartition(width, "path").mapInArrow(read, ddl)
