"""SentencePiece encoding and decoding: the most probable pieces of a text, by a Viterbi search.

The pieces stand in a double-array trie. White space is part of the pieces, so a text is cut before
each run of spaces without changing the result, and every different stretch is segmented only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerobook.llm.common import arrow_schema

STRETCH = re.compile(" +[^ ]*")
KNOWN_STRETCHES = 4_000_000  # characters of the stretches that a worker remembers
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
UNKNOWN_PENALTY = 10.0  # of a character without a piece, below the least probable piece
_models: dict[str, "PieceModel"] = {}


class DoubleArrayTrie:
    """Transitions of all nodes in two arrays: from node s by byte c to base[s] + c, if check there is s."""

    def __init__(self, words: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        values = [-1]
        for word, value in words.items():
            node = 0
            for c in word:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                    values.append(-1)
                node = children[node][c]
            values[node] = value
        moves: list[tuple[int, int]] = []  # (state, the state it comes from)
        bases: dict[int, int] = {}
        taken = bytearray(1 << 16)
        taken[0] = 1
        place, queue, free, top = {0: 0}, [0], 1, 1
        for node in queue:
            labels = sorted(children[node])
            if not labels:
                continue
            while taken[free]:
                free += 1
            base = max(1, free - labels[0])
            for _ in range(16):  # then the end of the array, where all is free
                if not any(taken[base + c] for c in labels):
                    break
                base += 1
            else:
                base = top
            top = max(top, base + labels[-1] + 1)
            taken.extend(bytes(max(0, top + 512 - len(taken))))
            bases[place[node]] = base
            for c in labels:
                taken[base + c] = 1
                moves.append((base + c, place[node]))
                place[children[node][c]] = base + c
                queue.append(children[node][c])
        self.base, self.check, self.value = np.zeros(top + 256, np.int32), *(np.full(top + 256, -1, np.int32) for _ in range(2))
        self.base[list(bases)] = list(bases.values())
        states, sources = zip(*moves) if moves else ((), ())
        self.check[list(states)] = sources
        for node, state in place.items():
            self.value[state] = values[node]


class PieceModel:
    """Pieces of a SentencePiece file with log scores.

    Files of merge-based models hold ranks instead of probabilities; a piece's score then follows
    Zipf's law, -log(rank + 1).
    """

    def __init__(self, path: str):
        import sentencepiece

        from_file = sentencepiece.SentencePieceProcessor(model_file=path)
        count = from_file.get_piece_size()
        names = [from_file.id_to_piece(i) for i in range(count)]
        scores = np.array([from_file.get_score(i) for i in range(count)])
        self.bytes_to_id = np.zeros(256, np.int32)
        self.text = [b""] * count
        words = {}
        for i, name in enumerate(names):
            if from_file.is_byte(i):
                value = int(BYTE_PIECE.fullmatch(name)[1], 16)
                self.bytes_to_id[value], self.text[i] = i, bytes([value])
            elif not (from_file.is_control(i) or from_file.is_unknown(i) or from_file.is_unused(i)):
                self.text[i] = name.replace("▁", " ").encode()
                words[self.text[i]] = i
        if any(b" " in x.lstrip(b" ") for x in words):
            raise ValueError("a piece goes on after a space inside it: texts can't be cut at spaces")
        normal = np.array(sorted(words.values()))
        if scores[normal].min() < -1000:
            ranks = np.empty(len(normal))
            ranks[np.argsort(-scores[normal], kind="stable")] = np.arange(len(normal))
            scores[normal] = -np.log(ranks + 1) - np.log(np.log(len(normal)) + 0.5772)
        self.scores = scores
        self.unknown = scores[normal].min() - UNKNOWN_PENALTY
        self.trie = DoubleArrayTrie(words)
        self.known: dict[str, bytes] = {}
        self.known_size = 0

    @classmethod
    def of(cls, path: str) -> "PieceModel":
        if path not in _models:
            _models[path] = cls(path)
        return _models[path]

    def segment(self, stretches: list[bytes]) -> list[bytes]:
        """Piece ids (32-bit) of each stretch; all stretches of like length are searched at once."""
        out: list[bytes] = [b""] * len(stretches)
        lengths = np.array([len(x) for x in stretches])
        order = np.argsort(lengths, kind="stable")
        begin = 0
        while begin < len(order):
            limit = max(8, lengths[order[begin]] * 5 // 4)
            end = min(int(np.searchsorted(lengths[order], limit, side="right")), begin + max(1, (1 << 21) // limit))
            for i, ids in zip(order[begin:end].tolist(), self._viterbi([stretches[i] for i in order[begin:end]])):
                out[i] = ids
            begin = end
        return out

    def _viterbi(self, texts: list[bytes]) -> Iterator[bytes]:
        lengths = np.array([len(x) for x in texts])
        width, trie = int(lengths.max()), self.trie
        data = np.frombuffer(b"".join(x.ljust(width, b"\0") for x in texts), np.uint8).reshape(-1, width).T.astype(np.int32)
        best = np.full((width + 1, len(texts)), -np.inf)
        piece = np.full((width + 1, len(texts)), -1, np.int32)
        came = np.zeros((width + 1, len(texts)), np.int32)
        best[0] = 0
        for at in range(width):
            rows = np.flatnonzero((best[at] > -np.inf) & (lengths > at))
            if not len(rows):
                continue
            first = data[at, rows]
            char = 1 + (first >= 0xC0) + (first >= 0xE0) + (first >= 0xF0)  # bytes of the character here
            single = np.zeros(len(texts), bool)
            states, live, to = np.zeros(len(rows), np.int32), rows, at
            sizes = np.zeros(len(texts), np.int32)
            sizes[rows] = char
            while len(live) and to < width:
                after = trie.base[states] + data[to, live]
                ok = (trie.check[after] == states) & (lengths[live] > to) & (trie.base[states] > 0)
                states, live, to = after[ok], live[ok], to + 1
                value = trie.value[states]
                ends = value >= 0
                hit, ids = live[ends], value[ends]
                single[hit[sizes[hit] == to - at]] = True
                score = best[at, hit] + self.scores[ids]
                better = score > best[to, hit]
                hit = hit[better]
                best[to, hit], piece[to, hit], came[to, hit] = score[better], ids[better], at
            for size in (1, 2, 3, 4):
                hit = rows[(char == size) & ~single[rows]]
                if len(hit) and at + size <= width:
                    score = best[at, hit] + self.unknown
                    hit = hit[better] if not (better := score > best[at + size, hit]).all() else hit
                    best[at + size, hit], piece[at + size, hit], came[at + size, hit] = score[better], -1, at
        for i, text in enumerate(texts):
            ids: list[int] = []
            at = len(text)
            while at:
                start = int(came[at, i])
                if (found := int(piece[at, i])) >= 0:
                    ids.append(found)
                else:
                    ids.extend(self.bytes_to_id[c] for c in reversed(text[start:at]))
                at = start
            yield np.array(ids[::-1], np.int32).tobytes()

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text. The text gets a space in front, as the model's pieces expect."""
        held: list[list[str]] = []
        size = 0
        for i, text in enumerate(texts):
            held.append(STRETCH.findall(" " + text) if text else [])
            size += len(text)
            if size > 1_000_000 or i == len(texts) - 1:
                if self.known_size > KNOWN_STRETCHES:
                    self.known, self.known_size = {}, 0
                new = [x for x in set().union(*held) if x not in self.known]
                self.known_size += sum(map(len, new))
                self.known.update(zip(new, self.segment([x.encode() for x in new])))
                for stretches in held:
                    yield np.frombuffer(b"".join(map(self.known.__getitem__, stretches)), np.int32)
                held, size = [], 0

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.text.__getitem__, ids.tolist()))[1:].decode(errors="replace")


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ids (the pieces), n_pieces, n_bytes_alone (bytes without a piece) and restored.

    ``restored`` tells whether decoding the ids gives the text back. A null or empty text has no
    pieces. Control pieces such as ``</s>`` are never made from text.
    """
    ddl = (f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids array<int>, n_pieces int, "
           "n_bytes_alone int, restored boolean")
    schema = arrow_schema(docs.sparkSession, ddl)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier tasks left in this process
        pieces = PieceModel.of(model)
        alone = np.zeros(len(pieces.text), bool)
        alone[pieces.bytes_to_id] = True
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [x or "" for x in part.column(1).to_pylist()]
                ids = list(pieces.encode(texts))
                sizes = np.array([len(x) for x in ids], np.int32)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), lists.cast(schema.field(1).type), pa.array(sizes),
                     pa.array([int(alone[x].sum()) for x in ids], pa.int32()),
                     pa.array([pieces.decode(x) == t for x, t in zip(ids, texts)])], schema=schema)

    return docs.select(id_col, text_col).mapInArrow(encode, ddl)
