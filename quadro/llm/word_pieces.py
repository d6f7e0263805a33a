"""SentencePiece encoding and decoding of whole texts."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.llm.common import documents

MARK = "▁"  # stands for a space
NORMAL, USER_DEFINED, BYTE = 1, 4, 6


class PieceEncoder:
    """Piece ids of marked words, by a Viterbi pass over a trie of words.

    A merge model splits a text into the one sequence in which every two
    neighbours are what the model makes of their joint text. So the last piece
    of a prefix is the one whose predecessor, the last piece of the shorter
    prefix before it, admits it. That forward state depends on the prefix
    alone: words are sorted, which orders them as a depth-first walk of their
    trie, and each word takes over the states of what it shares with the word
    before it."""

    def __init__(self, model: bytes, limit: int = 1_000_000):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
            raise ValueError("only merge models that leave the text as it is are supported")
        self.scores = {p.piece: p.score for p in proto.pieces if p.type in (NORMAL, USER_DEFINED)}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (NORMAL, USER_DEFINED)}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.spelled = [p.piece.replace(MARK, " ").encode() if p.type != BYTE else bytes([int(p.piece[3:5], 16)]) for p in proto.pieces]
        lengths = defaultdict(set)
        for piece in self.scores:
            if len(piece) > 2:
                lengths[piece[-3:]].add(len(piece))
        # Lengths that a last piece may have, by the three characters it ends in, longest first.
        self.lengths = {end: (*sorted(sizes, reverse=True), 2, 1) for end, sizes in lengths.items()}
        self.packed = {piece: i.to_bytes(4, "little") for piece, i in self.ids.items()}
        self.limit = limit
        self.known: dict[str, bytes] = {}
        self.joints: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best pair again and again."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                break
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def admits(self, left: str, right: str) -> bool:
        """Whether the model makes just these two pieces of their joint text
        (of `right` alone at the start of a word)."""
        key = (left, right)
        found = self.joints.get(key)
        if found is None:
            if len(self.joints) > self.limit:
                self.joints.clear()
            found = self.joints[key] = self.merge(left + right) == ([left, right] if left else [right])
        return found

    def _ids(self, parts: Iterable[str]) -> bytes:
        packed = self.packed
        return b"".join([packed.get(part) or b"".join(self.bytes[b].to_bytes(4, "little") for b in part.encode()) for part in parts])

    def learn(self, words: Iterable[str]) -> None:
        """Encode words, each to be read with a space before it."""
        scores, joints, lengths = self.scores, self.joints, self.lengths
        before, states = "", [""]  # states[i]: last piece of the first i characters
        for word in sorted(words):
            marked = MARK + word.replace(" ", MARK)
            if marked.startswith(MARK * 2):
                # Runs of spaces have pieces of equal rank, which need the merges in order.
                self.known[word] = self._ids(self.merge(marked))
                continue
            shared = 0
            for old, new in zip(before, marked):
                if old != new:
                    break
                shared += 1
            del states[shared + 1 :]
            for end in range(shared + 1, len(marked) + 1):
                for size in lengths.get(marked[end - 3 : end], (2, 1)) if end > 2 else (2, 1):
                    piece = marked[end - size : end] if size <= end else ""
                    if size == 1 or piece in scores:
                        left = states[end - size]
                        admitted = joints.get((left, piece))
                        if admitted or admitted is None and self.admits(left, piece):
                            states.append(piece)
                            break
            before = marked
            parts, end = [], len(marked)
            while end:
                parts.append(states[end])
                end -= len(states[end])
            self.known[word] = self._ids(reversed(parts))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [t.split(" ") if "  " not in t and t[:1] != " " and t[-1:] != " " else [w[1:] for w in re.findall(" +[^ ]+| +$", " " + t)] for t in texts]
        new = {w for words in split for w in words}.difference(self.known)
        if len(self.known) + len(new) > self.limit:
            self.known.clear()
            new = {w for words in split for w in words}
        self.learn(new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4") if t else np.zeros(0, np.int32) for t, words in zip(texts, split, strict=True)]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.spelled.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def _encode(model: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):  # ids take more room than texts
                batch = whole.slice(at, 500)
                texts = batch["text"].to_pylist()
                ids = encoder.encode([t or "" for t in texts])
                decoded = [None if t is None else encoder.decode(i) for t, i in zip(texts, ids, strict=True)]
                sizes = np.array([len(i) for i in ids])
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids), pa.int32()))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), lists, pa.array(decoded, pa.string())], ["doc_id", "n_pieces", "ids", "decoded"])

    return run


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """The piece ids of every text of `docs` (doc_id, text) and the text they
    decode to: doc_id, n_pieces, ids, decoded.

    `model_file` is a SentencePiece merge model without normalization; the ids
    are those of that library, and `decoded` equals the text. Null and empty
    texts have no ids; a null text decodes to null. Repeated rows and null
    doc_ids are encoded like others; further columns are ignored; an empty
    table gives no rows."""
    with open(model_file, "rb") as file:  # of fixed size, sent with the tasks
        model = file.read()
    schema = "doc_id long, n_pieces long, ids array<int>, decoded string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_encode(model), schema)


def document_pieces(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All `documents` encoded with the piece model of `tokenizer_dir`
    (default: the folder named by TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_texts(documents(spark, base_dir), os.path.join(folder, "piece_bpe_32k.model"))
