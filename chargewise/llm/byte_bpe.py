"""Byte-level BPE encoding by a lazily determinised transducer, and streaming decoding.

For a fixed merge order, the last token of every prefix of a piece is the one
vocabulary entry that ends there and fits behind the last token before it. So a
piece can be read byte by byte: a state holds the places where the next token
may have begun, each with the token before it and the bytes since. Once only one
place is left, all tokens before it are certain and are emitted. A place lasts no
longer than the longest token, so the lookahead is bounded. States and
transitions are built when they are first needed.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from .tables import map_batches, read_table

# Split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_TRANSITIONS = 400_000
MAX_PIECES = 400_000
STREAM_IDS = 1 << 14  # ids decoded at a time


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token bytes, from lines of base64 and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Reads bytes of one piece and emits token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.prefixes = {token[:k] for token in ranks for k in range(1, len(token))}
        self.fitting: dict[tuple, bool] = {}
        self._clear()

    def _clear(self) -> None:
        start = ((None, b""),)
        self.states, self.numbers, self.steps = [start], {start: 0}, {}

    def merged(self, data: bytes) -> list[int]:
        """Plain merging, lowest rank first; only for pairs of tokens."""
        parts = [data[k:k + 1] for k in range(len(data))]
        while len(parts) > 1:
            rank, k = min((self.ranks.get(parts[k] + parts[k + 1], len(self.ranks)), k) for k in range(len(parts) - 1))
            if rank == len(self.ranks):
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return [self.ranks[part] for part in parts]

    def fits(self, before: int | None, token: int) -> bool:
        """Whether merging leaves the two tokens, or the one at the start, as they are."""
        key = (before, token)
        if key not in self.fitting:
            pair = [token] if before is None else [before, token]
            self.fitting[key] = self.merged(b"".join(self.tokens[t] for t in pair)) == pair
        return self.fitting[key]

    def _step(self, number: int, byte: int) -> tuple[int, int, bool]:
        """Next state, the token that ends here, and whether all before it is certain."""
        places, last = [], None
        for before, rest in self.states[number]:
            rest += bytes([byte])
            token = self.ranks.get(rest)
            if last is None and token is not None and self.fits(before, token):
                last = token
            if rest in self.prefixes:
                places.append((before, rest))
        state = (*places, (last, b""))
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state], last, not places

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.steps) > MAX_TRANSITIONS:
            self._clear()
        state, out, open_ = 0, [], []
        for byte in piece:
            step = self.steps.get((state, byte))
            if step is None:
                step = self.steps[state, byte] = self._step(state, byte)
            state, last, certain = step
            open_.append(last)
            if certain:
                self._emit(open_, out)
        self._emit(open_, out)
        return out

    def _emit(self, open_: list[int], out: list[int]) -> None:
        """Follow the last tokens back from the end of ``open_`` and add them to ``out``."""
        at, found = len(open_), []
        while at:
            found.append(open_[at - 1])
            at -= len(self.tokens[found[-1]])
        out += reversed(found)
        open_.clear()


class ByteBpe(dict):
    """Encoder and decoder of texts; as a dict it keeps the ids of recent pieces as bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.transducer = Transducer(ranks)
        self.pieces = regex.compile(PATTERN).findall

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.transducer.encode(piece.encode()), "<u4").tobytes()
        self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; special tokens have no meaning in it."""
        if len(self) > MAX_PIECES:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, self.pieces(text))), "<u4")

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.transducer.tokens.__getitem__, ids.tolist()))

    def decode_stream(self, parts: Iterable[np.ndarray]) -> Iterator[str]:
        """Text of token ids that arrive in parts; a character cut by a part's end waits for its other bytes."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in parts:
            yield decoder.decode(self.decode_bytes(ids))
        yield decoder.decode(b"", True)

    def decoded_digest(self, ids: np.ndarray) -> str:
        """SHA-256 of the text that the ids stand for, decoded part by part."""
        digest = hashlib.sha256()
        for text in self.decode_stream(ids[k:k + STREAM_IDS] for k in range(0, len(ids), STREAM_IDS)):
            digest.update(text.encode())
        return digest.hexdigest()


def worker_encoder(path: str, known: dict = {}) -> ByteBpe:
    """One encoder per rank file and Python worker."""
    if path not in known:
        known[path] = ByteBpe(read_ranks(path))
    return known[path]


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per row: ``n_tokens`` and digests of the ids and of the text that the streaming decoder makes of them.

    The rank file must be readable on every executor. A null text is empty. Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    def run(batch: pa.RecordBatch) -> dict:
        coder, counts, ids_digests, text_digests = worker_encoder(ranks_path), [], [], []
        for text in batch["text"]:
            ids = coder.encode(text.as_py() or "")
            counts.append(len(ids))
            ids_digests.append(hashlib.sha256(ids.tobytes()).hexdigest())
            text_digests.append(coder.decoded_digest(ids))
        return {"doc_id": batch["doc_id"], "n_tokens": counts, "ids_sha256": ids_digests,
                "decoded_sha256": text_digests}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), run,
                       f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests that show its encoding and its exact round trip."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_documents(read_table(spark, data_dir, "documents"),
                            os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
