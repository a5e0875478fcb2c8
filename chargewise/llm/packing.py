"""Best-fit packing of tokenised documents, with a certified lower bound.

Documents become pieces of at most one sequence's length. Pieces are dealt over
parts, and each part is packed by best-fit decreasing. Dual-feasible functions
of the piece lengths give a number of sequences that no packing can go below:
where a part needs more, its sequences with gaps give their pieces up, parts
exchange them and pack again. This ends when the whole result meets the bound of
all pieces, or no longer gets shorter.
"""

from __future__ import annotations

import itertools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .tables import read_table, stored

CAPACITY = 4096
END_OF_DOCUMENT = 1
PIECES_PER_PART = 200_000
MAX_WORDS = 1_000_000
CONTROL_SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to str.split, not to the tokenizer


class WordIds(dict):
    """Ids of a text word by word; this vocabulary's tokens never cross white space.

    Keeps the ids of recent words. Lower-case ASCII words go straight to the BPE
    model, everything else through the tokenizer's own steps.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.plain = re.compile("[a-z]+").fullmatch

    def __missing__(self, word: str) -> bytes:
        core = word[:-1]
        if word[-1] in ".," and core and core[-1].isalpha():
            ids = self[core] + self[word[-1]]
        elif self.plain(word):
            ids = np.array([t.id for t in self.model.tokenize(word)], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        if len(self) > MAX_WORDS:
            self.clear()
        if any(c in text for c in CONTROL_SEPARATORS):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), "<u4")


def worker_tokenizer(path: str, known: dict = {}) -> WordIds:
    """One tokenizer per file and Python worker."""
    if path not in known:
        known[path] = WordIds(path)
    return known[path]


def document_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of every document: ``piece``, ``start``, ``length`` and the ids' ``ids_crc32``.

    A document's ids end with the end-of-document id. Only documents longer than
    ``capacity`` are cut. A null text has the end id alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = worker_tokenizer(tokenizer_path), np.array([END_OF_DOCUMENT], "<u4")
        for batch in batches:
            found: list[tuple] = []
            for row, text in enumerate(batch["text"]):
                ids = np.concatenate([words.encode(text.as_py() or ""), end])
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    found.append((row, piece, start, len(part), zlib.crc32(part.tobytes())))
            if found:
                rows, piece, start, length, crc = map(np.array, zip(*found))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].take(pa.array(rows)), "piece": piece.astype(np.int32),
                    "start": start, "length": length, "ids_crc32": crc})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, longest first, each into the fullest sequence with room.

    Sequences are listed by the room they have left; the bits of one integer
    tell which lists hold any.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, count = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, number, count = capacity, count, count + 1
        sequence[i], offset[i] = number, capacity - room
        by_room[room - length].append(number)
        open_rooms |= 1 << room - length
    return sequence, offset


def fewest_sequences(counts: np.ndarray, capacity: int) -> int:
    """A bound no packing can go below; ``counts[n]`` pieces have length ``n``.

    The first dual-feasible functions round lengths above ``capacity - cut`` up
    to a whole sequence and those below ``cut`` down to nothing; the second ones
    round to multiples of ``capacity / k``.
    """
    lengths = np.arange(capacity + 1)
    total = counts * lengths
    below, above = np.cumsum(total), np.cumsum(counts)
    cuts = np.arange(1, capacity // 2 + 1)
    rounded = (below[capacity - cuts] - below[cuts - 1]) + capacity * (above[-1] - above[capacity - cuts])
    best = max(int(total.sum()), int(rounded.max()) if len(cuts) else 0)
    bound = -(-best // capacity)
    for k in range(1, 21):
        scaled = lengths * (k + 1)
        # in units of capacity / k
        value = np.where(scaled % capacity == 0, lengths * k, scaled // capacity * capacity)
        bound = max(bound, -(-int((counts * value).sum()) // (k * capacity)))
    return bound


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``sequence_id`` and ``offset`` for every piece (``id``, ``length`` from 1 to ``capacity``)."""
    def pack_part(part: pd.DataFrame) -> pd.DataFrame:
        lengths = part["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(sequence, weights=lengths).astype(np.int64)
        bound = fewest_sequences(np.bincount(lengths, minlength=capacity + 1), capacity)
        settled = filled == capacity
        if len(filled) == bound:  # certified: only its emptiest sequence can still be of use to others
            settled[:] = True
            settled[np.argmin(filled)] = filled.min() == capacity
        return pd.DataFrame({"id": part["id"], "length": lengths, "part": part["part"], "sequence": sequence,
                             "offset": offset, "settled": settled[sequence]})

    whole = pieces.filter(F.col("length") == capacity).select("id", (-F.col("id") - 1).alias("sequence_id"),
                                                               F.lit(0).cast("long").alias("offset"))
    open_ = pieces.filter(F.col("length") < capacity).select("id", "length")
    done, previous, before = [whole], None, None
    for turn in itertools.count():
        sizes = open_.groupBy("length").count().toPandas()
        counts = np.zeros(capacity + 1, np.int64)
        counts[sizes["length"]] = sizes["count"]
        if not counts.any():
            break
        parts = -(-int(counts.sum()) // PIECES_PER_PART)
        packed = stored(open_.withColumn("part", F.pmod(F.xxhash64(F.lit(turn), "id"), F.lit(parts)))
                        .groupBy("part").applyInPandas(pack_part, "id long, length long, part long, sequence long, "
                                                                  "offset long, settled boolean"))
        used = packed.select("part", "sequence").distinct().count()
        placed = packed.select("id", (F.lit(turn << 48) + F.col("part") * (1 << 20) + F.col("sequence"))
                               .alias("sequence_id"), "offset", "settled")
        if before is not None and used >= before:  # the exchange saved nothing
            break
        if previous is not None:
            done.append(previous.filter("settled").drop("settled"))
        previous = placed
        if used == fewest_sequences(counts, capacity) or parts == 1:
            break
        open_ = packed.filter("NOT settled").select("id", "length")
        before = packed.filter("NOT settled").select("part", "sequence").distinct().count()
    if previous is not None:
        done.append(previous.drop("settled"))
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's pieces with their place in the packed sequences.

    Sequences are gapless from offset 0. Rows with equal ``doc_id`` are separate
    documents; columns other than ``doc_id`` and ``text`` are ignored.
    """
    pieces = stored(document_pieces(docs, tokenizer_path, capacity).withColumn("id", F.monotonically_increasing_id()))
    return pieces.join(pack(pieces, capacity), "id").drop("id")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into as few sequences of 4096 tokens as possible."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))


def pack_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the given documents with the tokenizer in the folder TOKENIZER_DIR names."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
