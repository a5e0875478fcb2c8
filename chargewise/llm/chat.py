"""Chat formatting at token level.

A turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``. Role and text are encoded
separately as ordinary text and the three marks are spliced in as reserved ids
behind the vocabulary, so no text can produce them. Control strings inside a
text are escaped as well, so the printed form stays unambiguous: ``<|`` gets a
backslash between its characters, and one more if it already has some.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .tables import map_batches

MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
LEARNT_ROLE = "assistant"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def worker_tokenizer(path: str, known: dict = {}) -> Tokenizer:
    """One tokenizer per file and Python worker; names of special tokens are ordinary text to it."""
    if path not in known:
        known[path] = Tokenizer.from_file(path)
        known[path].encode_special_tokens = True
    return known[path]


def loss_mask(lengths: list[int], learnt: list[bool]) -> np.ndarray:
    """Mask of a row of segments: prefix sums of their lengths give the edges, prefix sums of edges the mask."""
    ends = np.cumsum(lengths)
    edges = np.zeros(ends[-1] + 1, np.int8)
    np.add.at(edges, (ends - lengths)[learnt], 1)
    np.add.at(edges, ends[learnt], -1)
    return np.cumsum(edges[:-1]) > 0


def format_turns(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """``input_ids`` and ``loss_mask`` of every turn (``conv_id``, ``turn``, ``role``, ``text``).

    A conversation is its rows in order of ``turn``, then role and text, so it
    may be longer than a task's memory. The mask covers what the assistant says.
    Null roles and texts are empty.
    """
    def run(batch: pa.RecordBatch) -> dict:
        tokenizer = worker_tokenizer(tokenizer_path)
        start, middle, end = (tokenizer.get_vocab_size() + k for k in range(len(MARKS)))
        roles = [r or "" for r in batch["role"].to_pylist()]
        parts = tokenizer.encode_batch_fast([escape(x) for x in roles + [t or "" for t in batch["text"].to_pylist()]],
                                            add_special_tokens=False)
        ids, masks = [], []
        for role, name, text in zip(roles, parts, parts[len(roles):]):
            segments = [[start], name.ids, [middle], text.ids, [end]]
            ids.append([i for segment in segments for i in segment])
            masks.append(loss_mask([len(s) for s in segments], [False, False, False, role == LEARNT_ROLE, False]))
        return {"conv_id": batch["conv_id"], "turn": batch["turn"], "tie": batch["tie"],
                "input_ids": pa.array(ids, pa.list_(pa.int32())), "loss_mask": pa.array(masks, pa.list_(pa.bool_()))}

    kinds = {f.name: f.dataType.simpleString() for f in conversations.schema}
    rows = conversations.select("conv_id", "turn", "role", "text", F.struct("role", "text").alias("_tie"))
    rows = rows.withColumn("tie", F.to_json("_tie")).drop("_tie")
    return map_batches(rows, run, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, tie string, "
                                  "input_ids array<int>, loss_mask array<boolean>")


class TurnReader:
    """Takes formatted turns of one conversation in order and keeps digests only."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.size = tokenizer, tokenizer.get_vocab_size()
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def text(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def add(self, ids: np.ndarray, mask: np.ndarray) -> None:
        at = np.flatnonzero(ids >= self.size)
        role, text = self.text(ids[at[0] + 1:at[1]]), self.text(ids[at[1] + 1:at[2]])
        learnt = unescape(self.text(ids[mask]))
        self.turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        self.loss.update(learnt.encode())
        self.n_turns += 1
        self.loss_chars += len(learnt)
        self.formatted_chars += len(role) + len(text) + sum(map(len, MARKS))

    def row(self) -> tuple:
        return (self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars)


def read_conversations(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode formatted turns again and sum up each conversation: turns, learnt text and length."""
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_path)
        current, reader = None, None
        for batch in batches:
            done = []
            ids, masks = batch["input_ids"], batch["loss_mask"]
            edges, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
            mask_edges, mask = masks.offsets.to_numpy(), masks.values.to_numpy(zero_copy_only=False)
            for i, conversation in enumerate(batch["conv_id"].to_pylist()):
                if reader is None or conversation != current:
                    if reader is not None:
                        done.append((current, *reader.row()))
                    current, reader = conversation, TurnReader(tokenizer)
                reader.add(flat[edges[i]:edges[i + 1]], mask[mask_edges[i]:mask_edges[i + 1]])
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], schema)
        if reader is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (current, *reader.row())))], schema)

    key = pa.int64() if formatted.schema["conv_id"].dataType.simpleString() == "bigint" else pa.string()
    schema = pa.schema([("conv_id", key), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "tie")
            .mapInArrow(run, f"conv_id {'long' if key == pa.int64() else 'string'}, n_turns long, turns_sha256 string, "
                             "loss_chars long, loss_sha256 string, formatted_chars long"))


def conversation_digests(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format all conversations, then report what their formatted tokens say."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_conversations(format_turns(conversations, path), path)
