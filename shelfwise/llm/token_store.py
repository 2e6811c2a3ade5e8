"""Token-id files compressed by an adaptive context-mixing range coder.

A file is a row of frames.  A frame holds some documents: their ids and lengths,
and their token ids cut into blocks.  Every block starts from an empty model,
has its own checksum, and can be decoded alone.

Within a block, each id is predicted from the two ids before it (order 2) and
from the one before it (order 1).  How often such predictions came true, at
each level of confidence, gives the probability that the next one does; where
both orders agree their probabilities are averaged.  An id that neither predicts
is coded by order 0: the adaptive frequency of its group of 256 neighbouring ids,
then its place in the group.  These probabilities drive a range coder.

Blocks do not depend on each other, so all blocks of a frame are coded side by
side, one id of each at a time, as array operations.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranking import rank_within
from ..session import fresh_path
from .bpe import codec
from .files import list_files, open_file, write_binary
from .frames import whole_text

#: Ids in a block at most, and ids in a frame about.
BLOCK_IDS = 4096
FRAME_IDS = 4_000_000
#: Documents that are encoded in one go.
ENCODED_ROWS = 500

_MAGIC = b"IDRC"
_HEADER = struct.Struct("<4sIQII")  # magic, documents, ids, blocks, ids in a block
_NO_ID = np.iinfo(np.int64).min

_SLOTS = 1024  # entries in a block's table of predictions
_GROUP = 256
_REFRESH = 64  # ids after which order-0 frequencies are brought up to date
_TOP = 31  # bits in an output word; the coder's interval has twice as many


class _Model:
    """Predictions for the next id of every block at once."""

    def __init__(self, blocks: int, n_groups: int):
        self.rows = np.arange(blocks)
        self.base = self.rows * _SLOTS
        self.tables = np.full((2, blocks * _SLOTS), -4, dtype=np.int32)  # id * 4 + confidence
        self.chance = np.full((2, blocks * 4), 1024, dtype=np.int32)  # of 4096, by confidence
        self.before = np.zeros((2, blocks), dtype=np.int64)
        self.counts = np.ones((blocks, n_groups), dtype=np.int64)
        self.n_groups = n_groups
        self.coded = 0

    def refresh(self) -> None:
        """Scale the counts of each group to frequencies with the sum 4096."""
        room = 4096 - self.n_groups
        freq = self.counts * room // self.counts.sum(axis=1, keepdims=True) + 1
        freq[:, 0] += 4096 - freq.sum(axis=1)
        self.freq = freq
        self.low = np.cumsum(freq, axis=1) - freq

    def group_at(self, rows: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The group whose frequencies cover ``place`` in each of ``rows``, found by bisection."""
        low, base = self.low.ravel(), rows * self.n_groups
        group, step = np.zeros(len(rows), dtype=np.int64), 1 << (self.n_groups - 1).bit_length()
        while step := step >> 1:
            tried = np.minimum(group + step, self.n_groups - 1)
            group = np.where(low[base + tried] <= place, tried, group)
        return group

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """The order-2 and order-1 ids and the share (of 4096) of each."""
        if self.coded % _REFRESH == 0:
            self.refresh()
        self.coded += 1
        last, older = self.before
        self.at = np.stack([self.base + ((last * 31 + older * 7919) & (_SLOTS - 1)), self.base + (last & (_SLOTS - 1))])
        entry = np.stack([self.tables[0][self.at[0]], self.tables[1][self.at[1]]])
        self.guess = entry >> 2
        self.seen = self.guess >= 0
        self.level = self.rows * 4 + (entry & 3)
        chance = np.stack([self.chance[0][self.level[0]], self.chance[1][self.level[1]]])
        agree = self.guess[0] == self.guess[1]
        first = np.where(agree, chance.sum(axis=0) >> 1, chance[0]) * self.seen[0]
        second = ((4096 - first) * chance[1] >> 12) * (self.seen[1] & ~agree)
        self.level_chance = chance
        return self.guess, np.stack([first, second])

    def update(self, ids: np.ndarray) -> None:
        """Learn the ids that came."""
        for order in (0, 1):
            hit = self.guess[order] == ids
            chance, level = self.level_chance[order], self.level[order]
            moved = chance + ((np.where(hit, 4000, 40) - chance) >> 4)
            self.chance[order][level] = np.where(self.seen[order], moved, chance)
            confidence = np.where(hit, np.minimum((level & 3) + 1, 3), 0)
            self.tables[order][self.at[order]] = ids * 4 + confidence
        self.counts[self.rows, ids >> 8] += 24
        self.before = np.stack([ids, self.before[0]])


def encode_blocks(ids: np.ndarray, n_groups: int) -> list[np.ndarray]:
    """The code words of each row of ``ids``."""
    blocks, length = ids.shape
    model = _Model(blocks, n_groups)
    low, size = np.zeros(blocks, dtype=np.int64), np.full(blocks, 1 << 2 * _TOP, dtype=np.int64)
    words, filled = np.zeros((blocks, length // 2 + 4), dtype=np.int64), np.zeros(blocks, dtype=np.int64)

    def shift(rows: np.ndarray) -> None:
        nonlocal words
        if len(rows) and filled[rows].max() >= words.shape[1]:
            words = np.pad(words, ((0, 0), (0, length // 2 + 4)))
        words[rows, filled[rows]] = low[rows] >> _TOP  # a carry makes the word too large; it is passed on at the end
        filled[rows] += 1
        low[rows] = (low[rows] & ((1 << _TOP) - 1)) << _TOP
        size[rows] <<= _TOP

    for step in range(length):
        now = ids[:, step].astype(np.int64)
        guess, share = model.predict()
        second, first = (guess[1] == now) & (share[1] > 0), (guess[0] == now) & (share[0] > 0)
        second &= ~first
        rest = 4096 - share[0] - share[1]
        unit = size >> 12
        low += unit * np.where(first, 0, np.where(second, share[0], share[0] + share[1]))
        size = unit * np.where(first, share[0], np.where(second, share[1], rest))
        shift(np.flatnonzero(size < 1 << _TOP))
        plain = np.flatnonzero(~(first | second))
        group = now[plain] >> 8
        freq = model.freq[plain, group]
        unit = size[plain] >> 20
        low[plain] += unit * (model.low[plain, group] * _GROUP + (now[plain] & 255) * freq)
        size[plain] = unit * freq
        shift(np.flatnonzero(size < 1 << _TOP))
        model.update(now)
    shift(model.rows)
    shift(model.rows)
    for i in range(words.shape[1] - 1, 0, -1):
        words[:, i - 1] += words[:, i] >> _TOP
        words[:, i] &= (1 << _TOP) - 1
    return [w[:n].astype(np.uint32) for w, n in zip(words, filled)]


def decode_blocks(words: list[np.ndarray], length: int, n_groups: int) -> np.ndarray:
    """The rows of ids that ``encode_blocks`` coded."""
    blocks = len(words)
    model = _Model(blocks, n_groups)
    starts = np.cumsum([0, *map(len, words)])[:-1]
    stream = np.concatenate([*words, np.zeros(2, dtype=np.uint32)]).astype(np.int64)
    code, at = (stream[starts] << _TOP) | stream[starts + 1], starts + 2
    size = np.full(blocks, 1 << 2 * _TOP, dtype=np.int64)
    ids = np.zeros((blocks, length), dtype="<u4")

    def shift(rows: np.ndarray) -> None:
        code[rows] = (code[rows] << _TOP) | stream[np.minimum(at[rows], len(stream) - 1)]
        at[rows] += 1
        size[rows] <<= _TOP

    for step in range(length):
        guess, share = model.predict()
        unit = size >> 12
        both = share[0] + share[1]
        first, guessed = code < unit * share[0], code < unit * both
        second = guessed & ~first
        code -= unit * np.where(first, 0, np.where(second, share[0], both))
        size = unit * np.where(first, share[0], np.where(second, share[1], 4096 - both))
        shift(np.flatnonzero(size < 1 << _TOP))
        now = np.where(first, guess[0], guess[1]).astype(np.int64)
        plain = np.flatnonzero(~guessed)
        unit = size[plain] >> 20
        target = code[plain] // unit
        group = model.group_at(plain, target >> 8)
        freq, begin = model.freq[plain, group], model.low[plain, group] * _GROUP
        place = (target - begin) // freq
        now[plain] = group * _GROUP + place
        code[plain] -= unit * (begin + place * freq)
        size[plain] = unit * freq
        shift(np.flatnonzero(size < 1 << _TOP))
        model.update(now)
        ids[:, step] = now
    return ids


def pack_frame(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One frame with the given documents, whose token ids follow one another in ``ids``."""
    blocks = max(1, -(-len(ids) // BLOCK_IDS))
    length = -(-len(ids) // blocks)
    n_groups = (int(ids.max(initial=0)) >> 8) + 1
    grid = np.zeros(blocks * length, dtype="<u4")
    grid[: len(ids)] = ids
    grid = grid.reshape(blocks, length)
    words = encode_blocks(grid, n_groups)
    sums = [zlib.crc32(row) for row in grid]
    parts = [
        np.array([n_groups, *map(len, words)], "<u4"), np.array(sums, "<u4"), doc_ids.astype("<i8"), lengths.astype("<u4"), *words
    ]
    return _HEADER.pack(_MAGIC, len(doc_ids), len(ids), blocks, length) + b"".join(p.tobytes() for p in parts)


def read_frames(file: pa.NativeFile) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, lengths and token ids of each frame of a file, with every block's checksum verified."""

    def values(kind: str, n: int) -> np.ndarray:
        return np.frombuffer(file.read(n * np.dtype(kind).itemsize), dtype=kind)

    while head := file.read(_HEADER.size):
        magic, n_docs, n_ids, blocks, length = _HEADER.unpack(head)
        if magic != _MAGIC:
            raise ValueError("not a frame of token ids")
        (n_groups, *sizes), sums = values("<u4", blocks + 1).tolist(), values("<u4", blocks)
        doc_ids, lengths = values("<i8", n_docs), values("<u4", n_docs)
        stream = values("<u4", sum(sizes))
        grid = decode_blocks(np.split(stream, np.cumsum(sizes)[:-1]), length, n_groups)
        if [zlib.crc32(row) for row in grid] != sums.tolist():
            raise ValueError("a block of token ids does not match its checksum")
        file.read(1)  # the line feed after a frame
        yield doc_ids, lengths, grid.ravel()[:n_ids]


def in_id_order(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` in ascending order of document id, over all partitions; those without an id come first."""
    return docs.repartitionByRange(doc_id).sortWithinPartitions(doc_id)


def write_token_files(ordered: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode each whole text, end it with ``end_id``, and write all ids to files in the folder ``path``.

    ``ordered`` comes from ``in_id_order`` and has doc_id and text; the rows of
    the files, and the files by name, keep that order.  One worker encodes and
    packs, and holds the ids of one frame at a time.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        one = codec(tokenizer)
        for batch in batches:
            for i in range(0, len(batch), ENCODED_ROWS):
                names, texts = batch.slice(i, ENCODED_ROWS).columns
                ids, at = one.encode(texts)
                yield names.fill_null(int(_NO_ID)).to_numpy(), np.diff(at) + 1, np.insert(ids, at[1:], end_id)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in chain(documents(batches), [None]):
            if held and (part is None or size >= FRAME_IDS):
                packed = pack_frame(*map(np.concatenate, zip(*held)))
                yield pa.RecordBatch.from_pydict({"frame": pa.array([packed], pa.binary())})
                held, size = [], 0
            if part is not None:
                held.append(part)
                size += len(part[2])

    rows = ordered.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text("text").alias("text"))
    write_binary(rows.mapInArrow(frames, "frame binary"), "frame", path, b"\n")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (p for batch in batches for p in batch.column("path").to_pylist()):
            with open_file(name) as file:
                for number, (doc_ids, lengths, ids) in enumerate(read_frames(file)):
                    ends = np.cumsum(lengths, dtype=np.int64)
                    data = ids.astype("<u4")
                    sums = [zlib.crc32(data[i:j].tobytes()) for i, j in zip(ends - lengths, ends)]
                    n = len(doc_ids)
                    columns = {
                        "file": pa.array([name.rsplit("/", 1)[-1]] * n),
                        "frame": pa.array(np.full(n, number)),
                        "doc_id": pa.array(doc_ids, mask=doc_ids == _NO_ID),
                        "before": pa.array(ends - lengths),
                        "n_tokens": pa.array(lengths.astype(np.int64)),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                    yield pa.RecordBatch.from_pydict(columns)

    schema = "file string, frame long, doc_id long, before long, n_tokens long, ids_crc32 long"
    rows = list_files(spark, path).mapInArrow(documents, schema).checkpoint()
    totals = rows.groupBy("file", "frame").agg(F.sum("n_tokens").alias("total"))
    order = [F.col("file"), F.col("frame")]
    ends = rank_within(totals, [], order, "total").select("file", "frame", (F.col("running_sum") - F.col("total")).alias("offset"))
    return rows.join(ends, ["file", "frame"]).select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def store_texts(docs: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, end it with ``end_id``, write all ids to files and return what the files hold."""
    spark, path = docs.sparkSession, fresh_path(docs.sparkSession, "token-ids")
    # Texts are ordered before they are encoded: range bounds come from a sample that evaluates its input once more.
    ordered = in_id_order(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    write_token_files(ordered, path, tokenizer, end_id)
    return read_token_files(spark, path)
