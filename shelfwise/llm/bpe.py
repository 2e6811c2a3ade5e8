"""Byte-pair encoding and decoding of whole texts by forced-boundary splitting.

A merge can only join two neighbouring bytes if some vocabulary entry holds
them side by side.  Wherever a text has a byte pair that no entry holds, the
encoder is certain to cut.  Texts are therefore split at such pairs, each
distinct fragment of a batch is encoded once, and the ids are concatenated.
The result equals encoding the whole text, and the work per text is a table
lookup per byte and a dictionary lookup per fragment.

A cut must also be invisible to the tokenizer's own word splitting, which
looks ahead over white space and treats an apostrophe specially.  So a cut
needs a character before it that is not white space, and a whole character
after it that is not an apostrophe.  Tokenizers that normalise their input or
mark word ends are cut before ASCII white space only.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from tokenizers import Tokenizer

from .frames import unused_name, whole_text

#: Distinct fragments that one worker remembers before it starts afresh.
REMEMBERED_FRAGMENTS = 400_000
#: Bytes of text that are encoded in one go, about.
SLICE_BYTES = 2 << 20
#: Rows in one batch of encoded and decoded texts.
ROUND_TRIP_ROWS = 1000

ASCII_SPACE = b" \t\n\r\x0b\x0c"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class FragmentCodec:
    """Encodes and decodes with one tokenizer file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        char_bytes = _byte_of_char()
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            known = all(c in char_bytes for c in token)
            self.token_bytes[i] = bytes(char_bytes[c] for c in token) if known else token.encode()
        self._cut = self._cut_pairs()
        self._ends_word = self._visible_ends()
        self._forget()

    def _cut_pairs(self) -> np.ndarray:
        """cut[a, b]: the bytes a, b never stand side by side in a vocabulary entry."""
        cut = np.ones((256, 256), dtype=bool)
        joined = np.frombuffer(b"".join(self.token_bytes), dtype=np.uint8)
        inner = np.ones(max(len(joined) - 1, 0), dtype=bool)
        inner[np.cumsum([len(t) for t in self.token_bytes if t])[:-1] - 1] = False
        cut[joined[:-1][inner], joined[1:][inner]] = False
        after = np.ones(256, dtype=bool)
        after[0x80:0xC0] = False
        after[ord("'")] = False
        if self.tokenizer.normalizer is not None or getattr(self.tokenizer.model, "end_of_word_suffix", None):
            after[:] = False
            after[list(ASCII_SPACE)] = True
        return cut & after[None, :]

    @staticmethod
    def _visible_ends() -> np.ndarray:
        """ends[p, a]: the bytes p, a end a character that is surely not white space."""
        ends = np.zeros((256, 256), dtype=bool)
        ends[:, 0x21:0x7F] = True
        ends[0xC3:0xE0, 0x80:0xC0] = True
        return ends

    def _forget(self) -> None:
        self._number: dict[bytes, int] = {}
        self._ids = np.zeros(0, dtype=np.int32)
        self._start = np.zeros(1, dtype=np.int64)

    def _learn(self, fragments: list[bytes]) -> None:
        encoded = self.tokenizer.encode_batch_fast([f.decode() for f in fragments], add_special_tokens=False)
        ids = [e.ids for e in encoded]
        self._number.update(zip(fragments, range(len(self._number), len(self._number) + len(fragments))))
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), dtype=np.int32)])
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        self._start = np.concatenate([self._start, self._start[-1] + np.cumsum(sizes)])

    def boundaries(self, data: np.ndarray) -> np.ndarray:
        """Whether a forced boundary lies before each byte of ``data``."""
        cut = np.zeros(len(data), dtype=bool)
        cut[2:] = self._cut[data[1:-1], data[2:]] & self._ends_word[data[:-2], data[1:-1]]
        return cut

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offset at which each text's ids begin (one more at the end).

        ``texts`` is an Arrow string array without nulls.  It is worked through
        in slices, so that memory follows the slice and not the batch.
        """
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
        edges = np.flatnonzero(np.diff((offsets[:-1] - offsets[0]) // SLICE_BYTES, prepend=-1, append=-1))
        all_ids, starts = [np.zeros(0, dtype=np.int32)], [np.zeros(1, dtype=np.int64)]
        for i, j in zip(edges, edges[1:]):
            ids, at = self._encode_slice(texts.slice(i, j - i))
            all_ids.append(ids)
            starts.append(at[1:] + starts[-1][-1])
        return np.concatenate(all_ids), np.concatenate(starts)

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._number) > REMEMBERED_FRAGMENTS:
            self._forget()
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
        size = int(offsets[-1] - offsets[0])
        if not size:
            return np.zeros(0, dtype=np.int32), np.zeros(len(offsets), dtype=np.int64)
        data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        starts = self.boundaries(data)
        starts[offsets[:-1][offsets[:-1] < size]] = True
        at = np.append(np.flatnonzero(starts), size).astype(np.int32)
        fragments = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
        distinct = fragments.dictionary_encode()
        known = distinct.dictionary.to_pylist()
        if new := [f for f in known if f not in self._number]:
            self._learn(new)
        number = np.fromiter(map(self._number.__getitem__, known), dtype=np.int64, count=len(known))
        flat = number[distinct.indices.to_numpy()]
        first = self._start[flat]
        sizes = self._start[flat + 1] - first
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(at, offsets)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included; bytes that form no character become U+FFFD."""
        table = self.token_bytes
        return b"".join([table[i] for i in ids.tolist()]).decode("utf-8", errors="replace")


@lru_cache(maxsize=4)
def codec(path: str) -> FragmentCodec:
    """The codec of a tokenizer file, built once per worker."""
    return FragmentCodec(path)


def encode_texts(docs: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``: the token ids of each whole text, without added special tokens.

    Null and empty texts give an empty array.  All other columns stay as they are.
    """

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        values, offsets = codec(path).encode(texts)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))

    return docs.withColumn(ids, encoded(whole_text(text)))


def decode_ids(docs: DataFrame, path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: the text that each array of token ids stands for; null gives an empty text."""

    @F.arrow_udf("string")
    def decoded(arrays: pa.Array) -> pa.Array:
        offsets = arrays.offsets.to_numpy()
        values = arrays.values.to_numpy(zero_copy_only=False)
        one = codec(path)
        return pa.array([one.decode(values[i:j]) for i, j in zip(offsets, offsets[1:])], pa.string())

    return docs.withColumn(text, decoded(F.coalesce(F.col(ids), F.array().cast("array<int>"))))


def encode_and_decode(
    docs: DataFrame, path: str, text: str = "text", ids: str = "ids", decoded: str = "decoded"
) -> DataFrame:
    """Add ``ids``, the token ids of each whole text, and ``decoded``, the text that they stand for.

    Both come from one pass through one Python worker, which passes its results
    on in small batches.  Null and empty texts give an empty array and an empty
    text.  All other columns stay as they are.
    """
    whole = unused_name(docs, "whole_text")
    rows = docs.drop(ids, decoded)
    schema = StructType(rows.schema.fields).add(ids, ArrayType(IntegerType())).add(decoded, StringType())

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = codec(path)
        for batch in batches:
            for i in range(0, len(batch), ROUND_TRIP_ROWS):
                *others, texts = batch.slice(i, ROUND_TRIP_ROWS).columns
                values, offsets = one.encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))
                again = pa.array([one.decode(values[a:b]) for a, b in zip(offsets, offsets[1:])], pa.string())
                yield pa.RecordBatch.from_arrays([*others, lists, again], names=schema.names)

    return rows.withColumn(whole, whole_text(text)).mapInArrow(both, schema)


def encoding_digests(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text and return counts and digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas),
    decoded_sha256 (of the decoded text).
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return encode_and_decode(rows, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
