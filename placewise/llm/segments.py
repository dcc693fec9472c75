"""Segment-level tokenization with caching to avoid re-encoding repeated segments.

A BPE tokenizer first splits a text into pre-tokens and never merges across them. Some of those
boundaries can be detected from just two adjacent characters. The spans between them (segments)
can be encoded independently, and they repeat so often that most are cache hits.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from placewise.llm import words as w

MAX_CACHE_BYTES = 32 << 20
SEGMENTS_PER_CALL = 4096

BREAK = w.make_byte_class(b" \t\n\r")
STOP = w.make_byte_class(b".,;:!?")
VISIBLE = w.make_byte_class(range(0x21, 0x7F))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
MAYBE_WIDE_SPACE = w.make_byte_class(b"\x80\x81\x9a\xa0\xc2")

TRIAL_TEXT = "One, two.\nIt's  12345!?\r\n\n\tÉté\u00a0 x... y:\n"


def find_segments(texts: w.TextBuffer) -> w.Spans:
    """Split the texts into contiguous segments. The buffer must be built without a terminator.

    A new segment starts at whitespace that follows non-whitespace, and at ``STOP`` punctuation
    that follows an ASCII letter or digit.
    """
    data = texts.bytes
    shifted = np.roll(texts.bytes, 1)
    candidates = np.flatnonzero((BREAK | STOP).take(data))
    prev = shifted[candidates]
    prev2 = shifted[candidates - 1]
    after_non_space = VISIBLE[prev] | w.NON_ASCII[prev] & ~MAYBE_WIDE_SPACE[prev2]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        BREAK[data[candidates]], after_non_space, (w.LETTER | w.DIGIT)[prev]
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return texts.spans(boundaries[:-1], boundaries[1:])


class SegmentEncoder:
    """A tokenizer with a size-limited cache of encoded segments."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._segments = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: w.TextBuffer, segments: w.Spans) -> pa.ListArray:
        """Return the token ids of each segment."""
        offsets = np.r_[segments.starts, len(texts.bytes)].astype(np.int32)
        buffers = pa.py_buffer(offsets), pa.py_buffer(texts.bytes)
        dict_array = pa.StringArray.from_buffers(
            len(offsets) - 1, *buffers
        ).dictionary_encode()
        return self._look_up(dict_array.dictionary).take(dict_array.indices)

    def _look_up(self, unique_segments: pa.Array) -> pa.ListArray:
        while self._segments.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            # Evict the newer half: the segments seen first tend to be the most frequent.
            half = len(self._segments) // 2
            self._segments, self._ids = self._segments[:half], self._ids[:half]
        input_idx = (
            pc.index_in(self._segments, unique_segments).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(unique_segments), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        misses = unique_segments.filter(cache_idx < 0)
        ids = [self._ids]
        cache_idx[cache_idx < 0] = len(self._segments) + np.arange(len(misses))
        for start in range(0, len(misses), SEGMENTS_PER_CALL):
            batch = misses[start : start + SEGMENTS_PER_CALL].to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        self._segments, self._ids = pa.concat_arrays(
            [self._segments, misses]
        ), pa.concat_arrays(ids)
        # Arrow's memory pool would otherwise retain the memory of every old copy of the cache.
        del ids
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_idx)


class SharedTokenizer:
    """A broadcast ``tokenizers`` definition, so executors need no local copy of the file.

    Every segment boundary must also be a pre-token boundary, as is typical for byte-level and
    word-level BPE. Raises ``ValueError`` if a sample text encodes differently when segmented.
    """

    def __init__(self, spark: SparkSession, path: str | Path):
        definition = Path(path).read_text(encoding="utf-8")
        encoder = SegmentEncoder(definition)
        added_tokens = encoder.tokenizer.get_added_tokens_decoder().values()
        sample = TRIAL_TEXT + "".join(
            f"a {token.content} b{token.content}" for token in added_tokens
        )
        texts = w.TextBuffer(pa.array([sample]), b"")
        segmented_ids = (
            encoder.encode(texts, find_segments(texts)).flatten().to_pylist()
        )
        if (
            segmented_ids
            != encoder.tokenizer.encode(sample, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"{path} makes tokens that cross white space or punctuation"
            )
        self.size = encoder.tokenizer.get_vocab_size()
        self._sent = spark.sparkContext.broadcast({"definition": definition})

    def encoder(self) -> SegmentEncoder:
        """Return this worker's encoder, cached in the broadcast value for reuse across tasks."""
        worker_state = self._sent.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = SegmentEncoder(worker_state["definition"])
        return worker_state["encoder"]
