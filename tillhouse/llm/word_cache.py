"""Word-level cache that avoids tokenizing the same word repeatedly.

If no token spans a word boundary, a text's tokens are the concatenation of its words' tokens. Most words in a
corpus are repeats, so only a few percent reach the tokenizer and the rest need only a vectorised copy.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from tillhouse.llm.batches import TokenizedTexts, to_raw_bytes


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in the directory set by the `TOKENIZER_DIR` environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def configure_tokenizer_threads() -> None:
    """Default the tokenizers library's thread count to the task's core count (`spark.task.cpus`)."""
    if task_context := TaskContext.get():
        os.environ.setdefault("RAYON_NUM_THREADS", str(task_context.cpus()))


class WordCache:
    """Caches the int32 values, packed as bytes, that `compute_fn` returns for each word in a batch.

    When full, it evicts the newest entries first (LIFO), because frequent words tend to appear early.
    """

    def __init__(
        self,
        compute_fn: Callable[[list[str]], Iterable[bytes]],
        max_bytes: int = 160 << 20,
    ) -> None:
        self._compute = compute_fn
        self._max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    @staticmethod
    def _cost(word: bytes, value: bytes) -> int:
        return 130 + len(word) + len(value)

    def _values(self, vocabulary: pa.StringArray) -> pa.BinaryArray:
        words = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        values = np.fromiter(map(self._known.get, words), object, len(words))
        misses = np.flatnonzero(np.equal(values, None))
        values[misses] = np.fromiter(
            self._compute([word.decode() for word in words[misses]]),
            object,
            len(misses),
        )
        self._known.update(zip(words[misses], values[misses]))
        self._bytes += sum(map(self._cost, words[misses], values[misses]))
        if self._bytes > self._max_bytes:
            while self._bytes > self._max_bytes * 3 // 4:
                self._bytes -= self._cost(*self._known.popitem())
        return pa.array(values, pa.binary())

    def expand(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the int32 values of all words as a flat array, and each text's offset into it."""
        data, offsets = to_raw_bytes(self._values(words.vocabulary).take(words.codes))
        return data.view(np.int32), offsets[words.offsets] // 4
