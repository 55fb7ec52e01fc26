"""Encode texts as token IDs with a ``tokenizers`` vocabulary, using a cache to avoid re-encoding repeated words."""

import array
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_CACHED_WORDS = 1 << 16
MAX_RARE_WORD_CACHE_BYTES = 32 << 20

_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 64
_PROBE_TEXT = "One  word, then\tanother's:\n42 (Éte) x"
_SEPARATOR = "^"


class RareWordCache:
    """Caches the token IDs of less frequent words in flat arrays, using a fraction of the memory of a dict.

    Words are looked up by hash and then compared in full. Inserts are ignored once the cache reaches ``max_bytes``.
    """

    def __init__(self, max_bytes: int = MAX_RARE_WORD_CACHE_BYTES):
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._hashes = np.empty(0, np.int32)
        self._places = np.empty(0, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(
            part.nbytes for part in (self._words, self._ids, self._hashes, self._places)
        )

    def add(self, ids_by_word: dict[str, bytes]) -> None:
        if self.nbytes >= self._max_bytes:
            return
        order, hashes = _argsort_by_hash(list(ids_by_word))
        insert_indices = self._hashes.searchsorted(hashes)
        self._hashes = np.insert(self._hashes, insert_indices, hashes)
        self._places = np.insert(self._places, insert_indices, len(self._words) + order)
        # Use the system pool, as Arrow's default pool would retain the memory of each replaced array.
        pool = pa.system_memory_pool()
        self._words = pa.concat_arrays(
            [self._words, pa.array(list(ids_by_word), pa.string())], pool
        )
        self._ids = pa.concat_arrays(
            [self._ids, pa.array(list(ids_by_word.values()), pa.binary())], pool
        )

    def get(self, words: list[str]) -> list[bytes | None]:
        """Return the token IDs of each word, or None on a cache miss."""
        token_ids = np.full(len(words), None)
        if len(self._words):
            order, hashes = _argsort_by_hash(words)
            indices = self._places.take(self._hashes.searchsorted(hashes), mode="clip")
            is_hit = np.asarray(
                pc.equal(
                    self._words.take(indices), pa.array(words, pa.string()).take(order)
                )
            )
            token_ids[order[is_hit]] = self._ids.take(indices[is_hit]).to_numpy(
                zero_copy_only=False
            )
        return token_ids.tolist()


class TokenEncoder:
    """Equivalent to ``Tokenizer.encode(text, add_special_tokens=False).ids``, without truncation or padding.

    If a probe text shows that the tokenizer discards whitespace, a text is encoded by concatenating the cached token
    IDs of its words, which is several times faster. The IDs are stored in ``cache``, and evicted entries spill to
    ``archive``. With other tokenizers, each text is encoded directly.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        cache: dict[str, bytes],
        max_cached_words: int = MAX_CACHED_WORDS,
        archive: RareWordCache | None = None,
    ):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._cache = cache
        self._archive = archive or RareWordCache()
        self._max_cached_words = max_cached_words
        self._separator = self._whole(_SEPARATOR)
        self._by_word = bool(self._separator) and self._whole(_PROBE_TEXT) == b"".join(
            map(self._whole, _PROBE_TEXT.split())
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs of each text. Requires at least one text."""
        texts = texts.cast(pa.string())
        if not self._by_word:
            return [
                np.frombuffer(self._whole(text.as_py()), np.uint32) for text in texts
            ]
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids_per_word = pa.array(self._look_up(distinct_words), pa.binary()).take(
            words.indices
        )
        ids_per_text = pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids_per_word), b""
        )
        return [np.frombuffer(ids, np.uint32) for ids in ids_per_text.to_pylist()]

    def _look_up(self, words: list[str]) -> list[bytes]:
        """Look up or encode distinct words. A full cache evicts its newest entries, as frequent words appear early."""
        token_ids = list(map(self._cache.get, words))
        cache_misses = [index for index, ids in enumerate(token_ids) if ids is None]
        for index, ids in zip(
            cache_misses, self._archive.get([words[index] for index in cache_misses])
        ):
            token_ids[index] = ids
        archive_misses = (index for index in cache_misses if token_ids[index] is None)
        while batch_indices := list(itertools.islice(archive_misses, _WORDS_PER_CALL)):
            for index, ids in zip(
                batch_indices, self._each([words[index] for index in batch_indices])
            ):
                token_ids[index] = ids
                if len(words[index]) <= _MAX_CACHED_WORD_LENGTH:
                    self._cache[words[index]] = ids
        if len(self._cache) > self._max_cached_words:
            num_to_evict = len(self._cache) - self._max_cached_words * 3 // 4
            self._archive.add(dict(self._cache.popitem() for _ in range(num_to_evict)))
        return token_ids

    def _each(self, words: list[str]) -> list[bytes]:
        """Encode all words in one call and split on the separator, or one by one if a word contains the separator."""
        parts = self._whole(f" {_SEPARATOR} ".join(words)).split(self._separator)
        if len(parts) == len(words) and not any(len(part) % 4 for part in parts):
            return parts
        return list(map(self._whole, words))

    def _whole(self, text: str) -> bytes:
        return array.array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


def _argsort_by_hash(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the words by hash, and the sorted hashes. Hashes are not stable across processes."""
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.int32)
    order = hashes.argsort()
    return order, hashes[order]
