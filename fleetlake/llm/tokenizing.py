"""Tokenize text with the tokenizers library, caching the token ids of each distinct word per worker."""

import itertools
import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fleetlake.llm import ragged

MEMO_BYTES = 48 << 20
WORDS_PER_STEP = 2000
# Upper bound of the Latin, Greek and Cyrillic letters, none of which combines with an adjacent character.
MAX_PLAIN_CODE_POINT = 0x4FF

# Normalizers and pre-tokenizers known to split at every boundary found by `_word_starts`: those of the byte-level and
# word-level tokenizer families.
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTE_LEVEL_CONFIG, "use_regex": False},
]
_WORDWISE_PIPELINES = (
    (None, {**_BYTE_LEVEL_CONFIG, "use_regex": True}),
    (
        {"type": "Sequence", "normalizers": _WORD_NORMALISERS},
        {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS},
    ),
)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of word starts: spaces or line feeds not preceded by whitespace, letters after such a line feed,
    and commas or periods after a letter."""
    prev1, prev2, prev3 = (np.roll(data, shift) for shift in (1, 2, 3))
    # In UTF-8, non-ASCII whitespace is two bytes with lead byte 0xC2, or three with lead byte 0xE1 to 0xE3.
    may_follow_space = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_space, is_line_feed = (
        (data == ord(separator)) & ~may_follow_space for separator in " \n"
    )
    is_punctuation = (data == ord(",")) | (data == ord("."))
    return (
        is_space
        | is_line_feed
        | (is_letter & np.roll(is_line_feed, 1))
        | (is_punctuation & np.roll(is_letter, 1))
    )


def _supports_wordwise_encoding(definition: dict) -> bool:
    """Return whether the tokenizer definition guarantees that per-word and whole-text encoding give the same ids."""

    def is_within_one_word(token: dict) -> bool:
        content = token["content"]
        # Pad with a letter on each side to also detect boundaries that depend on an adjacent character.
        boundaries = _word_starts(np.frombuffer(f"a{content}a".encode(), np.uint8))
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return not (
            boundaries.any() or is_context_sensitive or re.search(r"\s", content)
        )

    return (
        (definition["normalizer"], definition["pre_tokenizer"]) in _WORDWISE_PIPELINES
        and not definition["model"].get("dropout")
        and all(map(is_within_one_word, definition["added_tokens"]))
    )


class _PlainWordEncoder:
    """Fast path that passes alphabetic words, with an optional leading space, directly to the tokenizer's model.

    For these words the normalizer and pre-tokenizer, which dominate the runtime, reduce to a per-character mapping.
    The mapping is precomputed by running them once on each letter.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        def map_character(prefix: str, character: str) -> str | None:
            text = f"{prefix}{character}a"
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            parts = (
                tokenizer.pre_tokenizer.pre_tokenize_str(text)
                if tokenizer.pre_tokenizer
                else []
            )
            match = (
                re.fullmatch(f"{prefix}(.*)a", parts[0][0]) if len(parts) == 1 else None
            )
            return match and match[1]

        candidates = filter(str.isalpha, map(chr, range(MAX_PLAIN_CODE_POINT + 1)))
        letter_map = {
            letter: mapped
            for letter in candidates
            if (mapped := map_character("a", letter))
        }
        mapped_space = map_character("", " ")
        added_token_chars = (
            set(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        is_safe = (
            letter_map
            and mapped_space is not None
            and not any(chars <= {" ", *letter_map} for chars in added_token_chars)
        )
        self.matches = re.compile(
            f" ?[{''.join(letter_map)}]+" if is_safe else "(?!)"
        ).fullmatch
        self._spelling = str.maketrans({**letter_map, " ": mapped_space})
        self._model = tokenizer.model

    def ids(self, word: str) -> list[int]:
        return [
            token.id for token in self._model.tokenize(word.translate(self._spelling))
        ]


class WordwiseEncoder:
    """Batch encoder that matches the tokenizers library exactly, without special tokens, truncation or padding.

    Byte-level and word-level tokenizers split text before merging, so each word's token ids can be cached and
    concatenated. Falls back to encoding whole texts if the tokenizer definition does not guarantee this.
    """

    def __init__(self, definition: str, dtype: np.dtype) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._plain = _PlainWordEncoder(self._tokenizer)
        self._dtype = dtype
        self._by_words = _supports_wordwise_encoding(json.loads(definition))
        self._forget()

    def _forget(self) -> None:
        # Storing the cache as two Arrow arrays takes a fifth of the memory of a dict.
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def _ids(self, word: str) -> list[int]:
        if self._by_words and self._plain.matches(word):
            return self._plain.ids(word)
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, words: pa.Array) -> None:
        id_chunks = [self._known_ids]
        for start in range(0, len(words), WORDS_PER_STEP):
            ids_per_word = list(
                map(
                    self._ids,
                    ragged.as_objects(
                        words.slice(start, WORDS_PER_STEP).cast(pa.string())
                    ),
                )
            )
            token_ids = np.fromiter(
                itertools.chain.from_iterable(ids_per_word), self._dtype
            )
            id_chunks.append(
                ragged.binary_array(
                    token_ids, ragged.lengths_to_offsets(list(map(len, ids_per_word)))
                )
            )
        self._known_words, self._known_ids = pa.concat_arrays(
            [self._known_words, words]
        ), pa.concat_arrays(id_chunks)

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, first encoding and storing any cache misses."""
        if self._known_words.nbytes + self._known_ids.nbytes > MEMO_BYTES:
            self._forget()
        matches = pc.index_in(self._known_words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
        self._learn(distinct_words.take(misses))
        return self._known_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        data, offsets = ragged.flat_bytes(texts)
        words = ragged.Chunks(data, offsets, _word_starts(data) & self._by_words)
        data, offsets = words.substitute(self._recall(words.distinct))
        return data.view(self._dtype), offsets // self._dtype.itemsize


class DocumentTokenizer:
    """Tokenizer that is broadcast to the executors once and appends an end-of-document id to every document."""

    def __init__(
        self, spark: SparkSession, tokenizer_file: str | Path, end_id: int
    ) -> None:
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._end_id = end_id
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids, with the end id after each text, and the per-text offsets. Call from within a task."""
        # Each worker reuses its copy of the broadcast value across tasks, which preserves the encoder's word cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = WordwiseEncoder(
                worker_state["definition"], self.dtype
            )
        token_ids, offsets = worker_state["encoder"].encode(texts)
        return np.insert(token_ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )
