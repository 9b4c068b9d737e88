"""Encode texts as token ids using a `tokenizers` definition file."""

import json
import os
import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clinlake.llm.arrays import lengths_to_offsets
from clinlake.llm.texts import Texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2_048

# Bytes of text to encode per batch.
ENCODED_BYTES = 4 << 20

_REMEMBERED_BYTES = 12 << 20
_WORDS_PER_CALL = 512


class Vocabulary(NamedTuple):
    """A tokenizer's JSON definition, serialised with each task, and its end-of-document id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, path: str | None = None, end_id: int = 0) -> "Vocabulary":
        """Load from a local file, defaulting to the byte-level tokenizer in `$TOKENIZER_DIR`."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        return cls(Path(path).read_text("utf-8"), end_id)

    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )


class Encoder:
    """Per-task tokenizer whose ids match `Tokenizer.encode` without added special tokens.

    Byte-level BPE never merges a word with the following space, and most words in a corpus repeat.
    For such tokenizers, texts are split into words and each distinct word's ids are cached.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.end_id = vocabulary.end_id
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(json.loads(vocabulary.definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the text offsets."""
        encode_fn = self._whole if self._token_bytes is None else self._word_by_word
        ids, offsets = encode_fn(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [self._ids(text or "") for text in texts.to_pylist()]
        return np.concatenate(ids_per_text), lengths_to_offsets(
            [len(ids) for ids in ids_per_text]
        )

    def _word_by_word(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        texts = Texts.of(strings)
        n_cached = len(self._words)
        is_boundary = _find_token_boundaries(texts.data)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.concat_arrays(
            [self._words, Texts(texts.data, boundaries).to_arrow()]
        )
        dict_encoded = words.dictionary_encode()
        self._words = dict_encoded.dictionary
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *self._learn(self._words[n_cached:])]
        )
        ids = self._word_ids.take(dict_encoded.indices[n_cached:])
        offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)]
        return ids.values.to_numpy(), offsets

    def _learn(self, words: pa.Array):
        """Yield batches of per-word token id lists, aligning tokens to words by byte length.

        The tokenizer is faster on a few long strings, so words are concatenated wherever safe.
        """
        for start in range(0, len(words), _WORDS_PER_CALL):
            data, offsets = Texts.of(words[start : start + _WORDS_PER_CALL])
            can_concat = _find_token_boundaries(data)[offsets[1:-1]] & (
                np.diff(offsets[1:]) > 1
            )
            chunks = (
                Texts(data, offsets[~np.pad(can_concat, 1)])
                .to_arrow()
                .cast(pa.large_string())
            )
            ids = self._ids(chunks.to_pylist())
            token_offsets = np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), offsets
            )
            yield pa.LargeListArray.from_arrays(token_offsets, ids)

    def _ids(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))


def _bytes_per_token(definition: dict) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None if words can't be encoded independently."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition.get("added_tokens") or []
    is_plain_byte_bpe = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            re.search("[ .,\n]", t["content"]) or t["lstrip"] or t["rstrip"]
            for t in added_tokens
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
    if not is_plain_byte_bpe:
        return None
    lengths_by_id = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths_by_id |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    lookup_table = np.zeros(max(lengths_by_id) + 1, np.int64)
    lookup_table[list(lengths_by_id)] = list(lengths_by_id.values())
    return lookup_table


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where a text can be split without changing its tokens.

    Splits are safe before a space adjacent to a visible ASCII character, and before a period, comma
    or newline that follows a lowercase letter. The mask has an extra entry for the end of the text.
    """
    is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    is_boundary = np.append((data == 0x20) & (is_visible[:-2] | is_visible[2:]), False)
    is_delimiter = (data == ord(".")) | (data == ord(",")) | (data == ord("\n"))
    is_boundary[1:-1] |= (
        is_delimiter[1:] & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    )
    return is_boundary
