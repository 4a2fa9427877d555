"""Token ids from a byte-level BPE tokenizer in the JSON format of the `tokenizers` library."""

import json
import os
import string
from array import array
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orderlake.llm.arrays import concatenate_lists, lengths_to_offsets, utf8_bytes
from orderlake.llm.words import WordCache, cut_words

DEFAULT_FILE = "byte_bpe_50k.json"

# The first bytes of all white space beyond ASCII.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_WORDS_PER_CALL = 64


class ByteBpe:
    """A tokenizer that tasks can carry. Its file is read once, by default from the folder `$TOKENIZER_DIR`.

    With `specials_as_text`, the spelling of a special token in a text is encoded like any other text.
    """

    def __init__(self, path: str | None = None, specials_as_text: bool = False):
        self._json = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text(encoding="utf-8")
        self._specials_as_text = specials_as_text
        settings = json.loads(self._json)
        splitter = settings["pre_tokenizer"] or {}
        added = settings["added_tokens"]
        is_plain = splitter.get("type") == "ByteLevel" and splitter.get(
            "use_regex", True
        )
        looks_around = any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        if (
            not is_plain
            or splitter["add_prefix_space"]
            or settings["normalizer"]
            or looks_around
        ):
            raise ValueError(
                "expected a byte-level tokenizer that neither normalises nor adds or strips spaces"
            )
        self._added = [token["content"].encode() for token in added]
        # The vocabulary spells each byte as one character.
        sizes = {
            index: len(token) for token, index in settings["model"]["vocab"].items()
        }
        sizes |= {
            token["id"]: len(spelling) for token, spelling in zip(added, self._added)
        }
        self._token_bytes = np.array(
            [sizes.get(index, 0) for index in range(max(sizes) + 1)], np.int32
        )

    def token_texts(self) -> list[str]:
        """The text of each id."""
        tokenizer = Tokenizer.from_str(self._json)
        return [
            tokenizer.decode([token], skip_special_tokens=False)
            for token in range(tokenizer.get_vocab_size())
        ]

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """A function from texts to their ids, for use within one task.

        Texts are cut where the tokenizer is sure to cut them too, and each distinct word is encoded once.
        """
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.encode_special_tokens = self._specials_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        between, before = self._sure_cuts()
        token_bytes = self._token_bytes

        def encode_words(words: pa.Array) -> pa.Array:
            # A call costs more than a word, so words are strung together wherever they are sure to be cut apart.
            data, offsets = utf8_bytes(words)
            starts = offsets[:-1]
            continues = (np.diff(offsets) > 1) & before[
                data[starts], data.take(starts + 1, mode="clip")
            ]
            continues[::_WORDS_PER_CALL] = False
            ids = array("i")
            for first, last in pairwise([*starts[~continues].tolist(), len(data)]):
                text = data[first:last].tobytes().decode()
                ids.extend(
                    tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
                )
            ids = np.array(ids, np.int32)
            bounds = np.searchsorted(lengths_to_offsets(token_bytes[ids]), offsets)
            return pa.ListArray.from_arrays(bounds.astype(np.int32), ids)

        ids_of = WordCache(encode_words)

        def encode(texts: pa.Array) -> pa.ListArray:
            words = cut_words(texts, between, before)
            return concatenate_lists(ids_of(words.distinct), words.slots, words.offsets)

        return encode

    def _sure_cuts(self) -> tuple[np.ndarray, np.ndarray]:
        """A word ends at white space or punctuation, and a space belongs to the word after it."""
        alphanumeric = list((string.ascii_letters + string.digits).encode())
        punctuation = list(string.punctuation.encode())
        white_space = list(string.whitespace.encode())
        between, before = np.zeros((2, 256, 256), bool)
        between[np.ix_(alphanumeric + punctuation, white_space)] = True
        between[np.ix_(alphanumeric, punctuation)] = True
        before[ord(" "), ord(" ") + 1 :] = True
        before[ord(" "), _UNICODE_SPACE_LEAD_BYTES] = False
        for token in self._added:
            before[:, token[0]] = False
            for pair in pairwise(token):
                between[pair] = before[pair[1]] = False
        return between, before
