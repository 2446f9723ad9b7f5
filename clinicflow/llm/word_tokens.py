"""Token ids of whole texts from a ``tokenizer.json`` whose tokens never cross white space.

The library that reads these files takes most of its time to normalise and split
texts. Here each different word goes through it once and the ids are remembered, so
the ids are the library's own and the cost falls with every repeated word.
"""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clinicflow.llm.text_blocks import spans

#: Different words whose ids a worker keeps; it starts afresh beyond that.
CACHED_WORDS = 1_000_000
#: The pre-tokenizer always cuts here, so a word is the same with and without the sign behind it.
SIGN_AFTER_LETTER = r"([A-Za-z0-9])([.,;:!?])"
#: Words handed to the tokenizer at once.
CALL_WORDS = 50_000


def reads_words_alone(description: str) -> bool:
    """Whether a tokenizer drops white space and splits there, so that words can be encoded alone."""
    saved = json.loads(description)
    steps = (saved["pre_tokenizer"] or {}).get("pretokenizers") or [saved["pre_tokenizer"] or {}]
    pattern = steps[0].get("pattern", {}).get("Regex", "")
    takes_space = pattern.replace(r"[^\s", "[^").count(r"\s") or " " in pattern
    special = any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in saved["added_tokens"])
    letters_alone = r"[\p{L}]+" in pattern and r"[^\s\p{L}\p{N}]+" in pattern
    drops = steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed" and steps[0].get("invert")
    return bool(drops and letters_alone and not takes_space and not special)


class WordTokenizer:
    """Encodes columns of texts; ``description`` is the content of the ``tokenizer.json`` file."""

    def __init__(self, description: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        ids, ends = [self.ids], [self.ends]
        for first in range(0, len(words), CALL_WORDS):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words[first : first + CALL_WORDS], add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())))
            ends.append(ends[-1][-1] + np.cumsum(lengths))
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        self.ids, self.ends = np.concatenate(ids), np.concatenate(ends)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, and each text's number of ids; null counts as empty."""
        if len(self.numbers) > CACHED_WORDS:
            self._forget()
        texts = pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), SIGN_AFTER_LETTER, r"\1 \2")
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        different = coded.dictionary.to_pylist()
        self._learn([w for w in different if w not in self.numbers])
        numbers = np.fromiter(map(self.numbers.__getitem__, different), np.int64, len(different))
        numbers = numbers[coded.indices.to_numpy()] if len(coded) else np.empty(0, np.int64)
        lengths = self.ends[numbers + 1] - self.ends[numbers]
        total = np.concatenate(([0], np.cumsum(lengths)))
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        return self.ids[spans(self.ends[numbers], lengths)], np.diff(total[bounds])
