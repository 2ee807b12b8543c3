"""Token ids of whole texts by a public tokenizer file, with repeated words encoded once."""

from __future__ import annotations

import os
from array import array
from string import punctuation

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hearthbook.functions.shipping import ship_by_value
from hearthbook.llm.storage import worker_state

ship_by_value(__name__)

# Words and parts of words remembered by one Python worker, about 170 bytes each.
# Forgotten words are quickly put together again from their parts.
WORD_LIMIT, PART_LIMIT = 400_000, 600_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Inseparable(Exception):
    """White space before a space: the tokenizer does not split there."""


class Parts(dict):
    """Ids of letters (with or without a space before them), marks or line breaks that a tokenizer encodes on their own."""

    def __init__(self, tokenizer: Tokenizer, lower: bool):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.code = "H" if tokenizer.get_vocab_size() <= 1 << 16 else "I"
        # Characters as the model's vocabulary spells them; a lower-casing tokenizer drops white space.
        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {c: spelled(chr(c).lower() if lower else chr(c))[0][0] for c in range(256)}
        if lower:
            self.letters[32] = ""

    def ids(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, part: str) -> bytes:
        if part.lstrip(" ").isalpha() and max(part) < "\u0100":
            value = array(self.code, [t.id for t in self.model.tokenize(part.translate(self.letters))]).tobytes()
        else:
            value = self.ids(part)
        self[part] = value
        return value


class WordEncoder(dict):
    """Encodes texts to the same ids as the tokenizer gives for the whole text.

    Both supported kinds of tokenizer (byte-level BPE with or without word
    ends) split a text before each space that follows another character, at
    single line breaks and between letters and the marks after them, and encode the parts
    one by one. Words and parts seen before are looked up; as a dictionary,
    the encoder maps words with a space before them to their ids. A text in which white space stands
    before a space, or that holds one of the tokenizer's special tokens, is encoded whole.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        self.lower = '"Lowercase"' in tokenizer.to_str()[:10_000]
        self.parts = Parts(tokenizer, self.lower)
        self.type = np.dtype(self.parts.code)
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    @classmethod
    def shared(cls, path: str) -> WordEncoder:
        """The encoder of this Python worker for a tokenizer file."""
        held = worker_state()
        return held.get(path) or held.setdefault(path, cls(path))

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace():
            raise Inseparable
        value, space = b"", " "
        for line in word.split("\n"):
            stem = line.rstrip(punctuation)
            if not stem.isalpha():
                value = self.parts.ids(" " + word)
                break
            if not space:
                value += self.parts["\n"]
            value += self.parts[space + (stem.lower() if self.lower and stem.isascii() else stem)]
            if len(stem) < len(line):
                value += self.parts[line[len(stem):]]
            space = ""
        self[word] = value
        return value

    def whole(self, text: str) -> np.ndarray:
        return np.frombuffer(self.parts.ids(text), self.type)

    def ids(self, text: str) -> np.ndarray:
        first, *rest = text.split(" ")
        if not rest or first[-1:].isspace() or any(token in text for token in self.special):
            return self.whole(text)
        if len(self) > WORD_LIMIT:
            self.clear()
        if len(self.parts) > PART_LIMIT:
            self.parts.clear()
        last = rest.pop()
        try:
            middle = b"".join(map(self.__getitem__, rest))
        except Inseparable:
            return self.whole(text)
        return np.frombuffer(self.parts.ids(first) + middle + self.parts.ids(" " + last), self.type)
