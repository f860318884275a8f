"""Token ids of whole texts with a byte-level BPE tokenizer file.

Byte-level BPE cuts text into pieces before merging: a space followed by a
non-space opens a piece, and a run of letters ends where the letters end. Ids
of a text are therefore the joined ids of its space-led words, and each
distinct word is merged once per worker process rather than at each
occurrence. Texts with white-space runs around a space, where that rule does
not hold, or that spell out an added token of the vocabulary, are encoded
whole, as are all texts of other kinds of tokenizer.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np

#: Words kept per worker process before the cache starts afresh.
CACHED_WORDS = 800_000
#: Longer words are encoded each time, so that odd texts cannot fill the cache.
CACHED_WORD_CHARS = 48

#: How byte-level vocabularies write a space.
SPACE_LETTER = "\u0120"

_SPACE_INSIDE_RUN = re.compile(r"\s (?:\s|$)")
_ENCODERS: dict[str, "TokenEncoder"] = {}


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> "TokenEncoder":
    """The encoder of this worker process for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TokenEncoder(path)
    return _ENCODERS[path]


class TokenEncoder:
    """Encodes batches of texts as the tokenizer itself does without special tokens."""

    def __init__(self, path: str):
        # Spark runs a task on every core; threads of the library's own would only contend for them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self._added = [t["content"] for t in config.get("added_tokens") or []]
        cut = config.get("pre_tokenizer") or {}
        self._by_word = (
            cut.get("type") == "ByteLevel" and not cut.get("add_prefix_space") and cut.get("use_regex", True)
            and config.get("normalizer") is None and config.get("post_processor") is None
            and not any(" " in token for token in self._added)
        )
        vocabulary = self._tokenizer.get_vocab()
        self._leads = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self._leads[[i for token, i in vocabulary.items() if token.startswith(SPACE_LETTER)]] = True

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of space-led words without white space at their ends, merged as one
        text: only the first id of such a word begins with a space."""
        if not words:
            return []
        raw = self._whole([" " + " ".join(words)])[0]
        cuts = (np.flatnonzero(self._leads[np.frombuffer(raw, dtype="<u4")]) * 4).tolist()
        return [raw[i:j] for i, j in zip(cuts, [*cuts[1:], len(raw)])]

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of new words. A run of letters before a full stop or comma is a
        piece of its own, so its ids are looked up where they are known."""
        stopped = [w for w in words if w[-1:] in (".", ",") and w[:-1].isalpha()]
        plain = words.difference(stopped)
        plain.update(w for w in {w[:-1] for w in stopped} if w not in self._known)
        odd = [w for w in plain if not w or w[0].isspace() or w[-1].isspace()]
        plain = list(plain.difference(odd))
        fresh = dict(zip(plain, self._words(plain)))
        fresh.update(zip(odd, self._whole([" " + w for w in odd])))
        for w in stopped:
            fresh[w] = (fresh.get(w[:-1]) or self._known[w[:-1]]) + self._stops[w[-1]]
        return fresh

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text as little-endian unsigned 32-bit integers; null is empty."""
        if not self._by_word:
            return [np.frombuffer(ids, dtype="<u4") for ids in self._whole([t or "" for t in texts])]
        known = self._known
        if not known or len(known) > CACHED_WORDS:
            known.clear()
            self._stops = dict(zip(".,", self._whole([".", ","])))
        split: list[list[str] | None] = []
        missing: set[str] = set()
        heads: list[str] = []
        for text in texts:
            text = text or ""
            if _SPACE_INSIDE_RUN.search(text) or any(token in text for token in self._added):
                split.append(None)
                heads.append(text)
                continue
            words = text.split(" ")
            heads.append(words[0])
            del words[0]
            split.append(words)
            missing.update(words)
        missing = {w for w in missing if w not in known}
        fresh = self._learn(missing)
        known.update((w, ids) for w, ids in fresh.items() if len(w) <= CACHED_WORD_CHARS)
        long = {w: ids for w, ids in fresh.items() if len(w) > CACHED_WORD_CHARS}
        out = []
        for words, head in zip(split, self._whole(heads)):
            if words:
                if long:
                    head += b"".join([known.get(w) or long[w] for w in words])
                else:
                    head += b"".join(map(known.__getitem__, words))
            out.append(np.frombuffer(head, dtype="<u4"))
        return out
