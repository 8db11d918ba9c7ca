"""Token ids of texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

from classpulse.llm.text_hashing import NOT_SPACE, spans

#: Words kept before the memory of known words starts afresh.
REMEMBERED = 600_000
#: Bytes that are looked at together.
CHUNK = 1 << 20
#: New words that are encoded as one text.
TOGETHER = 500

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
#: ASCII signs besides the apostrophe, which may begin a token with letters.
_SIGN = np.zeros(256, dtype=bool)
_SIGN[33:48] = _SIGN[58:65] = _SIGN[91:97] = _SIGN[123:127] = True
_SIGN[39] = False


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer whose tokens cross neither white space nor the end of a run of letters.

    Words are found and hashed for many texts at once; only words that are new
    to the worker go through the tokenizer.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.last[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True

    def _forget(self) -> None:
        """Know no words: sorted hashes, the place and number of each word's ids, and the ids of all."""
        self.known = np.zeros(0, dtype=np.uint64)
        self.place = self.size = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype="<u4")

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4") for x in found]

    def _new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place and number of the ids of words without white space, and the ids.

        Words of letters are encoded together and parted at their last tokens.
        """
        place, size = np.zeros((2, len(words)), dtype=np.int64)
        letters = np.fromiter((w.isalpha() for w in words), dtype=bool, count=len(words))
        rest, out, total = [np.flatnonzero(~letters)], [], 0
        together = np.flatnonzero(letters)
        for at in range(0, len(together), TOGETHER):
            part = together[at : at + TOGETHER]
            ids = self._plain([" ".join([words[i] for i in part.tolist()])])[0]
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) != len(part):
                rest.append(part)
                continue
            size[part] = np.diff(ends, prepend=0)
            place[part] = total + ends - size[part]
            out.append(ids)
            total += len(ids)
        alone = np.concatenate(rest)
        found = self._plain([words[i] for i in alone.tolist()])
        size[alone] = [len(x) for x in found]
        place[alone] = total + np.cumsum(size[alone]) - size[alone]
        return place, size, np.concatenate([*out, *found])

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for NULL."""
        held, size = [], 0
        for text in texts:
            # Special tokens keep their case, so texts that may have one are encoded whole.
            data = None if "<|" in (text or "") else (text or "").encode("utf-8", "replace")
            if data is None or len(data) > 8 * CHUNK or size + len(data) > CHUNK:
                yield from self._chunk(held)
                held, size = [], 0
            if data is None or len(data) > 8 * CHUNK:
                yield self._plain([text])[0].tobytes()
            else:
                held.append(data)
                size += len(data) + 1
        yield from self._chunk(held)

    def _chunk(self, texts: list[bytes]) -> Iterator[bytes]:
        raw = b"\n".join(texts)
        data = np.frombuffer(raw, dtype=np.uint8)
        inside = NOT_SPACE[data]
        before = np.concatenate(([False], inside[:-1])) if len(data) else inside
        after = np.concatenate((inside[1:], [False])) if len(data) else inside
        # Signs that end a word are a word of their own behind a letter.
        edge = np.flatnonzero(np.diff(_SIGN[data], prepend=False, append=False))
        first, end = edge[::2], edge[1::2]
        mark = np.zeros(len(data) + 1, dtype=bool)
        mark[first[(first > 0) & _LETTER[data[first - 1]] & ~after[end - 1]]] = True
        mark = mark[:-1]
        start = np.flatnonzero(inside & (~before | mark))
        if not len(start):
            yield from (b"" for _ in texts)
            return
        ends = inside & ~after
        ends[:-1] |= mark[1:]
        end = np.flatnonzero(ends) + 1
        hashes, first, word = np.unique(spans(data, start, end), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(self.known[np.minimum(at, len(self.known) - 1)] != hashes) if len(self.known) else np.arange(len(hashes))
        if len(new):
            spelt = [raw[a:b] for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())]
            place, size, ids = self._new([w.decode("utf-8").lower() if w.isascii() else w.decode("utf-8") for w in spelt])
            self.known = np.insert(self.known, at[new], hashes[new])
            self.place = np.insert(self.place, at[new], place + len(self.ids))
            self.size = np.insert(self.size, at[new], size)
            self.ids = np.concatenate([self.ids, ids])
            at = np.searchsorted(self.known, hashes)
        sizes, offsets = self.size[at], self.place[at]
        n = sizes[word]
        total = np.cumsum(n)
        flat = self.ids[np.arange(total[-1]) + np.repeat(offsets[word] - (total - n), n)]
        bounds = np.cumsum([len(t) + 1 for t in texts])
        cuts = np.concatenate(([0], total))[np.searchsorted(start, bounds)]
        at = 0
        for cut in cuts.tolist():
            yield flat[at:cut].tobytes()
            at = cut


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for the tokenizer file ``path``."""
    return WordEncoder(path)
