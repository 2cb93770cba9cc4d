"""Tokenise texts word by word, remembering the ids of words met before."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Remembered words are dropped beyond this count, to bound memory.
MAX_WORDS = 250_000
#: Longer words are encoded each time instead of being remembered.
MAX_WORD_CHARS = 40


def _wide(word: str) -> bool:
    """Whether white space besides the one before it touches a word, so that pieces may begin elsewhere."""
    core = word[1:] if word[:1] == "\n" else word
    return not word or core[:1].isspace() or core[-1:].isspace()


class WordCache:
    """Token ids of whole texts for byte-level tokenisers that cut at a space or line break.

    A space or line break between visible characters always begins a piece, so a text without wider
    gaps falls into words whose ids don't depend on their neighbours. ``pack_words`` gets new words,
    each with the space or line break before it; ``pack_texts`` gets beginnings of texts and whole
    texts with wider gaps. Both return the ids of each as bytes, which ``kind`` describes.
    """

    def __init__(self, pack_texts: Callable[[list[str]], list[bytes]], pack_words: Callable[[list[str]], list[bytes]],
                 kind: str = "<u4"):
        self.pack_texts, self.pack_words, self.kind = pack_texts, pack_words, np.dtype(kind)
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. A word is known by its letters alone after a space, and with the
        line break before it otherwise. Arrow splits the texts and numbers their distinct words."""
        words = self.words
        whole = np.array(["\n\n" in text or " \n" in text or "\n " in text for text in texts], bool)
        split = pc.split_pattern(pa.array(["" if x else text.replace("\n", " \n") for x, text in zip(whole, texts)], pa.string()), " ")
        coded = split.flatten().dictionary_encode()
        names, codes = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().astype(np.int64)
        firsts = split.offsets.to_numpy()[:-1]
        starts = [names[code] for code in codes[firsts].tolist()]
        codes[firsts] = len(names)
        follows = np.zeros(len(names) + 1, bool)
        follows[codes] = True
        new = [i for i in np.flatnonzero(follows[:-1]).tolist() if names[i] not in words]
        gaps = [i for i in new if _wide(names[i])]
        if gaps:
            follows[:] = False
            follows[gaps] = True
            whole[np.searchsorted(firsts, np.flatnonzero(follows[codes]), "right") - 1] = True
            new = [i for i in new if not follows[i]]
        new = [names[i] for i in new]
        words.update(zip(new, self.pack_words([word if word[0] == "\n" else " " + word for word in new])))

        # Every word and every beginning of a text is a unit; texts are gathered from the units' ids.
        units = [words.get(name, b"") for name in names]
        units += [b"", *self.pack_texts([text if x else start for x, text, start in zip(whole, texts, starts)])]
        texts_of = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
        codes[whole[texts_of]] = len(names)
        codes[firsts] = len(names) + 1 + np.arange(len(texts))
        sizes = np.fromiter(map(len, units), np.int64, len(units)) // self.kind.itemsize
        begins, counts = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
        ends = np.cumsum(counts)
        places = np.repeat(begins - ends + counts, counts) + np.arange(counts.sum())
        ids = np.frombuffer(b"".join(units), self.kind)[places].tobytes()
        if len(words) > MAX_WORDS:
            words.clear()
        for word in new:
            if len(word) > MAX_WORD_CHARS:
                words.pop(word, None)
        borders = (np.concatenate([[0], ends])[split.offsets.to_numpy()] * self.kind.itemsize).tolist()
        return [ids[start:end] for start, end in zip(borders, borders[1:])]
