"""Token ids of texts that are put together from the ids of their words."""

from __future__ import annotations

from collections.abc import Callable
from struct import pack

#: Words after which a new generation begins; the one before it is kept as well.
REMEMBERED_WORDS = 100_000
#: New words handed to the tokenizer at once.
BATCH_WORDS = 10_000


class WordIds:
    """Encodes each distinct word once and joins the ids, as little-endian 32-bit numbers.

    Right for tokenizers whose tokens never reach across the places where the
    caller cuts its texts.  Most distinct words come only once, so the ids of two
    generations of words are kept: a word that comes again moves to the newer one,
    and the others are dropped with the older one.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]) -> None:
        self.encode_words, self.known, self.older = encode, {}, {}

    def encode(self, documents: list[list[str]]) -> list[bytes]:
        """The ids of each document, given as its words."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
        missing = set().union(*documents).difference(self.known)
        again = missing.intersection(self.older)
        self.known.update((word, self.older[word]) for word in again)
        new = list(missing - again)
        for start in range(0, len(new), BATCH_WORDS):
            part = new[start : start + BATCH_WORDS]
            self.known.update((word, pack(f"<{len(ids)}I", *ids)) for word, ids in zip(part, self.encode_words(part)))
        return [b"".join(map(self.known.__getitem__, words)) for words in documents]
