"""Token ids of text parts that come again and again."""

from __future__ import annotations

from array import array
from collections.abc import Callable

KEPT_PARTS = 1_000_000
KEPT_LENGTH = 64


class KnownIds(dict):
    """Maps parts of texts to their ids as 32-bit numbers in a row.

    ``encode`` turns a list of parts into their ids. Parts not seen yet are encoded
    together. Up to ``most`` parts are kept from one text to the next, none longer
    than ``KEPT_LENGTH``. Two properties of the encoding spare many new parts one of their own:
    with ``any_case`` the case of ASCII letters does not matter, and one of ``ends`` after
    an ASCII letter at the end of a part is encoded apart from the rest.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most: int = KEPT_PARTS,
                 any_case: bool = False, ends: str = ""):
        self.encode, self.most, self.any_case, self.ends = encode, most, any_case, frozenset(ends)

    def join(self, parts: list[str]) -> bytes:
        """The ids of all parts, one after another."""
        if len(self) > self.most:
            self.clear()
        new = [part for part in set(parts) if part not in self]
        if new:
            new += self._learn(new)
        out = b"".join(map(self.__getitem__, parts))
        for part in new:
            if len(part) > KEPT_LENGTH:
                self.pop(part, None)
        return out

    def _learn(self, new: list[str]) -> list[str]:
        """Adds the ids of ``new`` parts; returns what was encoded for them."""
        made = []
        for part in new:
            before = part[-2:-1]
            stem, end = (part[:-1], part[-1]) if part[-1:] in self.ends and before.isascii() and before.isalpha() else (part, "")
            made.append((part, stem.lower() if self.any_case and stem.isascii() and stem.isalpha() else stem, end))
        needed = list({p for _, stem, end in made for p in (stem, end) if p not in self})
        self.update(zip(needed, (array("I", ids).tobytes() for ids in self.encode(needed))))
        for part, stem, end in made:
            self[part] = self[stem] + self[end]
        return needed
