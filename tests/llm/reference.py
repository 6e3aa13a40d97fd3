"""Plain Python versions of what the corpus operators compute, for small inputs."""

from __future__ import annotations

import re


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def overlap(text: str | None, items: list[tuple], window: int = 13) -> tuple[int, int, list[str]]:
    """Words, hit words and ids of the items found in a text."""
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        parts = words(item)
        size = min(window, len(parts))
        known = {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in known:
                hit.update(range(i, i + size))
                found.add(item_id)
    return len(own), len(hit), sorted(str(i) for i in found if i is not None)


def shingles(text: str | None, length: int = 5) -> set[tuple]:
    own = words(text)
    return {tuple(own[i:i + length]) for i in range(max(1, len(own) - length + 1))} if own else set()
