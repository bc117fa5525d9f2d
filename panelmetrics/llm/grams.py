"""Hashes of all grams of a text, and the few that stand for their surroundings."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
PLACE_BITS = np.uint64(24)
#: Positions handled at a time, fewer than ``PLACE_BITS`` can number.
CHUNK = 1 << 20


def lower_table(size: int = 0x600) -> np.ndarray:
    """Code points by code point: letters in lower case, white space as a blank."""
    table = np.arange(size, dtype=np.uint32)
    for code in range(size):
        small = chr(code).lower()
        table[code] = 32 if chr(code).isspace() else ord(small) if len(small) == 1 else code
    return table


LOWER = lower_table()
#: The same for texts whose characters take a byte each.
LOWER_BYTES = LOWER[:256].astype(np.uint8).tobytes()


def folded(text: str) -> np.ndarray:
    """Code points in lower case, with every white space a blank."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.where(codes < len(LOWER), LOWER[np.minimum(codes, len(LOWER) - 1)], codes)


def folded_text(text: str) -> str:
    """The text of ``folded``."""
    try:
        return text.encode("latin-1").translate(LOWER_BYTES).decode("latin-1")
    except UnicodeEncodeError:
        return folded(text).tobytes().decode("utf-32-le", "replace")


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hash of the ``size`` codes from each position on, put
    together from grams whose lengths are powers of two."""
    if len(codes) < size:
        return np.zeros(0, np.uint64)
    whole, done = None, 0
    part, step = codes.astype(np.uint64) + np.uint64(1), 1
    while done < size:
        if size & step:
            # The longer part goes before what there is.
            whole = part if whole is None else part[: len(part) - done] * np.uint64(pow(BASE, done, 1 << 64)) + whole[step:]
            done += step
        if done < size:
            part, step = part[:-step] * np.uint64(pow(BASE, step, 1 << 64)) + part[step:], step * 2
    mixed = whole[: len(codes) - size + 1] * np.uint64(BASE)
    return mixed ^ mixed >> np.uint64(29)


def minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each ``window`` neighbouring hashes, the place of the least one, the
    first among equals.  Equal stretches of text choose equal places."""
    places = np.arange(len(hashes), dtype=np.uint64)
    least = hashes >> PLACE_BITS << PLACE_BITS | places
    step = 1
    while step * 2 <= window:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if step < window:
        least = np.minimum(least[: step - window], least[window - step :])
    return (least & (np.uint64(1) << PLACE_BITS) - np.uint64(1)).astype(np.int64)
