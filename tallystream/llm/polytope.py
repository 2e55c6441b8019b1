"""Cross-polytope hashes of unit vectors after fast pseudo-random rotations."""

from __future__ import annotations

import numpy as np


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row, scaled to keep lengths."""
    rows, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(rows, -1, 2, step)
        x = np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), axis=2)
        step *= 2
    return x.reshape(rows, width) / np.sqrt(width)


def codes(unit: np.ndarray, tables: int, hashes: int, probes: int, seed: int) -> np.ndarray:
    """For each vector and table, ``probes`` bucket codes, the likeliest first.

    One hash is the nearest signed axis after three rounds of random signs and a
    Hadamard transform.  A code joins ``hashes`` of them; the further probes
    replace one hash by the second-nearest axis, smallest loss first.
    """
    rows, dims = unit.shape
    width = max(2, 1 << (dims - 1).bit_length())
    padded = np.zeros((rows, width), np.float32)
    padded[:, :dims] = unit
    signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), (tables, hashes, 3, width))
    out = np.empty((rows, tables, probes), np.int64)
    row = np.arange(rows)
    for t in range(tables):
        best = np.empty((rows, hashes), np.int64)
        second, loss = best.copy(), np.empty((rows, hashes), np.float32)
        for h in range(hashes):
            x = padded
            for sign in signs[t, h]:
                x = hadamard(x * sign)
            size = np.abs(x)
            for axis in (best, second):
                axis[:, h] = size.argmax(1)
                top = size[row, axis[:, h]]
                if axis is best:
                    loss[:, h] = top
                else:
                    loss[:, h] -= top
                size[row, axis[:, h]] = -1
                axis[:, h] = 2 * axis[:, h] + (x[row, axis[:, h]] < 0)
        place = (2 * width) ** np.arange(hashes)
        out[:, t, 0] = best @ place
        order = loss.argsort(1)
        for p in range(1, probes):
            h = order[:, p - 1]
            out[:, t, p] = out[:, t, 0] + (second[row, h] - best[row, h]) * place[h]
    return out
