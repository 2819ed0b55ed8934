"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive sketch for sets.

Each element generates an increasing sequence of exponentially spaced points, assigned to random registers.
A register stores the truncated logarithm of its minimum point. The probability that two sets match in a
register approximates their Jaccard similarity, and the sketch of a union is the register-wise maximum.
"""

import numpy as np

from millwright.llm.arrays import splitmix64_mix

REGISTER_TYPE = np.dtype("<u2")
# With this base and rate, 16-bit registers cover sets of 1 to 10^18 elements.
BASE = 1.001
RATE = 20.0
POINTS_PER_STEP = 1 << 16
STREAM_INCREMENT = np.uint64(0x9E3779B97F4A7C15)


def sketch_sets(
    elements: np.ndarray, set_ids: np.ndarray, n_sets: int, n_registers: int
) -> np.ndarray:
    """Build one row of registers per set from 64-bit `elements` and their `set_ids`.

    Sampling stops for an element once its points exceed every register minimum of its set.
    The sketch of an empty set is all zeros.
    """
    minima = np.full((n_sets, n_registers), np.inf)
    last_points, n_drawn = np.zeros(len(elements)), 0
    while len(elements):
        n_draws = min(max(POINTS_PER_STEP // len(elements), 1), n_registers)
        draws = splitmix64_mix(
            np.arange(n_drawn, n_drawn + n_draws, dtype=np.uint64)[:, None]
            * STREAM_INCREMENT
            + elements
        )
        gaps = -np.log(((draws >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40)
        registers = (draws & np.uint64(0xFFFFFF)).view(np.int64) * n_registers >> 24
        gaps[0] += last_points
        points = np.cumsum(gaps, axis=0) if n_draws > 1 else gaps
        np.minimum.at(
            minima.reshape(-1),
            (set_ids * n_registers + registers).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        n_drawn = n_drawn + n_draws
    levels = np.floor(1 - np.log(minima / (RATE * n_registers)) / np.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def estimate_pairwise_jaccard(sketches: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity of each pair of non-empty sets from their sketches and sizes.

    Let u and v be the two set sizes as fractions of their sum. As the base approaches 1, a register is
    greater, smaller or equal with probability u - vJ, v - uJ and J respectively. The result is the
    maximum-likelihood estimate, the root of that likelihood's derivative.
    """
    n_registers = sketches.shape[1]
    blocks = [
        sketches[start : start + 16, None] for start in range(0, len(sketches), 16)
    ]
    n_greater = np.concatenate(
        [(block > sketches).sum(axis=2, dtype=np.uint16) for block in blocks]
    ).astype(float)
    u = sizes[:, None] / (sizes[:, None] + sizes)
    uv = u * u.T
    u_term = u * u * (n_registers - n_greater)
    return (
        u_term
        + u_term.T
        - np.sqrt((u_term - u_term.T) ** 2 + 4 * n_greater * n_greater.T * uv * uv)
    ) / (2 * n_registers * uv)
