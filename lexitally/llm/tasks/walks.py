"""Sampling of the CGK edit-distance embedding (Chakraborty, Goldenberg and Koucký, 2016).

At each step, a random walk emits the current character and advances if the random bit for that step
and character is set. All texts share the same bits, so walks misaligned by an edit soon realign,
and the Hamming distance between their outputs reflects the edit distance between the texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, cycle, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexitally.llm.tasks.arrays import split_bytes, lengths_to_offsets

N_WALKS = 4
SAMPLES_PER_WALK = 32
N_SAMPLES = N_WALKS * SAMPLES_PER_WALK
BAND_SAMPLES = 8

# Characters are mapped to symbols 1 to 255. A walk never advances past the end symbol.
_END_SYMBOL = 0
_RANDOM_BIT_PERIOD = 4093
_SWEEP_INTERVAL = 128
_MAX_REPLACEMENTS = 96
# At or below this many active walks, a vectorized step is slower than a scalar step for each.
_MIN_VECTORIZED_LANES = 96


def sample_walks(texts: pa.Array, seed: int) -> pa.Array:
    """Return an ``N_SAMPLES``-byte signature for each non-null text, sampled from its walks.

    Every walk runs to the end of its text. Each byte is a reservoir sample of size one, and all
    texts share the replacement schedule. Sampling is therefore uniform over a walk of any length,
    and two texts sample the same step whenever it lies within both walks. An empty text yields all
    zeros.
    """
    rng = np.random.default_rng(seed)
    random_bits = rng.integers(0, 2, (_RANDOM_BIT_PERIOD, N_WALKS, 256), np.uint8)
    random_bits[:, :, _END_SYMBOL] = 0
    replacements = _draw_replacement_schedule(rng)

    symbols, starts = _encode_symbols(texts)
    samples = np.zeros((len(texts), N_SAMPLES), np.uint8)
    # Use one lane per (walk, text) pair and advance all lanes in lockstep.
    lanes = np.arange(N_WALKS * len(texts))
    positions = np.tile(starts, N_WALKS)
    for step in count():
        if step % _SWEEP_INTERVAL == 0:
            is_active = symbols[positions] != _END_SYMBOL
            lanes = lanes[is_active]
            positions = positions[is_active]
            walks, rows = np.divmod(lanes, len(texts))
            if len(lanes) <= _MIN_VECTORIZED_LANES:
                break
            bit_offsets = 256 * walks
        current_symbols = symbols.take(positions)
        for sample in replacements.get(step, ()):
            is_sampled = (walks == sample // SAMPLES_PER_WALK) & (
                current_symbols != _END_SYMBOL
            )
            samples[rows[is_sampled], sample] = _sample_value(
                current_symbols[is_sampled], step
            )
        positions += random_bits[step % _RANDOM_BIT_PERIOD].take(
            bit_offsets + current_symbols
        )

    # Only the longest texts remain, so finish their walks in a scalar loop.
    for walk in np.unique(walks):
        bit_tables = list(map(bytes, np.roll(random_bits[:, walk], -step, axis=0)))
        sample_steps = _get_sample_steps(replacements, walk, step)
        for row, position in zip(
            rows[walks == walk], positions[walks == walk], strict=True
        ):
            for sample, value in _resume_walk(
                symbols.data, int(position), step, bit_tables, sample_steps
            ):
                samples[row, sample] = value
    return split_bytes(samples.ravel(), N_SAMPLES * np.arange(len(texts) + 1)).cast(
        pa.binary()
    )


def _resume_walk(
    symbols: memoryview,
    position: int,
    step: int,
    bit_tables: list[bytes],
    sample_steps: list[tuple[int, int]],
) -> Iterator[tuple[int, int]]:
    """Resume one walk, yielding (sample, value) at each sampled step until the text ends.

    ``bit_tables[0]`` must hold the random bits for ``step``.
    """
    table_cycle = cycle(bit_tables)
    for sample_step, sample in sample_steps:
        for bits in islice(table_cycle, sample_step - step):
            if not (symbol := symbols[position]):
                return
            position += bits[symbol]
        if symbols[position] == _END_SYMBOL:
            return
        step = sample_step
        yield sample, _sample_value(symbols[position], step)


def _sample_value(symbols: np.ndarray | int, step: int) -> np.ndarray:
    # Mix in the step so that samples from different steps rarely collide.
    return (symbols + np.int64(step)) % 255 + 1


def _get_sample_steps(
    replacements: dict[int, list[int]], walk: int, first_step: int
) -> list[tuple[int, int]]:
    """Return one walk's sorted (step, sample) replacements from ``first_step`` onwards."""
    return sorted(
        (step, sample)
        for step, samples in replacements.items()
        for sample in samples
        if step >= first_step and sample // SAMPLES_PER_WALK == walk
    )


def _draw_replacement_schedule(rng: np.random.Generator) -> dict[int, list[int]]:
    """Map steps to the samples they replace; step t replaces each with probability 1 / (t + 1)."""
    replacements = defaultdict(list)
    for sample, draws in enumerate(1 - rng.random((N_SAMPLES, _MAX_REPLACEMENTS))):
        step = 0
        for draw in draws.tolist():
            replacements[step].append(sample)
            step = int((step + 1) / draw)
    return replacements


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols, with a terminator after each text, and the start offsets."""
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    symbols = np.full(offsets[-1], _END_SYMBOL, np.uint8)
    for text, (start, end) in zip(texts, pairwise(offsets.tolist()), strict=True):
        symbols[start : end - 1] = (
            np.frombuffer(text.as_py().encode("utf-32-le"), "<u4") % 255 + 1
        )
    return symbols, offsets[:-1]
