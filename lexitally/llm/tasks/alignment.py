"""Sequence alignment and edit distance in linear memory."""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lexitally.tasks.rows import split_by_cost

_DIAGONAL_BATCH_SIZE = 2**15
# Below this many characters per batch, a vectorized step costs more than one step per pair.
_SHORT_TEXT_CHARS = 4096
_MAX_STRIDE = 256
_SENTINEL_CODE_POINT = 0x110000


def longest_common_subsequence(a: Sequence[int], b: Sequence[int]) -> list[int]:
    """Return the positions in ``a`` of a longest common subsequence (LCS) of ``a`` and ``b``."""
    common_items = set(a).intersection(b)
    positions = [position for position, item in enumerate(a) if item in common_items]
    aligned = _hirschberg_align(
        [a[p] for p in positions], [item for item in b if item in common_items]
    )
    return [positions[index] for index in aligned]


def _hirschberg_align(a: list[int], b: list[int]) -> list[int]:
    """Return the positions in ``a`` of an LCS, using Hirschberg's algorithm (1975)."""
    if a == b:
        return list(range(len(a)))
    if len(a) <= 1 or not b:
        return [0] if a and a[0] in b else []
    mid = len(a) // 2
    forward = _lcs_lengths(a[:mid], b)
    backward = _lcs_lengths(a[mid:][::-1], b[::-1])
    split = int(np.argmax(forward + backward[::-1]))
    second_half = _hirschberg_align(a[mid:], b[split:])
    return _hirschberg_align(a[:mid], b[:split]) + [
        mid + index for index in second_half
    ]


def _lcs_lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Return the LCS length of ``a`` with each prefix of ``b``."""
    b_items = np.array(b)
    lengths = np.zeros(len(b) + 1, np.int32)
    for item in a:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (b_items == item))
        )
    return lengths


def pairs_within_edit_distance(
    texts: Sequence[str], left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Return a mask of the index pairs into ``texts`` that are within their own ``max_edits``."""
    is_within = np.zeros(len(left), bool)
    order = np.argsort(max_edits, kind="stable")
    exponents = np.frexp(max_edits[order])[1]
    for group in np.split(order, np.flatnonzero(np.diff(exponents)) + 1):
        for batch in (
            group[chunk]
            for chunk in split_by_cost(max_edits[group] + 1, _DIAGONAL_BATCH_SIZE)
        ):
            text_indices, pair_indices = np.unique(
                np.append(left[batch], right[batch]), return_inverse=True
            )
            batch_texts, pair_indices = [
                texts[i] for i in text_indices.tolist()
            ], pair_indices.reshape(2, -1)
            if (
                np.array(list(map(len, batch_texts)))[pair_indices[0]].sum()
                < _SHORT_TEXT_CHARS
            ):
                pairs = zip(*pair_indices, max_edits[batch].tolist(), strict=True)
                is_within[batch] = [
                    is_within_edit_distance(batch_texts[a], batch_texts[b], limit)
                    for a, b, limit in pairs
                ]
            else:
                is_within[batch] = _ukkonen_check_batch(
                    batch_texts, *pair_indices, max_edits[batch]
                )
    return is_within


def _ukkonen_check_batch(
    texts: list[str], a: np.ndarray, b: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Vectorized :func:`_ukkonen_check` that advances all diagonals of all pairs one edit at a time."""
    lengths = np.array(list(map(len, texts)))
    ends = np.cumsum(lengths + 1) - 1
    chars_a = np.frombuffer(
        " ".join([*texts, " " * _MAX_STRIDE]).encode("utf-32-le"), "<u4"
    ).copy()
    chars_b = chars_a.copy()
    chars_a[ends], chars_b[ends] = _SENTINEL_CODE_POINT, _SENTINEL_CODE_POINT + 1
    windows = [sliding_window_view(chars, _MAX_STRIDE) for chars in (chars_a, chars_b)]
    a, b = np.where(lengths[a] <= lengths[b], [a, b], [b, a])
    starts = ends - lengths
    target_diags = lengths[b] - lengths[a]

    is_within = np.zeros(len(a), bool)
    active = np.flatnonzero(target_diags <= max_edits)
    furthest = starts[a[active], None] - 1
    min_diag = 0
    edits = 0
    while len(active):
        target_diag = target_diags[active]
        edits_left = max_edits[active] - edits
        idx_a = a[active]
        idx_b = b[active]
        prev = np.full((len(active), furthest.shape[1] + 4), -2)
        prev[:, 2:-2] = furthest
        diags = np.arange(
            max(-edits, (target_diag - edits_left).min()),
            min(edits, (target_diag + edits_left).max()) + 1,
        )
        prev = prev[:, diags[0] - min_diag + 1 : diags[-1] - min_diag + 4]
        min_diag = diags[0]
        furthest = np.maximum(np.maximum(prev[:, 1:-1], prev[:, 2:]) + 1, prev[:, :-2])
        offsets = (starts[idx_b] - starts[idx_a])[:, None] + diags
        np.minimum(furthest, ends[idx_a, None], out=furthest)
        np.minimum(furthest, ends[idx_b, None] - offsets, out=furthest)

        pos, offsets = furthest.ravel(), offsets.ravel()
        matching = np.flatnonzero(
            chars_a.take(pos, mode="clip") == chars_b.take(pos + offsets, mode="clip")
        )
        # Chance matches end within a few characters. Longer matches are extended in strides.
        for _ in range(3):
            pos[matching] = current = pos[matching] + 1
            matching = matching[
                chars_a.take(current) == chars_b.take(current + offsets[matching])
            ]
        stride = _MAX_STRIDE // 8
        while len(matching):
            current = pos[matching]
            mismatches = (
                windows[0][current, :stride]
                != windows[1][current + offsets[matching], :stride]
            )
            first_mismatch = mismatches.argmax(axis=1)
            all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
            pos[matching] = current + first_mismatch + stride * all_equal
            matching = matching[all_equal]
            stride = _MAX_STRIDE

        target_col = np.minimum(target_diag, edits) - min_diag
        is_aligned = (target_diag <= edits) & (
            furthest[np.arange(len(active)), target_col] == ends[idx_a]
        )
        is_within[active[is_aligned]] = True
        if not (still_active := ~is_aligned & (edits_left > 0)).all():
            active = active[still_active]
            furthest = furthest[still_active]
        edits += 1
    return is_within


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Return whether the edit distance between ``a`` and ``b`` is at most ``max_edits``."""
    if abs(len(a) - len(b)) > max_edits:
        return False
    # Ukkonen's algorithm is quadratic in the edits. Above this limit, the full DP table is cheaper.
    ukkonen_limit = min(max_edits, isqrt(len(a)) + len(a) // 200)
    if _ukkonen_check(a, b, ukkonen_limit):
        return True
    return ukkonen_limit < max_edits and _myers_edit_distance(a, b) <= max_edits


def _myers_edit_distance(a: str, b: str) -> int:
    """Compute the edit distance using Myers' bit-parallel algorithm (1999).

    The positive and negative vertical deltas of a DP table column are stored as two bit vectors.
    """
    code_points = np.frombuffer(a.encode("utf-32-le"), "<u4")
    char_masks = {
        char: int.from_bytes(
            np.packbits(code_points == ord(char), bitorder="little"), "little"
        )
        for char in set(a).intersection(b)
    }
    mask = (1 << len(a)) - 1
    v_pos, v_neg = mask, 0
    for char in b:
        matches = char_masks.get(char, 0) | v_neg
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches
        h_pos = (v_neg | ((diag_zero | v_pos) ^ mask)) << 1 | 1
        v_pos = ((v_pos & diag_zero) << 1 | ((diag_zero | h_pos) ^ mask)) & mask
        v_neg = h_pos & diag_zero & mask
    return len(b) + v_pos.bit_count() - v_neg.bit_count()


def _ukkonen_check(a: str, b: str, max_edits: int) -> bool:
    """Check that the edit distance is at most ``max_edits``, using Ukkonen's algorithm (1985)."""
    target_diag = len(b) - len(a)
    # For each diagonal (offset of b against a), the furthest position in a at the current edit count.
    furthest = {0: -1}
    for edits in range(max_edits + 1):
        prev, furthest = furthest, {}
        for diag in range(max(-edits, -len(a)), min(edits, len(b)) + 1):
            if abs(target_diag - diag) <= max_edits - edits:
                substitution = prev.get(diag, -1) + 1
                deletion = prev.get(diag + 1, -1) + 1
                pos = min(
                    max(substitution, deletion, prev.get(diag - 1, 0)),
                    len(a),
                    len(b) - diag,
                )
                furthest[diag] = _find_match_end(a, b, pos, diag)
        if furthest.get(target_diag) == len(a):
            return True
    return False


def _find_match_end(a: str, b: str, pos: int, diag: int) -> int:
    step = 1
    while step:
        if pos + step <= len(a) and b.startswith(a[pos : pos + step], pos + diag):
            pos, step = pos + step, 2 * step
        else:
            step //= 2
    return pos
