"""Front coding and LCP-aware merging of sorted byte strings (Bingmann, Sanders and Schimek, 2020).

Each sorted run has an LCP array: the length of each string's longest common prefix with its predecessor (0 for the
first string).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the length of the longest common prefix of two strings, assuming the first ``known`` bytes match."""
    end = min(len(one), len(other))
    for position in range(known, min(known + 4, end)):
        if one[position] != other[position]:
            return position
    diff_bits = int.from_bytes(one[known:end]) ^ int.from_bytes(other[known:end])
    return end - (diff_bits.bit_length() + 7) // 8


def compute_lcp_array(run: Sequence[bytes]) -> list[int]:
    return list(map(common_prefix, [b"", *run], run))


def front_encode(run: Sequence[bytes], lcps: Sequence[int]) -> bytes:
    """Concatenate the strings, omitting the prefix each one shares with its predecessor."""
    return b"".join([string[lcp:] for string, lcp in zip(run, lcps)])


def front_decode(
    suffixes: bytes, lcps: Sequence[int], sizes: Sequence[int]
) -> list[bytes]:
    run, string, start = [], b"", 0
    for lcp, size in zip(lcps, sizes):
        end = start + size - lcp
        string = string[:lcp] + suffixes[start:end]
        run.append(string)
        start = end
    return run


def merge_runs(
    strings: Sequence[bytes], lcps: Sequence[int], run_sizes: Sequence[int]
) -> tuple[list, list]:
    """Merge concatenated sorted runs, returning the string indices in sorted order and the merged LCP array.

    Each node of the loser tree stores the LCP of its loser with the string that beat it. Along the previous winner's
    path to the root, that is the string just emitted, whose LCP with the next string in its run is also known.
    Of two candidates, the one with the longer LCP sorts first. Bytes are compared only when the LCPs are equal,
    starting at that offset.
    """
    run_offsets = [0, *accumulate(run_sizes)]
    num_leaves = 1 << max(len(run_sizes) - 1, 0).bit_length()
    # An exhausted run is represented by None with a sentinel LCP of -1, so it loses every comparison.
    winners = [None] * num_leaves + [
        start if size else None for start, size in zip(run_offsets, run_sizes)
    ]
    winners += [None] * (2 * num_leaves - len(winners))
    losers = [None] * num_leaves
    loser_lcps = [-1] * num_leaves
    for node in range(num_leaves - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        if left is None or right is None:
            winners[node] = right if left is None else left
        else:
            lcp = loser_lcps[node] = common_prefix(strings[left], strings[right])
            in_order = strings[left][lcp : lcp + 1] <= strings[right][lcp : lcp + 1]
            winners[node], losers[node] = (left, right) if in_order else (right, left)

    paths_to_root = [
        [(num_leaves + run) >> level for level in range(1, num_leaves.bit_length())]
        for run in range(len(run_sizes))
    ]
    run_ids = [run for run, size in enumerate(run_sizes) for _ in range(size)]
    sorted_indices, merged_lcps = [], []
    winner, winner_lcp = winners[1], 0
    while winner is not None:
        sorted_indices.append(winner)
        merged_lcps.append(winner_lcp)
        run = run_ids[winner]
        winner, winner_lcp = (
            (winner + 1, lcps[winner + 1])
            if winner + 1 < run_offsets[run + 1]
            else (None, -1)
        )
        for node in paths_to_root[run]:
            loser_lcp = loser_lcps[node]
            if loser_lcp > winner_lcp:
                winner, losers[node], winner_lcp, loser_lcps[node] = (
                    losers[node],
                    winner,
                    loser_lcp,
                    winner_lcp,
                )
            elif loser_lcp == winner_lcp >= 0:
                left = strings[winner]
                right = strings[losers[node]]
                lcp = loser_lcps[node] = common_prefix(left, right, winner_lcp)
                if right[lcp : lcp + 1] < left[lcp : lcp + 1]:
                    winner, losers[node] = losers[node], winner
    return sorted_indices, merged_lcps
