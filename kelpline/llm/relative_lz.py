"""Relative Lempel-Ziv parsing of one block of words against reference blocks (Kuruppu, Puglisi and Zobel, 2010)."""

from collections.abc import Iterator, Sequence
from itertools import pairwise, repeat

_OOV_SYMBOL = "\0"


def _encode_as_symbols(
    block: Sequence, references: Sequence[Sequence]
) -> tuple[str, str]:
    """Encode each word as a single character so that substring search only matches whole words."""
    symbols = {
        word: chr(code_point) for code_point, word in enumerate(dict.fromkeys(block), 1)
    }
    encoded_references = (
        "".join(map(symbols.get, reference, repeat(_OOV_SYMBOL)))
        for reference in references
    )
    return "".join(map(symbols.get, block)), _OOV_SYMBOL.join(encoded_references)


def _find_match_end(block: str, start: int, reference: str) -> int:
    """Return the end of the longest substring at ``start`` that occurs in the reference, using exponential search."""
    end, step = start, 1
    while end + step <= len(block) and block[start : end + step] in reference:
        end, step = end + step, step * 2
    while step := step // 2:
        if end + step <= len(block) and block[start : end + step] in reference:
            end += step
    return end


def _factorize_greedy(block: str, reference: str) -> Iterator[tuple[int, int]]:
    """Split the block into longest matches from left to right, skipping words absent from the reference."""
    start = 0
    while start < len(block):
        end = _find_match_end(block, start, reference)
        if end > start:
            yield start, end
        start = max(end, start + 1)


def find_long_factors(
    block: Sequence, references: Sequence[Sequence], min_words: int
) -> list[tuple[int, int]]:
    """Return (start, end) spans covering exactly the block's windows of ``min_words`` words found in any reference.

    The greedy parse can split such a window across two factors. The second factor is a longest match, so the window
    ends within it, and it is enough to re-parse from the few possible start positions before each boundary.
    """
    encoded_block, reference = _encode_as_symbols(block, references)
    factors = list(_factorize_greedy(encoded_block, reference))
    spans = [(start, end) for start, end in factors if end - start >= min_words]
    for (left_start, _), (boundary, right_end) in pairwise(factors):
        start = max(left_start, boundary - min_words) + 1
        while start < boundary and start + min_words <= right_end:
            if encoded_block[start : start + min_words] in reference:
                spans.append((start, _find_match_end(encoded_block, start, reference)))
                start = spans[-1][1] - min_words
            start += 1
    return spans
