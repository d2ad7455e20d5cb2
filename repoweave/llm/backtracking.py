"""Linear-time byte-pair encoding (BPE) of a single word, using longest matches and backtracking.

A token sequence is the byte-pair encoding of its text if and only if every adjacent pair is
*compatible*: encoding the text of just those two tokens returns the same pair. The merges therefore do not
need to be replayed. The encoder greedily takes the longest token that is compatible with the previous one,
and backtracks when there is none.
"""

from collections.abc import Iterable, Mapping
from functools import lru_cache

import ahocorasick

_PAIR_CACHE_SIZE = 1 << 18


class BacktrackingEncoder:
    """BPE encoder for strings in which every character is one base symbol.

    ``symbols`` maps each character to its token id. ``merges`` lists ``(left, right, merged)`` token ids in
    priority order; each token is produced by one merge, listed after the merges that produce its two parts.
    """

    def __init__(
        self, symbols: Mapping[str, int], merges: Iterable[tuple[int, int, int]]
    ):
        token_to_text = {token: symbol for symbol, token in symbols.items()}
        self._rank = dict.fromkeys(token_to_text, -1)
        self._halves: dict[int, tuple[int, int]] = {}
        self._pair_rank: dict[tuple[int, int], int] = {}
        for rank, (left, right, merged) in enumerate(merges):
            # Skip unreachable tokens: a merge never applies if its two parts can never be adjacent.
            if (
                left in token_to_text
                and right in token_to_text
                and self._stay_apart(left, right)
            ):
                token_to_text[merged] = token_to_text[left] + token_to_text[right]
                self._halves[merged] = pair = left, right
                self._rank[merged] = self._pair_rank[pair] = rank

        vocab = {text: token for token, text in token_to_text.items()}
        self._length = {token: len(text) for token, text in token_to_text.items()}
        self._shorter = {
            token: _longest_proper_prefix(text, vocab)
            for token, text in token_to_text.items()
        }
        self._matcher = ahocorasick.Automaton()
        for text, token in vocab.items():
            self._matcher.add_word(text, (len(text) - 1, token))
        self._matcher.make_automaton()
        # A full compatibility table would have billions of entries, so compute and cache pairs on demand.
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, text: str) -> list[int]:
        """Return the token ids that applying the merges in priority order, leftmost first, would produce."""
        text_length = len(text)
        token_lengths = self._length
        prefix_tokens = self._shorter
        is_compatible = self._compatible
        longest_match: list[int | None] = [None] * (text_length + 1)
        for last_index, (offset, token) in self._matcher.iter(text):
            longest_match[last_index - offset] = token

        tokens: list[int] = []
        failed_positions: set[int] = set()
        position, token = 0, longest_match[0]
        while position < text_length:
            if token is None:
                failed_positions.add(position)
                popped_token = tokens.pop()
                position -= token_lengths[popped_token]
                token = prefix_tokens[popped_token]
            elif (end := position + token_lengths[token]) not in failed_positions and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                position, token = end, longest_match[end]
            else:
                token = prefix_tokens[token]
        return tokens

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo both tokens' merges, latest first, and return True if no cross-boundary merge takes priority."""
        rank_limit = float("inf")
        while self._pair_rank.get((left, right), rank_limit) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._halves[left][1]
            elif self._rank[right] >= 0:
                # On a rank tie the leftmost merge applies first, which here is the cross-boundary one.
                rank_limit = self._rank[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False


def _longest_proper_prefix(text: str, vocab: Mapping[str, int]) -> int | None:
    for prefix_length in range(len(text) - 1, 0, -1):
        if text[:prefix_length] in vocab:
            return vocab[text[:prefix_length]]
    return None
