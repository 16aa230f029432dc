"""A word-level suffix automaton: a minimal automaton for matching any substring of a reference."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# Sentinels that never equal a word, marking the start of the reference and the end of each passage.
_OPENING, _CLOSING = 0, 1
_ROOT = 0


class SuffixAutomaton(NamedTuple):
    """The reference's ``symbols``, and each state's ``edges``, ``depth`` and suffix ``link``.

    Because the start sentinel is unique, state ``i`` (the prefix of length ``i``) has a single
    transition, on the next symbol to state ``i + 1``. Only the root and cloned states need a
    transition table, which makes the automaton several times smaller than a standard one.
    """

    symbols: list[bytes | int]
    edges: list[dict | None]
    depth: array
    link: array

    @classmethod
    def of(cls, passages: Iterable[Sequence[bytes]]) -> SuffixAutomaton:
        """Build the automaton online in linear time (Blumer et al., 1985)."""
        symbols = [_OPENING]
        for passage in passages:
            symbols += passage
            symbols.append(_CLOSING)
        depth = list(range(len(symbols) + 1))
        link = [-1] + [_ROOT] * len(symbols)
        edges = [{}] + [None] * len(symbols)

        for last in range(1, len(symbols)):
            symbol, state = symbols[last], link[last]
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last + 1
                state = link[state]
            if state < 0:
                continue
            next_state = edges[state][symbol]
            if depth[next_state] == depth[state] + 1:
                link[last + 1] = next_state
                continue
            clone = len(depth)
            depth.append(depth[state] + 1)
            link.append(link[next_state])
            edges.append(
                dict(edges[next_state] or {symbols[next_state]: next_state + 1})
            )
            while state >= 0 and edges[state][symbol] == next_state:
                edges[state][symbol] = clone
                state = link[state]
            link[next_state] = link[last + 1] = clone
        return cls(symbols, edges, array("i", depth), array("i", link))

    def matches(
        self, words: Sequence[bytes], min_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(start, stop)`` for each maximal span of at least ``min_words`` found in a passage.

        ``match_length`` is the matching statistic: the length of the longest reference substring
        ending at the current position. A match is maximal where that length stops growing.
        """
        symbols, edges, depth, link = self
        state = match_length = 0
        for position, word in enumerate(words):
            transitions = edges[state]
            next_state = (
                (symbols[state] == word and state + 1)
                if transitions is None
                else transitions.get(word)
            )
            if not next_state:
                if match_length >= min_words:
                    yield position - match_length, position
                while state and not next_state:
                    state = link[state]
                    next_state = edges[state].get(word)
                match_length = depth[state]
            if next_state:
                state, match_length = next_state, match_length + 1
        if match_length >= min_words:
            yield len(words) - match_length, len(words)
