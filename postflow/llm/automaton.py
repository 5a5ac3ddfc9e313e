"""A generalised suffix automaton over sequences of word ids."""

from __future__ import annotations

from collections.abc import Iterable


class SuffixAutomaton:
    """All runs of consecutive words of the added sequences.

    State 0 is the empty run. A state stands for runs that end at the same places; the
    longest has ``length[state]`` words, and ``link[state]`` holds the next shorter ones.
    """

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the runs of ``target`` that fit ``state`` plus ``word`` a state of their own."""
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, sequence: Iterable[int]) -> list[int]:
        """Add one sequence; returns the state of each of its prefixes."""
        last, path = 0, []
        for word in sequence:
            state, target = last, self.next[last].get(word)
            if target is None:
                last = self._state(self.length[last] + 1, {}, 0)
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = last
                    state = self.link[state]
                if state >= 0:
                    target = self.next[state][word]
                    fits = self.length[target] == self.length[state] + 1
                    self.link[last] = target if fits else self._split(state, word, target)
            else:
                fits = self.length[target] == self.length[last] + 1
                last = target if fits else self._split(last, word, target)
            path.append(last)
        return path

    def matches(self, sequence: Iterable[int]) -> Iterable[tuple[int, int]]:
        """For each word, the state and length of the longest known run that ends there."""
        state = length = 0
        for word in sequence:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length
