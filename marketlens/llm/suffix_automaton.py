"""A suffix automaton over several sequences that tells, word by word, what has occurred before."""

from __future__ import annotations


class SuffixAutomaton:
    """Knows every stretch of the sequences added so far; one dictionary of successors for each state."""

    def __init__(self) -> None:
        self.successors: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, sequence: list) -> list[int]:
        """For each place, how many of the symbols up to there also stood together earlier.

        Earlier means in a sequence added before, or ending further left in this one.
        """
        successors, link, length = self.successors, self.link, self.length
        last, seen = 0, []
        for symbol in sequence:
            reached, size = successors[last].get(symbol), length[last] + 1
            if reached is not None:  # all of this sequence so far has occurred
                last = reached if length[reached] == size else self._split(last, symbol, reached)
                seen.append(size)
                continue
            new, state = len(link), last
            successors.append({})
            length.append(size)
            link.append(0)
            while state >= 0 and symbol not in successors[state]:
                successors[state][symbol] = new
                state = link[state]
            if state >= 0:
                reached = successors[state][symbol]
                link[new] = reached if length[reached] == length[state] + 1 else self._split(state, symbol, reached)
            last = new
            seen.append(length[link[new]])
        return seen

    def _split(self, state: int, symbol, reached: int) -> int:
        """A state of its own for the shorter stretches of ``reached``, those that come from ``state``."""
        successors, link = self.successors, self.link
        part = len(link)
        successors.append(successors[reached].copy())
        self.length.append(self.length[state] + 1)
        link.append(link[reached])
        link[reached] = part
        while state >= 0 and successors[state].get(symbol) == reached:
            successors[state][symbol] = part
            state = link[state]
        return part
