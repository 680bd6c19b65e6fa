"""A generalised suffix automaton over multiple token sequences (Blumer et al., 1987)."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every substring of the given token sequences.

    Each state represents the substrings that share a set of end positions. ``longest`` is the length
    of its longest substring, ``link`` is its suffix link (the state of the longest suffix with more
    end positions), and ``ends`` lists its end positions as (sequence index, last token index) pairs.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.longest = [0]
        self.link = [-1]
        prefixes = []
        for sequence_index, sequence in enumerate(sequences):
            state = 0
            for position, token in enumerate(sequence):
                state = self._extend(state, token)
                prefixes.append((state, (sequence_index, position)))
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state, end_position in prefixes:
            while state > 0:
                self.ends[state].append(end_position)
                state = self.link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            state = self.moves[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def _extend(self, last: int, token: int) -> int:
        """Extend the longest substring of state ``last`` by ``token`` and return the resulting state."""
        if token in self.moves[last]:
            return self._solid_target(last, token)
        new_state = self._add({}, self.longest[last] + 1, 0)
        while last >= 0 and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._solid_target(last, token)
        return new_state

    def _solid_target(self, state: int, token: int) -> int:
        """Return a transition's target state, or a clone if it also represents longer substrings."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.longest[state] + 1, self.link[target]
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add(
        self, transitions: dict[int, int], max_length: int, suffix_link: int
    ) -> int:
        self.moves.append(transitions)
        self.longest.append(max_length)
        self.link.append(suffix_link)
        return len(self.moves) - 1
