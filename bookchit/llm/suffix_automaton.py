"""A generalised suffix automaton that recognises every substring of a set of token sequences."""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from bookchit.llm.batches import lengths_to_offsets

ROOT = 0
_NONE = -1


class SuffixAutomaton:
    """A suffix automaton over non-negative token ids, stored in five flat int32 arrays.

    There are at most two states per input token. Each state represents the substrings that share the same end
    positions. ``longest`` is the length of the longest one, and ``link`` is the suffix link: the state of their longest
    suffix that also ends at other positions. A state's transitions are stored contiguously, sorted by token.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        builder = _Builder()
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = builder.extend(state, token)
        self.link = np.asarray(builder.link)
        self.longest = np.asarray(builder.longest)
        self._first_move, self._tokens, self._targets = builder.take_moves()

    def matches(
        self, tokens: Iterable[int], max_length: int | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token, capped at ``max_length``."""
        arrays = self._first_move, self._tokens, self._targets, self.link, self.longest
        offsets, labels, targets, link, longest = map(memoryview, arrays)
        state = length = 0
        for token in tokens:
            while True:
                transition = bisect_left(
                    labels, token, offsets[state], end := offsets[state + 1]
                )
                if transition < end and labels[transition] == token:
                    state, length = targets[transition], length + 1
                    break
                if state == ROOT:
                    break
                state = link[state]
                length = longest[state]
            if max_length is not None and length > max_length:
                length = max_length
                if longest[link[state]] >= max_length:
                    state = link[state]
            yield state, length

    def nearest_among(self, marked: np.ndarray) -> np.ndarray:
        """Return each state's nearest ``marked`` suffix-link ancestor (including itself), or the root if it has none."""
        nearest = self.link.copy()
        nearest[marked], nearest[ROOT] = marked, ROOT
        while not np.array_equal(nearest, ancestors := nearest[nearest]):
            nearest = ancestors
        return nearest


class _Builder:
    """Online construction (Blumer et al., 1985). Most states have one transition, so only extra ones go in a dict."""

    def __init__(self):
        self.link, self.longest, self._token, self._target = (
            array("i", [initial]) for initial in (_NONE, 0, _NONE, _NONE)
        )
        self._more: dict[int, dict[int, int]] = {}

    def extend(self, last_state: int, token: int) -> int:
        """Append ``token`` to the sequence ending at ``last_state`` and return the resulting state."""
        if self._move(last_state, token) != _NONE:
            return self._exact_successor(last_state, token)
        new_state = self._add_state(ROOT, self.longest[last_state] + 1, _NONE, _NONE)
        state = last_state
        while state != _NONE and self._move(state, token) == _NONE:
            self._set_move(state, token, new_state)
            state = self.link[state]
        if state != _NONE:
            self.link[new_state] = self._exact_successor(state, token)
        return new_state

    def take_moves(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the transitions in CSR layout: per-state offsets, tokens and targets. This consumes the builder."""
        has_transition = np.asarray(self._token) != _NONE
        counts = has_transition.astype(np.int32)
        counts[list(self._more)] += np.fromiter(map(len, self._more.values()), np.int32)
        offsets = lengths_to_offsets(counts).astype(np.int32)
        tokens, targets = (
            np.repeat(np.asarray(values), counts)
            for values in (self._token, self._target)
        )
        while self._more:
            state, transitions = self._more.popitem()
            state_slice = slice(offsets[state], offsets[state + 1])
            sorted_transitions = sorted(
                chain(transitions.items(), [(self._token[state], self._target[state])])
            )
            tokens[state_slice], targets[state_slice] = zip(
                *sorted_transitions, strict=True
            )
        return offsets, tokens, targets

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning the target if needed."""
        target = self._move(state, token)
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.link[target],
            self.longest[state] + 1,
            self._token[target],
            self._target[target],
        )
        if target in self._more:
            self._more[clone] = dict(self._more[target])
        self.link[target] = clone
        while state != _NONE and self._move(state, token) == target:
            self._set_move(state, token, clone)
            state = self.link[state]
        return clone

    def _move(self, state: int, token: int) -> int:
        if self._token[state] == token:
            return self._target[state]
        return self._more[state].get(token, _NONE) if state in self._more else _NONE

    def _set_move(self, state: int, token: int, target: int) -> None:
        if self._token[state] in (_NONE, token):
            self._token[state], self._target[state] = token, target
        else:
            self._more.setdefault(state, {})[token] = target

    def _add_state(self, link: int, longest: int, token: int, target: int) -> int:
        self.link.append(link)
        self.longest.append(longest)
        self._token.append(token)
        self._target.append(target)
        return len(self.link) - 1
