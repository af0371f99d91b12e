"""A generalized suffix automaton: the minimal automaton that recognizes every word n-gram in a set of texts."""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np

from wardscore.llm.ragged import sizes_to_offsets, get_sizes

ROOT, NONE = 0, -1


def to_int32_array(values: np.ndarray) -> array:
    """Convert to an int32 ``array.array`` for fast element access from Python."""
    return array("i", values.astype(np.int32).tobytes())


class SuffixAutomaton:
    """A word-level suffix automaton. Each state represents the n-grams that share the same end positions.

    A state's n-grams are all suffixes of its longest one. ``lengths`` holds that n-gram's length, and ``links`` holds
    the suffix links. There are at most two states and three transitions per input word. Words are mapped to ids and
    transitions are stored in flat arrays sorted by state and word id, for a total of about 30 bytes per word.
    """

    def __init__(self, texts: Iterable[Sequence[bytes]]):
        self._numbers: dict[bytes, int] = {}
        builder = _AutomatonBuilder()
        for words in texts:
            state = ROOT
            for word in words:
                state = builder.extend(
                    state, self._numbers.setdefault(word, len(self._numbers))
                )
        self.links = builder.links
        self.lengths = builder.lengths
        self._starts, self._labels, self._targets = builder.sorted_moves()

    def matches(self, words: Iterable[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` for the longest match ending at each word, if there is one."""
        links = self.links
        lengths = self.lengths
        starts = self._starts
        labels = self._labels
        targets = self._targets
        state = length = 0
        for end, word_id in enumerate(map(self._numbers.get, words), 1):
            if word_id is None:
                state = length = 0
                continue
            while state:
                transition = bisect_left(
                    labels, word_id, starts[state], stop := starts[state + 1]
                )
                if transition < stop and labels[transition] == word_id:
                    break
                state = links[state]
                length = lengths[state]
            else:
                # The root has a transition for every word, so no binary search is needed.
                transition = word_id
            state = targets[transition]
            length += 1
            yield end, length, state

    def windows(self, words: Sequence[bytes], width: int) -> Iterator[int]:
        """Yield the state of each n-gram of ``width`` words. ``words`` must be one of the indexed texts."""
        state = ROOT
        for end, word_id in enumerate(map(self._numbers.get, words), 1):
            state = self._targets[
                bisect_left(
                    self._labels, word_id, self._starts[state], self._starts[state + 1]
                )
            ]
            while self.lengths[self.links[state]] >= width:
                state = self.links[state]
            if end >= width:
                yield state


class _AutomatonBuilder:
    """Builds the automaton incrementally. Most states have one transition, so only extra ones go in a dictionary."""

    def __init__(self):
        self.links = array("i", [NONE])
        self.lengths = array("i", [0])
        self._first_words = array("i", [NONE])
        self._first_targets = array("i", [NONE])
        self._further: dict[int, dict[int, int]] = {}

    def extend(self, last_state: int, word_id: int) -> int:
        """Append ``word_id`` to the longest n-gram of ``last_state`` and return the resulting state."""
        if self._target(last_state, word_id) != NONE:
            return self._exact_target(last_state, word_id)
        new_state = self._add(ROOT, self.lengths[last_state] + 1)
        state = last_state
        while state != NONE and self._target(state, word_id) == NONE:
            self._point(state, word_id, new_state)
            state = self.links[state]
        if state != NONE:
            self.links[new_state] = self._exact_target(state, word_id)
        return new_state

    def sorted_moves(self) -> tuple[array, array, array]:
        """Return the transitions in CSR layout: per-state offsets, word ids and target states."""
        first_states = np.flatnonzero(np.asarray(self._first_words) != NONE)
        extra_transitions = self._further
        states = np.append(
            first_states,
            np.fromiter(extra_transitions, np.int64).repeat(
                get_sizes(extra_transitions.values())
            ),
        )
        extra_word_ids = np.fromiter(
            chain.from_iterable(extra_transitions.values()), np.int32
        )
        extra_targets = np.fromiter(
            chain.from_iterable(
                transitions.values() for transitions in extra_transitions.values()
            ),
            np.int32,
        )
        word_ids = np.append(
            np.asarray(self._first_words)[first_states], extra_word_ids
        )
        targets = np.append(
            np.asarray(self._first_targets)[first_states], extra_targets
        )
        order = np.argsort(states << 32 | word_ids)
        starts = sizes_to_offsets(np.bincount(states, minlength=len(self.links)))
        return (
            to_int32_array(starts),
            to_int32_array(word_ids[order]),
            to_int32_array(targets[order]),
        )

    def _exact_target(self, state: int, word_id: int) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word_id``, cloning a state if needed."""
        target = self._target(state, word_id)
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add(
            self.links[target],
            length,
            self._first_words[target],
            self._first_targets[target],
        )
        if target in self._further:
            self._further[clone] = dict(self._further[target])
        self.links[target] = clone
        while state != NONE and self._target(state, word_id) == target:
            self._point(state, word_id, clone)
            state = self.links[state]
        return clone

    def _target(self, state: int, word_id: int) -> int:
        if self._first_words[state] == word_id:
            return self._first_targets[state]
        return (
            self._further[state].get(word_id, NONE) if state in self._further else NONE
        )

    def _point(self, state: int, word_id: int, target: int) -> None:
        if self._first_words[state] in (NONE, word_id):
            self._first_words[state], self._first_targets[state] = word_id, target
        else:
            self._further.setdefault(state, {})[word_id] = target

    def _add(
        self, link: int, length: int, word_id: int = NONE, target: int = NONE
    ) -> int:
        self.links.append(link)
        self.lengths.append(length)
        self._first_words.append(word_id)
        self._first_targets.append(target)
        return len(self.links) - 1
