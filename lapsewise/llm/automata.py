"""Deterministic finite automata (DFAs) over bytes, compiled from regular expressions.

Patterns are combined into one NFA, converted to a DFA by subset construction and minimised by
partition refinement. The result is a transition table with a row per state and a column per byte
class, so each step costs one lookup regardless of the number of patterns.

A pattern is ASCII text in Python's syntax: literals, character classes, groups, alternation, greedy
quantifiers and the flags ``i`` and ``s``. It is matched against UTF-8, where a negated class or a
dot matches one byte. Anchors, lookarounds and backreferences are rejected.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from re import _constants as syntax
from re import _parser

import numpy as np

MAX_STATES = 50_000
LANES = 4096
MIN_LANE_BYTES = 64

# This byte never occurs in UTF-8 and no pattern matches it, so it can safely delimit texts.
SEPARATOR = 0xFF

_ANY_BYTE = frozenset(range(SEPARATOR))
_CATEGORIES = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_NOT_DIGIT: rb"\D",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_NOT_SPACE: rb"\S",
    syntax.CATEGORY_WORD: rb"\w",
    syntax.CATEGORY_NOT_WORD: rb"\W",
}


@dataclass(frozen=True, eq=False)
class Automaton:
    """A DFA with start state 0 and transitions given by ``moves[state, classes[byte]]``.

    ``accepts[state, n]`` is true if the state is accepting for the n-th pattern.
    """

    classes: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray

    @classmethod
    def compile(
        cls, patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
    ) -> "Automaton":
        """Build the minimal DFA. Matches are anchored at the first byte read unless ``anywhere``.

        With ``backwards``, the DFA reads reversed input and accepts at the start of a match
        instead of at its end.
        """
        nfa = _NFA(backwards)
        final_states = [nfa.add_pattern(pattern) for pattern in patterns]
        return _minimize(_determinize(nfa, final_states, anywhere))

    def states(self, content: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run speculatively in lockstep from the start state. If
        the previous lane ends in a different state, a lane is recomputed until it converges with
        its speculative run, which usually takes a few bytes. No byte is visited more than twice.
        """
        lane_length = max(-(-len(content) // LANES), MIN_LANE_BYTES)
        symbols = np.pad(self.classes.take(content), (0, -len(content) % lane_length))
        columns = np.ascontiguousarray(symbols.reshape(-1, lane_length).T)
        transitions = self.moves.ravel()
        n_classes = self.moves.shape[1]
        trace = np.empty(columns.shape, np.int32)
        state = np.zeros(columns.shape[1], np.int32)
        for step, column in enumerate(columns):
            state = transitions.take(
                state * n_classes + column, out=trace[step], mode="clip"
            )
        trace = np.ascontiguousarray(trace.T).ravel()

        table = self._rows
        state_at = memoryview(trace)
        symbol_at = memoryview(symbols)
        for lane_start in range(lane_length, len(trace), lane_length):
            for position in range(lane_start, lane_start + lane_length):
                correct_state = table[state_at[position - 1]][symbol_at[position]]
                if state_at[position] == correct_state:
                    break
                state_at[position] = correct_state
        return trace[: len(content)]

    def match_lengths(self, content: Iterable[int]) -> Iterator[int]:
        """Yield the length of each prefix that matches a pattern, stopping at a dead state."""
        table, (classes, is_accepting, is_sink) = self._rows, self._lookups
        state = 0
        if is_accepting[state]:
            yield 0
        for length, byte in enumerate(content, 1):
            state = table[state][classes[byte]]
            if is_accepting[state]:
                yield length
            elif is_sink[state]:
                return

    @cached_property
    def _rows(self) -> list[list[int]]:
        return self.moves.tolist()

    @cached_property
    def _lookups(self) -> tuple[list[int], list[bool], list[bool]]:
        is_sink = (self.moves == np.arange(len(self.moves))[:, None]).all(axis=1)
        return (
            self.classes.tolist(),
            self.accepts.any(axis=1).tolist(),
            is_sink.tolist(),
        )


class _NFA:
    """A nondeterministic finite automaton built by Thompson's construction, with start state 0."""

    def __init__(self, backwards: bool):
        self.edges: list[list[tuple[frozenset[int], int]]] = [[]]
        self._skips: list[list[int]] = [[]]
        self._backwards = backwards

    def add_pattern(self, pattern: str) -> int:
        """Add a pattern and return its accepting state."""
        if not pattern.isascii():
            raise ValueError(f"the pattern {pattern!r} is not ASCII")
        parsed = _parser.parse(pattern.encode())
        return self._add_sequence(parsed, self._new_state(0), parsed.state.flags)

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        """Return the epsilon closure of the states."""
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self._skips[state]
        return frozenset(visited)

    def _new_state(self, *sources: int) -> int:
        state = len(self.edges)
        self.edges.append([])
        self._skips.append([])
        for source in sources:
            self._skips[source].append(state)
        return state

    def _add_sequence(self, items: Iterable[tuple], state: int, flags: int) -> int:
        for opcode, operand in list(items)[:: -1 if self._backwards else 1]:
            state = self._add_item(opcode, operand, state, flags)
        return state

    def _add_item(self, opcode: int, operand, state: int, flags: int) -> int:
        if opcode is syntax.SUBPATTERN:
            _, add_flags, del_flags, items = operand
            return self._add_sequence(items, state, flags & ~del_flags | add_flags)
        if opcode is syntax.BRANCH:
            ends = [
                self._add_sequence(items, self._new_state(state), flags)
                for items in operand[1]
            ]
            return self._new_state(*ends)
        if opcode is syntax.MAX_REPEAT:
            min_repeats, max_repeats, items = operand
            for _ in range(min_repeats):
                state = self._add_sequence(items, state, flags)
            exits = [self._new_state(state)]
            if max_repeats == syntax.MAXREPEAT:
                self._skips[self._add_sequence(items, exits[0], flags)].append(exits[0])
            else:
                for _ in range(max_repeats - min_repeats):
                    exits.append(self._add_sequence(items, exits[-1], flags))
            return self._new_state(*exits)
        target = self._new_state()
        self.edges[state].append((_get_byte_set(opcode, operand, flags), target))
        return target


def _get_byte_set(opcode: int, operand, flags: int) -> frozenset[int]:
    """Return the bytes matched by a literal, a character class or a member of a class."""
    if opcode in (syntax.LITERAL, syntax.RANGE):
        first, last = (operand, operand) if opcode is syntax.LITERAL else operand
        chars = bytes(range(first, last + 1))
        return _ANY_BYTE & set(
            chars + chars.swapcase() if flags & re.IGNORECASE else chars
        )
    if opcode is syntax.NOT_LITERAL:
        return _ANY_BYTE - _get_byte_set(syntax.LITERAL, operand, flags)
    if opcode is syntax.ANY:
        return _ANY_BYTE if flags & re.DOTALL else _ANY_BYTE - set(b"\n")
    if opcode is syntax.CATEGORY:
        return frozenset(b"".join(re.findall(_CATEGORIES[operand], bytes(_ANY_BYTE))))
    if opcode is syntax.IN:
        is_negated = operand[0][0] is syntax.NEGATE
        members = frozenset().union(
            *(_get_byte_set(*item, flags) for item in operand[is_negated:])
        )
        return _ANY_BYTE - members if is_negated else members
    raise ValueError(
        f"a pattern uses {opcode}, which a finite automaton over bytes cannot follow"
    )


def _determinize(nfa: _NFA, final_states: Sequence[int], anywhere: bool) -> Automaton:
    """Convert an NFA to a DFA by subset construction over byte equivalence classes."""
    labels = list({label for edges in nfa.edges for label, _ in edges} | {_ANY_BYTE})
    memberships = np.array([[byte in label for label in labels] for byte in range(256)])
    classes = (
        np.unique(memberships, axis=0, return_inverse=True)[1].ravel().astype(np.uint8)
    )
    classes_by_label = {label: set(classes[list(label)].tolist()) for label in labels}

    subsets = [nfa.closure([0])]
    state_ids = {subsets[0]: 0}

    @cache
    def get_or_add_state(targets: frozenset[int]) -> int:
        subset = nfa.closure(targets | {0} if anywhere else targets)
        if subset not in state_ids:
            if len(subsets) == MAX_STATES:
                raise ValueError(
                    f"the patterns need over {MAX_STATES} states; count fewer repeats"
                )
            state_ids[subset] = len(subsets)
            subsets.append(subset)
        return state_ids[subset]

    transitions = []
    while len(transitions) < len(subsets):
        targets_by_symbol = [set() for _ in range(int(classes.max()) + 1)]
        for state in subsets[len(transitions)]:
            for label, target in nfa.edges[state]:
                for symbol in classes_by_label[label]:
                    targets_by_symbol[symbol].add(target)
        transitions.append(
            [get_or_add_state(frozenset(targets)) for targets in targets_by_symbol]
        )
    accepts = np.array(
        [[final in subset for final in final_states] for subset in subsets], bool
    )
    return Automaton(classes, np.array(transitions, np.int32), accepts)


def _minimize(dfa: Automaton) -> Automaton:
    """Merge equivalent DFA states using Moore's partition refinement algorithm."""
    representatives, groups = _find_unique_rows(dfa.accepts)
    while True:
        new_representatives, new_groups = _find_unique_rows(
            np.column_stack([groups, groups[dfa.moves]])
        )
        if len(new_representatives) == len(representatives):
            break
        representatives = new_representatives
        groups = new_groups
    return Automaton(
        dfa.classes, groups[dfa.moves[representatives]], dfa.accepts[representatives]
    )


def _find_unique_rows(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row, and the group id of every row.

    Group ids are assigned in order of first appearance.
    """
    group_ids: dict[bytes, int] = {}
    groups = np.array(
        [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in table], np.int32
    )
    return np.unique(groups, return_index=True)[1], groups
