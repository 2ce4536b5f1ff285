"""Compile regular expressions into a single minimal DFA over UTF-8 bytes.

Patterns are parsed with Python's regex parser and converted to a position (Glushkov) automaton,
which is determinized by subset construction and minimized by partition refinement (Moore).

Patterns may use literals, ASCII character classes, ``\\d``, ``\\s``, ``\\w``, the dot, groups,
alternation, greedy quantifiers and the flags ``i`` and ``s``. A negated class or a dot matches a
single byte, and case-insensitive matching applies only to ASCII letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from re import _parser as syntax
from typing import Any, NamedTuple

import numpy as np

# Safe to use as a text delimiter: this byte never occurs in UTF-8 and no pattern matches it.
SEPARATOR = b"\xff"
MAX_STATES = 50_000

_LANE_SIZE_BYTES = 1000
_TEXT_BYTES = frozenset(range(256)) - set(SEPARATOR)
_CATEGORIES = {
    "CATEGORY_DIGIT": rb"\d",
    "CATEGORY_NOT_DIGIT": rb"\D",
    "CATEGORY_SPACE": rb"\s",
    "CATEGORY_NOT_SPACE": rb"\S",
    "CATEGORY_WORD": rb"\w",
    "CATEGORY_NOT_WORD": rb"\W",
}


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA with start state 0.

    ``moves[state, byte]`` is the next state, ``accepts[state, pattern]`` marks the accepting states
    of each pattern, and ``dead[state]`` marks states from which no match is possible.
    """

    moves: np.ndarray
    accepts: np.ndarray
    dead: np.ndarray

    def run(self, data: np.ndarray, state: int = 0) -> np.ndarray:
        """Return the state after each input byte.

        The input is split into lanes that run speculatively in lockstep from state 0. Each lane is
        then rerun from the previous lane's true end state until it converges with the first pass.
        """
        lanes = np.pad(data, (0, -len(data) % _LANE_SIZE_BYTES)).reshape(
            -1, _LANE_SIZE_BYTES
        )
        transitions = self.moves.ravel()
        lane_states = np.empty(lanes.T.shape, np.int32)
        current = np.zeros(len(lanes), np.int32)
        for step, column in enumerate(np.ascontiguousarray(lanes.T)):
            lane_states[step] = current = transitions.take(current << 8 | column)
        states = lane_states.T.ravel()[: len(data)]
        for start in range(0, len(data), _LANE_SIZE_BYTES):
            state = states[start - 1] if start else state
            for position in range(start, len(data)):
                state = self.moves[state, data[position]]
                if state == states[position]:
                    break
                states[position] = state
        return states

    def match_ends(self, data: bytes, start: int) -> Iterator[int]:
        """Yield the end offsets of the first pattern's matches at ``start``, in ascending order."""
        state = 0
        for position in range(start, len(data) + 1):
            if self.accepts.item(state, 0):
                yield position
            if position == len(data) or self.dead.item(state):
                return
            state = self.moves.item(state, data[position])


def compile_matcher(pattern: str) -> Automaton:
    """Compile a DFA that accepts exactly the texts that fully match ``pattern``."""
    return _PositionAutomaton([pattern], backwards=False, anywhere=False).automaton()


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans text in reverse and accepts at the start of every match."""
    return _PositionAutomaton(patterns, backwards=True, anywhere=True).automaton()


class _Fragment(NamedTuple):
    """A subpattern's first and last position sets, as bitmasks, and whether it is nullable."""

    first: int = 0
    last: int = 0
    optional: bool = True


class _PositionAutomaton:
    """A Glushkov NFA with a byte set and a follow set per position. Position 0 is the start."""

    def __init__(
        self, patterns: Sequence[str], backwards: bool, anywhere: bool
    ) -> None:
        self._backwards = backwards
        self._reads = [frozenset(range(256))]
        self._follows = [int(anywhere)]
        self._finals = []
        for pattern in patterns:
            parsed = syntax.parse(pattern)
            fragment = self._sequence(parsed, parsed.state.flags)
            self._follows[0] |= fragment.first
            self._finals.append(fragment.last | fragment.optional)

    def automaton(self) -> Automaton:
        """Build a DFA by subset construction and minimize it."""
        byte_masks = [
            sum(
                1 << position
                for position, byte_set in enumerate(self._reads)
                if byte in byte_set
            )
            for byte in range(256)
        ]
        byte_classes = sorted(set(byte_masks))
        subsets, state_ids, transitions = [1], {1: 0}, []
        for subset in subsets:
            follow_set = reduce(
                or_, (self._follows[position] for position in _iter_set_bits(subset)), 0
            )
            targets = [follow_set & mask for mask in byte_classes]
            for target in targets:
                if state_ids.setdefault(target, len(subsets)) == len(subsets):
                    subsets.append(target)
            if len(subsets) > MAX_STATES:
                raise ValueError(f"the patterns need more than {MAX_STATES} states")
            transitions.append([state_ids[target] for target in targets])
        accepts = [
            [bool(subset & final) for final in self._finals] for subset in subsets
        ]
        transitions, accepts = _minimise_dfa(
            np.array(transitions), np.array(accepts, bool)
        )
        dead = (transitions.T == np.arange(len(transitions))).all(
            axis=0
        ) & ~accepts.any(axis=1)
        byte_transitions = transitions[
            :, [byte_classes.index(mask) for mask in byte_masks]
        ]
        return Automaton(
            np.ascontiguousarray(byte_transitions, np.int32), accepts, dead
        )

    def _sequence(self, nodes: Sequence[tuple], flags: int) -> _Fragment:
        return self._chain(
            [self._node(opcode.name, value, flags) for opcode, value in nodes]
        )

    def _node(self, opcode: str, value: Any, flags: int) -> _Fragment:
        if opcode == "SUBPATTERN":
            _, add_flags, del_flags, nodes = value
            return self._sequence(nodes, (flags | add_flags) & ~del_flags)
        if opcode == "BRANCH":
            branches = [self._sequence(nodes, flags) for nodes in value[1]]
            return _Fragment(*(reduce(or_, field) for field in zip(*branches)))
        if opcode == "MAX_REPEAT":
            min_count, max_count, nodes = value
            unbounded = max_count == syntax.MAXREPEAT
            copies = [
                self._sequence(nodes, flags)
                for _ in range(min_count + 1 if unbounded else max_count)
            ]
            if unbounded:
                self._link(copies[-1].last, copies[-1].first)
            optional_copies = [
                copy._replace(optional=True) for copy in copies[min_count:]
            ]
            return self._chain(copies[:min_count] + optional_copies)
        if opcode == "LITERAL" and value > 0x7F:
            return self._chain([self._position({byte}) for byte in chr(value).encode()])
        return self._position(_get_byte_set(opcode, value, flags))

    def _position(self, byte_set: set[int]) -> _Fragment:
        bit = 1 << len(self._reads)
        self._reads.append(_TEXT_BYTES & byte_set)
        self._follows.append(0)
        return _Fragment(bit, bit, optional=False)

    def _chain(self, fragments: Sequence[_Fragment]) -> _Fragment:
        combined = _Fragment()
        for fragment in reversed(fragments) if self._backwards else fragments:
            self._link(combined.last, fragment.first)
            combined = _Fragment(
                combined.first | (fragment.first if combined.optional else 0),
                fragment.last | (combined.last if fragment.optional else 0),
                combined.optional and fragment.optional,
            )
        return combined

    def _link(self, sources: int, targets: int) -> None:
        for position in _iter_set_bits(sources):
            self._follows[position] |= targets


def _get_byte_set(opcode: str, value: Any, flags: int) -> set[int]:
    """Return the bytes matched by a literal, a dot or a character class."""
    if opcode == "ANY":
        return set(_TEXT_BYTES) - set(b"" if flags & re.DOTALL else b"\n")
    items = (
        [(op.name, arg) for op, arg in value] if opcode == "IN" else [(opcode, value)]
    )
    chars = b""
    for op, arg in items:
        if op in ("LITERAL", "NOT_LITERAL") and arg <= 0x7F:
            chars += bytes([arg])
        elif op == "RANGE" and arg[1] <= 0x7F:
            chars += bytes(range(arg[0], arg[1] + 1))
        elif op == "CATEGORY":
            chars += b"".join(re.findall(_CATEGORIES[arg.name], bytes(range(256))))
        elif op != "NEGATE":
            raise ValueError(f"an automaton over bytes cannot express {op} {arg}")
    byte_set = set(chars.lower() + chars.upper() if flags & re.IGNORECASE else chars)
    return (
        set(_TEXT_BYTES) - byte_set
        if items[0][0] in ("NEGATE", "NOT_LITERAL")
        else byte_set
    )


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states using Moore's partition refinement algorithm."""
    blocks = _factorize_rows(accepts)
    while (
        refined := _factorize_rows(np.column_stack((blocks, blocks[transitions])))
    ).max() > blocks.max():
        blocks = refined
    _, representatives = np.unique(blocks, return_index=True)
    return blocks[transitions[representatives]], accepts[representatives]


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Assign each distinct row an integer ID, in order of first appearance."""
    row_ids: dict[bytes, int] = {}
    return np.array([row_ids.setdefault(row.tobytes(), len(row_ids)) for row in rows])
