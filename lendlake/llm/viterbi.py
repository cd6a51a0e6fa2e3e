"""The cheapest edits that put the roles of a conversation in order, for use inside tasks.

A well-formed conversation has the role initials ``(s?(ua)+)?``, which four states recognize. Messages come as one
*symbol* each: ``s``, ``u``, ``a`` or ``o`` for any other role, in upper case if truncated, or ``-`` if it must go.

A *cost vector* holds, for each state, the least cost from some place to the end of the conversation. Adding a constant
to it changes no choice, and apart from constants there are only a few dozen such vectors. They are therefore numbered,
and two places have the same number exactly if their vectors differ by a constant.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

STATES = START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
# The number of the cost vector at the end of a conversation.
AT_END = 0
DELETE, INSERT, KEEP, REROLE = "DIKR"
OTHER_ROLE, MUST_GO = "o", "-"

_SYMBOLS = "suaoSUAO-"
_TRANSITIONS = {
    (START, "s"): _AFTER_SYSTEM,
    (START, "u"): _AFTER_USER,
    (_AFTER_SYSTEM, "u"): _AFTER_USER,
    (_AFTER_USER, "a"): _AFTER_ASSISTANT,
    (_AFTER_ASSISTANT, "u"): _AFTER_USER,
}
_ACCEPTING_STATES = (START, _AFTER_ASSISTANT)
# The only one of user and assistant that can follow each state.
_EXPECTED_ROLES = "uuau"


@dataclass(frozen=True)
class EditCosts:
    """What each edit costs, in whole numbers. Keeping is free; ``truncated`` is added for such a message that stays."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Edits must cost at least 1, and a truncated message at least 0."
            )


class _Transition(NamedTuple):
    edit: str
    cost: int
    state: int


class Lattice:
    """Backward costs and forward tracing over chunks of symbols, by table."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        at_end = self._with_inserts(
            [0 if state in _ACCEPTING_STATES else float("inf") for state in STATES]
        )
        vectors, numbers = [at_end], {at_end: AT_END}
        self._before: list[dict[str, int]] = []
        self._steps: list[dict[tuple[str, int], tuple[str, int]]] = []
        for after in vectors:
            self._before.append({})
            self._steps.append({})
            for symbol in _SYMBOLS:
                before = self._costs_before(symbol, after)
                shifted = tuple(cost - min(before) for cost in before)
                if shifted not in numbers:
                    numbers[shifted] = len(vectors)
                    vectors.append(shifted)
                self._before[-1][symbol] = numbers[shifted]
                for state in STATES:
                    self._steps[-1][symbol, state] = self._least_steps(
                        state, symbol, before, after
                    )

    def _moves(self, state: int, symbol: str) -> Iterator[_Transition]:
        """The possible edits in alphabetical order. Each leads to one state, so the first cheapest is the least."""
        due = _TRANSITIONS[state, _EXPECTED_ROLES[state]]
        initial = symbol.lower()
        yield _Transition(DELETE, self._costs.delete, state)
        yield _Transition(INSERT, self._costs.insert, due)
        if symbol != MUST_GO:
            extra = self._costs.truncated if symbol.isupper() else 0
            if (state, initial) in _TRANSITIONS:
                yield _Transition(KEEP, extra, _TRANSITIONS[state, initial])
            yield _Transition(REROLE, self._costs.rerole + extra, due)

    def _with_inserts(self, costs: Sequence[float]) -> tuple[int, ...]:
        """A third insertion in a row would only lead back to where the first did."""
        for _ in range(2):
            costs = [
                min(
                    costs[state],
                    self._costs.insert
                    + costs[_TRANSITIONS[state, _EXPECTED_ROLES[state]]],
                )
                for state in STATES
            ]
        return tuple(costs)

    def _costs_before(self, symbol: str, after: Sequence[int]) -> tuple[int, ...]:
        def cheapest(state: int) -> int:
            return min(
                move.cost + after[move.state]
                for move in self._moves(state, symbol)
                if move.edit != INSERT
            )

        return self._with_inserts([cheapest(state) for state in STATES])

    def _least_steps(
        self, state: int, symbol: str, before: Sequence[int], after: Sequence[int]
    ) -> tuple[str, int]:
        move = next(
            move
            for move in self._moves(state, symbol)
            if move.cost + (before if move.edit == INSERT else after)[move.state]
            == before[state]
        )
        if move.edit != INSERT:
            return move.edit + _EXPECTED_ROLES[state], move.state
        rest, reached = self._least_steps(move.state, symbol, before, after)
        return INSERT + _EXPECTED_ROLES[state] + rest, reached

    def backward(
        self, symbols: str, end: int, earlier_run: Sequence[int] = ()
    ) -> list[int]:
        """The cost vector before each symbol, and lastly ``end``.

        :param earlier_run: a result for another ``end``. Once the two have converged, the rest is taken from it.
        """
        vectors = list(earlier_run or [None] * (len(symbols) + 1))
        vectors[-1] = end
        for place in reversed(range(len(symbols))):
            before = self._before[vectors[place + 1]][symbols[place]]
            if before == vectors[place]:
                break
            vectors[place] = before
        return vectors

    def first_vectors(self, symbols: str, earlier_run: Sequence[int]) -> list[int]:
        """The cost vector at the start of a chunk, for each one that its end could have."""
        return [
            self.backward(symbols, end, earlier_run)[0]
            for end in range(len(self._before))
        ]

    def trace(
        self, symbols: str, vectors: Sequence[int], state: int
    ) -> tuple[list[str], int]:
        """The steps of each message, and the state after the last.

        A step is the initial of an edit and that of the role which is due. Insertions come with the next message.
        """
        script = []
        for symbol, after in zip(symbols, vectors[1:]):
            steps, state = self._steps[after][symbol, state]
            script.append(steps)
        return script, state

    def script(self, symbols: str, state: int, end: int, is_last: bool) -> list[str]:
        """The steps of each message of a chunk. The last of a conversation also gets the insertions that close it."""
        script, state = self.trace(symbols, self.backward(symbols, end), state)
        while is_last and state not in _ACCEPTING_STATES:
            script[-1] += INSERT + _EXPECTED_ROLES[state]
            state = _TRANSITIONS[state, _EXPECTED_ROLES[state]]
        return script
