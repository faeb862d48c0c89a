"""Fuzzy matching of words against a lexicon."""

from collections.abc import Iterable
from dataclasses import dataclass, field

STEM_MARK = "*"

# Leetspeak substitutions: digits and symbols used in place of letters.
_LOOK_ALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_REMEMBERED_STATES = 100_000


def max_edit_distance(term: str) -> int:
    """Return the edits allowed for a term: one for five to eight letters, two for nine or more.

    Stems and shorter terms allow none, since a single typo would produce a different word.
    """
    return 0 if term.endswith(STEM_MARK) else min(2, (len(term) - 1) // 4)


@dataclass(eq=False)
class _Node:
    """A trie node. ``budget`` is the maximum edit distance allowed by any term in its subtree."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    budget: int = 0
    accepts_up_to: int = -1
    ends_stem: bool = False


@dataclass(eq=False)
class _State:
    """A DFA state: the trie nodes reachable on the input so far, with their minimum edit counts."""

    reached: dict[_Node, int]
    edits: int | None
    moves: dict[str, "_State"] = field(default_factory=dict)


class LexiconAutomaton:
    """The Levenshtein automaton of a word, intersected with a trie of all terms.

    The DFA is built lazily, so once its cache is warm a word costs one lookup per character, and
    most are rejected after a few. A term ending in ``*`` is a stem that matches any suffix.
    """

    def __init__(self, terms: Iterable[str]):
        self._root = _Node()
        for term in filter(None, terms):
            path = [self._root]
            for letter in term.removesuffix(STEM_MARK):
                path.append(path[-1].children.setdefault(letter, _Node()))
            for node in path:
                node.budget = max(node.budget, max_edit_distance(term))
            path[-1].accepts_up_to = max(
                path[-1].accepts_up_to, max_edit_distance(term)
            )
            path[-1].ends_stem |= term.endswith(STEM_MARK)
        self._any_ending = _Node(accepts_up_to=0, ends_stem=True)
        self._forget()

    def edits(self, word: str) -> int | None:
        """Return the edit distance to the closest term that matches within its limit, or None."""
        if len(self._states) > _REMEMBERED_STATES:
            self._forget()
        state = self._start
        for character in word:
            state = state.moves.get(character) or self._move(state, character)
            if not state.reached:
                break
        return state.edits

    def _forget(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._start = self._state([(self._root, 0)])

    def _move(self, state: _State, character: str) -> _State:
        variants = (character, _LOOK_ALIKES.get(character))
        steps = []
        for node, edits in state.reached.items():
            steps.append((node, edits + 1))
            for letter, child in node.children.items():
                steps.append((child, edits + (letter not in variants)))
            if node.ends_stem:
                steps.append((self._any_ending, edits))
        state.moves[character] = self._state(steps)
        return state.moves[character]

    def _state(self, steps: list[tuple[_Node, int]]) -> _State:
        """Get or create the state for the epsilon closure of ``steps`` under letter deletions."""
        reached: dict[_Node, int] = {}
        while steps:
            node, edits = steps.pop()
            if edits < reached.get(node, node.budget + 1):
                reached[node] = edits
                steps.extend((child, edits + 1) for child in node.children.values())
        accepted_edits = [
            edits for node, edits in reached.items() if edits <= node.accepts_up_to
        ]
        state = _State(reached, min(accepted_edits, default=None))
        return self._states.setdefault(frozenset(reached.items()), state)
