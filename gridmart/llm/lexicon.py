"""A lexicon's trie intersected with Levenshtein automata: terms found despite a misspelling."""

from __future__ import annotations

# Terms shorter than this must match exactly: one edit away lie too many other words.
LEAST_FUZZY = 5


class FuzzyLexicon:
    """Finds the term that a word spells with at most one insertion, deletion or substitution.

    A state is a set of trie nodes, each with the edits it took to get there, so all terms'
    automata run at once. States are made when a word first needs them and then kept: most words
    leave the lexicon after a few letters.
    """

    def __init__(self, terms: list[str], edits: int = 1):
        self.terms, self.edits = terms, edits
        self.children: list[dict[str, int]] = [{}]
        self.term_at: dict[int, int] = {}
        for number, term in enumerate(terms):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.term_at[node] = number
        self.states: dict[tuple, dict] = {}
        self.start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> dict | None:
        """The state for nodes with their least edits, letters left out of the word included."""
        waiting = list(reached)
        while waiting:
            node = waiting.pop()
            for child in self.children[node].values() if reached[node] < self.edits else ():
                if reached.get(child, self.edits + 1) > reached[node] + 1:
                    reached[child] = reached[node] + 1
                    waiting.append(child)
        if not reached:
            return None
        key = tuple(sorted(reached.items()))
        if key not in self.states:
            self.states[key] = {None: key, "": self._term(key)}
        return self.states[key]

    def _term(self, key: tuple) -> tuple[int, int] | None:
        ends = [(used, self.term_at[node]) for node, used in key if node in self.term_at]
        ends = [(used, term) for used, term in ends if not used or len(self.terms[term]) >= LEAST_FUZZY]
        return min(ends, default=(None, None))[::-1] if ends else None

    def _step(self, state: dict, letter: str) -> dict | None:
        reached: dict[int, int] = {}
        for node, used in state[None]:
            moves = [(child, used + (known != letter)) for known, child in self.children[node].items()]
            for target, cost in [*moves, (node, used + 1)]:
                if cost <= self.edits and cost < reached.get(target, self.edits + 1):
                    reached[target] = cost
        return self._state(reached)

    def find(self, word: str) -> tuple[int, int] | None:
        """The nearest term's number and its edits, or None."""
        state = self.start
        for letter in word:
            following = state.get(letter, state)
            if following is state:
                following = state[letter] = self._step(state, letter)
            if following is None:
                return None
            state = following
        return state[""]
