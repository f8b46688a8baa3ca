"""Linear-time WordPiece token counting using the longest-match automaton of Song et al. (2021)."""

from collections import deque
from collections.abc import Callable, Iterable
from operator import itemgetter

import regex
from pyspark.sql import DataFrame

from toolscape.llm.documents import text_or_empty
from toolscape.llm.tasks import with_computed
from toolscape.llm.vocabulary import CONTINUATION

# Unicode punctuation and all ASCII symbols.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD = regex.compile(f"[{_PUNCTUATION}]|[^{_PUNCTUATION}]+")
# The trie has two roots: one for word-initial pieces and one for continuation pieces.
_START, _CONTINUED = 0, 1


def count_tokens(
    docs: DataFrame, pieces: Iterable[str], text_col: str = "text"
) -> DataFrame:
    """Add the ``n_words``, ``n_tokens`` and ``n_unknown`` counts using greedy WordPiece matching.

    Text is split on whitespace, and each punctuation mark is a word. No normalisation or case folding is
    applied. A word that cannot be tokenised counts as one unknown token. There is no maximum word length.

    Null and empty texts have zero counts. Rows, including duplicates, are counted independently without a shuffle,
    so empty input gives empty output. Existing columns with any of the three names are replaced; others are preserved.
    """
    automaton = LongestMatchAutomaton(pieces)

    def count_chunk(chunk: str) -> tuple[int, int, int]:
        piece_counts = [
            automaton.count(word)
            for word in ([chunk] if chunk.isalnum() else _WORD.findall(chunk))
        ]
        n_unknown = piece_counts.count(None)
        return len(piece_counts), sum(filter(None, piece_counts)) + n_unknown, n_unknown

    cache = _BoundedCache(count_chunk)

    def count_text(text: str) -> tuple[int, ...]:
        counts = list(map(cache.__getitem__, text.split()))
        return tuple(sum(map(itemgetter(i), counts)) for i in range(3))

    return with_computed(
        docs,
        text_or_empty(text_col),
        count_text,
        "n_words bigint, n_tokens bigint, n_unknown bigint",
    )


class LongestMatchAutomaton:
    """A WordPiece trie with failure links that matches without backtracking.

    When a node has no edge for the next character, greedy matching would emit some pieces and continue
    from the remaining suffix. The node's failure link points to that suffix, and its pop count records
    how many pieces were emitted, so the pieces themselves are never materialised.
    """

    def __init__(self, pieces: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self._failure: list[int | None] = [None] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_START, _CONTINUED])
        while queue:
            parent = queue.popleft()
            for char, node in self._edges[parent].items():
                link = (
                    (_CONTINUED, 1)
                    if node in terminal_nodes
                    else self._fall_back(parent, char)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a non-empty word, or None if greedy matching cannot tokenise it."""
        edges = self._edges
        failure_links = self._failure
        pop_counts = self._popped
        node, total = _START, 0
        for char in word:
            while char not in edges[node]:
                node, total = failure_links[node], total + pop_counts[node]
                if node is None:
                    return None
            node = edges[node][char]
        while node != _CONTINUED:
            node, total = failure_links[node], total + pop_counts[node]
            if node is None:
                return None
        return total

    def _insert(self, piece: str) -> int:
        stripped_piece = piece.removeprefix(CONTINUATION) or piece
        node = _START if stripped_piece == piece else _CONTINUED
        for char in stripped_piece:
            if char not in self._edges[node]:
                self._edges[node][char] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][char]
        return node

    def _fall_back(self, node: int, char: str) -> tuple[int | None, int]:
        """Follow failure links until ``char`` matches, and return the target node and number of pieces popped."""
        total = 0
        while True:
            node, total = self._failure[node], total + self._popped[node]
            if node is None:
                return None, 0
            if char in self._edges[node]:
                return self._edges[node][char], total


class _BoundedCache(dict):
    """A memory-bounded cache of per-word results. Long words are not cached, and it is cleared when full."""

    MAX_WORDS = 400_000
    MAX_LENGTH = 48

    def __init__(self, compute: Callable[[str], object]):
        self.compute = compute

    def __missing__(self, word: str) -> object:
        result = self.compute(word)
        if len(word) <= self.MAX_LENGTH:
            if len(self) >= self.MAX_WORDS:
                self.clear()
            self[word] = result
        return result
