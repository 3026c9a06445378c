"""Streaming Viterbi search for subword tokenization.

Characters are consumed one at a time. For each boundary in a sliding window, the search stores the
last piece of the best path to it as a backpointer. A future piece can only start within the maximum
piece length of the end, so once the paths to all boundaries in that range converge, everything
before the convergence point is final. Its token ids are emitted and dropped from the window.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

_MAX_MEMORY = 1 << 18


class Piece:
    """A lattice edge. ``follows`` caches whether this piece may follow a given previous piece."""

    __slots__ = ("text", "length", "ids", "score", "follows", "history")

    def __init__(self, text: str, ids: Sequence[int], score: float):
        self.text = text
        self.length = len(text)
        self.ids = ids
        self.score = score
        self.follows, self.history = {}, None


class _MatchState(dict):
    """The longest input suffix that is a prefix of a piece. Maps a character to the next state."""

    __slots__ = ("text", "endings")


class Viterbi:
    """Viterbi search for a unigram model, where the best path has the highest total score.

    ``pieces`` maps each piece's text to its id and score. An out-of-vocabulary character falls back
    to the ``byte_ids`` of its UTF-8 bytes, or to ``unknown_id`` if ``byte_ids`` is empty.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        byte_ids: Sequence[int],
        unknown_id: int,
    ):
        self._scores = {text: score for text, (_, score) in pieces.items()}
        self._known = {
            text: Piece(text, (i,), score) for text, (i, score) in pieces.items()
        }
        self._byte_ids = byte_ids
        self._unknown_id = unknown_id
        self._unknown_score = min(self._scores.values(), default=0) - 10
        self._prefixes = {
            text[:end] for text in pieces for end in range(1, len(text) + 1)
        }
        self._reach = max(map(len, pieces), default=1)
        self._matches, self._origin = {}, Piece("", (), 0)
        self._start = self._match("")

    def encode(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield the token ids of the best path once no later character can change them."""
        state = self._start
        window = [self._origin]
        path_scores = [0.0]
        extend = self._extend
        window_limit = 2 * self._reach
        for character in characters:
            try:
                state = state[character]
            except KeyError:
                state = state.setdefault(character, self._match(state.text + character))
            extend(state.endings, window, path_scores)
            if len(window) > window_limit:
                boundary = _convergence_point(window, len(state.text))
                yield from _path(window, boundary)
                del window[:boundary], path_scores[:boundary]
                # Paths through a run of one repeated character may not converge until it ends.
                window_limit = 2 * max(self._reach, len(window))
        yield from _path(window, len(window) - 1)

    def _extend(
        self, candidates: list[Piece], window: list[Piece], path_scores: list[float]
    ) -> None:
        """Append the candidate with the best path score. Ties go to the longer piece."""
        best_piece, best_score = None, -math.inf
        for piece in candidates:
            path_score = path_scores[-piece.length] + piece.score
            if path_score > best_score:
                best_piece, best_score = piece, path_score
        window.append(best_piece)
        path_scores.append(best_score)

    def _match(self, text: str) -> _MatchState:
        while len(text) > 1 and text not in self._prefixes:
            text = text[1:]
        if text not in self._matches:
            if text and text[-1] not in self._known:
                self._known[text[-1]] = self._fallback(text[-1])
            state = self._matches[text] = _MatchState()
            suffixes = (text[start:] for start in range(len(text)))
            state.text, state.endings = text, [
                self._known[s] for s in suffixes if s in self._known
            ]
        return self._matches[text]

    def _fallback(self, character: str) -> Piece:
        byte_ids = self._byte_ids and [
            self._byte_ids[byte] for byte in character.encode()
        ]
        return Piece(character, byte_ids or [self._unknown_id], self._unknown_score)


class MergeViterbi(Viterbi):
    """Viterbi search for a BPE model, whose scores are merge priorities, not log probabilities.

    BPE produces the unique path in which every adjacent pair of pieces, encoded in isolation,
    yields the same two pieces. Such transitions therefore score 0 and all others negative infinity,
    so exactly one path survives to each boundary.
    """

    _remembered = 0

    def _extend(
        self, candidates: list[Piece], window: list[Piece], path_scores: list[float]
    ) -> None:
        for piece in candidates:
            previous = window[-piece.length]
            allowed = piece.length == 1 or piece.follows.get(previous)
            if allowed or (allowed is None and self._learn(previous, piece)):
                window.append(piece)
                return

    def _learn(self, previous: Piece, piece: Piece) -> bool:
        self._remembered += 1
        if self._remembered % _MAX_MEMORY == 0:
            for known_piece in self._known.values():
                known_piece.follows.clear()
        return piece.follows.setdefault(previous, self._stay_apart(previous, piece))

    def _stay_apart(self, left: Piece, right: Piece) -> bool:
        """Replay both pieces' merges by rank and check that no cross-boundary merge comes first."""
        left_steps = left.history or self._merge(left)
        right_steps = right.history or self._merge(right)
        i = j = 0
        while True:
            (left_score, _, last), (right_score, first, _) = (
                left_steps[i],
                right_steps[j],
            )
            cross_score = (
                self._scores.get(last + first, -math.inf) if last else -math.inf
            )
            if cross_score > left_score and cross_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return first == right.text
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _merge(self, piece: Piece) -> list[tuple[float, str, str]]:
        """Run BPE on one piece, recording (next merge score, first symbol, last symbol) per step."""
        symbols, piece.history = list(piece.text) or [""], []
        while True:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            best_score = max(scores, default=-math.inf)
            piece.history.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return piece.history
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


def _convergence_point(window: list[Piece], lookback: int) -> int:
    """Return the last boundary shared by all paths that end within ``lookback`` of the window end."""
    frontier = set(range(max(len(window) - 1 - lookback, 0), len(window)))
    while len(frontier) > 1:
        latest = max(frontier)
        frontier.remove(latest)
        frontier.add(latest - window[latest].length)
    return frontier.pop()


def _path(window: list[Piece], boundary: int) -> list[int]:
    ids = []
    while boundary:
        piece = window[boundary]
        ids += piece.ids[::-1]
        boundary -= piece.length
    return ids[::-1]
