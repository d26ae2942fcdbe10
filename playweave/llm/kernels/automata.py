"""Suffix automata (Blumer et al., 1985) and vectorized parsing of texts against a reference."""

import numpy as np

from playweave.llm.kernels.text import SPACE, normalize_texts, offsets

LANE_BYTES = 256
WARMUP_BYTES = 64
# This byte never occurs in UTF-8, so it is safe for padding a text's last lane.
PADDING_BYTE = 0xFF


def normalize_to_utf8(texts: list[str]) -> list[bytes]:
    """Lowercase each text, strip digits and punctuation, and encode the words as UTF-8."""
    normalized = normalize_texts(texts, categories="LM")
    chars = normalized.symbols.tobytes().decode("utf-32-le")
    bounds = normalized.bounds.tolist()
    return [chars[start:end].encode() for start, end in zip(bounds, bounds[1:])]


def suffix_automaton(reference: bytes) -> np.ndarray:
    """Build a suffix automaton and return its edges as (state, byte, next state) rows.

    The paths from state 0 correspond exactly to the substrings of ``reference``.
    """
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in reference:
        state, last = last, add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    edges = (
        (state, *edge) for state, row in enumerate(transitions) for edge in row.items()
    )
    return np.fromiter(edges, np.dtype((np.int32, 3)))


class TextLanes:
    """Texts split into fixed-length lanes, so one vectorized step advances every lane."""

    def __init__(self, texts: list[bytes]):
        counts = [-(-len(text) // LANE_BYTES) for text in texts]
        padded = (
            text.ljust(n * LANE_BYTES, bytes([PADDING_BYTE]))
            for text, n in zip(texts, counts)
        )
        self.rows = (
            np.frombuffer(b"".join(padded), np.uint8).reshape(-1, LANE_BYTES).T.copy()
        )
        self._bounds = offsets(counts)
        self.continues = np.ones(sum(counts) + 1, bool)
        self.continues[self._bounds] = False

    def per_text(self, lane_values: np.ndarray) -> np.ndarray:
        return np.diff(offsets(lane_values)[self._bounds])

    def count(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the non-space bytes in each text that are selected by ``byte_mask``."""
        lookup = byte_mask.astype(np.uint8)
        lookup[[SPACE, PADDING_BYTE]] = 0
        matches = np.frombuffer(
            self.rows.tobytes().translate(lookup.tobytes()), np.uint8
        )
        return self.per_text(
            matches.reshape(self.rows.shape).sum(axis=0, dtype=np.uint16)
        )


class CrossParser:
    """Greedily parses texts into the longest phrases that occur in a reference text.

    The automaton is stored as a flattened transition table with one row per state. Each entry is
    the next state's row offset, which is always even, plus 1 if the byte starts a new phrase.
    """

    def __init__(self, edges: np.ndarray):
        states, symbols, targets = edges.T
        self.alphabet = np.bincount(symbols, minlength=256) > 0
        unknown_col, padding_col = self.alphabet.sum() + np.arange(2)
        width = padding_col + 1 + (padding_col + 1) % 2
        self._columns = np.where(
            self.alphabet, np.cumsum(self.alphabet) - 1, unknown_col
        )
        self._columns[PADDING_BYTE] = padding_col
        # An unknown byte leads to an extra state with no edges, so it counts as its own phrase.
        dead_state = targets.max(initial=0) + 1
        table = np.full((dead_state + 1, width), dead_state * width + 1, np.int32)
        table[:, self._columns[symbols[states == 0]]] = targets[states == 0] * width + 1
        table[states, self._columns[symbols]] = targets * width
        table[:, padding_col] = np.arange(len(table)) * width
        self._table = table.ravel()
        self._start = dead_state * width

    def phrases(self, lanes: TextLanes) -> np.ndarray:
        """Count the phrases in each text, with the same result as a sequential parse.

        Greedy parses from different offsets converge quickly, so a short warm-up almost always
        predicts a lane's start state. Mispredictions are detected by comparing with the previous
        lane's end state, and those lanes are reparsed in order, each at most once.
        """
        initial = np.full(lanes.rows.shape[1], self._start, np.int32)
        _, predicted = self._side_by_side(lanes.rows[-WARMUP_BYTES:], initial)
        start_states = np.where(lanes.continues[:-1], np.roll(predicted, 1), initial)
        counts, end_states = self._side_by_side(lanes.rows, start_states)
        for i in np.flatnonzero(
            lanes.continues[:-1] & (start_states != np.roll(end_states, 1))
        ):
            while lanes.continues[i] and start_states[i] != end_states[i - 1]:
                start_states[i] = end_states[i - 1]
                counts[i], end_states[i] = self._alone(
                    lanes.rows[:, i], int(start_states[i])
                )
                i += 1
        return lanes.per_text(counts)

    def _side_by_side(
        self, rows: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Parse all lanes at once, returning each lane's phrase-start count and end state."""
        counts = np.zeros_like(states)
        for symbols in rows:
            states = self._table.take(self._columns.take(symbols) + states)
            counts += states & 1
            states &= ~1
        return counts, states

    def _alone(self, symbols: np.ndarray, state: int) -> tuple[int, int]:
        table, count = memoryview(self._table), 0
        for column in self._columns.take(symbols).tolist():
            entry = table[state + column]
            count, state = count + (entry & 1), entry & ~1
        return count, state
