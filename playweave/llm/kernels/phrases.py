"""Exact matching for benchmark items that are too short for fuzzy (edit-distance) matching."""

import unicodedata
from collections import defaultdict

import ahocorasick

from playweave.llm.kernels.text import NormalizedTexts, normalize_texts

# Unicode character name prefixes for scripts written without spaces between words.
UNSPACED_SCRIPTS = (
    "CJK",
    "HIRAGANA",
    "KATAKANA",
    "KHMER",
    "LAO",
    "MYANMAR",
    "THAI",
    "TIBETAN",
)


class PhraseIndex:
    """Aho-Corasick index of texts that are non-empty and under ``length_limit`` once normalized."""

    def __init__(self, texts: list[str], length_limit: int):
        items_by_phrase = defaultdict(list)
        self._automaton = ahocorasick.Automaton()
        for item, text in enumerate(_decode_texts(normalize_texts(texts))):
            if 0 < len(text[:-1]) < length_limit:
                items_by_phrase[text[:-1]].append(item)
        for phrase, items in items_by_phrase.items():
            self._automaton.add_word(phrase, (len(phrase), items))
        self._automaton.make_automaton()

    def search(self, texts: list[str]) -> list[list[tuple[int, int, int, int, float]]]:
        """Return, for each text, the first whole-word match of every item it contains."""
        if len(self._automaton) == 0:
            return [[] for _ in texts]
        batch, results = normalize_texts(texts), []
        for text, offset, source_offset in zip(
            _decode_texts(batch), batch.bounds, batch.starts
        ):
            matches = {}
            for last, (length, items) in self._automaton.iter(text):
                first = last + 1 - length
                if (
                    items[0] not in matches
                    and _is_word_boundary(text, first)
                    and _is_word_boundary(text, last + 1)
                ):
                    start, end = (
                        batch.origins[[offset + first, offset + last]] - source_offset
                    )
                    matches |= {item: (item, start, end + 1, 0, 1.0) for item in items}
            results.append([*matches.values()])
        return results


def _decode_texts(normalized: NormalizedTexts) -> list[str]:
    chars = normalized.symbols.tobytes().decode("utf-32-le")
    bounds = normalized.bounds.tolist()
    return [chars[start:end] for start, end in zip(bounds, bounds[1:])]


def _is_word_boundary(text: str, index: int) -> bool:
    """Return whether a word boundary precedes ``index``. ``text`` must end with a space."""
    adjacent = text[index - 1], text[index]
    char_names = (unicodedata.name(char, "") for char in adjacent)
    return " " in adjacent or any(
        name.startswith(UNSPACED_SCRIPTS) for name in char_names
    )
