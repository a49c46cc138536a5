"""Match a weighted lexicon against potentially obfuscated text."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Mapping

import ahocorasick

STEM_WILDCARD = "*"

# Cyrillic and Greek homoglyphs, aligned by position with their Latin equivalents.
_HOMOGLYPHS = "АВЕЅІЈКМНОРСТУХаеѕіјкорсухԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορτυı"
_LATIN_EQUIVALENTS = "ABESIJKMHOPCTYXaesijkopcyxdqwABEZHIKMNOPTYXaikvoptui"
# Zero-width characters: soft hyphen, zero-width space, non-joiner, joiner, word joiner, BOM.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_HOMOGLYPH_TABLE = str.maketrans(_HOMOGLYPHS, _LATIN_EQUIVALENTS, _INVISIBLE_CHARS)
_HOMOGLYPH_PATTERN = re.compile(
    f"[{_HOMOGLYPHS}{_INVISIBLE_CHARS}][{_HOMOGLYPHS}{_INVISIBLE_CHARS}]*"
)

# Leetspeak substitutions. 1 is ambiguous (i or l), so it is resolved during matching.
_LEETSPEAK_TABLE = str.maketrans("0345789@$!", "oeastbgasi")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!][0-9@$!]*")
_WORD_PATTERN = re.compile(r"\w+")


def folded_words(text: str) -> list[str]:
    """Split text into lowercase words, normalizing homoglyphs and leetspeak.

    Accents are preserved because they distinguish words. Standalone numbers and trailing symbols
    are not converted to letters.
    """
    normalized = unicodedata.normalize("NFKC", text)
    if not normalized.isascii():
        normalized = _HOMOGLYPH_PATTERN.sub(
            lambda run: run[0].translate(_HOMOGLYPH_TABLE), normalized
        )
    return _WORD_PATTERN.findall(
        _LEETSPEAK_PATTERN.sub(_decode_leetspeak, normalized.lower())
    )


def _decode_leetspeak(run: re.Match) -> str:
    follows_letter = run.string[max(run.start() - 1, 0) : run.start()].isalpha()
    if run.string[run.end() : run.end() + 1].isalpha():
        # A leading @ or ! marks a mention or command, so don't decode it as a letter.
        return (run[0] if follows_letter else " " + run[0].lstrip("@!")).translate(
            _LEETSPEAK_TABLE
        )
    return (
        run[0].rstrip("@$!").translate(_LEETSPEAK_TABLE) + " "
        if follows_letter
        else run[0]
    )


class LexiconMatcher:
    """Matches all terms and exception phrases with a single Aho-Corasick automaton.

    A term is a word or phrase and matches on word boundaries. If it ends in `STEM_WILDCARD`, its
    last word is matched as a prefix.
    """

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str] = ()):
        entries = defaultdict(list)
        for term, weight in [
            *weights.items(),
            *((phrase, None) for phrase in exceptions),
        ]:
            if tokens := folded_words(term):
                spelling = (
                    " "
                    + " ".join(tokens)
                    + ("" if term.endswith(STEM_WILDCARD) else " ")
                )
                entries[_skeleton(spelling)].append((spelling, term, weight))
        self._automaton = ahocorasick.Automaton()
        for skeleton, candidates in entries.items():
            self._automaton.add_word(skeleton, candidates)
        self._automaton.make_automaton()

    def find(self, tokens: list[str]) -> list[tuple[float, str]]:
        """Return the highest-weighted (weight, term) match starting at each word.

        Matches contained in an exception phrase are excluded.
        """
        if not len(self._automaton):
            return []
        text = f" {' '.join(tokens)} "
        matches, exception_ends = [], {}
        for end, candidates in self._automaton.iter(_skeleton(text)):
            for spelling, term, weight in candidates:
                start = end + 1 - len(spelling)
                if not _matches_spelling(text[start : end + 1], spelling):
                    continue
                if weight is None:
                    exception_ends.update(dict.fromkeys(range(start, end), end))
                else:
                    matches.append((weight, term, start, end))
        best_by_start = {
            start: (weight, term)
            for weight, term, start, end in sorted(matches)
            if end > exception_ends.get(start, -1)
        }
        return list(best_by_start.values())


def _skeleton(text: str) -> str:
    return text.replace("l", "1").replace("i", "1")


def _matches_spelling(matched_text: str, spelling: str) -> bool:
    return all(
        actual in (expected, "1")
        for actual, expected in zip(matched_text, spelling, strict=True)
    )
