"""Pre-tokenization: splitting text into segments whose boundaries BPE merges never cross."""

from collections.abc import Iterable

import regex
from tokenizers import Regex
from tokenizers.normalizers import Replace

# Matches contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_PLACEHOLDER_SYMBOL = "\N{REPLACEMENT CHARACTER}"


class PreTokenizer:
    """A regex pre-tokenizer that classifies characters the same way as the tokenizer libraries.

    The ``regex`` package is fast, but uses a newer Unicode version than those libraries, which treat recently added
    letters and digits as symbols. Token IDs must match those used at serving time, so these are matched as symbols too.
    """

    def __init__(self, pattern: str) -> None:
        self._pattern = regex.compile(pattern)
        self._signs: dict[int, str] = {}

    def split(self, text: str) -> list[str]:
        """Split a text into pre-tokens. The result is only final once :meth:`review` has checked all its characters."""
        if not self._signs:
            return self._pattern.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(text.translate(self._signs))
        ]

    def review(self, pre_tokens: Iterable[str]) -> bool:
        """Record characters to treat as symbols. Return True if any are new, in which case texts must be split again."""
        alnum_chars = "".join(
            regex.findall(_LETTER_OR_DIGIT, "".join(set("".join(pre_tokens))))
        )
        new_symbols = (
            set(
                map(
                    ord, Replace(Regex(_LETTER_OR_DIGIT), "").normalize_str(alnum_chars)
                )
            )
            - self._signs.keys()
        )
        self._signs |= dict.fromkeys(new_symbols, _PLACEHOLDER_SYMBOL)
        return bool(new_symbols)
