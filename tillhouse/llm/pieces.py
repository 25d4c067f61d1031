"""BPE pre-tokenization that splits texts at exactly the same boundaries as tiktoken.

The `regex` package may support a newer Unicode version than tiktoken. Letters and digits added since
tiktoken's version are unassigned code points to it, and must be split as such.
"""

import sys
from functools import cache
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_NONCHARACTER = chr(sys.maxunicode)


class PreTokenizer:
    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._piece = regex.compile(pattern)
        self._too_new = regex.compile(_too_new())

    def split(self, texts: pa.Array) -> list[pa.Array]:
        """Split each text into UTF-8 encoded pieces. Texts must not be null."""
        masking_flags = pc.match_substring_regex(
            texts, self._too_new.pattern
        ).to_pylist()
        return [
            pa.array(
                (
                    self._split_masked(text)
                    if needs_masking
                    else self._piece.findall(text)
                ),
                pa.binary(),
            )
            for text, needs_masking in zip(texts.to_pylist(), masking_flags)
        ]

    def _split_masked(self, text: str) -> list[str]:
        matches = self._piece.finditer(self._too_new.sub(_NONCHARACTER, text))
        return [text[match.start() : match.end()] for match in matches]


@cache
def _too_new() -> str:
    """Return a non-empty character class covering letters and digits known to `regex` but not tiktoken."""
    regex_chars = regex.findall(
        _LETTER_OR_DIGIT, "".join(map(chr, range(sys.maxunicode)))
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    # An encoding drops text its pattern doesn't match, so a round trip shows what tiktoken recognizes.
    encoding = tiktoken.Encoding(
        "letters",
        pat_str=_LETTER_OR_DIGIT,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    tiktoken_chars = encoding.decode(encoding.encode_ordinary("".join(regex_chars)))
    unsupported_chars = sorted(set(regex_chars) - set(tiktoken_chars) | {_NONCHARACTER})
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(unsupported_chars), lambda item: ord(item[1]) - item[0]
        )
    )
    return f"[{''.join(f'{run[0][1]}-{run[-1][1]}' for run in runs)}]"
