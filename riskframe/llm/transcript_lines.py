"""Line-level feature extraction for transcripts: speaker markers, layout and length."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

ROLES = ("system", "user", "assistant")

# Common speaker names for each role.
ROLE_ALIASES = {
    "system": ("system", "sys", "developer", "instruction", "instructions", "context"),
    "user": (
        "user",
        "human",
        "you",
        "me",
        "customer",
        "client",
        "prompt",
        "question",
        "q",
    ),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "chatbot",
        "model",
        "agent",
        "response",
        "answer",
        "a",
    ),
}

# Supported speaker marker formats: <|name|>, <name>, [name], **name:**, ### name, name:
MARKER_FORMATS = (
    r"<\|NAME\|>",
    r"<NAME>",
    r"\[NAME\]:?",
    r"\*\*NAME(?::\*\*|\*\*:)",
    r"#{1,6} NAME(?::|$)",
    "NAME:",
)

_NAME_PATTERN = r"([^\W\d_][\w.-]{0,23}(?: [\w.-]{1,23})?)"
_TIMESTAMP_PATTERN = r"(\[\d\d?:\d\d(?::\d\d)?\] )?"
_MARKER_PATTERN = re.compile(
    f"{_TIMESTAMP_PATTERN}(?:{'|'.join(MARKER_FORMATS).replace('NAME', _NAME_PATTERN)})(?: |$|(?<=>))"
)
# A format (``_Marker.shape``) is (index of the name's capture group, has timestamp). "name:" also occurs in prose.
_DEFAULT_MARKER_FORMAT = (_MARKER_PATTERN.groups, False)
_ROLE_BY_ALIAS = {name: role for role, names in ROLE_ALIASES.items() for name in names}

# Speaker categories. The two most frequent names that are not role aliases are labelled in order of first appearance.
_SPEAKERS = (*ROLES, "first", "second", "other")
_MAX_LENGTH_BUCKET = 5

# Cardinality of each line feature: combined marker attributes, previous line type, length bucket, end punctuation.
FEATURE_SIZES = (2 + 4 * len(_SPEAKERS), 3, _MAX_LENGTH_BUCKET + 1, 3)


class Line(NamedTuple):
    """A transcript line, the offset of its content if it starts a turn, and its features."""

    text: str
    content_start: int
    features: tuple[int, ...]


class _Marker(NamedTuple):
    name: str
    shape: tuple[int, bool]
    length: int
    in_code: bool


def parse_lines(transcript: str) -> Iterator[Line]:
    """Yield each transcript line with its features. The model decides whether a marker actually starts a turn.

    The model learns how to treat markers that differ from the transcript's dominant format or are inside a code fence.
    """
    lines = transcript.replace("\r\n", "\n").split("\n")
    markers = list(_find_markers(lines))
    prose_markers = [marker for marker in markers if marker and not marker.in_code]
    format_scores = Counter()
    for marker in prose_markers:
        format_scores[marker.shape] += (
            1
            + (marker.name in _ROLE_BY_ALIAS)
            + (marker.shape != _DEFAULT_MARKER_FORMAT)
        )
    dominant_format = max(format_scores, key=format_scores.get, default=None)
    name_counts = Counter(
        marker.name
        for marker in prose_markers
        if marker.shape == dominant_format or marker.shape != _DEFAULT_MARKER_FORMAT
    )
    top_unknown_names = [
        name for name, _ in name_counts.most_common() if name not in _ROLE_BY_ALIAS
    ][:2]
    speaker_by_name = dict(
        zip(
            (name for name in name_counts if name in top_unknown_names),
            ("first", "second"),
            strict=False,
        )
    )
    prev_line_type = 0
    for line, marker in zip(lines, markers, strict=True):
        marker_type = 0
        if marker:
            speaker_index = _SPEAKERS.index(
                _ROLE_BY_ALIAS.get(marker.name)
                or speaker_by_name.get(marker.name, "other")
            )
            is_likely_marker = (
                marker.name in _ROLE_BY_ALIAS
                or name_counts[marker.name] > 1
                or marker.shape != _DEFAULT_MARKER_FORMAT
            )
            marker_type = (
                1
                if marker.in_code
                else 2
                + 4 * speaker_index
                + 2 * is_likely_marker
                + (marker.shape == dominant_format)
            )
        stripped = line.strip()
        length_bucket = min((len(stripped).bit_length() + 1) // 2, _MAX_LENGTH_BUCKET)
        ending_type = (
            2 if stripped.endswith("?") else int(stripped.endswith((".", "!")))
        )
        yield Line(
            line,
            marker.length if marker else 0,
            (marker_type, prev_line_type, length_bucket, ending_type),
        )
        prev_line_type = 2 if stripped else 1


def _find_markers(lines: Sequence[str]) -> Iterator[_Marker | None]:
    """Yield the candidate marker at the start of each line, or None. An unclosed code fence is ignored."""
    remaining_fences = sum(line.startswith("```") for line in lines) // 2 * 2
    in_code = False
    for line in lines:
        if line.startswith("```") and remaining_fences:
            remaining_fences = remaining_fences - 1
            in_code = not in_code
        match = _MARKER_PATTERN.match(line)
        yield match and _Marker(
            match[match.lastindex].lower(),
            (match.lastindex, bool(match[1])),
            match.end(),
            in_code,
        )
