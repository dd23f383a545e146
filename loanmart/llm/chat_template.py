"""Chat template that wraps each turn in role markers and escapes text to prevent marker injection.

<s>[SYS]Be brief.[/SYS][INST]Hello?[/INST][REPLY]Hello.</s>[ROLE]tool[/ROLE]42[/TURN]
"""

import re
from typing import NamedTuple

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

BOS_TOKEN = "<s>"
_ROLE_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
# Other roles use generic markers with an explicit role name.
_ROLE = "[ROLE]"
_ROLE_END = "[/ROLE]"
_TURN_END = "[/TURN]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *sum(_ROLE_MARKERS.values(), ()),
    _ROLE,
    _ROLE_END,
    _TURN_END,
)

_ESCAPES = {"<": "&lt;", "[": "&lsqb;", "&": "&amp;"}
_UNESCAPES = {entity: char for char, entity in _ESCAPES.items()}
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in _ROLE_MARKERS.items()}


def _compile_alternation(*literals: str) -> re.Pattern:
    return re.compile(f"({'|'.join(map(re.escape, literals))})")


_CONTROL = _compile_alternation(*CONTROL_STRINGS)
_ESCAPED = _compile_alternation(*_UNESCAPES)
_RESERVED_PATTERN = _compile_alternation(*CONTROL_STRINGS, *_UNESCAPES)


class FormattedTurn(NamedTuple):
    """A chat turn's opening marker, escaped body and closing marker."""

    opening: str
    body: str
    closing: str


def escape(text: str) -> str:
    """Escape the first character of each control string and each existing escape sequence."""
    return _RESERVED_PATTERN.sub(
        lambda match: _ESCAPES[match[0][0]] + match[0][1:], text
    )


def unescape(text: str) -> str:
    """Reverse `escape` to recover the original text."""
    return _ESCAPED.sub(lambda match: _UNESCAPES[match[0]], text)


def marked(role: str, text: str) -> FormattedTurn:
    opening, closing = _ROLE_MARKERS.get(role) or (
        f"{_ROLE}{escape(role)}{_ROLE_END}",
        _TURN_END,
    )
    return FormattedTurn(opening, escape(text), closing)


def parse_turns(formatted_chat: str) -> list[tuple[str, str]]:
    """Parse a formatted chat into one (role, text) pair per turn."""
    parts = _CONTROL.split(formatted_chat)
    turns = []
    for text_before, marker, text_after in zip(parts[0::2], parts[1::2], parts[2::2]):
        if marker in _ROLE_BY_MARKER:
            turns.append((_ROLE_BY_MARKER[marker], unescape(text_after)))
        elif marker == _ROLE_END:
            turns.append((unescape(text_before), unescape(text_after)))
    return turns
