"""Render and parse conversation turns using the chat template.

    <s>[SYS]Be brief.[/SYS]
    [INST]Hello?[/INST]
    [REPLY]Hello.</s>
    [ROLE]tool[/ROLE]42[/TURN]

Control tokens in message text are escaped with a backslash after their first character. Tokens that already have
backslashes there get one more, so escaping is lossless. Text with nothing resembling a control token is unchanged.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

BOS_TOKEN = "<s>"
SYSTEM, ASSISTANT = "system", "assistant"
ROLE_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}

_ANGLED = r"/?s>"
_SQUARE = r"/?(?:SYS|INST|REPLY|ROLE|TURN)\]"
_CONTROL_TOKEN = re.compile(rf"(<{_ANGLED}|\[{_SQUARE})")
_TO_ESCAPE = re.compile(rf"<(?=\\*{_ANGLED})|\[(?=\\*{_SQUARE})")
_ESCAPE = re.compile(rf"(?<=<)\\(?=\\*{_ANGLED})|(?<=\[)\\(?=\\*{_SQUARE})")
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}


class RenderedTurn(NamedTuple):
    opening: str
    body: str
    closing: str


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPE.sub("", text) if "\\" in text else text


def render_turn(role: str, text: str) -> RenderedTurn:
    opening, closing = ROLE_MARKERS.get(role) or (
        f"[ROLE]{escape(role)}[/ROLE]",
        "[/TURN]",
    )
    return RenderedTurn(opening, escape(text), closing + "\n")


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield (role, text) for each turn in a formatted window."""
    _, *parts = _CONTROL_TOKEN.split(formatted)
    role = None
    for marker, content in zip(parts[::2], parts[1::2]):
        if marker == "[ROLE]":
            role = unescape(content)
        elif marker == "[/ROLE]" or marker in _ROLE_BY_MARKER:
            yield _ROLE_BY_MARKER.get(marker, role), unescape(content)
