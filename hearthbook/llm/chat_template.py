"""The ChatML template. Each turn is rendered as `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline.

Text is escaped to prevent marker injection. Wherever `<` is followed by zero or more backslashes and `|`, rendering
inserts one more backslash and parsing removes it. Roles are percent-encoded.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_CONTROL_PATTERN = re.compile(r"<(\\*+\|)")
_ESCAPED_PATTERN = re.compile(r"<\\(\\*+\|)")
_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


def escape(text: str) -> str:
    return _CONTROL_PATTERN.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED_PATTERN.sub(r"<\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Render a turn as (prefix, escaped text, suffix)."""
    return f"{TURN_START}{quote(role, safe='')}\n", escape(text), f"{TURN_END}\n"


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse rendered turns back into their original (role, text) pairs."""
    return (
        (unquote(match[1]), unescape(match[2]))
        for match in _TURN_PATTERN.finditer(formatted)
    )
