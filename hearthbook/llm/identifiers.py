"""Extract identifiers from a text: validated seeds, other candidates, and the lexical patterns each occurs in.

All searches run in linear time, even on long runs of letters or digits.
"""

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

MIN_CANDIDATE_CHARS = 6
# Every seed and candidate contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

_CONTEXT_CHARS = 48
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IPV4_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Matches a number in short digit groups, or a run of word characters with punctuation common in addresses and codes.
_CANDIDATE_PATTERN = re.compile(
    r"\+?(?:[0-9]{1,5}|\([0-9]{1,5}\))(?:[ -](?:[0-9]{1,8}|\([0-9]{1,5}\))){1,8}(?![\w@-]|\.[0-9])"
    r"|\+?\w++(?:[.@:/%+-]\w++)*+"
)
_PREFILTER_SEARCH = re.compile(PREFILTER_PATTERN).search
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_DIGIT_PATTERN = re.compile("[0-9]")

Span = tuple[int, int]


def _find_email_spans(text: str) -> Iterator[Span]:
    """Find emails by matching `@domain`, then scanning back for the local part, no further than the previous email."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        has_local_part = start < domain.start()
        min_start = domain.end() if has_local_part else domain.start()
        if has_local_part:
            yield start, domain.end()


def _make_span_finder(pattern: re.Pattern) -> Callable[[str], Iterator[Span]]:
    return lambda text: (match.span() for match in pattern.finditer(text))


def _is_valid_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_card_number(value: str) -> bool:
    """Return whether the value has 14 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(value))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


@dataclass(frozen=True)
class SeedRule:
    """Detection rule for one kind of identifier.

    `find` yields the leftmost non-overlapping matches in a text. A match that fails `is_valid` is dropped, not retried.
    """

    kind: str
    find: Callable[[str], Iterator[Span]]
    is_valid: Callable[[str], bool]

    def refutes(self, value: str) -> bool:
        """Return whether the value matches this kind's format but fails validation, e.g. a mistyped card number."""
        return next(self.find(value), None) == (0, len(value)) and not self.is_valid(
            value
        )


SEED_RULES = (
    SeedRule("email", _find_email_spans, lambda value: True),
    SeedRule("ip", _make_span_finder(_IPV4_PATTERN), _is_valid_ipv4),
    SeedRule("card", _make_span_finder(_DIGIT_GROUPS_PATTERN), _is_valid_card_number),
    SeedRule(
        "phone",
        _make_span_finder(_PHONE_PATTERN),
        lambda value: 10 <= len(_DIGIT_PATTERN.findall(value)) <= 15,
    ),
)
KINDS = tuple(rule.kind for rule in SEED_RULES)


def _extract_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the span's word shape and its context patterns, with `_` as the placeholder for the span."""
    words_before = _LETTERS_PATTERN.findall(
        text[max(0, start - _CONTEXT_CHARS) : start].lower()
    )[-2:]
    words_after = _LETTERS_PATTERN.findall(text[end : end + _CONTEXT_CHARS].lower())[:2]
    contexts = (
        [*words_before[-1:], "_"],
        [*words_before, "_"],
        ["_", *words_after],
        [*words_before[-1:], "_", *words_after[:1]],
    )
    shape = _DIGIT_PATTERN.sub("9", _LETTERS_PATTERN.sub("a", text[start:end]))
    return [
        f"<{shape}>",
        *dict.fromkeys(" ".join(words) for words in contexts if len(words) > 1),
    ]


def find_mentions(text: str) -> list[dict]:
    """Return the seeds with their `seed_kind`, and the other candidate identifiers with their `ruled_out` kinds."""
    mentions, seed_mask = [], bytearray(len(text))

    def add_mention(
        start: int, end: int, seed_kind: str | None, ruled_out: list[str]
    ) -> None:
        span_fields = {
            "start": start,
            "end": end,
            "value": text[start:end],
            "patterns": _extract_patterns(text, start, end),
        }
        mentions.append({**span_fields, "seed_kind": seed_kind, "ruled_out": ruled_out})

    for rule in SEED_RULES:
        for start, end in rule.find(text):
            if rule.is_valid(text[start:end]):
                add_mention(start, end, rule.kind, [])
                seed_mask[start:end] = b"\1" * (end - start)
    for token in _CANDIDATE_PATTERN.finditer(text):
        value = token[0]
        if (
            len(value) >= MIN_CANDIDATE_CHARS
            and _PREFILTER_SEARCH(value)
            and seed_mask.find(1, *token.span()) < 0
        ):
            add_mention(
                *token.span(),
                None,
                [rule.kind for rule in SEED_RULES if rule.refutes(value)],
            )
    return mentions
