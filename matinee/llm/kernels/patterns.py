"""Linear-time detection of PII that a regex and a validator can identify with certainty."""

import re
from collections.abc import Iterator


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_valid_ipv4(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_valid_card_number(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Each rule is (PII type, required character, regex, validator). A match that fails at the start of a run of
# characters also fails inside it, so a second alternative consumes the run to avoid retrying at every position.
_PII_RULES = (
    (
        "email",
        "@",
        re.compile(
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
        bool,
    ),
    ("ip", ".", re.compile(r"([0-9]+(?:\.[0-9]+){3})|[0-9]+"), _is_valid_ipv4),
    ("card", "", re.compile(r"([0-9](?:[ -]?[0-9])++)"), _is_valid_card_number),
    (
        "phone",
        "+",
        re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
)
PII_TYPES = tuple(rule[0] for rule in _PII_RULES)


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (PII type, start, end) for each type's leftmost non-overlapping matches that pass validation."""
    for pii_type, required_char, pattern, is_valid in _PII_RULES:
        if required_char in text:
            yield from (
                (pii_type, *match.span())
                for match in pattern.finditer(text)
                if match[1] and is_valid(match[1])
            )


def deduplicate_spans(
    spans: list[tuple[str, int, int, bool]],
) -> list[tuple[str, int, int, bool]]:
    """Sort spans by start and drop uncertain spans contained in another. The input must list certain spans first."""
    deduplicated, max_end = [], 0
    for pii_type, start, end, is_certain in sorted(spans, key=lambda span: span[1]):
        if is_certain or end > max_end:
            deduplicated.append((pii_type, start, end, is_certain))
        max_end = max(max_end, end)
    return deduplicated


def mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """Replace each group of overlapping spans with a placeholder for its first span's PII type.

    ``spans`` must be sorted by start.
    """
    parts, max_end = [], 0
    for pii_type, start, end, _ in spans:
        if start >= max_end:
            parts += [text[max_end:start], f"[{pii_type.upper()}]"]
        max_end = max(max_end, end)
    return "".join(parts) + text[max_end:]
