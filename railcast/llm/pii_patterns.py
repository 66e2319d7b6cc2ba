"""Regex-based detection of fixed-format PII. Every scan runs in time linear in the text length."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits

PATTERN_KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int, str]

_LOCAL_PART_CHARACTERS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile("[^0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return (start, end, kind) for the leftmost non-overlapping matches of each kind that pass validation."""
    return [
        *((start, end, "email") for start, end in _find_emails(text)),
        *(
            (*match.span(), "ip")
            for match in _IP_PATTERN.finditer(text)
            if all(map(is_byte, match[0].split(".")))
        ),
        *(
            (*match.span(), "card")
            for match in _CARD_PATTERN.finditer(text)
            if _is_valid_card_number(_NON_DIGIT_PATTERN.sub("", match[0]))
        ),
        *(
            (*match.span(), "phone")
            for match in _PHONE_PATTERN.finditer(text)
            if 9 <= len(_NON_DIGIT_PATTERN.sub("", match[0])) <= 15
        ),
    ]


def is_byte(number: str) -> bool:
    """Return whether an ASCII digit string of any length has a value of at most 255."""
    significant_digits = number.lstrip("0")
    return (len(significant_digits), significant_digits) <= (3, "255")


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets by scanning backwards from each domain; a forward search is quadratic on long words."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        search_start = domain.start()
        if start < domain.start():
            search_start = domain.end()
            yield start, domain.end()


def _is_valid_card_number(number: str) -> bool:
    """Return whether ``number`` has 12 to 19 digits and passes the Luhn check."""
    if not 12 <= len(number) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0
