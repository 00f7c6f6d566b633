"""Parsers that expand an anchor match into a PII span, or reject it.

Each parser takes the text, the anchor's start and end offsets, and `floor`, the offset up to which its
PII type has already been scanned. It returns `(start, end, is_valid)` for the span it consumed. No text
is scanned twice for the same type, so parsing takes linear time on any input.
"""

import ipaddress
import re
import string
from collections.abc import Callable
from typing import NamedTuple

ParseResult = tuple[int, int, bool]

_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARACTERS = frozenset(string.hexdigits + ":")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]+)+", re.IGNORECASE
)
_DOTTED_NUMBER = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
_GROUPED_NUMBER = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IPV6 = re.compile(r"[0-9A-Fa-f:]*")
_URL_REST = re.compile(r"""[^\s<>"']*""")
_PERSONAL_URL = re.compile(
    r"^[^/@]+@|/(?:~|u/|users?/|profiles?/)\w|[?&](?:e?mail|user(?:name|id)?|\w{0,9}token|\w{0,9}key|password)=\w",
    re.IGNORECASE,
)
_HOUSE_NUMBER_AND_STREET = re.compile(
    r"(?<![\w.-])[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w'.-]*|[0-9]+(?:st|nd|rd|th))){1,4}\Z"
)
# Text allowed between a keyword and its value, as in "Account no.: 1234".
_KEYWORD_SUFFIX = r"(?i:[ _-]?(?:number|no|nr|id)\b)?\.?(?: is)?[ :=#]{1,4}"


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in string.digits]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_valid_ssn(number: str) -> bool:
    digits = re.sub("[ -]", "", number)
    return (
        digits[:3] not in ("000", "666")
        and digits[0] != "9"
        and digits[3:5] != "00"
        and digits[5:] != "0000"
    )


def _has_letters_and_digits(secret: str) -> bool:
    return any(map(str.isdigit, secret)) and any(map(str.isalpha, secret))


def _find_left_boundary(
    text: str, pos: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while pos > floor and text[pos - 1] in allowed_chars:
        pos -= 1
    return pos


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return not (
        text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum()
    )


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    local_start = _find_left_boundary(text, start, floor, _MAILBOX_CHARACTERS)
    domain = _DOMAIN.match(text, end)
    return (
        (local_start, domain.end(), True)
        if domain and local_start < start
        else (start, end, False)
    )


def _parse_obfuscated_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    local_end = start - (text[max(0, start - 1) : start] == " ")
    local_start = _find_left_boundary(text, local_end, floor, _MAILBOX_CHARACTERS)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        (local_start, domain.end(), True)
        if domain and local_start < local_end
        else (start, end, False)
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    number = _DOTTED_NUMBER.match(text, start)
    octets = (octet.lstrip("0") for octet in number[0].split("."))
    return (
        start,
        number.end(),
        bool(number[1])
        and all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    start = _find_left_boundary(text, start, floor, _IPV6_CHARACTERS)
    end = _IPV6.match(text, end).end()
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return start, end, False
    return (
        start,
        end,
        _has_word_boundaries(text, start, end)
        and len(_extract_digits(text[start:end])) >= 3,
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    number = _GROUPED_NUMBER.match(text, start)
    digits = _extract_digits(number[0]) if 14 <= len(number[0]) < 2 * 19 else []
    return start, number.end(), 14 <= len(digits) <= 19 and _passes_luhn(digits)


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    number = _INTERNATIONAL_NUMBER.match(text, start)
    return (
        (start, number.end(), 10 <= len(_extract_digits(number[0])) <= 15)
        if number
        else (start, end, False)
    )


def _parse_url(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a URL, treating it as PII if it has credentials, a user profile path, or a user or secret query parameter."""
    rest = _URL_REST.match(text, end)[0].rstrip(".,;:!?)]")
    return start, end + len(rest), bool(_PERSONAL_URL.search(rest))


def _parse_street_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _HOUSE_NUMBER_AND_STREET.search(text, max(floor, start - 80), start)
    return (
        (match.start(), end, not text[end : end + 1].isalnum())
        if match
        else (start, end, False)
    )


def _make_prefix_parser(pattern: str) -> Callable[..., ParseResult]:
    """Build a parser for values that start with their anchor."""
    value_regex = re.compile(pattern)

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        match = value_regex.match(text, start)
        return (
            (start, match.end(), _has_word_boundaries(text, start, match.end()))
            if match
            else (start, end, False)
        )

    return parse


def _make_keyword_parser(
    pattern: str, is_valid: Callable[[str], bool], gap: str = _KEYWORD_SUFFIX
) -> Callable[..., ParseResult]:
    """Build a parser for values that follow a keyword. The returned span covers only the value."""
    value_regex = re.compile(f"{gap}({pattern})")

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        match = value_regex.match(text, end)
        if not match:
            return start, end, False
        return *match.span(1), _has_word_boundaries(
            text, start, match.end()
        ) and is_valid(match[1])

    return parse


def _case_variants(*keywords: str) -> tuple[str, ...]:
    return tuple(
        {
            variant
            for keyword in keywords
            for variant in (
                keyword,
                keyword.capitalize(),
                keyword.title(),
                keyword.upper(),
            )
        }
    )


class PiiType(NamedTuple):
    name: str
    anchors: tuple[str, ...]
    parse: Callable[..., ParseResult]


# PII types detected by format alone.
CORE_PII_TYPES = (
    PiiType("email", ("@",), _parse_email),
    PiiType("ip", tuple(string.digits), _parse_ipv4),
    PiiType("card", tuple(string.digits), _parse_card),
    PiiType("phone", ("+",), _parse_phone),
)
# PII types detected by a URL scheme, a prefix or a nearby keyword.
CONTEXTUAL_PII_TYPES = (
    PiiType("spelled_email", _case_variants("[at]", "(at)"), _parse_obfuscated_email),
    PiiType("ipv6", (":",), _parse_ipv6),
    PiiType(
        "url",
        _case_variants(
            "http://", "https://", "ftp://", "ssh://", "postgresql://", "mysql://"
        ),
        _parse_url,
    ),
    PiiType(
        "street",
        (
            " Street",
            " St.",
            " Avenue",
            " Ave.",
            " Road",
            " Rd.",
            " Lane",
            " Drive",
            " Boulevard",
        ),
        _parse_street_address,
    ),
    PiiType(
        "iban",
        _case_variants("iban", "account"),
        _make_keyword_parser(
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3}\b)?",
            _passes_mod_97,
        ),
    ),
    PiiType(
        "account",
        _case_variants("account", "acct", "passport"),
        _make_keyword_parser(
            r"[A-Z]{0,3}[0-9][0-9-]{4,24}[0-9]",
            lambda number: len(_extract_digits(number)) >= 6,
        ),
    ),
    PiiType(
        "ssn",
        _case_variants("ssn", "social security"),
        _make_keyword_parser(r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}", _is_valid_ssn),
    ),
    PiiType(
        "local_phone",
        _case_variants("tel", "telephone", "phone", "mobile", "fax"),
        _make_keyword_parser(
            r"\(?[0-9][ ()/.0-9-]{5,20}[0-9]",
            lambda number: 7 <= len(_extract_digits(number)) <= 15,
        ),
    ),
    PiiType(
        "secret",
        _case_variants("password", "passwd", "secret", "token", "api_key", "apikey"),
        _make_keyword_parser(
            r"""[^\s"',;]{8,}""", _has_letters_and_digits, gap=r"""["']? ?[:=] ?["']?"""
        ),
    ),
    PiiType(
        "access_key",
        ("AKIA", "ghp_"),
        _make_prefix_parser(r"AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36}"),
    ),
)
PII_TYPES = CORE_PII_TYPES + CONTEXTUAL_PII_TYPES
