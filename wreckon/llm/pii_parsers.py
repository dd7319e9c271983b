"""Parsers that expand an anchor match into a PII span and validate it.

Each parser takes a text with A-Z lowercased, the anchor's start and end offsets, and the offset up
to which it has consumed that text. It returns the updated offset and the valid ``(start, end,
kind)`` spans. Anchors before that offset are skipped, so parsing is linear in the text length.
"""

import ipaddress
from collections.abc import Iterator
from string import ascii_lowercase, digits

Span = tuple[int, int, str]
ParseResult = tuple[int, list[Span]]

_DIGITS = frozenset(digits)
_LETTERS = frozenset(ascii_lowercase)
_ALPHANUMERIC = _DIGITS | _LETTERS
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | set("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | set("-")
_PHONE_CHARS = _DIGITS | set(" ().-")
_USER_INFO_CHARS = _ALPHANUMERIC | set("._~%!$&*+=:-")
_SECRET_CHARS = _ALPHANUMERIC | set("_-+/=.~!@#$%^*")
_IPV6_CHARS = _DIGITS | set("abcdef:")
_KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")

_CARD_DIGITS = range(14, 20)
_PHONE_DIGITS = range(10, 16)
# Digit group lengths of common card number formats.
_CARD_LAYOUTS = (
    (4, 4, 4, 4),
    (4, 6, 5),
    (4, 6, 4),
    *((length,) for length in _CARD_DIGITS),
)
_SPELLED_DOTS = (".", " [dot] ", "[dot]", " (dot) ", "(dot)", " dot ")

# Formats identifiable by punctuation alone, where 0 stands for any digit: North American phone
# numbers and Social Security numbers.
_NUMBER_SHAPES = {
    "(000) 000-0000": "bare_phone",
    "(000)000-0000": "bare_phone",
    "000-000-0000": "bare_phone",
    "000.000.0000": "bare_phone",
    "000-00-0000": "bare_account",
}
_DIGITS_TO_ZERO = str.maketrans(digits, "0" * len(digits))

# IBAN length by SEPA country code.
_IBAN_LENGTHS = {
    "ad": 24,
    "at": 20,
    "be": 16,
    "bg": 22,
    "ch": 21,
    "cy": 28,
    "cz": 24,
    "de": 22,
    "dk": 18,
    "ee": 20,
    "es": 24,
    "fi": 18,
    "fr": 27,
    "gb": 22,
    "gr": 27,
    "hr": 21,
    "hu": 28,
    "ie": 22,
    "is": 26,
    "it": 27,
    "li": 21,
    "lt": 20,
    "lu": 20,
    "lv": 21,
    "mc": 27,
    "mt": 31,
    "nl": 18,
    "no": 15,
    "pl": 28,
    "pt": 25,
    "ro": 24,
    "se": 24,
    "si": 19,
    "sk": 24,
    "sm": 27,
}


def email(text: str, start: int, end: int, consumed: int) -> ParseResult:
    """Parse an email address: a local part, ``@`` and a domain with at least two labels."""
    local_start = _find_run_start(text, start, _EMAIL_LOCAL_CHARS, consumed)
    labels = list(_iter_groups(text, end, _DOMAIN_LABEL_CHARS, (".",)))
    if local_start == start or len(labels) < 2:
        return consumed, []
    return labels[-1][1], [(local_start, labels[-1][1], "email")]


def spelled_email(text: str, start: int, end: int, consumed: int) -> ParseResult:
    """Parse an obfuscated email address such as ``name [at] host [dot] org``."""
    local_end = _find_run_start(text, start, " ", consumed)
    local_start = _find_run_start(text, local_end, _EMAIL_LOCAL_CHARS, consumed)
    labels = list(
        _iter_groups(
            text, _find_run_end(text, end, " "), _DOMAIN_LABEL_CHARS, _SPELLED_DOTS
        )
    )
    if local_start == local_end or len(labels) < 2:
        return consumed, []
    return labels[-1][1], [(local_start, labels[-1][1], "spelled_email")]


def ipv4(text: str, start: int, end: int, consumed: int) -> ParseResult:
    """Parse an IPv4 address: four dot-separated octets, each at most 255."""
    parts = [
        part for _, part in zip(range(4), _iter_groups(text, start, _DIGITS, (".",)))
    ]
    octets = [text[part_start:part_end].lstrip("0") for part_start, part_end in parts]
    is_valid = len(parts) == 4 and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )
    return parts[-1][1], [(start, parts[-1][1], "ip")] if is_valid else []


def ipv6(text: str, start: int, end: int, consumed: int) -> ParseResult:
    """Parse a well-formed IPv6 address with at least three groups around a colon anchor."""
    span_start = _find_run_start(text, start, _IPV6_CHARS, consumed)
    span_end = _find_run_end(text, end, _IPV6_CHARS)
    address = text[span_start:span_end]
    groups = [group for group in address.split(":") if group]
    if (
        len(groups) < 3
        or _DIGITS.isdisjoint(address)
        or not _has_word_boundaries(text, span_start, span_end)
    ):
        return span_end, []
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return span_end, []
    return span_end, [(span_start, span_end, "ipv6")]


def card(text: str, start: int, end: int, consumed: int) -> ParseResult:
    """Parse a run of digit groups as one Luhn-valid card number, or else find cards within it."""
    groups = list(_iter_groups(text, start, _DIGITS, (" ", "-")))
    run_end = groups[-1][1]
    if run_end - start < _CARD_DIGITS.start:
        return run_end, []
    if _is_valid_card_number(text[start:run_end]):
        return run_end, [(start, run_end, "card")]
    lengths = tuple(group_end - group_start for group_start, group_end in groups)
    spans = []
    for i, (span_start, _) in enumerate(groups):
        for layout in _CARD_LAYOUTS:
            if lengths[i : i + len(layout)] == layout:
                span_end = groups[i + len(layout) - 1][1]
                if (not spans or spans[-1][1] < span_start) and _is_valid_card_number(
                    text[span_start:span_end]
                ):
                    spans.append((span_start, span_end, "adjoined_card"))
    return run_end, spans


def phone(text: str, start: int, end: int, consumed: int) -> ParseResult:
    """Parse an international phone number, truncating at a space if there are too many digits."""
    if text[end : end + 1] not in _DIGITS:
        return consumed, []
    digit_positions = _find_digit_positions(
        text, end, _find_run_end(text, end, _PHONE_CHARS)
    )
    run_end = digit_positions[-1] + 1
    if len(digit_positions) in _PHONE_DIGITS:
        return run_end, [(start, run_end, "phone")]
    candidate_ends = [
        pos + 1
        for pos in digit_positions[_PHONE_DIGITS.start - 1 : _PHONE_DIGITS.stop - 1]
    ]
    return (
        run_end,
        [
            (start, span_end, "adjoined_phone")
            for span_end in candidate_ends
            if text[span_end] == " "
        ][:1],
    )


def local_phone(text: str, start: int, end: int, consumed: int) -> ParseResult:
    """Parse a phone number without a country code after a keyword such as ``tel:``."""
    value_start = _find_value_start(text, start, end)
    digit_positions = _find_digit_positions(
        text, value_start, _find_run_end(text, value_start, _PHONE_CHARS)
    )
    if not 7 <= len(digit_positions) <= 15:
        return consumed, []
    return digit_positions[-1] + 1, [
        (value_start, digit_positions[-1] + 1, "local_phone")
    ]


def login(text: str, start: int, end: int, consumed: int) -> ParseResult:
    """Parse the ``user:password`` credentials between a URL's scheme and host."""
    user_info_end = _find_run_end(text, end, _USER_INFO_CHARS)
    is_valid = (
        text.startswith("@", user_info_end) and ":" in text[end : user_info_end - 1]
    )
    return user_info_end, [(end, user_info_end, "login")] if is_valid else []


def secret(text: str, start: int, end: int, consumed: int) -> ParseResult:
    """Parse a secret (8+ characters, with letters and digits) assigned to e.g. ``password``."""
    value_start = _find_run_end(text, end, _KEYWORD_SEPARATORS)
    if not {":", "="} & set(text[start:value_start]):
        return consumed, []
    run_end = _find_run_end(text, value_start, _SECRET_CHARS)
    value = text[value_start:run_end].rstrip(".")
    is_valid = (
        len(value) >= 8
        and not _DIGITS.isdisjoint(value)
        and not _LETTERS.isdisjoint(value)
    )
    return run_end, (
        [(value_start, value_start + len(value), "secret")] if is_valid else []
    )


def iban(text: str, start: int, end: int, consumed: int) -> ParseResult:
    """Parse a valid IBAN from any country after the ``iban`` keyword."""
    value_start = _find_value_start(text, start, end)
    value_end = _find_iban_end(text, value_start, 15, 34)
    return (
        (value_end, [(value_start, value_end, "iban")]) if value_end else (consumed, [])
    )


def bare_number(text: str, start: int, end: int, consumed: int) -> ParseResult:
    """Parse a phone or account number whose format is distinctive enough to need no keyword."""
    country_start = _find_run_start(text, start, _ALPHANUMERIC, max(start - 3, 0))
    length = _IBAN_LENGTHS.get(text[country_start:start])
    if length and (span_end := _find_iban_end(text, country_start, length, length)):
        return span_end, [(country_start, span_end, "bare_iban")]
    for shape, kind in _NUMBER_SHAPES.items():
        span_start = max(start - shape.index("0"), 0)
        span_end = span_start + len(shape)
        if text[span_start:span_end].translate(
            _DIGITS_TO_ZERO
        ) == shape and _has_number_boundaries(text, span_start, span_end):
            return span_end, [(span_start, span_end, kind)]
    return _find_run_end(text, end, _DIGITS), []


def account(text: str, start: int, end: int, consumed: int) -> ParseResult:
    """Parse an ID with 6 to 20 digits after a keyword like ``account number`` or ``passport``."""
    value_start = _find_value_start(text, start, end)
    value_end = value_start + len(
        text[
            value_start : _find_run_end(text, value_start, _DOMAIN_LABEL_CHARS)
        ].rstrip("-")
    )
    is_valid = 6 <= len(_find_digit_positions(text, value_start, value_end)) <= 20
    return value_end if value_end > value_start else consumed, (
        [(value_start, value_end, "account")] if is_valid else []
    )


# Maps each parser to the anchors that trigger it: symbols, digits, URL schemes and keywords.
ANCHORS = {
    email: ("@",),
    spelled_email: ("[at]", "(at)"),
    ipv4: tuple(digits),
    ipv6: (":",),
    card: tuple(digits),
    phone: ("+",),
    local_phone: ("tel", "telephone", "phone", "mobile", "fax", "sms", "callto"),
    login: ("://",),
    secret: (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "api_key",
        "api-key",
        "api key",
        "apikey",
        "access_key",
        "secret_key",
        "private_key",
        "authorization: bearer",
    ),
    iban: ("iban",),
    bare_number: tuple(digits),
    account: (
        "account",
        "acct",
        "passport",
        "ssn",
        "social security",
        "tax id",
        "customer id",
    ),
}


def _find_run_end(text: str, pos: int, allowed_chars) -> int:
    while pos < len(text) and text[pos] in allowed_chars:
        pos += 1
    return pos


def _find_run_start(text: str, pos: int, allowed_chars, min_pos: int) -> int:
    while pos > min_pos and text[pos - 1] in allowed_chars:
        pos -= 1
    return pos


def _iter_groups(
    text: str, pos: int, allowed_chars, separators
) -> Iterator[tuple[int, int]]:
    """Yield the spans of ``allowed_chars`` runs joined by one separator, starting at ``pos``."""
    while (end := _find_run_end(text, pos, allowed_chars)) > pos:
        yield pos, end
        pos = end + next(
            (len(sep) for sep in separators if text.startswith(sep, end)), 0
        )


def _find_digit_positions(text: str, start: int, end: int) -> list[int]:
    return [pos for pos in range(start, end) if text[pos] in _DIGITS]


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return not (
        text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum()
    )


def _has_number_boundaries(text: str, start: int, end: int) -> bool:
    """Check that no letter or digit adjoins the number, directly or across a dot or dash."""
    extended_start = _find_run_start(text, start, ".-", max(start - 1, 0))
    return _has_word_boundaries(
        text, extended_start, end + text.startswith((".", "-"), end)
    )


def _find_iban_end(
    text: str, start: int, min_length: int, max_length: int
) -> int | None:
    """Return the first group end at which the IBAN passes its mod-97 checksum, or None."""
    candidate = ""
    for group_start, group_end in _iter_groups(text, start, _ALPHANUMERIC, (" ",)):
        candidate += text[group_start:group_end]
        if len(candidate) > max_length:
            break
        if (
            len(candidate) >= min_length
            and candidate[:2].isalpha()
            and candidate[2:4].isdigit()
        ):
            if (
                int(
                    "".join(
                        str(int(char, 36)) for char in candidate[4:] + candidate[:4]
                    )
                )
                % 97
                == 1
            ):
                return group_end
    return None


def _find_value_start(text: str, start: int, end: int) -> int:
    """Return the value's offset after a keyword, or ``len(text)`` if the keyword is in a word."""
    if not _has_word_boundaries(text, start, end):
        return len(text)
    pos = _find_run_end(text, end, _KEYWORD_SEPARATORS)
    word_end = _find_run_end(text, pos, _LETTERS)
    is_filler = text[pos:word_end] in ("number", "no", "nr")
    return _find_run_end(text, word_end, _KEYWORD_SEPARATORS) if is_filler else pos


def _is_valid_card_number(candidate: str) -> bool:
    reversed_digits = [int(char) for char in reversed(candidate) if char in _DIGITS]
    doubled = (sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    return (
        len(reversed_digits) in _CARD_DIGITS
        and (sum(reversed_digits[::2]) + sum(doubled)) % 10 == 0
    )
