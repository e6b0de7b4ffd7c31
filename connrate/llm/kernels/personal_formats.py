"""Detection, validation and format-preserving pseudonymization of personal data (PII).

Each format's function returns a valid pseudonym of the same length, or None for an invalid value.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from datetime import date
from ipaddress import AddressValueError, IPv6Address
from string import ascii_lowercase, digits

from connrate.llm.kernels.feistel import KeyedShift

# English month names. The first three letters of each are its abbreviation.
_MONTHS = """january february march april may june
    july august september october november december""".split()
_MONTH_NUMBERS = {
    form: i for i, name in enumerate(_MONTHS, 1) for form in (name, name[:3])
}

# The days whose ordinal does not end in 'th'.
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}

# An email's local part may also contain accented Latin, Greek and Cyrillic letters. Only global
# and link-local IPv6 addresses are matched, since others look like code: 'a::b', 'x[1::2]'.
_PII_PATTERN = re.compile(
    r"""(?<![\w%+]) (?=[\w.%+\-À-ÖØ-öø-ɏΆ-ώЀ-ӿ]{1,64}+@|[A-Z\d(+]|fe80) (?:
        (?P<email> (?<![.-]) [\w.%+\-À-ÖØ-öø-ɏΆ-ώЀ-ӿ]{1,64}+
                   @ [A-Za-z0-9-]++ (?:\.[A-Za-z0-9-]++)+ )
      | (?P<iban> [A-Z]{2}\d\d (?: [A-Z0-9]{11,30} | (?:[ ][A-Z0-9]{4}){3,7} (?:[ ]\d{1,3})? ) )
      | (?P<ipv6> (?i: (?:[23][\da-f]{3}|fe80) (?:::?[\da-f]{1,4}){2,7} (?:::)? ) ) (?![.-]\d)
      | (?<!\d[.-]) (?:
            (?P<card> \d{13,19} | \d{4}(?:[ -]\d{4}){3} | \d{4}[ -]\d{6}[ -]\d{4,5} )
          | (?P<phone> (?:\+?1[ .-]?)? (?:\(\d{3}\)[ ]?|\d{3}[.-]) \d{3}[ .-]\d{4}
                     | \+1[ ]?\d{3}[ ]?\d{3}[ ]?\d{4} | \+[2-9](?:[ .-]?\d){7,14} )
          | (?P<ssn> \d{3}-\d\d-\d{4} )
          | (?P<ipv4> \d{1,3}(?:\.\d{1,3}){3} )
          | (?P<date> \d{4}-\d\d-\d\d | \d{4}/\d\d/\d\d | \d\d?/\d\d?/\d{4} | \d\d?\.\d\d?\.\d{4} )
          | (?P<named_date> (?: [ADFJMNOS][A-Za-z]{2,8} \.?[ ] \d\d?(?:st|nd|rd|th)? ,?[ ]
                              | \d\d?(?:st|nd|rd|th)? (?:[ ]of)? [ -] [A-Za-z]{3,9} [.,]?[ -]
                            ) (?:19|20)\d\d )
        ) (?![.-]\d)
    ) (?:(?!\w)|(?=T\d\d:))""",
    re.VERBOSE | re.ASCII,
)

# A pseudonym stays in the original value's range, so it has as many digits and parses the same way.
_OCTET_RANGES = (range(10), range(10, 100), range(100, 256))
_MONTH_RANGES = (range(1, 10), range(10, 13))
_MONTHS_BY_NAME_LENGTH = tuple(
    [i for i, name in enumerate(_MONTHS, 1) if len(name) == length]
    for length in range(3, 10)
)
_DAY_RANGES = (range(1, 10), range(10, 13), range(13, 32))
_LEADING_DIGITS = ("01", "23456789")

# Each character of an email's local part is replaced within its alphabet: digits, basic Latin,
# Western European accented letters, Central European accented letters, Greek or Cyrillic.
_ALPHABETS = (
    digits,
    ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "āăąćčďđēėęěğīįľłńňōőœřśşšťūůűųźżž",
    "άέήίαβγδεζηθικλμνξοπρστυφχψωόύώ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюяёєії",
)
_CHAR_TO_ALPHABET = {
    char: letters for letters in _ALPHABETS for char in letters + letters.upper()
}


def replace_personal_data(
    text: str, shift: KeyedShift
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and the kind, start and end of each replacement."""
    parts, spans, last_end, pos = [], [], 0, 0
    while longest_match := _PII_PATTERN.search(text, pos):
        # A match that fails validation may still contain the start of a valid value.
        pos = longest_match.start() + 1
        for match in _iter_candidate_matches(longest_match):
            if pseudonym := _PSEUDONYMIZERS[match.lastgroup](match[0], shift):
                parts += [text[last_end : match.start()], pseudonym]
                spans.append((match.lastgroup, *match.span()))
                last_end = pos = match.end()
                break
    return "".join(parts) + text[last_end:], spans


def _iter_candidate_matches(match: re.Match | None) -> Iterator[re.Match]:
    """Yield the match, then shorter matches at the same start by dropping trailing words."""
    while match:
        yield match
        text, (start, end) = match.string, match.span()
        match = _PII_PATTERN.match(text, start, max(start, text.rfind(" ", start, end)))


def _pseudonymize_email(value: str, shift: KeyedShift) -> str | None:
    """Replace the local part's letters and digits case-insensitively, preserving the domain."""
    local_part, domain = value.split("@")
    if not (
        chars := [char.lower() for char in local_part if char in _CHAR_TO_ALPHABET]
    ):
        return None
    options = [_CHAR_TO_ALPHABET[char] for char in chars]
    replacements = iter(shift.choices(chars, options, f"email {domain.lower()}"))

    def replace_char(char: str) -> str:
        if char not in _CHAR_TO_ALPHABET:
            return char
        return next(replacements).upper() if char.isupper() else next(replacements)

    return f"{''.join(map(replace_char, local_part))}@{domain}"


def _pseudonymize_card(value: str, shift: KeyedShift) -> str | None:
    """Replace a card number, keeping the leading network digit and recomputing the Luhn digit."""

    def add_check_digit(payload: str) -> str:
        weighted = (
            int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload))
        )
        return payload + str(
            -sum(sum(divmod(product, 10)) for product in weighted) % 10
        )

    number = _extract_digits(value)
    if number[0] not in "23456" or add_check_digit(number[:-1]) != number:
        return None
    return _replace_digits(
        value,
        add_check_digit(
            number[0] + _shift_digits(number[1:-1], shift, f"card {number[0]}")
        ),
    )


def _pseudonymize_iban(value: str, shift: KeyedShift) -> str | None:
    """Replace an IBAN, keeping the country code and letters and recomputing both check digits."""

    def build_iban(account: str) -> str:
        number = "".join(
            str(int(char, 36)) for char in account.replace(" ", "") + value[:2]
        )
        return f"{value[:2]}{98 - int(number) * 100 % 97:02}{account}"

    account = value[4:]
    if build_iban(account) != value:
        return None
    return build_iban(
        _replace_digits(
            account, _shift_digits(_extract_digits(account), shift, f"iban {value[:2]}")
        )
    )


def _pseudonymize_phone(value: str, shift: KeyedShift) -> str:
    """Replace a phone number, preserving the country code.

    A North American number gets the same pseudonym with or without its country code.
    """
    number = _extract_digits(value)
    if value[0] == "+" and number[0] != "1":
        return _replace_digits(
            value, number[:3] + _shift_digits(number[3:], shift, f"phone {number[:3]}")
        )
    national, options = number[-10:], [digits] * 10
    for i in (0, 3):
        options[i] = _find_range(national[i], _LEADING_DIGITS)
    return _replace_digits(
        value, number[:-10] + "".join(shift.choices(national, options, "phone 1"))
    )


def _pseudonymize_ssn(value: str, shift: KeyedShift) -> str | None:
    """Replace an SSN. No part may be zero, and area numbers 666 and 900-999 are never issued."""
    parts = list(map(int, value.split("-")))
    options = [[*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000)]
    if not all(part in allowed for part, allowed in zip(parts, options, strict=True)):
        return None
    return _replace_numbers(value, shift.choices(parts, options, "ssn"))


def _pseudonymize_ipv4(value: str, shift: KeyedShift) -> str | None:
    octets = list(map(int, value.split(".")))
    if max(octets) > 255:
        return None
    options = [_find_range(octet, _OCTET_RANGES) for octet in octets]
    return _replace_numbers(value, shift.choices(octets, options, f"ipv4 {options}"))


def _pseudonymize_ipv6(value: str, shift: KeyedShift) -> str | None:
    """Replace an IPv6 address, preserving the first group and all leading zeros.

    This keeps the compressed and expanded forms of an address equivalent.
    """
    try:
        IPv6Address(value)
    except AddressValueError:
        return None
    options = {
        pos: (
            "abcdef"
            if value[pos].isalpha()
            else digits[1:] if pos == group.start(1) else digits
        )
        for group in re.finditer(":0*+([^:]+)", value)
        for pos in range(*group.span(1))
    }
    hex_digits = [value[pos].lower() for pos in options]
    replacements = shift.choices(
        hex_digits, list(options.values()), f"ipv6 {value[:4].lower()}"
    )
    chars = list(value)
    for pos, char in zip(options, replacements, strict=True):
        chars[pos] = char.upper() if value[pos].isupper() else char
    return "".join(chars)


def _pseudonymize_numeric_date(value: str, shift: KeyedShift) -> str | None:
    """Replace a numeric date. With slashes, the month is parsed before the day where possible."""
    parts = [int(part) for part in re.findall(r"\d+", value)]
    month_first = "/" in value and parts[0] <= 12
    order = "ymd" if value[:4].isdigit() else "mdy" if month_first else "dmy"
    shifted = _shift_date(
        [parts[order.index(field)] for field in "ymd"], _MONTH_RANGES, shift
    )
    return shifted and _replace_numbers(
        value, [shifted["ymd".index(field)] for field in order]
    )


def _pseudonymize_named_date(value: str, shift: KeyedShift) -> str | None:
    """Replace a date that contains a month name, choosing a month name of the same length."""
    name = re.search("[A-Za-z]{3,}", value)[0]
    day, year = map(int, re.findall(r"\d+", value))
    shifted = _shift_date(
        [year, _MONTH_NUMBERS.get(name.lower(), 0), day], _MONTHS_BY_NAME_LENGTH, shift
    )
    if not shifted:
        return None
    year, month, day = shifted
    char_pairs = zip(name, _MONTHS[month - 1], strict=False)
    new_name = "".join(new.upper() if old.isupper() else new for old, new in char_pairs)
    formatted = _replace_numbers(value.replace(name, new_name), [day, year])
    return re.sub(r"(?<=\d)[a-z]{2}", _ORDINAL_SUFFIXES.get(day, "th"), formatted)


def _shift_date(
    ymd: list[int], month_ranges: Sequence[Sequence[int]], shift: KeyedShift
) -> list[int] | None:
    """Shift a date within its decade. Return None if it is invalid or outside 1900-2099."""
    year, month, day = ymd
    if not 1900 <= year < 2100 or not _is_valid_date(ymd):
        return None
    decade = range(year - year % 10, year - year % 10 + 10)
    options = [decade, _find_range(month, month_ranges), _find_range(day, _DAY_RANGES)]
    while not _is_valid_date(ymd := shift.choices(ymd, options, f"date {options}")):
        continue
    return ymd


_PSEUDONYMIZERS = {
    "email": _pseudonymize_email,
    "iban": _pseudonymize_iban,
    "card": _pseudonymize_card,
    "phone": _pseudonymize_phone,
    "ssn": _pseudonymize_ssn,
    "ipv4": _pseudonymize_ipv4,
    "ipv6": _pseudonymize_ipv6,
    "date": _pseudonymize_numeric_date,
    "named_date": _pseudonymize_named_date,
}


def _is_valid_date(ymd: Sequence[int]) -> bool:
    try:
        date(*ymd)
    except ValueError:
        return False
    return True


def _find_range[Item](item: Item, ranges: Sequence[Sequence[Item]]) -> Sequence[Item]:
    return next(allowed for allowed in ranges if item in allowed)


def _shift_digits(number: str, shift: KeyedShift, tweak: str) -> str:
    return "".join(shift.choices(number, [digits] * len(number), tweak))


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _replace_digits(value: str, new_digits: str) -> str:
    replacements = iter(new_digits)
    return re.sub(r"\d", lambda _: next(replacements), value)


def _replace_numbers(value: str, numbers: Sequence[int]) -> str:
    replacements = iter(numbers)
    return re.sub(
        r"\d+", lambda match: str(next(replacements)).zfill(len(match[0])), value
    )
