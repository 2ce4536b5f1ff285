"""PII formats: detection patterns, validation and format-preserving pseudonymization."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from string import digits as DIGITS
from typing import NamedTuple

from marketloom.llm.feistel import KeyedPermutation

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

# Valid IPv4 octet values, keyed by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid SSN area, group and serial numbers.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10000),
)
_DATE_LAYOUTS = {"-": "%Y-%m-%d", ".": "%d.%m.%Y", "/": "%m/%d/%Y"}


class PiiFormat(NamedTuple):
    """A PII type. ``replace`` returns a valid same-length pseudonym, or ``None`` on invalid input."""

    kind: str
    pattern: str
    replace: Callable[[str, KeyedPermutation], str | None]


def _pseudonymize_email(value: str, permutation: KeyedPermutation) -> str | None:
    """Pseudonymize the local part and preserve the domain. The mapping is case-insensitive."""
    local_part, domain = value.split("@")
    if not any(map(str.isalnum, local_part)):
        return None
    return f"{_permute_characters(local_part, permutation, f'email {domain.lower()}')}@{domain}"


def _pseudonymize_iban(value: str, permutation: KeyedPermutation) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if check_digits != _iban_check_digits(country, account):
        return None
    account = _permute_characters(account, permutation, f"iban {country}")
    return country + _iban_check_digits(country, account) + account


def _iban_check_digits(country: str, account: str) -> str:
    digits = "".join(str(int(char, 36)) for char in account.replace(" ", "") + country)
    return f"{98 - int(digits) * 100 % 97:02}"


def _pseudonymize_card(value: str, permutation: KeyedPermutation) -> str | None:
    """Pseudonymize a card number, preserving the first digit and the Luhn checksum.

    16-digit numbers are accepted even if the Luhn check fails, as a typo still leaks the real one.
    """
    digits = _extract_digits(value)
    checksum = _luhn_checksum(digits)
    if checksum and len(digits) != 16:
        return None
    payload = digits[0] + _permute_characters(
        digits[1:-1], permutation, f"card {digits[0]} {checksum}"
    )
    return _replace_digits(
        value, payload + str((checksum - _luhn_checksum(payload + "0")) % 10)
    )


def _luhn_checksum(digits: str) -> int:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(product, 10)) for product in weighted) % 10


def _pseudonymize_ssn(value: str, permutation: KeyedPermutation) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if not all(part in valid_values for part, valid_values in zip(parts, _SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*permutation.choices(parts, _SSN_PARTS, "ssn"))


def _pseudonymize_ip_address(value: str, permutation: KeyedPermutation) -> str | None:
    """Pseudonymize an IPv4 address, preserving the digit count of each octet."""
    parts = value.split(".")
    octets = [int(part) for part in parts]
    octet_ranges = [_OCTETS[len(part)] for part in parts]
    if not all(
        octet in valid_values for octet, valid_values in zip(octets, octet_ranges)
    ):
        return None
    return ".".join(map(str, permutation.choices(octets, octet_ranges, "ip")))


def _pseudonymize_date(value: str, permutation: KeyedPermutation) -> str | None:
    """Pseudonymize a date. A given date maps to the same pseudonym in every format."""
    date_format = _DATE_LAYOUTS[value.lstrip(DIGITS)[0]]
    field_order = re.findall("[Ymd]", date_format)
    parts = dict(zip(field_order, map(int, re.findall("[0-9]+", value))))
    try:
        parsed_date = date(parts["Y"], parts["m"], parts["d"])
    except ValueError:
        return None
    if not FIRST_DATE <= parsed_date <= LAST_DATE:
        return None
    offset_days = permutation.number(
        (parsed_date - FIRST_DATE).days, (LAST_DATE - FIRST_DATE).days + 1, "date"
    )
    return (FIRST_DATE + timedelta(offset_days)).strftime(date_format)


def _pseudonymize_phone(value: str, permutation: KeyedPermutation) -> str | None:
    """Pseudonymize a phone number, preserving up to two country code digits. Assume +1 if absent."""
    digits = _extract_digits(value)
    prefix_length = 0 if not value.startswith("+") else 1 if digits[0] in "17" else 2
    country = digits[:prefix_length]
    national = digits[prefix_length:]
    return _replace_digits(
        value,
        country + _permute_characters(national, permutation, f"phone {country or 1}"),
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(template: str, replacements: Iterable[str]) -> str:
    digits = iter(replacements)
    return re.sub("[0-9]", lambda _: next(digits), template)


def _permute_characters(value: str, permutation: KeyedPermutation, tweak: str) -> str:
    """Permute a value's letters and digits as a single unit, preserving punctuation."""
    return "".join(
        permutation.choices(value, [_get_alphabet(char) for char in value], tweak)
    )


def _get_alphabet(char: str) -> str:
    """Return letters or digits in the same Unicode category and 128-code-point block, e.g. a-z."""
    if char in DIGITS:
        return DIGITS
    if not char.isalnum():
        return char
    block_start = ord(char) & ~0x7F
    category = unicodedata.category(char)
    block = map(chr, range(block_start, block_start + 0x80))
    return "".join(
        candidate for candidate in block if unicodedata.category(candidate) == category
    )


def _with_boundaries(pattern: str) -> str:
    """Prevent ``pattern`` from matching inside a longer word or number. Allow a time suffix."""
    return rf"(?a:(?<!\w)(?<!\d[.-])(?:{pattern})(?:(?=T\d\d:)|(?!\w)(?![.-]\d)))"


# If several formats match at the same position, the first valid one takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,63}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban",
        _with_boundaries(r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"),
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        _with_boundaries(r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"),
        _pseudonymize_card,
    ),
    PiiFormat("ssn", _with_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    PiiFormat(
        "ip", _with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ip_address
    ),
    PiiFormat(
        "date",
        _with_boundaries(r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "phone",
        _with_boundaries(
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
            r"|\+[1-9](?:\)?[ .-]?\(?\d){7,14}"
        ),
        _pseudonymize_phone,
    ),
)
