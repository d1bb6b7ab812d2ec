"""PII formats: detection patterns, validation and format-preserving encryption.

Patterns rely only on properties that the permutation preserves, and valid values always map to
valid values. The inverse permutation therefore finds the same matches and restores the text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from string import ascii_lowercase, digits

from larder.llm.feistel import FeistelCipher

# Country codes by IBAN length (ISO 13616).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    31: "MT",
}
# International calling codes of one, two and three digits (ITU-T E.164).
CALLING_CODE = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"
)
# Valid area, group and serial numbers for a US social security number.
SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Value ranges for IPv4 octets of one, two and three digits.
OCTET_RANGES = (range(10), range(10, 100), range(100, 256))

MONTHS = (
    "January February March April May June July August September October November December"
).split()
DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Ambiguous dates are parsed with the first matching layout.
DATE_LAYOUTS = (
    "{y}-{m:02}-{d:02}",
    "{y}/{m:02}/{d:02}",
    "{d:02}.{m:02}.{y}",
    "{d}.{m}.{y}",
    "{m:02}/{d:02}/{y}",
    "{m}/{d}/{y}",
    "{d:02}/{m:02}/{y}",
    "{d}/{m}/{y}",
    "{month} {d}, {y}",
    "{month} {d:02}, {y}",
    "{d} {month} {y}",
    "{d:02} {month} {y}",
)

_ALPHANUMERIC = re.compile("[A-Za-z0-9]")
_NUMBER_END = r"(?![A-Za-z0-9]|\.[0-9])"


@dataclass(frozen=True)
class PiiFormat:
    """A PII type and its regex. ``rewrite`` returns a match's pseudonym, or None if it is invalid."""

    kind: str
    pattern: str
    rewrite: Callable[[str, FeistelCipher], str | None]


def _normalize_symbols(value: str) -> str:
    """Normalize a value to its lowercase ASCII letters and digits, discarding formatting."""
    return "".join(_ALPHANUMERIC.findall(value)).lower()


def _apply_original_format(value: str, symbols: Iterable[str]) -> str:
    """Replace the alphanumerics in ``value`` with ``symbols``, preserving punctuation and case."""
    new = iter(symbols)
    return _ALPHANUMERIC.sub(
        lambda match: next(new).upper() if match[0].isupper() else next(new), value
    )


def _permute_symbols(symbols: str, cipher: FeistelCipher, tweak: str) -> str:
    domains = [digits if symbol in digits else ascii_lowercase for symbol in symbols]
    return "".join(cipher.permute_fields(symbols, domains, tweak))


def _rewrite_email(value: str, cipher: FeistelCipher) -> str | None:
    local_part, domain = value.split("@")
    symbols = _permute_symbols(
        _normalize_symbols(local_part), cipher, f"email {domain.lower()}"
    )
    return (
        f"{_apply_original_format(local_part, symbols)}@{domain}" if symbols else None
    )


def _compute_luhn_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(sum(divmod(number, 10)) for number in weighted) % 10)


def _rewrite_card(value: str, cipher: FeistelCipher) -> str | None:
    number = _normalize_symbols(value)
    if number[-1] != _compute_luhn_digit(number[:-1]):
        return None
    network = number[0]
    payload = network + _permute_symbols(number[1:-1], cipher, f"card {network}")
    return _apply_original_format(value, payload + _compute_luhn_digit(payload))


def _compute_iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _rewrite_iban(value: str, cipher: FeistelCipher) -> str | None:
    symbols = _normalize_symbols(value)
    country = symbols[:2]
    check_digits = symbols[2:4]
    account = symbols[4:]
    if check_digits != _compute_iban_check_digits(country, account):
        return None
    account = _permute_symbols(account, cipher, f"iban {country}")
    return _apply_original_format(
        value, country + _compute_iban_check_digits(country, account) + account
    )


def _rewrite_ssn(value: str, cipher: FeistelCipher) -> str | None:
    fields = [int(part) for part in value.split("-")]
    if not all(field in domain for field, domain in zip(fields, SSN_FIELDS)):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.permute_fields(fields, SSN_FIELDS, "ssn"))


def _rewrite_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    parts = value.split(".")
    octets = [int(part) for part in parts]
    if max(octets) > 255:
        return None
    domains = [OCTET_RANGES[len(str(octet)) - 1] for octet in octets]
    permuted = cipher.permute_fields(octets, domains, "ipv4")
    return ".".join(
        str(new_octet).zfill(len(part)) for new_octet, part in zip(permuted, parts)
    )


def _rewrite_phone(value: str, cipher: FeistelCipher) -> str | None:
    calling_code = re.match(f"{CALLING_CODE}|", value)[0]
    national = value.removeprefix(calling_code)
    if not 8 <= len(_normalize_symbols(value)) <= 15:
        return None
    return calling_code + _apply_original_format(
        national, _permute_symbols(_normalize_symbols(national), cipher, "phone")
    )


def _format_date(ordinal: int, layout: str) -> str:
    day = date.fromordinal(ordinal)
    return layout.format(
        y=day.year, m=day.month, d=day.day, month=MONTHS[day.month - 1]
    )


def _parse_date(value: str) -> tuple[int, str] | None:
    """Parse a date into its ordinal and layout, or return None if it is invalid or unsupported."""
    parts = re.findall(r"\w+", value)
    numbers = [
        MONTHS.index(part) + 1 if part in MONTHS else int(part) for part in parts
    ]
    for layout in DATE_LAYOUTS:
        fields = dict(zip(re.findall("{([ymd])", layout), numbers))
        try:
            ordinal = date(fields["y"], fields["m"], fields["d"]).toordinal()
        except ValueError:
            continue
        if ordinal in DATE_ORDINALS and _format_date(ordinal, layout) == value:
            return ordinal, layout
    return None


def _rewrite_date(value: str, cipher: FeistelCipher) -> str | None:
    if not (parsed := _parse_date(value)):
        return None
    ordinal, layout = parsed
    # Cycle-walk past dates that would parse with another layout, to keep the mapping reversible.
    while True:
        [ordinal] = cipher.permute_fields([ordinal], [DATE_ORDINALS], "date")
        formatted = _format_date(ordinal, layout)
        if _parse_date(formatted) == (ordinal, layout):
            return formatted


def _regex_union(*patterns: str) -> str:
    return f"(?:{'|'.join(patterns)})"


_IBAN_PATTERN = _regex_union(
    *(
        f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    )
)
_CARD_PATTERN = _regex_union(
    "[0-9]{13,19}", "[0-9]{4}(?:[ -][0-9]{4}){3}", "[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
)
_PHONE_PATTERN = _regex_union(
    r"\+1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}",
    r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}",
    rf"(?>{CALLING_CODE})(?:\)?[ -]?\(?[0-9]){{6,13}}",
)
_DATE_PATTERN = _regex_union(
    "[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}",
    "[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
    f"{_regex_union(*MONTHS)} [0-9]{{1,2}}, [0-9]{{4}}",
    f"[0-9]{{1,2}} {_regex_union(*MONTHS)} [0-9]{{4}}",
)

# If several patterns match at the same position, the first takes precedence.
PII_FORMATS = (
    PiiFormat("email", r"[\w.%+-]{1,64}+@[\w-]+(?:\.[\w-]+)+", _rewrite_email),
    PiiFormat("iban", _IBAN_PATTERN + _NUMBER_END, _rewrite_iban),
    PiiFormat("phone", _PHONE_PATTERN + _NUMBER_END, _rewrite_phone),
    PiiFormat("card", _CARD_PATTERN + _NUMBER_END, _rewrite_card),
    PiiFormat("ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}" + _NUMBER_END, _rewrite_ssn),
    PiiFormat("ipv4", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}" + _NUMBER_END, _rewrite_ipv4),
    PiiFormat("date", _DATE_PATTERN + "(?![0-9])", _rewrite_date),
)
