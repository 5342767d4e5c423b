"""PII recognizers, each with a regex, a validator, and context words that raise or lower its score.

Every pattern runs in linear time: it either has bounded length or cannot restart inside a run it failed to match.
"""

from __future__ import annotations

from collections.abc import Callable
from ipaddress import AddressValueError, IPv6Address
from typing import NamedTuple

# Country codes by IBAN length, per ISO 13616.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}


class Recognizer(NamedTuple):
    """A PII rule. Matches validated by ``confirms`` get the base ``score``; ``certain`` ones are kept at any score."""

    kind: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    supporting: str
    opposing: str = ""
    certain: bool = False


def extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def is_long_card(text: str) -> bool:
    return len(extract_digits(text)) >= 16 and is_card(text)


def is_card(text: str) -> bool:
    digits = extract_digits(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def is_iban(text: str) -> bool:
    """Validate an IBAN with ISO 7064 mod 97-10, moving the first four characters to the end and mapping A-Z to 10-35."""
    compact = text.replace(" ", "")
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    )


def build_iban_pattern() -> str:
    """Build the IBAN regex, using exact lengths for known countries to avoid consuming a trailing 'BIC' or 'EUR'."""
    country_patterns = [
        f"(?<=(?:{countries.replace(' ', '|')})..)(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ]
    fallback_pattern = "(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return (
        r"\b[A-Z]{2}[0-9]{2}(?:"
        + "|".join([*country_patterns, fallback_pattern])
        + r")\b"
    )


def is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    try:
        IPv6Address(text)
    except AddressValueError:
        return False
    return True


def is_phone(text: str) -> bool:
    return 8 <= len(extract_digits(text)) <= 15


def is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def looks_random(text: str) -> bool:
    return len(set(text)) >= 10 and 2 <= len(extract_digits(text)) <= len(text) - 4


CARD_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard payment tarjeta visa"
)
PHONE_WORDS = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
NETWORK_WORDS = "address client host ip login server"
SERIAL_WORDS = "invoice isbn order serial sku tracking"

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.8,
        "contact correo courriel email mail write",
        certain=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_ipv4,
        0.6,
        NETWORK_WORDS,
        "build release section version",
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        is_long_card,
        0.7,
        CARD_WORDS,
        SERIAL_WORDS,
        certain=True,
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", is_phone, 0.7, PHONE_WORDS, certain=True
    ),
    Recognizer(
        "iban",
        build_iban_pattern(),
        is_iban,
        0.8,
        "account bank compte cuenta iban konto transfer",
    ),
    # Match global addresses with an explicit second group, to avoid false positives on slices such as x[2000::10].
    Recognizer(
        "ipv6",
        r"\b[23][0-9A-Fa-f]{3}:[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){1,6}\b",
        is_ipv6,
        0.7,
        NETWORK_WORDS,
        "digest fingerprint",
    ),
    # Match a card number next to other digits, where the full sequence is too long to be a valid card.
    Recognizer(
        "card_among_digits",
        r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        is_card,
        0.5,
        CARD_WORDS,
        SERIAL_WORDS,
    ),
    Recognizer(
        "short_card",
        r"\b[345](?:[ -]?[0-9]){12,14}\b",
        is_card,
        0.3,
        CARD_WORDS,
        SERIAL_WORDS,
    ),
    Recognizer(
        "national_phone",
        r"(?:\+1 )?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}\b",
        is_phone,
        0.6,
        PHONE_WORDS,
    ),
    Recognizer(
        "plain_phone",
        r"\b[0-9]{2,5}(?:[ ./-][0-9]{2,8}){1,4}\b",
        is_phone,
        0.2,
        PHONE_WORDS,
        SERIAL_WORDS,
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        is_social_security_number,
        0.4,
        "security social ssn",
        SERIAL_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![\w/+-])[A-Za-z0-9_/+-]{20,}+",
        looks_random,
        0.3,
        "apikey bearer credential key passwd password secret token",
        "checksum commit digest sha",
    ),
)
