"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value is validated, then permuted among the valid values of its PII type under a secret key.
A card number maps to a card number with a valid check digit, and a date maps to a date. Equal
values get the same pseudonym in every document, regardless of punctuation, and no lookup table is
needed.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from ipaddress import IPv6Address

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from scrapledger.llm.feistel import FeistelPermutation, StringPermutation
from scrapledger.llm.frames import with_derived_text_columns

MONTHS = "January February March April May June July August September October November December".split()
FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

_MONTH = f"(?:{'|'.join([*MONTHS, *(name[:3] for name in MONTHS)])})"
_DAY = r"[0-9]{1,2}(?:st|nd|rd|th|\.)?"
_IBAN = r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: [0-9]{1,3})?)\b"
# Matches a variable or field name containing one of the keywords substituted for the placeholder.
_KEY_NAME_TEMPLATE = r"""(?i:(?>\w*?(?:{})(?=_|key|\b)))\w*+["']? ?"""

# Regex for each PII type. If several match at the same position, the first one listed is used.
# The patterns impose no length cap on values, and each runs in linear time.
PATTERNS = {
    "email": r"(?<![.%+-])[\w.%+-]++@(?:[\w-]++\.)+[A-Za-z]{2,}+\b",
    "access_key": r"A[KS]IA[A-Z0-9]{16}\b",
    # "secret" and "token" also occur in prose, so require an equals sign or a value with a digit.
    "secret": (
        rf"(?:{_KEY_NAME_TEMPLATE.format('password|passwd|passphrase')}[=:]|{_KEY_NAME_TEMPLATE.format('secret|api_?key')}="
        rf"|{_KEY_NAME_TEMPLATE.format('secret|token|api_?key')}[=:](?= ?\S{{8}})(?= ?[^\s0-9=:]*+[0-9])) ?"
        r"""(?P<quote>["'])?+(?P<secret_value>(?(quote)(?:(?!(?P=quote)).){4,}+|\S{4,}+))"""
    ),
    "iban": f"{_IBAN}|{_IBAN.lower()}",
    "card": (
        r"(?<![0-9]\.)(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}"
        r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})\b"
    ),
    "ssn": r"(?<![0-9]-)[0-9]{3}(?:-[0-9]{2}-| [0-9]{2} )[0-9]{4}\b(?!-[0-9])",
    "phone": (
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
        r"|\+[0-9](?:[ .-]?[0-9]){7,14}\b"
    ),
    "ip_address": (
        r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}\b(?!\.[0-9])"
        r"|[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){1,7}\b"
    ),
    "date": (
        r"(?<![0-9][./-])(?:[0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}"
        r"|[0-9]{1,2}(?:\.[0-9]{1,2}\.|/[0-9]{1,2}/|-[0-9]{1,2}-)[0-9]{4}"
        rf"|(?:{_DAY} {_MONTH}|{_MONTH} {_DAY}),? [0-9]{{4}})(?![./-]?[0-9])"
    ),
}

_PII_REGEX = re.compile(
    r"(?<!\w)(?:"
    + "|".join(f"(?P<{pii_type}>{pattern})" for pii_type, pattern in PATTERNS.items())
    + ")"
)
# Every PII value contains or follows a match of this regex, and none spans multiple lines.
_PREFILTER_REGEX = re.compile("[0-9@=:]|A[KS]IA")
_DATE_FIELD = re.compile(f"([0-9]+|{_MONTH})")
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_ALPHABET_BY_SYMBOL = {
    symbol: alphabet for alphabet in _ALPHABETS for symbol in alphabet
}
_BASE32 = string.ascii_uppercase + "234567"
_MIN_IBAN_LENGTH = 15


def pseudonymize(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """Pseudonymize the PII in a text column and add an ``n_<type>`` count column per PII type.

    The types are the keys of ``PATTERNS``. Numbers that fail check digit or range validation, such
    as order numbers, are left unchanged, as is all other text. Text length is preserved, and null
    texts stay null with zero counts. Texts and values can be any length; non-ASCII characters are
    preserved. Rows are processed independently, including duplicates, without a shuffle.
    """
    return _rewrite_pii(docs, key, text_col, step=1)


def restore(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """Reverse :func:`pseudonymize` using the same key.

    A pseudonym is restored incorrectly only if it happens to form a valid value together with
    adjacent digits.
    """
    return _rewrite_pii(docs, key, text_col, step=-1)


def _rewrite_pii(docs: DataFrame, key: bytes, text_col: str, step: int) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a key")
    schema = ", ".join(
        [f"`{text_col}` string", *(f"n_{pii_type} bigint" for pii_type in PATTERNS)]
    )
    return with_derived_text_columns(
        docs, schema, lambda: PiiRewriter(key, step), make_valid_utf8(text_col)
    )


class PiiRewriter:
    """Shift each PII value by ``step`` in the keyed permutation of its type.

    Each PII type is handled by the method of the same name, which returns None for invalid values.
    """

    def __init__(self, key: bytes, step: int):
        self._key, self._step = key, step

    def __call__(self, texts: pa.Array) -> list:
        is_candidate = pc.match_substring_regex(
            texts, _PREFILTER_REGEX.pattern
        ).fill_null(False)
        rewritten = []
        counts = np.zeros((len(PATTERNS), len(texts)), np.int64)
        for row in np.flatnonzero(is_candidate):
            text, row_counts = self.rewrite(texts[row].as_py())
            rewritten.append(text)
            counts[:, row] = [row_counts[pii_type] for pii_type in PATTERNS]
        return [
            pc.replace_with_mask(texts, is_candidate, pa.array(rewritten, texts.type)),
            *counts,
        ]

    def rewrite(self, text: str) -> tuple[str, Counter]:
        """Return the rewritten text and the number of replacements per PII type."""
        counts = Counter()
        return (
            "\n".join(self._rewrite_line(line, counts) for line in text.split("\n")),
            counts,
        )

    def _rewrite_line(self, line: str, counts: Counter) -> str:
        parts, cursor = [], 0
        match = _PREFILTER_REGEX.search(line) and _PII_REGEX.search(line)
        while match:
            pii_type = match.lastgroup
            start, end = match.span(
                "secret_value" if pii_type == "secret" else pii_type
            )
            if (pseudonym := getattr(self, pii_type)(line[start:end])) is not None:
                parts += [line[cursor:start], pseudonym]
                counts[pii_type] += 1
                cursor = start + len(pseudonym)
            # A valid value may start inside a match that failed validation.
            match = _PII_REGEX.search(line, max(cursor, match.start() + 1))
        return "".join([*parts, line[cursor:]])

    def email(self, value: str) -> str | None:
        """Permute an email address case-insensitively, preserving the top-level domain."""
        prefix, dot, tld = value.rpartition(".")
        permuted = self._scramble("email", prefix.encode().lower().decode())
        return permuted and _match_case(prefix, permuted) + dot + tld

    def access_key(self, value: str) -> str:
        """Permute a cloud access key, preserving its identifying prefix."""
        return value[:4] + self._permute(
            "access_key", value[4:], alphabets=(_BASE32, "0189")
        )

    def secret(self, value: str) -> str | None:
        """Permute a whole password or token value, which ends at whitespace or a closing quote."""
        return self._scramble("secret", value)

    def iban(self, value: str) -> str | None:
        """Permute an IBAN, preserving the country code and recomputing the check digits."""
        normalized = value.replace(" ", "").upper()
        country = normalized[:2]
        check_digits = normalized[2:4]
        account = normalized[4:]
        if len(normalized) < _MIN_IBAN_LENGTH:
            return None
        if check_digits != _iban_check_digits(country, account):
            # The last group may be an unrelated word or number after the IBAN, so retry without it.
            return self.iban(value.rpartition(" ")[0])
        account = self._permute(f"iban {country}", account)
        formatted = _apply_format(
            value, country + _iban_check_digits(country, account) + account
        )
        return _match_case(value, formatted.lower())

    def card(self, value: str) -> str | None:
        """Permute a card number, preserving the first (network) digit and Luhn validity."""
        digits = _symbols(value)
        # Short numbers starting with 1 or 2 are timestamps; no network issues such cards.
        is_timestamp = len(digits) < 15 and digits[0] in "12"
        if is_timestamp or digits[-1] != _luhn_check_digit(digits[:-1]):
            return None
        payload = digits[0] + self._permute(f"card {digits[0]}", digits[1:-1])
        return _apply_format(value, payload + _luhn_check_digit(payload))

    def ssn(self, value: str) -> str | None:
        """Permute a US Social Security number, excluding ranges that are never issued."""
        is_valid_ssn = re.compile(r"(?!000|666|9)...(?!00)..(?!0000)").match
        digits = _symbols(value)
        if not is_valid_ssn(digits):
            return None
        return _apply_format(value, self._permute("ssn", digits, is_valid_ssn))

    def phone(self, value: str) -> str:
        """Permute a phone number, preserving the leading digits of any country code.

        This way a number maps to the same digits with or without a +1 prefix.
        """
        digits = _symbols(value)
        prefix_length = 0 if value[0] != "+" else 1 if digits[0] in "17" else 2
        return _apply_format(
            value,
            digits[:prefix_length] + self._permute("phone", digits[prefix_length:]),
        )

    def ip_address(self, value: str) -> str | None:
        """Permute an IP address, preserving each part's width. IPv4 octets stay below 256."""
        if ":" in value:
            return self._ipv6_address(value)
        octets = value.split(".")
        if any(octet != str(int(octet)) or int(octet) > 255 for octet in octets):
            return None
        all_octets = list(map(str, range(256)))
        octets_by_width = (all_octets[:10], all_octets[10:100], all_octets[100:])
        return self._permute(
            "ip_address", re.split(r"(\.)", value), alphabets=octets_by_width
        )

    def date(self, value: str) -> str | None:
        """Permute a date within ``FIRST_DATE`` to ``LAST_DATE``, preserving its format.

        Field widths are preserved, so a full month name is replaced by one of the same length.
        """
        parts = _DATE_FIELD.split(value)
        field_order = _infer_date_field_order(value)
        fields = dict(zip(field_order, parts[1::2], strict=True))
        try:
            parsed_date = date(
                **{name: _parse_date_field(text) for name, text in fields.items()}
            )
        except ValueError:
            return None
        if not FIRST_DATE <= parsed_date <= LAST_DATE:
            return None

        def format_date(day_offset: int) -> str | None:
            candidate = FIRST_DATE + timedelta(days=day_offset)
            new_parts = parts.copy()
            new_parts[1::2] = [
                _format_date_field(getattr(candidate, name), text)
                for name, text in fields.items()
            ]
            widths_match = list(map(len, new_parts)) == list(map(len, parts))
            text = "".join(new_parts)
            return (
                text
                if widths_match and _infer_date_field_order(text) == field_order
                else None
            )

        permutation = FeistelPermutation(
            self._key, "date", (LAST_DATE - FIRST_DATE).days + 1
        )
        return format_date(
            permutation.neighbour(
                (parsed_date - FIRST_DATE).days, self._step, format_date
            )
        )

    def _ipv6_address(self, value: str) -> str | None:
        try:
            IPv6Address(value)
        except ValueError:
            return None
        permuted = self._permute(
            "ip_address", value.lower(), alphabets=(string.digits, "abcdef")
        )
        return _match_case(value, permuted) if any(map(str.isdigit, value)) else None

    def _scramble(self, domain: str, text: str) -> str | None:
        """Permute a string of any length as one value, preserving each character's class."""
        symbols = [symbol for symbol in text if symbol in _ALPHABET_BY_SYMBOL]
        if not symbols:
            return None
        alphabets = list(map(_ALPHABET_BY_SYMBOL.get, symbols))
        permutation = StringPermutation(self._key, domain, list(map(len, alphabets)))
        digits = permutation.neighbour(
            list(map(str.index, alphabets, symbols)), self._step
        )
        replacements = (alphabet[digit] for alphabet, digit in zip(alphabets, digits))
        return "".join(
            next(replacements) if symbol in _ALPHABET_BY_SYMBOL else symbol
            for symbol in text
        )

    def _permute(
        self,
        domain: str,
        symbols: Sequence[str],
        is_valid: Callable[[str], object] = bool,
        alphabets: Sequence[Sequence[str]] = _ALPHABETS,
    ) -> str:
        """Encode the symbols as a mixed-radix integer, permute it and decode the result."""
        symbol_alphabets = [
            next((a for a in alphabets if symbol in a), [symbol]) for symbol in symbols
        ]
        number = 0
        for symbol, alphabet in zip(reversed(symbols), reversed(symbol_alphabets)):
            number = number * len(alphabet) + alphabet.index(symbol)

        def decode(number: int) -> str:
            decoded = []
            for alphabet in symbol_alphabets:
                number, digit = divmod(number, len(alphabet))
                decoded.append(alphabet[digit])
            return "".join(decoded)

        permutation = FeistelPermutation(
            self._key, domain, math.prod(map(len, symbol_alphabets))
        )
        return decode(
            permutation.neighbour(
                number, self._step, lambda candidate: is_valid(decode(candidate))
            )
        )


def _symbols(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _apply_format(value: str, symbols: str) -> str:
    """Replace the alphanumeric characters of ``value`` with ``symbols``, preserving punctuation."""
    replacements = iter(symbols)
    return "".join(next(replacements) if char.isalnum() else char for char in value)


def _match_case(value: str, lowered: str) -> str:
    """Uppercase ``lowered`` at the positions where ``value`` has an ASCII uppercase letter."""
    pairs = zip(value, lowered, strict=True)
    return "".join(
        new.upper() if old in string.ascii_uppercase else new for old, new in pairs
    )


def _infer_date_field_order(value: str) -> tuple[str, str, str]:
    """Infer a date's field order. Slashes imply month first unless the first number exceeds 12."""
    first_field = _DATE_FIELD.match(value)[0]
    if first_field.isalpha() or (
        "/" in value and len(first_field) < 4 and int(first_field) <= len(MONTHS)
    ):
        return "month", "day", "year"
    return (
        ("year", "month", "day") if len(first_field) == 4 else ("day", "month", "year")
    )


def _parse_date_field(text: str) -> int:
    return (
        int(text)
        if text.isdigit()
        else [name[:3] for name in MONTHS].index(text[:3]) + 1
    )


def _format_date_field(number: int, template: str) -> str:
    if template.isdigit():
        return str(number).zfill(len(template))
    return MONTHS[number - 1][: 3 if len(template) == 3 else None]


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(number // 10 + number % 10 for number in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02d}"
