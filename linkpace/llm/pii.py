"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value that passes validation for its PII type is ranked among all valid values of the same format. The rank is
encrypted with a keyed Feistel permutation and converted back to the original format. The mapping is deterministic
across documents, is collision-free and needs no lookup table.
"""

import hashlib
import math
import re
import string
from collections.abc import Sequence
from datetime import date
from ipaddress import IPv6Address

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from linkpace.llm.arrays import with_arrow_columns

_FEISTEL_ROUNDS = 10

# English month names. Their three-letter abbreviations are also recognized.
_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_MONTH_PATTERN = f"(?:{'|'.join(_MONTHS + _SHORT_MONTHS)})"

# Regex for each PII type. If several match at the same offset, the first one that passes validation is used.
_RAW_PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "iban": r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
    "card": r"[2-6]\d{12,18}|[2-6]\d{3}(?:(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "date": (
        r"\d{4}-\d\d-\d\d(?:T\d\d)?|\d{4}/\d\d/\d\d|\d\d?(?:/\d\d?/|-\d\d?-|\.\d\d?\.)\d{4}"
        rf"|\d\d? {_MONTH_PATTERN} \d{{4}}|{_MONTH_PATTERN} \d\d?,? \d{{4}}"
    ),
    "ipv4": r"\d{1,3}(?:\.\d{1,3}){3}",
    "ipv6": r"(?i:(?:[23][\da-f]{3}|f[cd][\da-f]{2}|fe80)(?:::?[\da-f]{1,4}){1,7}(?:::)?)",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1 ?\d{3} ?\d{3} ?\d{4}",
    "international_phone": r"\+[2-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d",
}
_BEFORE = r"(?<![A-Za-z0-9])(?<!\d\.)"
_AFTER = r"(?![A-Za-z0-9]|(?<=\d)\.\d)"
_PATTERNS = {
    kind: re.compile(f"(?:{pattern}){_AFTER}", re.ASCII)
    for kind, pattern in _RAW_PATTERNS.items()
}
_ANY_PII_PATTERN = re.compile(
    f"{_BEFORE}(?:{'|'.join(_RAW_PATTERNS.values())}){_AFTER}", re.ASCII
)

_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_HEXTETS_BY_WIDTH = {0: range(1)} | {
    width: range(16 ** (width - 1), 16**width) for width in range(1, 5)
}
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_AREA_CODES = range(200, 1000)

_PII_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_RESULT_SCHEMA = (
    "text string, replaced array<struct<kind: string, start: long, end: long>>"
)


def pseudonymize(docs: DataFrame, key: bytes, restore: bool = False) -> DataFrame:
    """Replace PII in each full `text` with pseudonyms and record the matched spans in `replaced`.

    Supports card numbers (Luhn), IBANs (mod 97), US social security numbers, phone numbers, IP addresses,
    dates from 1900 to 2099 and email addresses. Pseudonyms pass the same validation and never equal the original.
    `replaced` holds each value's PII type and its character offsets in the input (zero-based, end-exclusive).
    Set `restore` and pass the same secret `key` to reverse the mapping. A restored date is the same calendar day,
    but its zero padding and month abbreviation may differ.

    Dates ending in a year are parsed as day-first if separated by dots, and month-first if by slashes or hyphens.
    An unambiguously day-first date such as 25/12/1984 maps to another such date. Its pseudonym is consistent within
    that field order, but may differ from the pseudonym of the same day in other formats.

    Null texts and texts with no valid PII are returned unchanged with an empty `replaced` list. All rows are
    processed, including duplicates. Other columns are preserved, but an existing `replaced` column is overwritten.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    pseudonymizer = _Pseudonymizer(FeistelCipher(key), -1 if restore else 1)

    def pseudonymize_batch(texts: pa.Array) -> list[pa.Array]:
        is_candidate = pc.match_substring_regex(texts, "[0-9@:]").fill_null(False)
        results = [
            pseudonymizer.rewrite(text)
            for text in texts.filter(is_candidate).to_pylist()
        ]
        rewritten = pc.replace_with_mask(
            texts, is_candidate, pa.array([text for text, _ in results], texts.type)
        )
        span_iter = (spans for _, spans in results)
        return [
            rewritten,
            pa.array(
                [next(span_iter) if flag else [] for flag in is_candidate.to_pylist()],
                _PII_SPANS_TYPE,
            ),
        ]

    return with_arrow_columns(
        docs, make_valid_utf8("text"), _RESULT_SCHEMA, pseudonymize_batch
    )


class FeistelCipher:
    """Keyed permutation of `range(size)`. Each size and tweak selects a different permutation."""

    def __init__(self, key: bytes):
        self._key = hashlib.blake2b(key).digest()

    def advance(self, value: int, size: int, tweak: str, steps: int) -> int:
        """Return the value `steps` positions ahead in the keyed order. One step has no fixed points if `size` > 1."""
        position = self._permute(value, size, tweak, 1)
        return self._permute((position + steps) % size, size, tweak, -1)

    def _permute(self, value: int, size: int, tweak: str, direction: int) -> int:
        modulus = math.isqrt(size - 1) + 1
        while True:
            halves = list(divmod(value, modulus))
            for round_idx in range(_FEISTEL_ROUNDS)[::direction]:
                message = (
                    f"{tweak}/{size}/{round_idx}/{halves[1 - round_idx % 2]}".encode()
                )
                mask = int.from_bytes(hashlib.blake2b(message, key=self._key).digest())
                halves[round_idx % 2] = (
                    halves[round_idx % 2] + direction * mask
                ) % modulus
            # The network permutes modulus**2 values, which may exceed `size`, so cycle-walk until back in range.
            if (value := halves[0] * modulus + halves[1]) < size:
                return value


class _Pseudonymizer:
    """Pseudonymizer with one method per PII type. Each returns a pseudonym or raises ValueError on invalid input."""

    def __init__(self, feistel: FeistelCipher, steps: int):
        self.feistel, self.steps = feistel, steps

    def rewrite(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        """Return the pseudonymized text and the (kind, start, end) span of each replaced value."""
        parts, spans, last_end, pos = [], [], 0, 0
        while candidate := _ANY_PII_PATTERN.search(text, pos):
            start = candidate.start()
            pos = candidate.start() + 1
            for kind, pattern in _PATTERNS.items():
                if match := pattern.match(text, start):
                    try:
                        parts += [text[last_end:start], getattr(self, kind)(match[0])]
                    except ValueError:
                        continue
                    spans.append((kind, start, match.end()))
                    last_end = pos = match.end()
                    break
        return "".join(parts) + text[last_end:], spans

    def email(self, value: str) -> str:
        user, domain = value.split("@")
        name, tld = domain.rsplit(".", 1)
        return f"{self._characters(user, 'user@' + tld.lower())}@{self._characters(name, 'domain')}.{tld}"

    def iban(self, value: str) -> str:
        compact = value.replace(" ", "")
        country, account = compact[:2], compact[4:]
        if len(compact) < 15 or compact[2:4] != _iban_check_digits(country, account):
            raise ValueError("not an IBAN")
        account = self._characters(account, f"iban {country}")
        return _restore_separators(
            value, country + _iban_check_digits(country, account) + account
        )

    def card(self, value: str) -> str:
        digits = _extract_digits(value)
        if digits[-1] != _luhn_check_digit(digits[:-1]):
            raise ValueError("not a card number")
        payload = digits[0] + self._characters(digits[1:-1], f"card {digits[0]}")
        return _restore_separators(value, payload + _luhn_check_digit(payload))

    def ssn(self, value: str) -> str:
        return "{:03}-{:02}-{:04}".format(
            *self._permuted(map(int, value.split("-")), _SSN_PARTS, "ssn")
        )

    def date(self, value: str) -> str:
        if month_match := re.search(_MONTH_PATTERN, value):
            return self._date_in_words(value, month_match[0])
        date_part, time_separator, hour = value.partition("T")
        a, b, c = map(int, re.split(r"\D", date_part))
        separator = date_part.lstrip(string.digits)[0]
        if date_part.index(separator) == 4:
            fields = ("%Y", "%m", "%d")
            new_date = self._other_day(a, b, c)
        elif separator != "." and a <= len(_MONTHS):
            fields = ("%m", "%d", "%Y")
            new_date = self._other_day(c, a, b)
        else:
            fields = ("%d", "%m", "%Y")
            new_date = self._other_day(c, b, a)
            # A day of 12 or less would be parsed as the month. Cycle-walk past it to keep the mapping bijective.
            while separator != "." and new_date.day <= len(_MONTHS):
                new_date = self._other_day(new_date.year, new_date.month, new_date.day)
        return new_date.strftime(separator.join(fields)) + time_separator + hour

    def ipv4(self, value: str) -> str:
        octets = value.split(".")
        domains = [_OCTETS_BY_WIDTH[len(octet)] for octet in octets]
        return ".".join(map(str, self._permuted(map(int, octets), domains, "ipv4")))

    def ipv6(self, value: str) -> str:
        network, *hextets = IPv6Address(value).exploded.split(":")
        hextet_values = [int(hextet, 16) for hextet in hextets]
        if not any(hextet_values):
            raise ValueError("not the address of a host")
        # Zero hextets stay zero and the rest keep their width, so any compressed notation remains valid.
        domains = [_HEXTETS_BY_WIDTH[len(hextet.lstrip("0"))] for hextet in hextets]
        permuted = filter(
            None, self._permuted(hextet_values, domains, f"ipv6 {network}")
        )
        hex_format = "X" if value.isupper() else "x"
        return value[:4] + re.sub(
            r"[^:0][^:]*", lambda _: format(next(permuted), hex_format), value[4:]
        )

    def phone(self, value: str) -> str:
        digits = _extract_digits(value)
        area_code = int(digits[-10:-7])
        local_number = int(digits[-7:])
        # Phone numbers are detected by format alone, so an invalid area code maps to another invalid one.
        area_codes = (
            _AREA_CODES if area_code in _AREA_CODES else range(_AREA_CODES.start)
        )
        area_code, local_number = self._permuted(
            (area_code, local_number), (area_codes, range(10**7)), "phone"
        )
        return _restore_separators(
            value, f"{digits[:-10]}{area_code:03}{local_number:07}"
        )

    def international_phone(self, value: str) -> str:
        digits = _extract_digits(value)
        return _restore_separators(
            value, digits[:2] + self._characters(digits[2:], f"phone {digits[:2]}")
        )

    def _date_in_words(self, value: str, month: str) -> str:
        names = _MONTHS if month in _MONTHS else _SHORT_MONTHS
        day, year = map(int, re.findall(r"\d+", value))
        new_date = self._other_day(year, names.index(month) + 1, day)
        return (
            re.sub(r"\d+", "{}", value)
            .format(new_date.day, new_date.year)
            .replace(month, names[new_date.month - 1])
        )

    def _other_day(self, year: int, month: int, day: int):
        return date.fromordinal(
            *self._permuted(
                [date(year, month, day).toordinal()], [_DATE_ORDINALS], "date"
            )
        )

    def _characters(self, value: str, tweak: str) -> str:
        """Map digits to digits and letters to letters of the same case, leaving other characters unchanged."""
        lowered = value.lower()
        domains = [
            (
                string.digits
                if c.isdigit()
                else string.ascii_lowercase if c.isalpha() else c
            )
            for c in lowered
        ]
        permuted = self._permuted(lowered, domains, tweak)
        return "".join(
            new.upper() if old.isupper() else new for old, new in zip(value, permuted)
        )

    def _permuted(self, parts, domains: Sequence[Sequence], tweak: str) -> list:
        """Permute `parts` as a mixed-radix number over `domains`. Raise ValueError if a part is outside its domain."""
        rank = 0
        for part, domain in zip(parts, domains):
            rank = rank * len(domain) + domain.index(part)
        rank = self.feistel.advance(
            rank, math.prod(map(len, domains)), tweak, self.steps
        )
        permuted = []
        for domain in reversed(domains):
            rank, idx = divmod(rank, len(domain))
            permuted.append(domain[idx])
        return permuted[::-1]


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _restore_separators(original: str, characters: str) -> str:
    """Format `characters` using the separators from `original`."""
    char_iter = iter(characters)
    return "".join(next(char_iter) if char.isalnum() else char for char in original)


def _luhn_check_digit(payload: str) -> str:
    return str(
        -sum(
            sum(divmod(int(digit) * (2 - i % 2), 10))
            for i, digit in enumerate(reversed(payload))
        )
        % 10
    )


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"
