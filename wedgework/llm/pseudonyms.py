"""Format-preserving pseudonymization of personally identifiable information (PII).

Values are detected by regex and then validated: cards by Luhn check digit, IBANs by mod-97 checksum, and
dates against the calendar. Each value is ranked among the valid values of its format, the rank is mapped
through a keyed Feistel permutation, and the value with the new rank replaces it. A pseudonym is therefore
also valid and has the same length, and equal values get equal pseudonyms across documents regardless of
punctuation. Anyone with the key can restore the originals.

No mapping table is stored, so this is a projection and requires no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8, when

from wedgework.llm.blocks import elementwise_udf
from wedgework.llm.feistel import Permutation

# Every supported kind of PII contains one of these characters, so texts and lines without any are skipped.
_PII_MARKER = re.compile("[0-9@]")
_LINE = re.compile(".+")
_ALPHANUMERIC = re.compile("[0-9A-Za-z]")
_DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())

# Valid IPv4 octet values, keyed by number of digits.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for US Social Security numbers.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)


def _permute_parts(
    parts: Sequence, choices: Sequence[Sequence], permute: Permutation, domain: str
) -> list:
    """Permute ``parts`` as one mixed-radix number, where ``choices`` lists each part's allowed values."""
    rank = 0
    for part, options in zip(parts, choices, strict=True):
        rank = rank * len(options) + options.index(part)
    rank = permute(rank, math.prod(map(len, choices)), domain)
    permuted = []
    for options in reversed(choices):
        rank, index = divmod(rank, len(options))
        permuted.append(options[index])
    return permuted[::-1]


def _permute_characters(characters: str, permute: Permutation, domain: str) -> str:
    """Permute an alphanumeric string, mapping digits to digits and letters to lowercase letters."""
    choices = [
        string.digits if character.isdigit() else string.ascii_lowercase
        for character in characters
    ]
    return "".join(_permute_parts(characters.lower(), choices, permute, domain))


def _strip_non_alphanumeric(value: str) -> str:
    return "".join(_ALPHANUMERIC.findall(value))


def _apply_original_format(value: str, characters: str) -> str:
    """Replace the letters and digits of ``value`` with ``characters``, preserving case and punctuation."""
    char_iter = iter(characters)
    return _ALPHANUMERIC.sub(
        lambda match: (
            next(char_iter).upper() if match[0].isupper() else next(char_iter)
        ),
        value,
    )


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit to append to ``digits``."""
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return str(-sum(product // 10 + product % 10 for product in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two IBAN check digits for a country code and account number."""
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"


def _permute_card(value: str, permute: Permutation) -> str | None:
    digits = _strip_non_alphanumeric(value)
    if luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    number = digits[0] + _permute_characters(digits[1:-1], permute, f"card:{digits[0]}")
    return _apply_original_format(value, number + luhn_check_digit(number))


def _permute_iban(value: str, permute: Permutation) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = _strip_non_alphanumeric(value[4:])
    if len(account) < 11 or iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_characters(account, permute, f"iban:{country}")
    return _apply_original_format(
        value, country + iban_check_digits(country, account) + account
    )


def _permute_ssn(value: str, permute: Permutation) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if any(
        part not in valid_values
        for part, valid_values in zip(parts, _SSN_PARTS, strict=True)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(
        *_permute_parts(parts, _SSN_PARTS, permute, "ssn")
    )


def _permute_phone(value: str, permute: Permutation) -> str | None:
    digits = _strip_non_alphanumeric(value)
    # Permute only the last ten digits, so a number maps consistently with or without its country code.
    prefix_len = max(len(digits) - 10, int(value.startswith("+")))
    return _apply_original_format(
        value,
        digits[:prefix_len]
        + _permute_characters(digits[prefix_len:], permute, "phone"),
    )


def _permute_ipv4(value: str, permute: Permutation) -> str | None:
    octets = value.split(".")
    if any(int(octet) not in _OCTETS[len(octet)] for octet in octets):
        return None
    choices = [_OCTETS[len(octet)] for octet in octets]
    return ".".join(
        map(
            str,
            _permute_parts([int(octet) for octet in octets], choices, permute, "ipv4"),
        )
    )


def _permute_date(value: str, permute: Permutation) -> str | None:
    order = _infer_date_order(value)
    fields = dict(zip(order, re.split("[-/.]", value), strict=True))
    try:
        day = date(**{name: int(digits) for name, digits in fields.items()})
    except ValueError:
        return None
    # Cycle-walk until the date fits the original field widths and parses with the same field order.
    while True:
        day = date.fromordinal(
            _permute_parts([day.toordinal()], [_DAYS], permute, "date")[0]
        )
        digits = "".join(
            str(getattr(day, name)).zfill(len(fields[name])) for name in order
        )
        if (
            len(digits) == len(_strip_non_alphanumeric(value))
            and _infer_date_order(_apply_original_format(value, digits)) == order
        ):
            return _apply_original_format(value, digits)


def _infer_date_order(value: str) -> tuple[str, str, str]:
    first_field = int(re.split("[-/.]", value)[0])
    if first_field > 99:
        return "year", "month", "day"
    return (
        ("month", "day", "year")
        if "/" in value and first_field <= 12
        else ("day", "month", "year")
    )


def _permute_email(value: str, permute: Permutation) -> str | None:
    local_part, host, tld = re.fullmatch(r"(.*)(@.*)(\..*)", value).groups()
    new_local_part = _permute_characters(
        _strip_non_alphanumeric(local_part), permute, "mailbox"
    )
    new_host = _permute_characters(_strip_non_alphanumeric(host), permute, "host")
    return _apply_original_format(local_part + host, new_local_part + new_host) + tld


# Maps each PII kind to its regex and a function that returns the pseudonym, or None for an invalid value.
_YEAR = r"(?:19|20)\d\d"
PII_KINDS: dict[str, tuple[str, Callable[[str, Permutation], str | None]]] = {
    "email": (
        r"\w[\w.%+-]{0,63}@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _permute_iban,
    ),
    "card": (
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _permute_card,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _permute_ssn),
    "date": (
        rf"{_YEAR}-\d\d-\d\d|{_YEAR}/\d\d/\d\d|\d\d?/\d\d?/{_YEAR}|\d\d?\.\d\d?\.{_YEAR}",
        _permute_date,
    ),
    "ipv4": (r"\d{1,3}(?:\.\d{1,3}){3}", _permute_ipv4),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14}(?![-/]\d)",
        _permute_phone,
    ),
}

_RESULT_SCHEMA = (
    "text string, pseudonyms array<struct<kind: string, start: int, end: int>>"
)


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    kinds: Sequence[str] = tuple(PII_KINDS),
    text: str = "text",
) -> DataFrame:
    """Replace PII in the ``text`` column with pseudonyms, and add or overwrite a ``pseudonyms`` column.

    That column lists each replacement's ``kind`` and zero-based character offsets, ``start`` and exclusive
    ``end``. Invalid values are left unchanged. Cards keep their first digit, IBANs their country code and
    emails their top-level domain. Dates range from 1900 to 2099 and are parsed as year-month-day,
    year/month/day, day.month.year or month/day/year (day/month/year if the first field exceeds 12).

    Null text stays null, and null or empty text has no pseudonyms. There is no limit on text length. Rows
    are processed independently, so duplicates are preserved and empty input returns no rows.
    """
    result = _rewrite_column(text, Permutation(key), kinds)
    spans = coalesce(result["pseudonyms"], array())
    return docs.withColumns({text: coalesce(result["text"], text), "pseudonyms": spans})


def restore(
    docs: DataFrame,
    key: bytes,
    kinds: Sequence[str] = tuple(PII_KINDS),
    text: str = "text",
) -> DataFrame:
    """Reverse :func:`pseudonymize` using the same key and kinds.

    The round trip is exact unless a pseudonym happens to form another valid value with adjacent digits.
    """
    result = _rewrite_column(text, Permutation(key, inverse=True), kinds)
    return docs.withColumn(text, coalesce(result["text"], text))


def _rewrite_column(text: str, permute: Permutation, kinds: Sequence[str]) -> Column:
    if not kinds or set(kinds) - set(PII_KINDS):
        raise ValueError(f"kinds must be some of {', '.join(PII_KINDS)}")
    candidate = when(col(text).rlike(_PII_MARKER.pattern), make_valid_utf8(text))
    return elementwise_udf(
        partial(rewrite, shapes=compile_pii_pattern(kinds), permute=permute),
        _RESULT_SCHEMA,
    )(candidate)


def compile_pii_pattern(kinds: Sequence[str]) -> re.Pattern:
    """Compile a single regex for ``kinds`` that never matches inside a longer word or decimal number."""
    alternatives = "|".join(
        f"(?P<{kind}>{pattern})"
        for kind, (pattern, _) in PII_KINDS.items()
        if kind in kinds
    )
    return re.compile(
        rf"(?<!\w)(?<!\d\.)(?:{alternatives})(?:(?=T\d\d:)|(?!\w|\.\d))", re.ASCII
    )


def rewrite(
    text: str | None, shapes: re.Pattern, permute: Permutation
) -> tuple[str, list[tuple]] | None:
    """Return the rewritten text and each replacement's kind and span, or ``None`` if no PII is found."""
    segments, spans, last_end = [], [], 0
    for line in _LINE.finditer(text or ""):
        position, end = line.span()
        if not _PII_MARKER.search(text, position, end):
            continue
        while match := shapes.search(text, position, end):
            if replacement := PII_KINDS[match.lastgroup][1](match[0], permute):
                segments += text[last_end : match.start()], replacement
                spans.append((match.lastgroup, *match.span()))
                last_end = match.end()
            # A valid value may start inside a match that failed validation.
            position = max(last_end, match.start() + 1)
    return ("".join([*segments, text[last_end:]]), spans) if spans else None
