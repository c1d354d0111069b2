"""Detection and masking of personal data (PII).

For each kind, a regular expression finds candidate spans, a validator such as the Luhn or mod-97
checksum confirms them, and context words adjust the score. Every pattern runs in linear time.
"""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from cabtally.llm.batches import map_texts, prefilter_texts

MIN_SCORE = 0.5

_CONTEXT_CHARACTERS = 48
_CONTEXT_BOOST = 0.35
_CONTEXT_PENALTY = 0.2

# A number that follows one of these words is usually not personal data.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)

# Context words that boost the score of each kind, in English, German, French and Spanish.
_EMAIL_WORDS = "email mail contact kontakt courriel correo"
_IP_ADDRESS_WORDS = "ip address host client login adresse dirección"
_CARD_WORDS = "card credit debit visa mastercard amex karte kreditkarte carte tarjeta"
_PHONE_WORDS = (
    "phone tel call mobile fax telefon handy téléphone portable teléfono móvil"
)
_BANK_WORDS = "iban bank account routing aba konto banque compte banco cuenta"
_SOCIAL_SECURITY_WORDS = "ssn social security taxpayer"

_WORD_PATTERN = regex.compile(r"\p{L}+")


class Finding(NamedTuple):
    """A detected span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


class Recognizer(NamedTuple):
    """A detection rule for one kind. ``score`` is the base score before context adjustments."""

    kind: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    supporting_words: str

    def findings(self, text: str) -> Iterator[Finding]:
        """Yield a finding for each leftmost, non-overlapping match that passes validation."""
        for match in regex.finditer(self.pattern, text):
            if self.confirms(match[0]):
                start, end = match.span()
                preceding_words = _extract_words(
                    text[max(0, start - _CONTEXT_CHARACTERS) : start]
                )
                context_words = preceding_words | _extract_words(
                    text[end : end + _CONTEXT_CHARACTERS]
                )
                has_positive_context = not context_words.isdisjoint(
                    self.supporting_words.split()
                )
                has_negative_context = not preceding_words.isdisjoint(
                    _NEGATIVE_CONTEXT_WORDS
                )
                score = min(
                    1.0,
                    self.score
                    + _CONTEXT_BOOST * has_positive_context
                    - _CONTEXT_PENALTY * has_negative_context,
                )
                yield Finding(self.kind, start, end, round(score, 2))


def _extract_words(text: str) -> set[str]:
    return set(_WORD_PATTERN.findall(text.lower()))


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    """Validate the Luhn check digit of a payment card number."""
    reversed_digits = _digits(value)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    return (sum(reversed_digits[::2]) + sum(doubled)) % 10 == 0


def passes_mod_97(value: str) -> bool:
    """Validate the length and mod-97 check digits of an IBAN (ISO 13616)."""
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_routing_number(value: str) -> bool:
    return (
        sum(weight * digit for weight, digit in zip((3, 7, 1) * 3, _digits(value))) % 10
        == 0
    )


def _is_card(value: str) -> bool:
    return 14 <= len(_digits(value)) <= 19 and passes_luhn(value)


def _is_phone(value: str) -> bool:
    return 10 <= len(_digits(value)) <= 15


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# These four score high enough to be reported in any context. Their lookbehinds do not affect the
# matches: they only stop the search from retrying inside a run that has already failed.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.9,
        _EMAIL_WORDS,
    ),
    Recognizer(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4, 0.7, _IP_ADDRESS_WORDS
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", _is_card, 0.8, _CARD_WORDS),
    Recognizer("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.75, _PHONE_WORDS),
)

# Additional kinds. Those that score below MIN_SCORE need a supporting context word. The strict card
# and phone formats also catch numbers that the base patterns merge with an adjacent one and reject.
EXTRA_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        passes_mod_97,
        0.85,
        _BANK_WORDS,
    ),
    Recognizer(
        "card_number",
        r"\b[2-6](?:[0-9]{14,15}|[0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b",
        passes_luhn,
        0.6,
        _CARD_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}\b",
        _is_phone,
        0.6,
        _PHONE_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"\b(?:0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}|[2-9][0-9]{2}[ .-][0-9]{3}[ .-][0-9]{4})\b",
        _is_phone,
        0.3,
        _PHONE_WORDS,
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _is_social_security_number,
        0.4,
        _SOCIAL_SECURITY_WORDS,
    ),
    Recognizer("routing", r"\b[0-3][0-9]{8}\b", _is_routing_number, 0.2, _BANK_WORDS),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[23][0-9A-Fa-f]{3}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        _is_ipv6,
        0.6,
        _IP_ADDRESS_WORDS,
    ),
)

BASE_KINDS = tuple(recognizer.kind for recognizer in BASE_RECOGNIZERS)

# Every recognizer requires at least one of these characters.
_PREFILTER_PATTERN = "[0-9@]"

_FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long, score: double>>"


def findings_in(text: str, min_score: float = MIN_SCORE) -> list[Finding]:
    """Return the personal data found in one text, sorted by start offset, then recognizer order."""
    findings: list[Finding] = []
    covered = bytearray(len(text))
    for recognizer in BASE_RECOGNIZERS + EXTRA_RECOGNIZERS:
        for finding in recognizer.findings(text):
            is_new = (
                recognizer.kind in BASE_KINDS
                or 0 in covered[finding.start : finding.end]
            )
            if is_new and finding.score >= min_score:
                findings.append(finding)
                covered[finding.start : finding.end] = b"\1" * (
                    finding.end - finding.start
                )
    return sorted(findings, key=lambda finding: finding.start)


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add ``findings``: the ``kind``, ``start``, ``end`` and ``score`` of each span in ``text``.

    Spans of the base kinds may overlap; a span of any other kind is dropped if earlier findings
    fully cover it. Null or empty text has no findings. An existing ``findings`` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> list[list[Finding]]:
        candidate_texts = prefilter_texts(texts, _PREFILTER_PATTERN)
        return [
            findings_in(text, min_score) if text else [] for text in candidate_texts
        ]

    return docs.withColumn("findings", map_texts(scan_batch, _FINDINGS_SCHEMA, "text"))


def mask_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each finding in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping findings share one placeholder. Null texts and texts without findings are unchanged.
    """

    def mask_batch(texts: pa.Array) -> list[str | None]:
        candidate_texts = prefilter_texts(texts, _PREFILTER_PATTERN)
        return [
            text and _mask_text(text, findings_in(text, min_score))
            for text in candidate_texts
        ]

    return docs.withColumn(
        "text", coalesce(map_texts(mask_batch, "string", "text"), "text")
    )


def _mask_text(text: str, findings: Sequence[Finding]) -> str:
    segments, cursor = [], 0
    for kind, start, end, _ in findings:
        if start >= cursor:
            segments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])
