"""Credential detection using Zstandard compression to measure novelty.

A candidate's novelty is the number of bytes per character that it adds to the compressed size of
its surrounding text, given a compression dictionary of identifiers. Names, placeholders and paths
add little; a random key adds nearly its whole length. High-novelty strings are reported if they
appear in a sensitive context. Matches of three fixed patterns are always reported.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    desc,
    explode_outer,
    lit,
    regexp_extract_all,
)

from cabtally.llm.batches import map_texts, prefilter_texts

# The minimum number of compressed bytes a secret must add: per character, and in total.
MIN_NOVELTY = 0.75
MIN_NEW_BYTES = 12

DICTIONARY_IDENTIFIERS = 2000

# Words commonly used in identifiers and placeholder values.
IDENTIFIER_WORDS = """
    access account address admin algorithm api application array attribute authentication
    authorization base64 bearer bucket buffer cache callback certificate change changeme class
    client cluster column config configuration connection constant container content context
    cookie count create credential credentials current custom data database decode decrypt default
    delete development digest directory dummy element empty enabled encode encoding encrypt
    encryption endpoint environ environment error event example expired expires factory false field
    file filename filter format from function generate getenv handler hash header here hidden host
    identifier index input insert instance internal invalid item json length load local localhost
    location login manager master message method missing name none null number object option output
    parameter parse passphrase password path placeholder policy prefix primary private process
    production profile project property provider public random read redacted refresh region
    replace request required reset resource response result sample secret security server service
    session settings sha256 shared signature signing source staging storage store string system
    template test token true type undefined unknown update user username utf8 validate value
    variable vault verify version with write your 0123456789 1234567890 abcdefghijklmnopqrstuvwxyz
""".split()

_ASSIGNMENT_PREFIX_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
)
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"

# Maps each base kind to its pattern and the minimum length of the capture group.
_BASE_PATTERNS = {
    "assign": (
        re.compile(f"{_ASSIGNMENT_PREFIX_PATTERN}({_VALUE_CHAR_PATTERN}+)", re.ASCII),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
BASE_KINDS = tuple(_BASE_PATTERNS)

# A context is sensitive if one of these closely precedes the candidate, alone or in an identifier.
_SENSITIVE_WORDS = frozenset("""
    apikey auth authorization bearer cookie credential credentials key pass passphrase passwd
    password private pwd salt secret session signature token webhook
    """.split())
_SENSITIVE_CONTEXT_CHARACTERS = 48
_SURROUNDING_CHARACTERS = 512

_WORD_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_URL_USER_PATTERN = re.compile(r"://[^\s/:@]+:$")
_CANDIDATE_PATTERN = re.compile("[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{10,}[A-Za-z0-9+/_-]=*")
_PLAIN_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HEX_PATTERN = re.compile("[0-9A-Fa-f-]+")
_COMPOUND_IDENTIFIER_PATTERN = (
    r"(?<![A-Za-z0-9_])[A-Za-z][a-z]{1,15}+(?:[A-Z_][a-z]{2,15}+){1,5}+(?!\w)"
)

# Only texts that match this pattern can have findings.
_PREFILTER_PATTERN = "|".join(
    [pattern.pattern for pattern, _ in _BASE_PATTERNS.values()]
    + [f"(?i:{word})" for word in sorted(_SENSITIVE_WORDS)]
    + ["://"]
)

# Zstandard only compresses a short input if that saves several bytes. This padding ensures it does.
_PADDING = " " * 32

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, novelty: double>>"
)


class Finding(NamedTuple):
    """A detected span in code points (``end`` is exclusive), with the novelty of its value."""

    kind: str
    start: int
    end: int
    novelty: float


def find_common_identifiers(
    docs: DataFrame, limit: int = DICTIONARY_IDENTIFIERS
) -> list[str]:
    """Return the top snake_case and camelCase identifiers, by descending document frequency.

    Only identifiers made of words count, so a widely copied key cannot end up in the dictionary.
    """
    identifiers = regexp_extract_all("text", lit(_COMPOUND_IDENTIFIER_PATTERN), 0)
    occurrences = docs.select(explode_outer(array_distinct(identifiers)).alias("name"))
    doc_frequencies = (
        occurrences.groupBy("name").count().filter("name IS NOT NULL AND count > 1")
    )
    return [
        row.name for row in doc_frequencies.orderBy(desc("count"), "name").take(limit)
    ]


def find_secrets(
    docs: DataFrame, identifiers: Sequence[str] = (), min_novelty: float = MIN_NOVELTY
) -> DataFrame:
    """Add ``findings``: the ``kind``, ``start``, ``end`` and ``novelty`` of each span in ``text``.

    The kinds are ``assign`` (a whole assignment to a credential's name), ``access`` (an access key
    id), ``hex`` (a long hexadecimal string) and ``novel`` (detected by novelty alone; never
    overlaps the others). Spans are ordered by start, then by kind as listed. Pass the result of
    :func:`find_common_identifiers` as ``identifiers`` to add corpus-specific names to the
    compression dictionary.

    Null or empty text has no findings. An existing ``findings`` column is replaced.
    """
    dictionary = build_identifier_dictionary(identifiers)

    def scan_batch(texts: pa.Array) -> list[list[Finding]]:
        scanner = SecretScanner(dictionary, min_novelty)
        candidate_texts = prefilter_texts(texts, _PREFILTER_PATTERN)
        return [scanner.findings_in(text) if text else [] for text in candidate_texts]

    return docs.withColumn(
        "findings", map_texts(scan_batch, _FINDINGS_SCHEMA, "text", chunk_bytes=8 << 20)
    )


def build_identifier_dictionary(identifiers: Sequence[str] = ()) -> bytes:
    """Join the built-in words (capitalized and lowercase) and ``identifiers``, most common last."""
    case_transforms = (str.capitalize, str.lower)
    words = "_".join(
        transform(word) for transform in case_transforms for word in IDENTIFIER_WORDS
    )
    return " ".join([words, *reversed(identifiers)]).encode()


class SecretScanner:
    """Scans individual texts for secrets, reusing one compressor with a preloaded dictionary."""

    def __init__(self, dictionary: bytes, min_novelty: float = MIN_NOVELTY):
        compression_dict = zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        # Only high compression levels look for matches as short as three bytes.
        self._compressor = zstandard.ZstdCompressor(
            19, compression_dict, write_content_size=False
        )
        self._min_novelty = min_novelty

    def findings_in(self, text: str) -> list[Finding]:
        """Return the secrets found in one text, sorted by start offset, then kind."""
        findings = list(self._fixed_kinds(text))
        covered = bytearray(len(text))
        for _, start, end, _ in findings:
            covered[start:end] = b"\1" * (end - start)
        for start, end in _find_candidate_spans(text):
            if 1 in covered[start:end]:
                continue
            new_bytes = self.new_bytes(text, start, end)
            # A hex digit encodes four bits, whereas a base64 character encodes six.
            scale = 4 / 6 if _HEX_PATTERN.fullmatch(text, start, end) else 1
            if new_bytes >= max(
                MIN_NEW_BYTES, self._min_novelty * scale * (end - start)
            ):
                findings.append(Finding("novel", start, end, new_bytes / (end - start)))
        return sorted(findings, key=lambda finding: finding.start)

    def new_bytes(self, text: str, start: int, end: int) -> int:
        """Return how many bytes ``text[start:end]`` adds to the compressed size of its context.

        Other occurrences are removed from the context so that a repeated key is still detected.
        """
        value = text[start:end]
        window_size = _SURROUNDING_CHARACTERS + len(value)
        before = text[max(0, start - window_size) : start].replace(
            value, "\0" * len(value)
        )
        after = text[end : end + window_size].replace(value, "\0" * len(value))
        context = f"{after[:_SURROUNDING_CHARACTERS]}{_PADDING}{before[-_SURROUNDING_CHARACTERS:]}"
        context = context.replace("\0", "")
        if value.isupper():
            # Lowercasing loses no information here and lets constant names match dictionary words.
            context, value = context.lower(), value.lower()
        return self._size(context + value) - self._size(context)

    def _size(self, text: str) -> int:
        return len(self._compressor.compress(text.encode()))

    def _fixed_kinds(self, text: str) -> Iterator[Finding]:
        for kind, (pattern, min_length) in _BASE_PATTERNS.items():
            for match in pattern.finditer(text):
                if len(match[1]) >= min_length:
                    novelty = self.new_bytes(text, *match.span(1)) / len(match[1])
                    yield Finding(kind, *match.span(), novelty)


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of long strings in a sensitive context, skipping plain words in prose."""
    for match in _CANDIDATE_PATTERN.finditer(text):
        before = text[
            max(0, match.start() - _SENSITIVE_CONTEXT_CHARACTERS) : match.start()
        ]
        if _PLAIN_WORD_PATTERN.fullmatch(match[0]) and not before.rstrip(
            " \"'"
        ).endswith((":", "=")):
            continue
        words = map(str.lower, _WORD_PART_PATTERN.findall(before))
        if not _SENSITIVE_WORDS.isdisjoint(words) or _URL_USER_PATTERN.search(before):
            yield match.span()
