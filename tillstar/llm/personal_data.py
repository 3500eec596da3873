"""Finding and masking personal data.

For each kind, a regular expression proposes spans, a validator such as the Luhn or mod-97 checksum
confirms them, and the words nearby raise or lower the score. Every pattern runs in time linear in
the text. It is a single scan with no shuffle.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm import corpus

Span = tuple[int, int]

CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.35, -0.25
MIN_SCORE = 0.35

# Context words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    """article build checksum isbn order release revision serial sku timestamp tracking
    version""".split()
)

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b")
_WORD = re.compile(r"[^\W\d_]+")
_PREFILTER = re.compile(r"[0-9@:]")


class Finding(NamedTuple):
    """A span of personal data, in code points and with an exclusive end."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Matching, validation and scoring for a PII type. Spans must contain a digit, ``@`` or ``:``."""

    kind: str
    propose: Callable[[str], Iterable[Span]]
    confirm: Callable[[str], bool]
    score: float
    supporting_words: str

    def find(self, text: str) -> Iterator[Finding]:
        """Yield validated findings left to right. Substrings of rejected spans are not retried."""
        for start, end in self.propose(text):
            if self.confirm(text[start:end]):
                before = text[max(0, start - CONTEXT_CHARACTERS) : start]
                context = f"{before} {text[end : end + CONTEXT_CHARACTERS]}"
                yield Finding(self.kind, start, end, self._score_in(context))

    def _score_in(self, context: str) -> float:
        context_words = set(_WORD.findall(context.lower()))
        is_supported = not context_words.isdisjoint(self.supporting_words.split())
        score = (
            self.score
            + SUPPORT * is_supported
            + DOUBT * bool(context_words & NEGATIVE_CONTEXT_WORDS)
        )
        return round(min(1.0, max(0.0, score)), 4)


def make_regex_matcher(pattern: str) -> Callable[[str], Iterator[Span]]:
    """Return a function that yields the spans of a pattern's leftmost, non-overlapping matches."""
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def email_spans(text: str) -> Iterator[Span]:
    """Yield email address spans, expanding from each ``@`` to avoid searching ordinary words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def iban_spans(text: str) -> Iterator[Span]:
    """Yield candidate IBAN spans, trimming any trailing uppercase words or numbers."""
    for match in _IBAN.finditer(text):
        number = match.group()
        while " " in number and not passes_mod97(number):
            number = number.rpartition(" ")[0]
        yield match.start(), match.start() + len(number)


def passes_luhn(number: str) -> bool:
    """Return whether a payment card number has 13 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(number)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(number: str) -> bool:
    """Return whether an IBAN has a valid length and mod-97 checksum."""
    number = number.replace(" ", "")
    rotated = "".join(str(int(character, 36)) for character in number[4:] + number[:4])
    return 15 <= len(number) <= 34 and int(rotated) % 97 == 1


def _extract_digits(number: str) -> str:
    return re.sub(r"[^0-9]", "", number)


def _is_ipv4(address: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(address: str) -> bool:
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return len(re.findall("[^:]+", address)) >= 3


def _is_phone(number: str) -> bool:
    return 9 <= len(_extract_digits(number)) <= 15


def _is_social_security_number(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# Types with a base score of 0.6 or more are reported in any context; the last two need a supporting word.
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile móvil phone tel telefon telephone teléfono téléphone"
)
RECOGNIZERS = (
    Recognizer(
        "email", email_spans, bool, 0.9, "contact correo courriel email mail mailto"
    ),
    Recognizer(
        "ip",
        make_regex_matcher(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.6,
        "address adresse client host ip login server",
    ),
    Recognizer(
        "card",
        make_regex_matcher(r"[0-9](?:[ -]?[0-9])++"),
        passes_luhn,
        0.65,
        "amex card carte credit cvv debit karte kreditkarte mastercard tarjeta visa",
    ),
    Recognizer(
        "phone",
        make_regex_matcher(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        0.65,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban", iban_spans, passes_mod97, 0.8, "account bank compte cuenta iban konto"
    ),
    Recognizer(
        "ipv6",
        make_regex_matcher(
            r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
        ),
        _is_ipv6,
        0.6,
        "address adresse client host ip ipv login server",
    ),
    Recognizer(
        "ssn",
        make_regex_matcher(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.25,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "local_phone",
        make_regex_matcher(
            r"[(0-9](?<![\w+().-].)(?<![0-9)] .)[ ().0-9-]{7,18}[0-9](?![0-9])"
        ),
        lambda number: len(_extract_digits(number)) in (10, 11)
        and number.count(".") != 3,
        0.15,
        _PHONE_CONTEXT_WORDS,
    ),
)


def scan_text(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[Finding]:
    """Return the findings in a text, ordered by recognizer and then by start offset."""
    if not _PREFILTER.search(text):
        return []
    return [
        finding
        for recognizer in recognizers
        for finding in recognizer.find(text)
        if finding.score >= min_score
    ]


def masked(text: str, findings: Iterable[Finding]) -> str:
    """Replace each finding with ``[KIND]``. Overlapping findings share the first one's mask."""
    parts, cursor = [], 0
    for finding in sorted(findings, key=lambda finding: (finding.start, -finding.end)):
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join(parts) + text[cursor:]


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``findings`` (PII spans scoring at least ``min_score``) and ``masked_text`` columns.

    Results depend only on a row's text, so duplicate rows get identical results. Spans of different
    types may overlap. Null or empty text yields no findings and an empty ``masked_text``.

    Texts are scanned in full regardless of length. Input columns are preserved unless an output
    column has the same name. Empty input returns no rows.
    """

    def scan_for_personal_data(texts: pa.Array) -> dict:
        texts = texts.to_pylist()
        findings = [scan_text(text, recognizers, min_score) for text in texts]
        return {"findings": findings, "masked_text": list(map(masked, texts, findings))}

    scan_udf = corpus.chunked_arrow_udf(
        scan_for_personal_data,
        "findings array<struct<kind string, start long, end long, score double>>,"
        " masked_text string",
    )
    return corpus.with_struct_fields(docs, scan_udf(corpus.text()))
