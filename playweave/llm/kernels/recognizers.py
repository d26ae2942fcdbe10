"""PII recognizers: candidate patterns, validators and context words that adjust the score."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.3
# Context words suggesting that a nearby number is not a personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order serial sku ticket tracking version".split()
)
# Check letters for Spanish identity numbers (DNI), indexed by the number modulo 23.
DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"

LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
NON_DIGITS_PATTERN = re.compile("[^0-9]+")
EMAIL_LOCAL_PART_PATTERN = re.compile("[A-Za-z0-9._%+-]*")
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ASSIGNED_VALUE_PATTERN = re.compile(
    r"""[=:](?!//)[ \t]?["']?([A-Za-z0-9_+/-]{12,}+)(?![@\w])"""
)


class Span(NamedTuple):
    """A PII match. ``base`` spans are always reported; others must meet the score threshold."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


class Recognizer(NamedTuple):
    kind: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context: str
    base: bool = False


def luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def iban_checks(account: str) -> bool:
    """Validate an IBAN's length and ISO 13616 mod-97 checksum."""
    compact = account.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _extract_digits(text: str) -> str:
    return NON_DIGITS_PATTERN.sub("", text)


def _matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield leftmost email spans, scanning outwards from each @ to stay linear on long words."""
    cursor = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        at_index, end = domain.span()
        local_length = EMAIL_LOCAL_PART_PATTERN.match(text[cursor:at_index][::-1]).end()
        if local_length:
            yield at_index - local_length, end
        cursor = end if local_length else at_index


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield a candidate ending at each group, since a spaced IBAN match may include later words."""
    for match in re.finditer(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7} ?[A-Z0-9]{0,3}\b", text
    ):
        for group in reversed([*re.finditer("[A-Z0-9]+", match[0])]):
            yield match.start(), match.start() + group.end()


def _find_assigned_values(text: str) -> Iterator[tuple[int, int]]:
    return (match.span(1) for match in ASSIGNED_VALUE_PATTERN.finditer(text))


def _looks_like_secret(value: str) -> bool:
    """Check for repeated letter/digit transitions, which distinguish keys from words and numbers."""
    return len(re.findall("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])", value)) >= 3


def _is_ipv4(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_ipv6(address: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(address)) >= 0x2000 << 112
    except ValueError:
        return False


def _is_routing_number(number: str) -> bool:
    return (
        sum(int(digit) * weight for digit, weight in zip(number, (3, 7, 1) * 3)) % 10
        == 0
    )


CARD_WORDS = "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
PHONE_WORDS = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
HOST_WORDS = "address client host ip login server"
CREDENTIAL_WORDS = "apikey auth credential key passwd password pwd secret token"

# Earlier recognizers take precedence when two match the same characters.
RECOGNIZERS = (
    Recognizer(
        "email",
        _find_emails,
        bool,
        0.85,
        "contact correo courriel email mail",
        base=True,
    ),
    Recognizer(
        "ip",
        _matches(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.6,
        HOST_WORDS,
        base=True,
    ),
    Recognizer(
        "card",
        _matches("[0-9](?:[ -]?[0-9])++"),
        lambda number: 14 <= len(_extract_digits(number)) <= 19 and luhn(number),
        0.7,
        CARD_WORDS,
        base=True,
    ),
    Recognizer(
        "phone",
        _matches(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda number: 10 <= len(_extract_digits(number)) <= 15,
        0.65,
        PHONE_WORDS,
        base=True,
    ),
    Recognizer(
        "credential", _find_assigned_values, _looks_like_secret, 0.45, CREDENTIAL_WORDS
    ),
    Recognizer(
        "iban", _find_ibans, iban_checks, 0.85, "account bank compte cuenta iban konto"
    ),
    Recognizer(
        "card",
        _matches(
            r"[3-6](?<![\w-].)[0-9]{3}(?:([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{11})\b"
        ),
        luhn,
        0.55,
        CARD_WORDS,
    ),
    Recognizer("card", _matches(r"4(?<!\w.)[0-9]{12}\b"), luhn, 0.3, CARD_WORDS),
    Recognizer(
        "phone",
        _matches(r"(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}\b"),
        bool,
        0.55,
        PHONE_WORDS,
    ),
    Recognizer(
        "ssn",
        _matches(r"[0-8](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        lambda number: all(map(int, number.split("-")))
        and not number.startswith("666"),
        0.4,
        "security social ssn",
    ),
    Recognizer(
        "dni",
        _matches(r"[0-9](?<!\w.)[0-9]{7}-?[A-Z]\b"),
        lambda number: DNI_LETTERS[int(number[:8]) % 23] == number[-1],
        0.55,
        "dni documento identidad nif",
    ),
    Recognizer(
        "routing",
        _matches(r"[0-3](?<!\w.)[0-9]{8}\b"),
        _is_routing_number,
        0.3,
        "aba routing",
    ),
    Recognizer(
        "phone",
        _matches(r"[0-9](?<![\w.+-].)(?:[ ./-]?[0-9]){6,11}(?![\w-])"),
        bool,
        0.25,
        PHONE_WORDS,
    ),
    Recognizer(
        "ipv6",
        _matches(
            r"[23fF](?<![\w:].)[0-9a-fA-F]{3}(?:::?[0-9a-fA-F]{1,4}){1,7}(?![\w:])"
        ),
        _is_ipv6,
        0.6,
        HOST_WORDS,
    ),
)


def find_spans(text: str, min_score: float) -> list[Span]:
    """Return all base spans, plus other spans that meet ``min_score`` and cover new characters.

    Spans are sorted by start offset, then by recognizer order.
    """
    if not any(char in text for char in "@0123456789"):
        return []
    spans, covered = [], bytearray(len(text))
    for recognizer in RECOGNIZERS:
        for start, end in recognizer.propose(text):
            is_eligible = recognizer.base or covered.find(0, start, end) >= 0
            if is_eligible and recognizer.confirm(text[start:end]):
                score = _score(recognizer, text, start, end)
                if recognizer.base or score >= min_score:
                    spans.append(
                        Span(recognizer.kind, start, end, score, recognizer.base)
                    )
                    covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span.start)


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span with a tag. Overlapping spans are merged and use the first span's tag."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _score(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
    words = set(LETTERS_PATTERN.findall(context.lower()))
    bonus = CONTEXT_BONUS * (not words.isdisjoint(recognizer.context.split()))
    penalty = CONTEXT_PENALTY * (not words.isdisjoint(NEGATIVE_CONTEXT_WORDS))
    return round(min(1.0, max(0.0, recognizer.score + bonus - penalty)), 2)
