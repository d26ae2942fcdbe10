"""Detects and redacts personal data (PII). Each operation is a single pass with no shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from playweave.llm.columns import per_text
from playweave.llm.kernels.recognizers import RECOGNIZERS, find_spans, redact

BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.base)
MIN_SCORE = 0.5
SPANS_SCHEMA = (
    "array<struct<kind string, start bigint, end bigint, score double, base boolean>>"
)


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add or overwrite ``spans``, the PII detected in the full text, ordered by start offset.

    Regular expressions find candidates, checksums such as Luhn and mod-97 validate them, and context
    words adjust their ``score``. Email addresses, IPv4 addresses, card numbers and international
    phone numbers are ``base`` spans: they are always reported, even if they overlap, with ties
    broken in that order. Credentials, bank accounts, identity numbers, IPv6 addresses and other card
    and phone formats are reported if they score at least ``min_score``.

    A null or empty text has no spans. Each row, including duplicates, is scanned independently in
    time linear in its length. Empty input gives empty output.
    """

    def detect_spans(texts: list[str]) -> list:
        return [find_spans(text, min_score) for text in texts]

    return docs.withColumn("spans", per_text(lambda: detect_spans, SPANS_SCHEMA))


def redact_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace the spans :func:`find_personal_data` detects in ``text`` with tags such as ``[EMAIL]``.

    All rows are preserved. Null texts and texts with no matches are unchanged and are not serialized
    back from Python.
    """

    def redact_texts(texts: list[str]) -> list[str | None]:
        spans_per_text = (find_spans(text, min_score) for text in texts)
        return [
            redact(text, spans) if spans else None
            for text, spans in zip(texts, spans_per_text)
        ]

    return docs.withColumn(
        "text", coalesce(per_text(lambda: redact_texts, "string"), "text")
    )
