"""Detect credentials in documents using known patterns and randomness tests. Requires no shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, regexp_extract, transform

from railcast.llm.documents import select_id_and_text
from railcast.llm.randomness import select_significant, plain_text_p_value
from railcast.llm.spans import find_matches, merge_spans

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_KEY_PATTERN = "[0-9a-f]{24,}"


def find_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of secrets in each row's full text, sorted by start and then kind.

    The kinds are ``assign`` (a password or key assignment, including its name), ``access`` (a cloud access key),
    ``hex`` and ``random``; spans of different kinds may overlap. ``random`` marks tokens of at least ``min_length``
    characters flagged by the tests in ``randomness``. Multiple-testing correction is applied per document, so
    results are independent of the rest of the corpus, and the expected share of false positives among a document's
    ``random`` spans is at most about ``false_discovery_rate``.

    Null or empty text has no spans. Each input row produces one output row, including duplicates and rows with a
    null id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    text = col("text")
    assignments = F.filter(
        find_matches(text, _ASSIGNMENT_PATTERN),
        lambda match: length(regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
        >= _MIN_ASSIGNED_LENGTH,
    )
    tokens = find_matches(text, f"[A-Za-z0-9+/_-]{{{min_length},}}")
    scored_tokens = transform(
        tokens,
        lambda token: token.withField("p_value", plain_text_p_value(token["value"])),
    )
    spans = merge_spans(
        {
            "assign": assignments,
            "access": find_matches(text, _ACCESS_KEY_PATTERN),
            "hex": find_matches(text, _HEX_KEY_PATTERN),
            "random": select_significant(scored_tokens, false_discovery_rate),
        }
    )
    return select_id_and_text(docs).select("doc_id", spans.alias("spans"))
