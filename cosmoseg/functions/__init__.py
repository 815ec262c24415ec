"""Column functions and vocabularies shared by every job."""

from cosmoseg.functions.text import (
    contains_any,
    count_or_zero,
    html_text,
    html_unescape,
    last_path_segment,
    once,
    parse_int,
    parse_percent,
    strip_thousands,
)
from cosmoseg.functions.vocab import (
    ANSWER_CODES,
    FEATURE_COLUMNS,
    MAKEUP_KEYWORDS,
    QUESTION_KEYWORDS,
    SCORE_FEATURES,
    SKIN_LETTERS,
    answer_code,
    question_feature,
)

__all__ = [
    "ANSWER_CODES", "FEATURE_COLUMNS", "MAKEUP_KEYWORDS", "QUESTION_KEYWORDS",
    "SCORE_FEATURES", "SKIN_LETTERS", "answer_code", "contains_any", "count_or_zero",
    "html_text", "html_unescape", "last_path_segment", "once", "parse_int",
    "parse_percent", "question_feature", "strip_thousands",
]
