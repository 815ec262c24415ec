"""The review-summary vocabulary: answer codes, question keywords and feature order.

A higher code is always better: a high irritation score means mild, a high stickiness
score means not sticky. Skin types carry letters instead of numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Answer text -> code, matched on the exact text whatever the question asked.
# Numbers score a quality (2 best); letters name the reviewer's skin type.
ANSWER_CODES: dict[str, str] = {
    "좋음": "2", "보통": "1", "좋지않음": "0",
    "순함": "2", "적당함": "1", "자극적임": "0",
    "심함": "0", "없음": "2",
    "건성": "a",
    "지성": "b",
    "복합성": "c",
    "민감성": "d",
}

# Question keyword -> feature column, tried in this order.
QUESTION_KEYWORDS: list[tuple[str, str]] = [
    ("발림성", "spreadability"),
    ("피부타입", "skin_type"),
    ("자극도", "irritation"),
    ("끈적임", "stickiness"),
    ("향", "scent"),
]

# Questions about make-up (colour payoff, skin tone, wear time); their rows are dropped.
MAKEUP_KEYWORDS: list[str] = ["발색력", "피부톤", "지속력"]

SKIN_LETTERS: list[str] = ["a", "b", "c", "d"]
SCORE_FEATURES: list[str] = ["spreadability", "irritation", "stickiness", "scent"]

# Model feature order: four scores, price, then the skin-type indicators.
FEATURE_COLUMNS: list[str] = SCORE_FEATURES + ["price"] + [f"skintype_{x}" for x in SKIN_LETTERS]


def answer_code(response: Column) -> Column:
    """The code of an answer text, or null when the text is outside the vocabulary."""
    pairs = []
    for text, code in ANSWER_CODES.items():
        pairs += [F.lit(text), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), response)


def question_feature(question: Column) -> Column:
    """The feature column a question maps to by keyword, null when none matches."""
    expr = F.lit(None).cast("string")
    for keyword, feature in reversed(QUESTION_KEYWORDS):
        expr = F.when(question.contains(keyword), F.lit(feature)).otherwise(expr)
    return expr
